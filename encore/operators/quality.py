"""Data-quality reports on incoming play files, and global row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lines as L
from ..sources import play_log as P
from ..session import work_dir


def validate_play_files(play_log: DataFrame) -> DataFrame:
    """Per file: n_lines, n_good, n_blank, n_bad, first_arrival, deliveries.

    Lines are counted once per (file_name, line_no); a blank line is empty or
    ASCII white space only; a good line parses as a play; the rest are bad.
    """
    lines = (P.distinct_lines(play_log)
             .withColumn("__good", L.is_good_line(F.col("line")))
             .withColumn("__blank", L.is_blank(F.col("line"))))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("__good")).alias("n_good"),
        F.count_if(F.col("__blank")).alias("n_blank"),
        F.count_if(~F.col("__good") & ~F.col("__blank")).alias("n_bad"))
    arrivals = play_log.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count_distinct("arrived_at").alias("deliveries"))
    return per_file.join(arrivals, "file_name").select(
        "file_name", "n_lines", "n_good", "n_blank", "n_bad", "first_arrival", "deliveries")


def delivery_report(play_log: DataFrame) -> DataFrame:
    """One row per delivery (file_name, arrived_at): file_date, delivery_no,
    delay_days (whole days from the midnight after the file's day), n_rows."""
    deliveries = play_log.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("n_rows"))
    day_us = 86_400_000_000
    file_day = L.file_date(F.col("file_name"))
    midnight_after_us = (F.unix_date(file_day).cast("long") + 1) * day_us
    delay = F.floor((F.unix_micros("arrived_at") - midnight_after_us) / F.lit(day_us)).cast("int")
    return (deliveries
            .withColumn("file_date", file_day)
            .withColumn("delivery_no",
                        F.row_number().over(Window.partitionBy("file_name").orderBy("arrived_at")).cast("int"))
            .withColumn("delay_days", delay)
            .select("file_name", "arrived_at", "file_date", "delivery_no", "delay_days", "n_rows"))


def with_global_position(df: DataFrame, order: Sequence[str], position_col: str = "position") -> DataFrame:
    """Adds 1-based positions in ``order`` without a single-partition window.

    The rows are range-sorted in parallel and stored once (so both passes
    see the same partitions); each row's position is its index within its
    partition plus the row count of all earlier partitions, from a table
    with one row per partition.
    """
    work_dir(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("__part", F.spark_partition_id())
                   .withColumn("__mid", F.monotonically_increasing_id())
                   .checkpoint())
    index = F.col("__mid") - F.shiftleft(F.col("__part").cast("long"), 33)
    sizes = sorted_rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__offset", F.coalesce(F.sum("__n").over(Window.orderBy("__part")
                                                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (sorted_rows.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
            .withColumn(position_col, (F.col("__offset") + index + 1).cast("long"))
            .drop("__part", "__mid", "__offset"))
