"""How many different listeners and songs any range of days had, from one small summary per day.

A day's summary holds its number of lines and a sketch each of its listeners and songs. Sketches
merge without counting anyone twice. To answer every range with one merge, sketches are merged
ahead for spans of 1, 2, 4, 8 ... days: the longest span that fits at a range's start and the one
at its end cover it, and an overlap does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored

SKETCH_BITS = 14  # estimates within about 1%; at most 16 kB per sketch


def store_days(plays: DataFrame, path: str) -> None:
    """Write a summary for each day of ``plays`` (day, user_id, item_id), replacing that day's earlier one.

    Other days' summaries stay, so after a late file only its day's plays need to be given again.
    """
    days = plays.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("item_id", SKETCH_BITS).alias("items"))
    (days.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def audience_of_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Every range of stored days: first_day, last_day, n_lines, approx_users, approx_items."""
    summaries = spark.read.schema("lines long, users binary, items binary, day date").parquet(path)
    in_order = Window.orderBy("day")  # one row per day
    days = stored(summaries.withColumn("at", F.row_number().over(in_order)).withColumn(
        "lines_until", F.sum("lines").over(in_order)), "days")
    count = days.count()
    span, level = days.select("at", F.lit(0).alias("level"), "users", "items"), 0
    spans = span
    while 2 << level <= count:
        later = span.select((F.col("at") - (1 << level)).alias("at"), F.col("users").alias("u"), F.col("items").alias("i"))
        span = stored(span.join(later, "at").select("at", F.lit(level + 1).alias("level"), F.hll_union("users", "u").alias("users"),
                                                    F.hll_union("items", "i").alias("items")), "spans")
        spans, level = spans.union(span), level + 1
    ranges = days.select("at", F.col("day").alias("first_day"), (F.col("lines_until") - F.col("lines")).alias("lines_before"),
                         F.explode(F.sequence("at", F.lit(count))).alias("last"))
    ranges = ranges.withColumn("level", F.length(F.bin(F.col("last") - F.col("at") + 1)) - 1)
    ranges = ranges.withColumn("second", F.expr("last + 1 - cast(shiftleft(1, level) as int)"))
    ends = days.select(F.col("at").alias("last"), F.col("day").alias("last_day"), "lines_until")
    second = spans.select(F.col("at").alias("second"), "level", F.col("users").alias("u"), F.col("items").alias("i"))
    return ranges.join(ends, "last").join(spans, ["at", "level"]).join(second, ["second", "level"]).select(
        "first_day", "last_day", (F.col("lines_until") - F.col("lines_before")).alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union("users", "u")).alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union("items", "i")).alias("approx_items"))
