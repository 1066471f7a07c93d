"""Play-log ingest and text-line jobs.

Each function takes the session and the folder holding the stored tables
and returns a DataFrame; jobs that write tables put them in a new folder
under the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import lines as L
from ..operators import quality
from ..session import run_folder
from ..sources import play_log as P
from ..sources import tables

PLAYS_COLUMNS = ["file_name", "line_no", "split", "user_id", "item_id", "plays", "arrived_at"]


def typed_plays(play_log: DataFrame, on_error: str = "drop") -> DataFrame:
    """Good lines, once each, with split and the file's earliest delivery."""
    good = P.good_plays(play_log, None, on_error, with_split=True)
    first = P.first_arrivals(play_log)
    return good.join(first, "file_name").select(*PLAYS_COLUMNS)


def quarantined_lines(play_log: DataFrame) -> DataFrame:
    """Lines that do not parse, once each: file_name, line_no, line."""
    return (P.with_fields(play_log.select("file_name", "line_no", "line"))
            .where(~F.col("good")).select("file_name", "line_no", "line")
            .dropDuplicates(P.LINE_KEY))


def ingest_play_log_to(play_log: DataFrame, out_dir: str, on_error: str = "drop"
                       ) -> tuple[DataFrame, DataFrame]:
    """Write the typed plays and the quarantine of bad lines as Parquet tables.

    ``on_error='fail'`` stops the job at the first bad line instead of
    quarantining it. Returns both tables read back.
    """
    spark = play_log.sparkSession
    typed_plays(play_log, on_error).write.mode("overwrite").parquet(f"{out_dir}/plays")
    quarantined_lines(play_log).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/plays"), spark.read.parquet(f"{out_dir}/quarantine")


def ingest_play_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load every play line once, parse it, quarantine bad lines, write both."""
    plays, _ = ingest_play_log_to(tables.play_log(spark, folder), run_folder(spark, "ingest"))
    return plays


def read_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """Training play files as raw text lines, each file once, in file and line order."""
    return (P.distinct_lines(tables.play_log(spark, folder), P.TRAIN)
            .orderBy("file_name", "line_no"))


def parse_play_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every play-log row (copies included) whose line parses, split into fields."""
    rows = tables.play_log(spark, folder)
    return P.parse_lines(rows, keep=["file_name", "line_no", "arrived_at"])


def strict_rating_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strict TSV: after removing one trailing CR, exactly three TAB fields,
    the first two non-empty, the third a decimal (spaces around it allowed).
    Adds user_id, item_id, rating and keeps only valid lines."""
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    parts = F.split(text, "\t", -1)
    third = F.trim(F.get(parts, 2))
    valid = ((F.size(parts) == 3) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
             & F.coalesce(L.is_decimal(third), F.lit(False)))
    return (lines.withColumn("__parts", parts).where(valid)
            .withColumn("user_id", F.get(F.col("__parts"), 0))
            .withColumn("item_id", F.get(F.col("__parts"), 1))
            .withColumn("rating", F.trim(F.get(F.col("__parts"), 2)).try_cast("double"))
            .drop("__parts"))


def parse_rating_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Play lines read as strict headerless user TAB song TAB rating records."""
    lines = P.distinct_lines(tables.play_log(spark, folder))
    return strict_rating_fields(lines).select("file_name", "line_no", "user_id", "item_id", "rating")


def filter_lines(spark: SparkSession, folder: str, needle: str = "a") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive substring), each once."""
    lines = P.distinct_lines(tables.play_log(spark, folder))
    return lines.where(F.col("line").contains(needle))


def count_matching_lines(spark: SparkSession, folder: str, needles: tuple[str, ...] = ("a", "b")
                         ) -> DataFrame:
    """All lines and the lines containing each needle, in one aggregate."""
    lines = P.distinct_lines(tables.play_log(spark, folder))
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     *[F.count_if(F.col("line").contains(n)).alias(f"n_with_{n}") for n in needles])


def validate_play_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: line counts by kind (good, blank, bad) and deliveries."""
    return quality.validate_play_files(tables.play_log(spark, folder))


def delivery_lateness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of every file with its order and delay after the listening day."""
    return quality.delivery_report(tables.play_log(spark, folder))
