"""Play-log lines: each file line once, parsed into typed play records.

Play files may be delivered more than once (a re-sent copy has the same name,
line numbers and lines, and a later ``arrived_at``) and a delivery may be
recorded twice. A line is identified by ``(file_name, line_no)``; every
reader here keeps one copy of it.

Parsing happens *before* the de-duplicating shuffle, so only the narrow typed
columns of good lines cross the network, not the raw text. Copies of a line
are identical, so a hash ``distinct`` over the typed columns keeps one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lines as L

LINE_KEY = ["file_name", "line_no"]
TRAIN = "train/"
TEST = "test/"


class BadLineError(ValueError):
    """Raised in strict mode when a play line does not parse."""


def in_split(play_log: DataFrame, prefix: str | None) -> DataFrame:
    """Rows of files whose name starts with ``prefix`` (pushed into the scan)."""
    if prefix is None:
        return play_log
    return play_log.where(F.col("file_name").startswith(prefix))


def distinct_lines(play_log: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per (file_name, line_no): file_name, line_no, line, unchanged.

    Copies of a line are identical, so a hash ``distinct`` over the three
    columns keeps one of each.
    """
    return in_split(play_log, prefix).select("file_name", "line_no", "line").distinct()


def with_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``fields`` (the white-space separated tokens) and ``good``."""
    return (df.withColumn("fields", L.tokens(F.col(line_col)))
              .withColumn("good", L.is_good_fields(F.col("fields"))))


def parse_lines(df: DataFrame, keep: list[str] | None = None, line_col: str = "line",
                on_error: str = "drop") -> DataFrame:
    """Parse each row's line into user_id, item_id and plays.

    ``keep`` lists input columns to carry along (default: all but the line).
    ``on_error='drop'`` drops lines that do not parse; ``'fail'`` makes the
    job fail on the first such line.
    """
    if keep is None:
        keep = [c for c in df.columns if c != line_col]
    good = L.is_good_line(F.col(line_col))
    if on_error == "fail":
        good = F.when(good, F.lit(True)).otherwise(F.raise_error(
            F.concat(F.lit("bad play line: "), F.coalesce(F.col(line_col), F.lit("NULL")))))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    # The line is checked with one regex; the fields are then extracted once.
    # A good line always has three fields, so the ids are declared non-NULL:
    # joins on them then infer no extra filter that would extract again.
    parsed = df.where(good).withColumn("fields", L.tokens(F.col(line_col)))
    return (parsed
            .select(*keep,
                    F.coalesce(L.field(F.col("fields"), 0), F.lit("")).alias("user_id"),
                    F.coalesce(L.field(F.col("fields"), 1), F.lit("")).alias("item_id"),
                    L.plays_value(F.col("fields")).alias("plays")))


def good_plays(play_log: DataFrame, prefix: str | None = None, on_error: str = "drop",
               with_split: bool = False) -> DataFrame:
    """Typed plays of good lines, each (file_name, line_no) once.

    Columns: file_name, line_no, [split,] user_id, item_id, plays.
    """
    plays = parsed_rows(play_log, prefix, on_error).distinct()
    if with_split:
        plays = plays.withColumn("split", L.split_of(F.col("file_name")))
        plays = plays.select("file_name", "line_no", "split", "user_id", "item_id", "plays")
    return plays


def parsed_rows(play_log: DataFrame, prefix: str | None = None, on_error: str = "drop") -> DataFrame:
    """Typed plays of every good row, copies included: file_name, line_no,
    user_id, item_id, plays. Enough for aggregates that copies do not change
    (maxima, distinct ids), which then skip the de-duplicating shuffle."""
    rows = in_split(play_log, prefix).select("file_name", "line_no", "line")
    return parse_lines(rows, keep=LINE_KEY, on_error=on_error)


def first_arrivals(play_log: DataFrame, prefix: str | None = None) -> DataFrame:
    """Each file's earliest delivery: file_name, arrived_at (one row per file)."""
    return (in_split(play_log, prefix).groupBy("file_name")
            .agg(F.min("arrived_at").alias("arrived_at")))
