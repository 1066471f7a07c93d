"""Inputs shared by the jobs: typed plays, prepared ratings and clusters.

Every job reads the stored tables of one data folder. Play lines count once
per (file_name, line_no); only good lines become plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.content import append_cluster
from ..operators.ratings import normalize_ratings
from ..sources import play_log as P
from ..sources import tables


def plays(spark: SparkSession, folder: str, prefix: str | None = None, on_error: str = "drop",
          with_split: bool = False) -> DataFrame:
    """Good plays: file_name, line_no, [split,] user_id, item_id, plays."""
    return P.good_plays(tables.play_log(spark, folder), prefix, on_error, with_split)


def train_plays(spark: SparkSession, folder: str, on_error: str = "drop") -> DataFrame:
    return plays(spark, folder, P.TRAIN, on_error)


def test_plays(spark: SparkSession, folder: str) -> DataFrame:
    return plays(spark, folder, P.TEST)


def prepared_ratings(spark: SparkSession, folder: str, prefix: str = P.TRAIN,
                     on_error: str = "drop") -> DataFrame:
    """Plays of one split with rating = 10 x plays / max(0, listener max); NULL when 0."""
    return normalize_ratings(plays(spark, folder, prefix, on_error))


def ratings(spark: SparkSession, folder: str, prefix: str = P.TRAIN) -> DataFrame:
    """Prepared ratings without their lines' places, which needn't be stored and shuffled: user_id, item_id, plays, rating."""
    return normalize_ratings(plays(spark, folder, prefix).select("user_id", "item_id", "plays"))


def rated(df: DataFrame) -> DataFrame:
    """Rows with a rating (listeners whose maximum is 0 have none)."""
    return df.where(F.col("rating").isNotNull())


def clusters(spark: SparkSession, folder: str) -> DataFrame:
    return tables.song_clusters(spark, folder)


def with_clusters(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """Left join of the stored song clusters (one row per matching cluster row)."""
    return append_cluster(df, clusters(spark, folder))
