"""How listening develops: new songs against repeats, the reach of songs over time, and songs heard together.

A count of 0 or less is no listening and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import lines as L
from ..operators.audience import audience_of_ranges, store_days
from ..operators.co_listening import songs_with_shared_listeners
from ..session import run_folder
from ..sources import play_log as P
from ..sources import tables
from . import inputs


def listener_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener, the share of held-out plays on songs they never played in training.

    Plays are summed per listener and song first, so one pass over the log
    serves both splits and no join is needed.
    """
    heard = inputs.plays(spark, folder, with_split=True).where(F.col("plays") > 0)
    songs = heard.groupBy("user_id", "item_id").agg(
        F.max(F.col("split") == "train").alias("trained"),
        F.sum(F.when(F.col("split") == "test", F.col("plays"))).alias("test_plays"))
    new = F.when(~F.col("trained"), F.col("test_plays"))
    return (songs.groupBy("user_id")
            .agg(F.max("trained").alias("known"), F.sum("test_plays").alias("total_plays"),
                 F.coalesce(F.sum(new), F.lit(0.0)).alias("new_plays"))
            .where(F.col("total_plays").isNotNull())
            .withColumn("novelty", F.col("new_plays") / F.col("total_plays")))


def weekly_song_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Each song's distinct listeners per listening week, Monday to Sunday.

    The week follows from the file's name, so late and re-sent files count where they belong.
    """
    heard = P.parsed_rows(tables.play_log(spark, folder)).where(F.col("plays") > 0)
    week = F.date_trunc("week", L.file_date(F.col("file_name"))).cast("date")
    return (heard.groupBy("item_id", week.alias("week_start"))
            .agg(F.count_distinct("user_id").alias("n_listeners")))


def songs_heard_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every song, the ten songs whose listeners overlap most with its own."""
    return songs_with_shared_listeners(inputs.train_plays(spark, folder).where(F.col("plays") > 0))


def audience_by_date_range(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Lines, listeners and songs of every range of listening days, from summaries stored at ``path``.

    The day follows from the file's name, so a late file changes only its own day.
    """
    path = path or run_folder(spark, "daily-audience")
    heard = inputs.plays(spark, folder).where(F.col("plays") > 0)
    store_days(heard.select(L.file_date(F.col("file_name")).alias("day"), "user_id", "item_id"), path)
    return audience_of_ranges(spark, path)
