"""How many newly played held-out songs a short list of recommendations catches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import collaborative as CF
from ..operators.quality import with_global_position
from ..operators.ratings import normalize_ratings
from ..session import run_folder, stored
from . import inputs
from .collaborative import encoded, fit_on

RANKS_PER_BLOCK = 10_000


def popular_hits(songs: DataFrame, k: int = 10) -> DataFrame:
    """The (user_id, item_id) rows not ``trained`` that are among the k most popular songs new to the listener.

    ``songs`` has one row per listener and song they played, and whether in
    training. A song is on the list if fewer than k songs ahead of it are new to the
    listener: its rank tells how many are ahead, and the listener's training
    songs are counted in blocks of ranks, so that no task holds all of a listener's songs.
    """
    popularity = songs.where("trained").groupBy("item_id").agg(F.count(F.lit(1)).alias("n_listeners"))
    ranks = stored(with_global_position(popularity, [F.desc("n_listeners"), "item_id"], "rank"), "song-ranks")
    ranked = songs.join(ranks, "item_id").withColumn("block", F.floor(F.col("rank") / RANKS_PER_BLOCK))
    blocks = ranked.groupBy("user_id", "block").agg(F.count_if("trained").alias("known"))
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("user_id", "block", F.coalesce(F.sum("known").over(earlier), F.lit(0)).alias("known_before"))
    inside = Window.partitionBy("user_id", "block").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return (ranked.withColumn("known_here", F.count_if("trained").over(inside))
            .join(blocks, ["user_id", "block"])
            .where(~F.col("trained") & (F.col("rank") - 1 - F.col("known_before") - F.col("known_here") < k))
            .select("user_id", "item_id"))


def top_ten_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hits and mean recall of top-ten lists on songs that listeners first play in the test files.

    One list has the most popular songs, the other those that ALS predicts the
    highest ratings for; neither has songs that the listener played in training.
    """
    heard = inputs.plays(spark, folder, with_split=True).where(F.col("plays") > 0)
    songs = stored(heard.where(F.col("split").isin("train", "test")).groupBy("user_id", "item_id")
                   .agg(F.max(F.col("split") == "train").alias("trained")), "heard-songs")
    judged = stored(songs.groupBy("user_id").agg(F.max("trained").alias("known"), F.min("trained").alias("only_known"))
                    .where("known and not only_known").select("user_id"), "judged")
    targets = songs.where("not trained").join(judged, "user_id", "left_semi").select("user_id", "item_id")

    ratings = normalize_ratings(inputs.train_plays(spark, folder).where(F.col("plays") > 0))
    model, dictionary = fit_on(ratings, run_folder(spark, "top-lists"))
    played = stored(encoded(songs.where("trained").join(judged, "user_id", "left_semi"), dictionary)
                    .select("user_key", "item_key"), "played")
    predicted = encoded(targets, dictionary).join(CF.recommend_unplayed(model, played), ["user_key", "item_key"], "left_semi")
    popular = popular_hits(songs).join(judged, "user_id", "left_semi")

    def marked(rows: DataFrame, kind: str) -> DataFrame:
        return rows.select("user_id", *[F.lit(int(kind == name)).alias(name) for name in ("target", "popular", "als")])

    marks = marked(targets, "target").union(marked(popular, "popular")).union(marked(predicted, "als"))
    listeners = marks.groupBy("user_id").agg(*[F.sum(name).alias(name) for name in ("target", "popular", "als")])

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long")

    return listeners.agg(
        F.count(F.lit(1)).alias("n_listeners"), total("target").alias("n_targets"),
        total("popular").alias("popular_hits"), F.avg(F.col("popular") / F.col("target")).alias("popular_recall"),
        total("als").alias("als_hits"), F.avg(F.col("als") / F.col("target")).alias("als_recall"))
