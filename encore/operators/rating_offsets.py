"""Separate how well songs are liked from how generously listeners rate.

Every listener u has an offset b and every song i an offset c. Together they minimise

    sum over ratings of (rating - mean - b[u] - c[i])^2 + shrinkage * (sum of b^2 + sum of c^2)

Given the songs' offsets, each listener's follows directly. That leaves one linear system in the
songs' offsets, which conjugate gradients solve: a step sends one number per song to its
listeners and one per listener back. Ids are whole numbers meanwhile, because every step sends them
along with each pair. Plays of a pair are added up first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .ids import build_dictionary, encode_pairs, ids_by_kind


def _sums(pairs: DataFrame, values: DataFrame, sender: str, receiver: str) -> DataFrame:
    """Per ``receiver`` the sum of its senders' ``value``, once per rating: receiver, received."""
    return (pairs.join(values.select(sender, "value"), sender)
            .groupBy(receiver).agg(F.sum(F.col("n") * F.col("value")).alias("received")))


def _totals(pairs: DataFrame, side: str, mean: float, shrinkage: float, name: str) -> DataFrame:
    """Per listener or song: n_ratings, mean_rating, excess over the mean in all, and weight."""
    totals = pairs.groupBy(side).agg(F.sum("n").alias("n_ratings"), F.sum("total").alias("total"))
    return stored(totals.select(side, "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"),
                                (F.col("total") - mean * F.col("n_ratings")).alias("excess"),
                                (F.col("n_ratings") + shrinkage).alias("weight")), name)


def adjusted_ratings(ratings: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-6) -> DataFrame:
    """Listeners and songs on one scale: side ('user' or 'item'), id, n_ratings, mean_rating, adjusted_rating.

    ``ratings`` has user_id, item_id and rating; rows without a rating are left out, and repeated
    rows each count. No adjusted rating is further than ``tolerance`` from the minimum: in every
    row of the system, the diagonal exceeds the other entries' sum by ``shrinkage`` or more, so the
    largest error is at most the largest residual divided by it.
    """
    rated = stored(ratings.where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating"), "rated")
    names = stored(build_dictionary(ids_by_kind(rated, {"user": "user_id", "item": "item_id"})), "names")
    pairs = stored(encode_pairs(rated, names).groupBy(F.col("user_key").alias("user_id"), F.col("item_key").alias("item_id"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")), "pairs")
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    users = _totals(pairs, "user_id", mean, shrinkage, "listeners")
    items = _totals(pairs, "item_id", mean, shrinkage, "songs")

    def through_listeners(values: DataFrame) -> DataFrame:
        """What songs send to each other by way of their common listeners."""
        heard = _sums(pairs, values, "item_id", "user_id").join(users.select("user_id", "weight"), "user_id")
        return _sums(pairs, heard.withColumn("value", F.col("received") / F.col("weight")), "user_id", "item_id")

    own = users.withColumn("value", F.col("excess") / F.col("weight"))
    state = stored(items.join(_sums(pairs, own, "user_id", "item_id"), "item_id").select(
        "item_id", "weight", F.lit(0.0).alias("offset"), (F.col("excess") - F.col("received")).alias("residual"))
        .withColumn("value", F.col("residual") / F.col("weight")), "offsets")
    size = F.sum(F.col("residual") * F.col("residual") / F.col("weight"))
    worst = F.max(F.abs("residual"))
    length, error = state.agg(size, worst).first()
    while error and error > shrinkage * tolerance:
        state = stored(state.join(through_listeners(state), "item_id").withColumn(
            "change", F.col("weight") * F.col("value") - F.col("received")).drop("received"), "offsets")
        step = length / state.agg(F.sum(F.col("value") * F.col("change"))).first()[0]
        state = (state.withColumn("offset", F.col("offset") + step * F.col("value"))
                 .withColumn("residual", F.col("residual") - step * F.col("change")).drop("change"))
        before = length
        length, error = state.agg(size, worst).first()
        state = state.withColumn("value", F.col("residual") / F.col("weight") + length / before * F.col("value"))

    songs = stored(state.select("item_id", F.col("offset").alias("value")), "offsets")
    listeners = users.join(_sums(pairs, songs, "item_id", "user_id"), "user_id").withColumn(
        "value", (F.col("excess") - F.col("received")) / F.col("weight"))

    def rows(side: str, table: DataFrame) -> DataFrame:
        ids = names.where(F.col("kind") == side).select("id", F.col("key").alias(f"{side}_id"))
        return table.join(ids, f"{side}_id").select(F.lit(side).alias("side"), "id", "n_ratings", "mean_rating",
                                                    (mean + F.col("value")).alias("adjusted_rating"))

    return rows("item", items.join(songs, "item_id")).unionByName(rows("user", listeners))
