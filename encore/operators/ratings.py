"""Ratings from play counts.

A listener's rating of a song is ``10 x plays / m`` where ``m`` is the larger
of 0 and the listener's maximum play count (within one split): the favourite
song scores 10. A listener whose counts are all 0 or below has no ratings
(NULL), instead of a division error.

The maximum is a grouped aggregate joined back to the rows, not a window:
a window would place every row of one listener in a single task, and one
listener can hold a large share of all plays. Plays and maxima are stored
before the join: the lines are parsed once, and adaptive execution can then
broadcast the per-listener table when it is small or split a skewed listener's
partition when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ..functions.keys import md5_key28
from ..session import stored


def user_max_plays(plays: DataFrame, by: Sequence[str] = ("user_id",),
                   plays_col: str = "plays") -> DataFrame:
    """Per listener: max_plays (never below 0) and n_lines."""
    return (plays.groupBy(*by)
            .agg(F.greatest(F.max(plays_col), F.lit(0.0)).alias("max_plays"),
                 F.count(F.lit(1)).alias("n_lines")))


def normalize_ratings(plays: DataFrame, by: Sequence[str] = ("user_id",),
                      plays_col: str = "plays", rating_col: str = "rating", in_order: bool = True) -> DataFrame:
    """Adds ``rating = 10 x plays / max(0, max plays per group)``; NULL when that is 0.

    ``by`` is the grouping: the listener, plus the split when train and test
    rows are normalised separately. Repeated pairs are not summed: one rating
    per input row. See :func:`rate_by_maxima` for ``in_order``.
    """
    by = list(by)
    plays = stored(plays, "plays")
    maxes = stored(plays.groupBy(*by).agg(F.greatest(F.max(plays_col), F.lit(0.0)).alias("__max_plays")), "maxima")
    return rate_by_maxima(plays, maxes, by, "__max_plays", plays_col, rating_col, in_order)


def rating_of(plays_col: str, max_col: str) -> Column:
    """10 x plays / the maximum; NULL when that is 0."""
    return F.try_divide(F.col(plays_col) * 10.0, F.col(max_col))


def rate_by_maxima(plays: DataFrame, maxima: DataFrame, by: Sequence[str] = ("user_id",), max_col: str = "max_plays",
                   plays_col: str = "plays", rating_col: str = "rating", in_order: bool = True) -> DataFrame:
    """Adds ``rating``, given each group's maximum (one row per group, never below 0).

    Joining in the groups' order keeps a listener's rows together, so later shuffles of them
    compress well. Without ``in_order`` a task holds its part of the maxima only, not of the plays.
    """
    out = (plays.join(maxima if in_order else maxima.hint("shuffle_hash"), list(by), "inner")
           .withColumn(rating_col, rating_of(plays_col, max_col)))
    return out.select(*plays.columns, rating_col)


def with_hash_keys(df: DataFrame, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """Adds user_key and item_key: 28-bit md5 keys of the ids."""
    return (df.withColumn("user_key", md5_key28(F.col(user_col)))
              .withColumn("item_key", md5_key28(F.col(item_col))))


def format_triplets(plays: DataFrame) -> DataFrame:
    """Integer-keyed (user_key, item_key, plays) triplets for matrix factorisation."""
    return with_hash_keys(plays).select("user_key", "item_key", F.col("plays").cast("double"))


def rating_stats(ratings: DataFrame | GroupedData, user_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """n_ratings, n_users and n_items (exact distinct counts): one row, or one per group."""
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count_distinct(user_col).alias("n_users"),
                       F.count_distinct(item_col).alias("n_items"))


def approx_rating_stats(ratings: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
                        rsd: float = 0.01) -> DataFrame:
    """One row: exact n_ratings, HyperLogLog++ estimates of distinct listeners and songs.

    ``rsd`` is the target relative standard deviation; the sketches merge on
    the map side, so no distinct id crosses the network.
    """
    return ratings.agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.approx_count_distinct(user_col, rsd).alias("approx_users"),
                       F.approx_count_distinct(item_col, rsd).alias("approx_items"))
