"""Content filtering: predict a listener's rating of a song from their own
ratings of the same song or of songs in the same stored cluster.

Rules, first match wins, for every row to score:

1. the listener rated this song in training: their *first* such rating
   (file order; source ``exact``);
2. the listener rated songs of this row's cluster: the mean of those ratings
   (``cluster_mean``; a NULL cluster matches nothing);
3. otherwise the row's rating is left as it is (``unchanged``), which covers
   listeners with no training history at all.

Everything is aggregates and left joins, planned by Catalyst; there is no
per-row Python and no regrouping of a listener's history per row. Both
lookup tables are pre-aggregated (one row per listener-song pair and per
listener-cluster pair) before they are joined, so a heavy listener costs
map-side combining, not a skewed group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT = "exact"
CLUSTER_MEAN = "cluster_mean"
UNCHANGED = "unchanged"


def append_cluster(ratings: DataFrame, clusters: DataFrame, item_col: str = "item_id",
                   cluster_item_col: str = "song_id", cluster_col: str = "cluster") -> DataFrame:
    """Left join the stored clusters on the song, exactly and case-sensitively.

    A song with several cluster rows gives one row per cluster row; a song
    without one keeps a single row with a NULL cluster.
    """
    c = clusters.select(F.col(cluster_item_col).alias("__song"), F.col(cluster_col).alias(cluster_col))
    return (ratings.join(c, ratings[item_col] == c["__song"], "left").drop("__song"))


def mask_ratings(df: DataFrame, rating_col: str = "rating") -> DataFrame:
    """Hide the rating (NULL, type double) and keep every other column."""
    return df.withColumn(rating_col, F.lit(None).cast("double"))


def first_known_rating(train: DataFrame, value_col: str = "rating",
                       order_cols: Sequence[str] = ("file_name", "line_no"),
                       keys: Sequence[str] = ("user_id", "item_id")) -> DataFrame:
    """Per listener-song pair: the value on its first line (smallest order
    columns, then the value) and the pair's line count.

    Columns: keys..., first_value, n_lines.
    """
    order = F.struct(*[F.col(c) for c in order_cols], F.col(value_col))
    return (train.groupBy(*keys)
            .agg(F.min_by(F.col(value_col), order).alias("first_value"),
                 F.count(F.lit(1)).alias("n_lines")))


def user_cluster_mean(train: DataFrame, value_col: str = "rating", user_col: str = "user_id",
                      cluster_col: str = "cluster") -> DataFrame:
    """Per listener and non-NULL cluster: mean of the values (NULLs skipped), n_rows."""
    return (train.where(F.col(cluster_col).isNotNull())
            .groupBy(user_col, cluster_col)
            .agg(F.avg(value_col).alias("mean_value"), F.count(F.lit(1)).alias("n_rows")))


def content_fill(to_score: DataFrame, train: DataFrame, rating_col: str = "rating",
                 train_rating_col: str | None = None, user_col: str = "user_id",
                 item_col: str = "item_id", cluster_col: str = "cluster",
                 order_cols: Sequence[str] = ("file_name", "line_no"),
                 source_col: str | None = "source") -> DataFrame:
    """Fill ``rating_col`` of every row of ``to_score`` by the rules above.

    Both inputs carry ``cluster_col`` (see :func:`append_cluster`). ``train``
    carries ``order_cols`` that define "first". Every input row and column is
    kept; a rule that applies overwrites the rating even with NULL. With
    ``source_col`` set, a column records which rule applied.
    """
    train_rating_col = train_rating_col or rating_col
    exact = (first_known_rating(train, train_rating_col, order_cols, (user_col, item_col))
             .select(F.col(user_col).alias("__eu"), F.col(item_col).alias("__ei"),
                     F.col("first_value").alias("__exact"), F.lit(True).alias("__has_exact")))
    profile = (user_cluster_mean(train, train_rating_col, user_col, cluster_col)
               .select(F.col(user_col).alias("__cu"), F.col(cluster_col).alias("__cc"),
                       F.col("mean_value").alias("__mean"), F.lit(True).alias("__has_mean")))
    joined = (to_score
              .join(exact, (to_score[user_col] == exact["__eu"]) & (to_score[item_col] == exact["__ei"]), "left")
              .join(profile, (F.col(user_col) == profile["__cu"]) & (F.col(cluster_col) == profile["__cc"]), "left"))
    has_exact = F.coalesce(F.col("__has_exact"), F.lit(False))
    has_mean = F.coalesce(F.col("__has_mean"), F.lit(False))
    filled = (F.when(has_exact, F.col("__exact"))
              .when(has_mean, F.col("__mean"))
              .otherwise(F.col(rating_col)))
    out = [F.col(c) if c != rating_col else filled.cast("double").alias(rating_col) for c in to_score.columns]
    if source_col:
        out.append(F.when(has_exact, F.lit(EXACT)).when(has_mean, F.lit(CLUSTER_MEAN))
                   .otherwise(F.lit(UNCHANGED)).alias(source_col))
    return joined.select(*out)


def known_users(rows: DataFrame, train: DataFrame, user_col: str = "user_id",
                flag_col: str = "known") -> DataFrame:
    """Adds a boolean: does the row's listener occur in ``train``?"""
    users = train.select(F.col(user_col).alias("__ku")).distinct().withColumn("__known", F.lit(True))
    return (rows.join(users, rows[user_col] == users["__ku"], "left")
            .withColumn(flag_col, F.coalesce(F.col("__known"), F.lit(False)))
            .drop("__ku", "__known"))


def split_known_users(rows: DataFrame, train: DataFrame, user_col: str = "user_id"
                      ) -> tuple[DataFrame, DataFrame]:
    """(rows whose listener has a training history, cold-start rows)."""
    users = train.select(user_col).distinct()
    return rows.join(users, user_col, "left_semi"), rows.join(users, user_col, "left_anti")
