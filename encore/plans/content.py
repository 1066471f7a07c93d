"""Content filtering jobs: clusters on plays, filling held-out ratings from
each listener's own plays of the same song or cluster, and its evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import content as C
from ..operators import metrics as M
from ..operators import splits as S
from ..operators.quality import with_global_position
from ..session import run_folder
from ..sources import play_log as P
from ..sources import text
from . import inputs


def append_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Training plays with their stored song cluster (NULL when the song has none)."""
    plays = inputs.train_plays(spark, folder)
    return inputs.with_clusters(spark, folder, plays).select(
        "file_name", "line_no", "user_id", "item_id", "plays", "cluster")


def mask_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out plays with their cluster and the rating hidden."""
    test = inputs.test_plays(spark, folder)
    rows = inputs.with_clusters(spark, folder, test).select(
        "file_name", "line_no", "user_id", "item_id", "cluster")
    return C.mask_ratings(rows)


def lookup_known_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Per training pair: the plays on its first line in file order, and its line count."""
    plays = inputs.train_plays(spark, folder)
    return (C.first_known_rating(plays, "plays")
            .select("user_id", "item_id", F.col("first_value").alias("first_plays"), "n_lines"))


def user_cluster_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's mean training plays per stored cluster."""
    plays = inputs.with_clusters(spark, folder, inputs.train_plays(spark, folder))
    return (C.user_cluster_mean(plays, "plays")
            .select("user_id", "cluster", F.col("mean_value").alias("mean_plays"), "n_rows"))


def _raw_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) plays with cluster, the raw count as ``rating``."""
    train = inputs.with_clusters(spark, folder, inputs.train_plays(spark, folder)
                                 .withColumnRenamed("plays", "rating"))
    test = inputs.with_clusters(spark, folder, inputs.test_plays(spark, folder)
                                .withColumnRenamed("plays", "rating"))
    return train, test


def content_fill_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out row filled by the content rules, with the rule that applied."""
    train, test = _raw_rows(spark, folder)
    masked = C.mask_ratings(test)
    filled = C.content_fill(masked, train)
    return filled.select("file_name", "line_no", "user_id", "item_id", "cluster", "rating", "source")


def filled_test_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Filled held-out rows that have both a rating and a cluster: user_id, item_id, rating."""
    filled = content_fill_ratings(spark, folder)
    return (filled.where(F.col("rating").isNotNull() & F.col("cluster").isNotNull())
            .select("user_id", "item_id", "rating"))


def content_fill_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Fill held-out ratings and write the filled rows as headerless TSV; returns them read back."""
    path = out_path or run_folder(spark, "content-fill")
    text.write_ratings_tsv(filled_test_rows(spark, folder), path)
    return text.read_ratings_tsv(spark, path)


def fill_ratings_from_files(spark: SparkSession, train_path: str, test_path: str, clusters: DataFrame,
                            out_path: str | None = None) -> DataFrame:
    """Fill the ratings of plain text test files from training files, and write them as such a file themselves.

    ``clusters`` has song_id and cluster. A listener's first rating of a song is the first in
    file order: by path, then line. Test lines without a cluster or a new rating are left out.
    """
    path = out_path or run_folder(spark, "filled-ratings")

    def rows(files: str) -> DataFrame:
        plays = P.parse_lines(text.read_text_lines(spark, files), keep=["line_no"])
        return C.append_cluster(plays.withColumnRenamed("plays", "rating"), clusters)

    filled = C.content_fill(C.mask_ratings(rows(test_path)), rows(train_path), order_cols=("line_no",))
    text.write_ratings_tsv(filled.where(F.col("rating").isNotNull() & F.col("cluster").isNotNull())
                           .select("user_id", "item_id", "rating"), path)
    return text.read_ratings_tsv(spark, path)


def content_fill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many held-out rows each content rule answers, and for how many listeners."""
    filled = content_fill_ratings(spark, folder)
    return filled.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("user_id").alias("n_users"))


def split_known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows flagged by whether their listener has a training history."""
    test = inputs.test_plays(spark, folder).select("file_name", "line_no", "user_id", "item_id")
    return C.known_users(test, inputs.train_plays(spark, folder))


def augment_training(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows plus the content-filled held-out rows, duplicates kept."""
    train = (inputs.train_plays(spark, folder)
             .select("user_id", "item_id", F.col("plays").alias("rating"))
             .withColumn("origin", F.lit("train")))
    filled = filled_test_rows(spark, folder).withColumn("origin", F.lit("filled"))
    return train.unionByName(filled)


def sort_ratings_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Filled held-out rows numbered by song, then listener, then rating."""
    rows = with_global_position(filled_test_rows(spark, folder), ["item_id", "user_id", "rating"])
    return rows.select("position", "user_id", "item_id", "rating")


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored cluster: songs, listeners, play lines and total plays."""
    members = (inputs.clusters(spark, folder).where(F.col("cluster").isNotNull())
               .select("song_id", "cluster").distinct())
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_songs"))
    plays = inputs.train_plays(spark, folder)
    use = (plays.join(members, plays["item_id"] == members["song_id"])
           .groupBy("cluster").agg(F.count_distinct("user_id").alias("n_users"),
                                   F.count(F.lit(1)).alias("n_lines"),
                                   F.sum("plays").alias("total_plays")))
    return (sizes.join(use, "cluster", "left")
            .select("cluster", "n_songs",
                    F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce("total_plays", F.lit(0.0)).alias("total_plays")))


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows and pairs by whether their listener and song occur in training."""
    train = inputs.train_plays(spark, folder)
    users = train.select(F.col("user_id").alias("__u")).distinct().withColumn("__ku", F.lit(True))
    items = train.select(F.col("item_id").alias("__i")).distinct().withColumn("__ki", F.lit(True))
    test = inputs.test_plays(spark, folder)
    flagged = (test.join(users, test["user_id"] == users["__u"], "left")
               .join(items, F.col("item_id") == items["__i"], "left")
               .withColumn("known_user", F.coalesce("__ku", F.lit(False)))
               .withColumn("known_item", F.coalesce("__ki", F.lit(False))))
    segment = (F.when(F.col("known_user") & F.col("known_item"), F.lit("both_known"))
               .when(F.col("known_user"), F.lit("user_only"))
               .when(F.col("known_item"), F.lit("item_only"))
               .otherwise(F.lit("neither")))
    return (flagged.withColumn("segment", segment).groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("user_id", "item_id").alias("n_pairs")))


def _score_filled(test: DataFrame, train: DataFrame) -> DataFrame:
    """Fill ``test`` (true rating kept as ``actual``) from ``train``; rows with
    a prediction and a cluster."""
    hidden = C.mask_ratings(test.withColumn("actual", F.col("rating")))
    filled = C.content_fill(hidden, train, source_col=None)
    return filled.where(F.col("rating").isNotNull() & F.col("cluster").isNotNull())


def cluster_mean_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster-mean filling scored on a 10% hash holdout of training ratings."""
    prepared = inputs.with_clusters(spark, folder, inputs.prepared_ratings(spark, folder))
    labelled = S.with_bucket(prepared)
    train = labelled.where(F.col("bucket") >= 20)
    test = labelled.where(F.col("bucket") < 10)
    scored = _score_filled(test, train)
    return M.error_metrics(scored, "actual", "rating", ("n", "rmse", "mae"))


def content_filter_test_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Content filling scored on the held-out test files (ratings normalised per split)."""
    train = inputs.with_clusters(spark, folder, inputs.rated(inputs.prepared_ratings(spark, folder)))
    test = inputs.with_clusters(
        spark, folder, inputs.rated(inputs.prepared_ratings(spark, folder, prefix="test/")))
    scored = _score_filled(test, train)
    return M.error_metrics(scored, "actual", "rating", ("n", "rmse", "mae", "magnitude_mae"))


def top_songs_per_cluster(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` songs of each stored cluster with the most distinct training
    listeners (then most play lines, then song id), to label clusters.

    Listeners and lines are counted per song before the songs meet their
    clusters, so a hit song is one row per cluster, not one per play.
    """
    members = (inputs.clusters(spark, folder).where(F.col("cluster").isNotNull())
               .select("song_id", "cluster").distinct())
    per_song = (inputs.train_plays(spark, folder).groupBy("item_id")
                .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_lines")))
    joined = per_song.join(members, per_song["item_id"] == members["song_id"])
    order = Window.partitionBy("cluster").orderBy(F.col("n_users").desc(), F.col("n_lines").desc(),
                                                  F.col("item_id"))
    return (joined.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("cluster", "rank", "item_id", "n_users", "n_lines"))


def listener_taste_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's play lines, total plays and share of plays per stored
    cluster, to explain what content filling draws on.

    A play counts once for each cluster of its song, however often the stored
    table repeats it. Plays are summed per listener and cluster first; the per-listener totals
    are then an aggregate of those few rows (at most one per cluster), so a
    heavy listener is no larger a group than any other. The share is NULL
    when the listener's total is 0.
    """
    songs = inputs.clusters(spark, folder).where(F.col("cluster").isNotNull()).select("song_id", "cluster").distinct()
    plays = inputs.train_plays(spark, folder).join(songs, F.col("item_id") == F.col("song_id"))
    per = plays.groupBy("user_id", "cluster").agg(F.count(F.lit(1)).alias("n_lines"),
                                                  F.sum("plays").alias("total_plays"))
    totals = per.groupBy("user_id").agg(F.sum("total_plays").alias("__user_total"))
    return (per.join(totals, "user_id")
            .withColumn("share", F.try_divide(F.col("total_plays"), F.col("__user_total")))
            .select("user_id", "cluster", "n_lines", "total_plays", "share"))
