"""Song feature jobs and k-means clustering of songs.

Points for clustering are the zero-filled (hotness, familiarity) of every
track, unscaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clustering as K
from ..operators import features as FT
from ..session import run_folder
from ..sources import tables, text

POINT_COLS = list(FT.DEFAULT_FEATURES)


def fixed_centroids() -> list[list[float]]:
    """Ten stored centroids j = 0..9: hotness 0.25 x (j mod 5), familiarity 0.25 + 0.5 x floor(j / 5)."""
    return [[0.25 * (j % 5), 0.25 + 0.5 * (j // 5)] for j in range(10)]


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Song id with hotness then familiarity, values unchanged."""
    return FT.select_features(tables.song_meta(spark, folder))


def fill_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Track features with NULL and NaN replaced by 0."""
    meta = tables.song_meta(spark, folder).select("track_id", "song_id", *POINT_COLS)
    return FT.fill_missing_features(meta)


def song_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per song (its smallest track), zero-filled features as columns."""
    return FT.song_feature_rows(tables.song_meta(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature array per song: [hotness, familiarity], zero-filled."""
    return FT.assemble_features(song_vectors(spark, folder))


def export_song_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Write song id, familiarity, hotness as headerless TSV (missing as nan); read back."""
    path = run_folder(spark, "song-properties")
    text.write_song_properties(tables.song_meta(spark, folder), path)
    return text.read_song_properties(spark, path)


def preview_songs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` tracks by song id, then track id, with their two features."""
    first = (tables.song_meta(spark, folder).select("song_id", "track_id", *POINT_COLS)
             .orderBy("song_id", "track_id").limit(n))
    return first.withColumn("position", F.row_number().over(Window.orderBy("song_id", "track_id"))).select(
        "position", "song_id", "track_id", *POINT_COLS)


def feature_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct zero-filled feature vectors with their track, song and artist counts."""
    return FT.feature_vector_groups(tables.song_meta(spark, folder))


def drop_incomplete_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Track rows with no NULL (or NaN) in any column."""
    return FT.drop_incomplete(tables.song_meta(spark, folder))


def track_points(spark: SparkSession, folder: str) -> DataFrame:
    """One point per track: track_id, song_id and the zero-filled features."""
    return fill_missing_features(spark, folder)


def kmeans_assign_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Every track labelled with the nearest of the ten stored centroids."""
    points = track_points(spark, folder)
    return K.assign_nearest(points, fixed_centroids(), POINT_COLS).select(
        "track_id", "song_id", F.col("cluster").cast("int"), "distance")


def kmeans_fixed_start(spark: SparkSession, folder: str, rounds: int = 20) -> DataFrame:
    """Lloyd's k-means from the ten stored centroids, at most ``rounds`` rounds."""
    _, table = K.lloyd_from(track_points(spark, folder), fixed_centroids(), POINT_COLS, rounds)
    return table.select("cluster", F.col(FT.HOTNESS).alias("hotness"),
                        F.col(FT.FAMILIARITY).alias("familiarity"), "n_points")


def kmeans_fit(spark: SparkSession, folder: str, k: int = 10, seed: int = 10) -> DataFrame:
    """k-means centroids (Spark ML) of all tracks, with the points nearest to each."""
    points = track_points(spark, folder)
    model = K.fit_kmeans(points, POINT_COLS, k=k, seed=seed)
    centroids = K.model_centroids(model)
    counts = (K.assign_nearest(points, centroids, POINT_COLS, "cluster", None)
              .groupBy("cluster").agg(F.count(F.lit(1)).alias("n_points")))
    rows = [(j, c[0], c[1]) for j, c in enumerate(centroids)]
    table = spark.createDataFrame(rows, "cluster int, hotness double, familiarity double")
    return (table.join(counts, "cluster", "left")
            .select("cluster", "hotness", "familiarity",
                    F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points")))


def cluster_songs(points: DataFrame, out_path: str, k: int = 10, seed: int = 10) -> DataFrame:
    """Fit k-means on the points, label every point with its nearest centroid
    and write the labelled feature table (for later content filling); returns
    it read back."""
    model = K.fit_kmeans(points, POINT_COLS, k=k, seed=seed)
    labelled = K.assign_nearest(points, K.model_centroids(model), POINT_COLS, "cluster", None)
    labelled.select("song_id", *POINT_COLS, F.col("cluster").cast("int")).write.mode("overwrite").parquet(out_path)
    return points.sparkSession.read.parquet(out_path)


def song_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster tracks by hotness and familiarity (k = 10) and write the table."""
    return cluster_songs(track_points(spark, folder), run_folder(spark, "song-clusters"))
