"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Reading is lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAY_LOG = "play_log"
SONG_META = "song_meta"
SONG_TRACKS = "song_tracks"
SONG_CLUSTERS = "song_clusters"
TUNING_GRID = "tuning_grid"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def play_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw play-file lines: file_name, line_no, arrived_at, line."""
    return read_table(spark, folder, PLAY_LOG)


def song_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Track metadata, one row per track, with the artist features."""
    return read_table(spark, folder, SONG_META)


def song_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The song-to-track translation file: song_id, track_id, line_no."""
    return read_table(spark, folder, SONG_TRACKS)


def song_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stored song clusters: song_id, cluster."""
    return read_table(spark, folder, SONG_CLUSTERS)


def tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    """ALS candidates: grid_pos, rank, reg_param, max_iter."""
    return read_table(spark, folder, TUNING_GRID)
