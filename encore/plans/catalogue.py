"""Id keys, the dense id dictionary, and catalogue id translation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ids as I
from ..operators.components import connected_components
from ..operators.ratings import normalize_ratings
from ..session import run_folder
from ..sources import tables, text
from . import inputs

KINDS = {"user": "user_id", "item": "item_id"}


def _play_ids(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    return I.ids_by_kind(inputs.plays(spark, folder, prefix), KINDS)


def encode_ids_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct listener and song id with its 28-bit md5 key."""
    return I.hash_keys(_play_ids(spark, folder)).select("kind", "id", "key")


def hash_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of one kind that share a 28-bit key and would be merged silently."""
    return I.hash_key_collisions(_play_ids(spark, folder))


def build_and_save_dictionary(ids: DataFrame, path: str) -> DataFrame:
    """Dense keys for the ids, written to ``path`` and read back."""
    return I.save_dictionary(I.build_dictionary(ids), path)


def encode_ids_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct listener and song id with a dense, collision-free int key (saved)."""
    return build_and_save_dictionary(_play_ids(spark, folder), run_folder(spark, "id-dictionary"))


def apply_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out lines keyed with the saved training dictionary; unseen ids get no key."""
    dictionary = build_and_save_dictionary(_play_ids(spark, folder, "train/"),
                                           run_folder(spark, "id-dictionary"))
    test = inputs.test_plays(spark, folder).select("file_name", "line_no", "user_id", "item_id")
    return I.encode_pairs(test, dictionary).select("file_name", "line_no", "user_id", "item_id",
                                                   "user_key", "item_key")


def translate_song_to_track(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue song with the track of its first line in the translation file."""
    songs = tables.song_meta(spark, folder).select("song_id").distinct()
    mapping = tables.song_tracks(spark, folder)
    return I.translate(songs, mapping, "song_id", "song_id", "track_id").select("song_id", "track_id")


def translate_track_to_song(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue track with the song of its first line in the translation file."""
    tracks = tables.song_meta(spark, folder).select("track_id")
    mapping = tables.song_tracks(spark, folder)
    return I.translate(tracks, mapping, "track_id", "track_id", "song_id").select("track_id", "song_id")


def translate_ids_from_files(spark: SparkSession, folder: str, map_path: str) -> DataFrame:
    """Every catalogue track with the track and song that the id map's text files give for its ids.

    The first matching line counts, by file name and then by line.
    """
    mapping = text.read_id_map(spark, map_path)
    tracks = tables.song_meta(spark, folder).select("track_id", "song_id")
    found = I.translate(tracks, mapping, "song_id", "song_id", "track_id", out_col="found_track_id")
    return I.translate(found, mapping, "track_id", "track_id", "song_id", out_col="found_song_id")


def id_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks filed under more than one song, with the first-match song."""
    return I.map_conflicts(tables.song_tracks(spark, folder)).select(
        "track_id", "n_songs", "song_ids", "first_song_id")


def unmapped_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue songs the translation file cannot translate, with track counts."""
    meta = tables.song_meta(spark, folder)
    songs = meta.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.min_by("artist_id", "track_id").alias("artist_id"))
    return I.unmapped(songs, tables.song_tracks(spark, folder)).select("song_id", "n_tracks", "artist_id")


def ratings_with_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Training ratings keyed by track id; ratings of songs without a track keep a NULL track."""
    ratings = normalize_ratings(inputs.train_plays(spark, folder))
    out = I.translate(ratings, tables.song_tracks(spark, folder), "item_id", "song_id", "track_id")
    return out.select("user_id", "item_id", "track_id", "rating")


def duplicate_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs that the catalogue holds under several ids, with the smallest id and the size of their group.

    Songs of one artist are the same if their titles are, whatever the case and
    white space; so are songs that other songs connect. Tracks without a title link nothing.
    """
    title = F.lower(F.trim(F.regexp_replace("title", r"[ \t\n\x0B\f\r]+", " ")))
    named = (tables.song_meta(spark, folder).select("song_id", "artist_id", title.alias("name"))
             .where("name <> ''").distinct())
    first = named.groupBy("artist_id", "name").agg(F.min("song_id").alias("first_id"))
    links = named.join(first, ["artist_id", "name"]).where("song_id <> first_id")
    groups = connected_components(links.select(F.col("song_id").alias("a"), F.col("first_id").alias("b")))
    groups = groups.toDF("song_id", "main_song_id")
    sizes = groups.groupBy("main_song_id").agg(F.count(F.lit(1)).alias("n_songs"))
    return groups.join(sizes, "main_song_id").select("song_id", "main_song_id", "n_songs")
