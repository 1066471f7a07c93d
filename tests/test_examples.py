"""Worked examples and edge cases for the operators, on small rows built here.

The listener and song ids below are made up for the tests.
"""

from __future__ import annotations

import datetime
import hashlib
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from encore.functions.keys import md5_key28
from encore.operators import content as C
from encore.operators import ids as I
from encore.operators import ratings as R
from encore.plans import catalogue, content
from encore.sources import play_log as P


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.fixture()
def clusters(spark):
    return spark.createDataFrame([("waltz", 4), ("polka", 4), ("tango", 4), ("march", 9), ("hymn", 9), ("drone", None)],
                                 "song_id string, cluster int")


@pytest.fixture()
def train(spark, clusters):
    t = spark.createDataFrame(
        [("ida", "waltz", 3.0, "f", 1), ("ida", "polka", 4.0, "f", 2), ("ida", "march", 1.0, "f", 3),
         ("ben", "hymn", 9.0, "f", 4)],
        "user_id string, item_id string, rating double, file_name string, line_no bigint")
    return C.append_cluster(t, clusters)


@pytest.mark.parametrize("listener, song, rating, source", [
    ("ida", "polka", 4.0, "exact"),
    ("ida", "tango", 3.5, "cluster_mean"),
    ("ida", "hymn", 1.0, "cluster_mean"),
    ("ben", "march", 9.0, "cluster_mean"),
    ("ben", "waltz", None, "unchanged"),
    ("ben", "drone", None, "unchanged"),
])
def test_content_fill_rules(spark, clusters, train, listener, song, rating, source):
    pair = spark.createDataFrame([(listener, song)], "user_id string, item_id string")
    out = C.content_fill(C.mask_ratings(C.append_cluster(pair, clusters)), train)
    assert rows(out, "rating", "source") == [(rating, source)]


def test_unseen_user_stays_unrated(spark, train):
    test = spark.createDataFrame([("zoe", "march", 9, None)], "user_id string, item_id string, cluster int, rating double")
    out = C.content_fill(test, train)
    assert rows(out, "rating", "source") == [(None, "unchanged")]


def test_scoring_training_rows_returns_them(spark, train):
    out = C.content_fill(train, train).orderBy("line_no")
    assert rows(out, "rating") == rows(train.orderBy("line_no"), "rating")


def test_append_cluster_keeps_unclustered_and_multiplies_repeats(spark, clusters):
    plays = spark.createDataFrame([("ida", "march"), ("ida", "unknown"), ("ida", "waltz")], "user_id string, item_id string")
    twice = clusters.unionByName(spark.createDataFrame([("waltz", 3)], "song_id string, cluster int"))
    out = C.append_cluster(plays, twice)
    assert sorted(rows(out, "item_id", "cluster"), key=str) == sorted(
        [("march", 9), ("unknown", None), ("waltz", 4), ("waltz", 3)], key=str)


def test_overwrite_with_exact_even_when_null(spark, clusters):
    train = C.append_cluster(spark.createDataFrame(
        [("ida", "waltz", None, "f", 1), ("ida", "polka", 6.5, "f", 2)],
        "user_id string, item_id string, rating double, file_name string, line_no bigint"), clusters)
    test = spark.createDataFrame([("ida", "waltz", 4, 1.0)], "user_id string, item_id string, cluster int, rating double")
    assert rows(C.content_fill(test, train), "rating", "source") == [(None, "exact")]


def test_already_rated_row_takes_cluster_mean(spark, clusters, train):
    test = spark.createDataFrame([("ida", "tango", 4, 1.0)], "user_id string, item_id string, cluster int, rating double")
    assert rows(C.content_fill(test, train), "rating") == [(3.5,)]


def test_null_clusters_never_match(spark):
    train = spark.createDataFrame([("u1", "a", 4.0, None, "f", 1)],
                                  "user_id string, item_id string, rating double, cluster int, file_name string, line_no bigint")
    test = spark.createDataFrame([("u1", "b", None, None)], "user_id string, item_id string, cluster int, rating double")
    assert rows(C.content_fill(test, train), "rating", "source") == [(None, "unchanged")]


def test_first_known_rating_is_file_order(spark):
    t = spark.createDataFrame([("u", "s", 3.0, "b", 1), ("u", "s", 7.0, "a", 9)],
                              "user_id string, item_id string, rating double, file_name string, line_no bigint")
    assert rows(C.first_known_rating(t), "first_value", "n_lines") == [(7.0, 2)]


def test_normalize_keeps_item_and_scales_by_user_max(spark):
    plays = spark.createDataFrame([("u1", "s1", 2.0), ("u1", "s2", 8.0), ("u2", "s1", 3.0)],
                                  "user_id string, item_id string, plays double")
    out = R.normalize_ratings(plays)
    assert sorted(rows(out, "user_id", "item_id", "rating")) == [("u1", "s1", 2.5), ("u1", "s2", 10.0),
                                                                 ("u2", "s1", 10.0)]


def test_all_zero_listener_has_no_ratings(spark):
    plays = spark.createDataFrame([("u", "s1", 0.0), ("u", "s2", -2.0)], "user_id string, item_id string, plays double")
    assert rows(R.normalize_ratings(plays), "rating") == [(None,), (None,)]
    assert rows(R.user_max_plays(plays), "max_plays") == [(0.0,)]


def test_parse_lines(spark):
    lines = spark.createDataFrame(
        [(1, "\tu1\ts1\t3"), (2, "u2  s2 4.0 extra"), (3, "u3\ts3"), (4, "u4\ts4\tx"), (5, ""),
         (6, "u5\ts5\t1e2\r"), (7, "u6 x\ts6\t-3"), (8, "u7 s7 1,5")],
        "line_no bigint, line string")
    out = P.parse_lines(lines)
    assert sorted(rows(out, "line_no", "user_id", "item_id", "plays")) == [
        (1, "u1", "s1", 3.0), (2, "u2", "s2", 4.0), (6, "u5", "s5", 100.0), (7, "u6 x", "s6", -3.0)]


def test_parse_lines_strict_mode_fails(spark):
    lines = spark.createDataFrame([(1, "u1\ts1\t3"), (2, "u2\ts2")], "line_no bigint, line string")
    with pytest.raises(Exception):
        P.parse_lines(lines, on_error="fail").collect()


def test_hash_keys_match_known_value_and_collide(spark):
    df = spark.createDataFrame([("listener-one",), ("song-one",), ("u3093",), ("u3355",)], "id string")
    keys = [r[0] for r in df.select(md5_key28(F.col("id"))).collect()]
    assert keys == [int(hashlib.md5(i).hexdigest()[:7], 16)
                    for i in (b"listener-one", b"song-one", b"u3093", b"u3093")]


def test_dictionary_keys_are_dense_and_distinct(spark):
    ids = spark.createDataFrame([("user", "u3093"), ("user", "u3355"), ("user", "x"), ("item", "s")],
                                "kind string, id string")
    d = I.build_dictionary(ids)
    by_kind = {}
    for r in d.collect():
        by_kind.setdefault(r["kind"], []).append(r["key"])
    assert sorted(by_kind["user"]) == [0, 1, 2]
    assert by_kind["item"] == [0]


def test_translate_keeps_unknown_ids(spark):
    mapping = spark.createDataFrame([("S1", "T2", 2), ("S1", "T1", 1)], "song_id string, track_id string, line_no bigint")
    songs = spark.createDataFrame([("S1",), ("S9",)], "song_id string")
    out = I.translate(songs, mapping, "song_id", "song_id", "track_id")
    assert sorted(rows(out, "song_id", "track_id"), key=str) == [("S1", "T1"), ("S9", None)]


def test_a_line_terminator_after_the_count_makes_the_line_bad(spark):
    lines = spark.createDataFrame([(1, "u\ts\t7\u0085"), (2, "u\ts\t7\r"), (3, "u\ts\t7")], "line_no bigint, line string")
    assert sorted(rows(P.parse_lines(lines), "line_no", "plays")) == [(2, 7.0), (3, 7.0)]


def test_taste_profile_counts_a_play_once_when_clusters_repeat(spark, tmp_path):
    at = datetime.datetime(2026, 1, 5)
    spark.createDataFrame([("train/2026-01-05/x.txt", 1, at, "u\twaltz\t6"), ("train/2026-01-05/x.txt", 2, at, "u\tmarch\t2")],
                          "file_name string, line_no bigint, arrived_at timestamp, line string") \
        .write.parquet(f"{tmp_path}/play_log.parquet")
    spark.createDataFrame([("waltz", 4), ("waltz", 4), ("march", 9)], "song_id string, cluster int") \
        .write.parquet(f"{tmp_path}/song_clusters.parquet")
    out = content.listener_taste_profile(spark, str(tmp_path))
    assert sorted(rows(out, "cluster", "n_lines", "total_plays", "share")) == [(4, 1, 6.0, 0.75), (9, 1, 2.0, 0.25)]


def test_duplicate_songs_follow_titles_and_other_songs(spark, tmp_path):
    spark.createDataFrame(
        [("s1", "Été  Indien", "joe"), ("s2", " ÉTÉ\tindien ", "joe"), ("s2", "Salut", "joe"), ("s3", "salut", "joe"),
         ("s4", "Ete Indien", "joe"), ("s5", "Salut", "ann"), ("s6", None, "joe"), ("s7", None, "joe"),
         ("s8", " ", "joe"), ("s9", "", "joe"), ("s5", "Salut", "ann")],
        "song_id string, title string, artist_id string").write.parquet(str(tmp_path / "song_meta.parquet"))
    found = catalogue.duplicate_songs(spark, str(tmp_path))
    assert sorted(rows(found, "song_id", "main_song_id", "n_songs")) == [("s1", "s1", 3), ("s2", "s1", 3), ("s3", "s1", 3)]
