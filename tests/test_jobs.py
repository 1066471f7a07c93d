"""Jobs over several steps: text files, fresh clusters and tuned models."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from encore.plans import catalogue, collaborative


def test_ids_are_translated_by_the_first_line_of_several_files(spark, tmp_path):
    spark.createDataFrame([("t1", "s1"), ("t2", "s2"), ("t3 ", "s3"), ("t4", "S1")], "track_id string, song_id string") \
        .write.parquet(f"{tmp_path}/song_meta.parquet")
    (tmp_path / "map").mkdir()
    (tmp_path / "map" / "a.txt").write_text('s1\tt9\ns3\tt3 \n"s2\tt2\n')
    (tmp_path / "map" / "b.txt").write_text("s1\tt1\n" * 300 + "s2\tt1\n")
    out = catalogue.translate_ids_from_files(spark, str(tmp_path), str(tmp_path / "map"))
    assert sorted(map(tuple, out.collect())) == [
        ("t1", "s1", "t9", "s1"), ("t2", "s2", "t1", '"s2'), ("t3 ", "s3", "t3 ", "s3"), ("t4", "S1", None, None)]


@pytest.fixture()
def two_styles(spark, tmp_path):
    """Two groups of songs with equal features; song 'calm1' has two tracks."""
    at = datetime.datetime(2026, 1, 5)
    plays = [("train", "calm1", 4), ("train", "calm2", 6), ("train", "wild1", 1), ("test", "calm3", 9),
             ("test", "wild1", 9), ("test", "unlisted", 9)]
    spark.createDataFrame([(f"{split}/2026-01-05/x.txt", n, at, f"dee\t{song}\t{count}")
                           for n, (split, song, count) in enumerate(plays)],
                          "file_name string, line_no bigint, arrived_at timestamp, line string") \
        .write.parquet(f"{tmp_path}/play_log.parquet")
    tracks = [("t1", "calm1", 0.1), ("t2", "calm1", 0.9), ("t3", "calm2", 0.1), ("t4", "calm3", 0.1), ("t5", "wild1", 0.9)]
    spark.createDataFrame([(t, s, x, x, 200.0, -9.0, None) for t, s, x in tracks],
                          "track_id string, song_id string, artist_hotttnesss double, artist_familiarity double, "
                          "duration double, loudness double, tempo double") \
        .write.parquet(f"{tmp_path}/song_meta.parquet")
    return str(tmp_path)


def test_both_hybrid_methods_score_the_rows_that_plain_als_can_score(spark, small_dir):
    both = collaborative.hybrid_comparison(spark, small_dir).collect()
    scored = collaborative.als_predict(spark, small_dir).where(F.col("rating").isNotNull()).count()
    assert [(r["method"], r["n"]) for r in both] == [("als", scored), ("content_enhanced", scored)]
