"""Ratings filled from plain text files."""

from __future__ import annotations

from encore.plans import content


def test_first_rating_in_file_order_or_cluster_mean(spark, tmp_path):
    # Made-up listeners and songs; the lines end in all three ways.
    for name, lines in {"train/a": "u\ts1\t3\r\nu\ts2\t5\n", "train/b": "u s1 9\rbad line\r", "test/a": "u s1 1\nu s3 1\nu s4 1\nv s1 1\n"}.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(lines.encode())
    clusters = spark.createDataFrame([("s1", 1), ("s2", 2), ("s3", 1), ("s4", 7)], "song_id string, cluster int")
    filled = content.fill_ratings_from_files(spark, str(tmp_path / "train"), str(tmp_path / "test"), clusters, str(tmp_path / "out"))
    assert sorted(map(tuple, filled.collect())) == [("u", "s1", 3.0), ("u", "s3", 6.0)]
