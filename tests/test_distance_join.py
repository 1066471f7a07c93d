"""Pairs within a radius against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators.distance_join import pairs_within, standardised


def plain(points: np.ndarray, radius: float) -> dict:
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    return {(int(a), int(b)): apart[a, b] for a, b in zip(*np.nonzero(apart <= radius)) if a < b}


@pytest.mark.parametrize("dims, radius", [(1, 0.1), (2, 0.3), (5, 0.6), (5, 0.0), (0, 0.5)])
def test_equals_comparing_all_pairs(spark, dims, radius):
    rng = np.random.default_rng(dims)
    points = rng.normal(size=(150, dims))
    points[20:45] = points[3]  # equal features
    names = [f"f{i}" for i in range(dims)]
    rows = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(points)],
                                 ", ".join(["song_id long", *[f"{name} double" for name in names]]))
    frame = pairs_within(rows, names, radius)
    assert "CartesianProduct" not in frame._jdf.queryExecution().toString()
    got = frame.collect()
    want = plain(points, radius)
    assert len(got) == len(want)
    assert all(abs(want[row.item_a, row.item_b] - row.distance) < 1e-9 for row in got)


def test_features_that_never_vary_are_left_out(spark):
    rows = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 4.0)], "song_id string, same double, other double")
    scaled, varying = standardised(rows, ["same", "other"])
    assert varying == ["other"] and [row.other for row in scaled.orderBy("song_id").collect()] == [2.0, 4.0]
    assert standardised(rows.limit(0), ["same", "other"])[1] == []
