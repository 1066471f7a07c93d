"""Adjusted ratings against a direct solution of the same least squares."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators import rating_offsets
from encore.operators.rating_offsets import adjusted_ratings

SCHEMA = "user_id string, item_id string, rating double"


def solved_directly(rows: list[tuple], shrinkage: float) -> dict:
    rows = [r for r in rows if r[2] is not None]
    ids = sorted({("user", r[0]) for r in rows} | {("item", r[1]) for r in rows})
    place = {key: i for i, key in enumerate(ids)}
    design = np.zeros((len(rows), len(ids)))
    for i, (user, item, _) in enumerate(rows):
        design[i, place["user", user]] = design[i, place["item", item]] = 1
    ratings = np.array([r[2] for r in rows])
    offsets = np.linalg.solve(design.T @ design + shrinkage * np.eye(len(ids)), design.T @ (ratings - ratings.mean()))
    return {key: ratings.mean() + offsets[i] for key, i in place.items()}


@pytest.mark.parametrize("shrinkage", [5.0, 0.5])
def test_offsets_reach_the_minimum(spark, shrinkage):
    rng = np.random.default_rng(4)
    rows = [(f"u{rng.integers(30)}", f"s{int(rng.integers(40) ** 2 / 40)}", float(rng.uniform(0, 10))) for _ in range(400)]
    rows += [("everything", f"s{i}", 9.0) for i in range(40)] + [("u1", "s1", 3.0)] * 5
    rows += [("u2", "s3", None), ("silent", "s3", None), ("alone", "unknown", 0.0)]
    expected = solved_directly(rows, shrinkage)
    out = adjusted_ratings(spark.createDataFrame(rows, SCHEMA), shrinkage).collect()
    assert {(r["side"], r["id"]) for r in out} == set(expected) and len(out) == len(expected)
    for r in out:
        own = [x[2] for x in rows if x[r["side"] == "item"] == r["id"] and x[2] is not None]
        assert r["adjusted_rating"] == pytest.approx(expected[r["side"], r["id"]], abs=1e-5)
        assert (r["n_ratings"], r["mean_rating"]) == (len(own), pytest.approx(np.mean(own)))


def test_equal_ratings_and_no_ratings(spark):
    same = adjusted_ratings(spark.createDataFrame([("u", "s", 4.0), ("v", "s", 4.0)], SCHEMA)).collect()
    assert [r["adjusted_rating"] for r in same] == [4.0] * 3
    assert adjusted_ratings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_steps_send_whole_numbers_for_ids(spark, monkeypatch):
    kinds, sums = set(), rating_offsets._sums

    def watched(pairs, *others):
        kinds.update(dict(pairs.dtypes)[side] for side in ("user_id", "item_id"))
        return sums(pairs, *others)

    monkeypatch.setattr(rating_offsets, "_sums", watched)
    out = adjusted_ratings(spark.createDataFrame([("u", "s", 10.0), ("u", "t", 5.0), ("v", "s", 10.0)], SCHEMA))
    assert {(r["side"], r["id"]) for r in out.collect()} == {("user", "u"), ("user", "v"), ("item", "s"), ("item", "t")}
    assert kinds == {"int"}
