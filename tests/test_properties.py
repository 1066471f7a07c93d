"""Laws of the learned and approximate jobs, checked on the stored tables and
on planted data built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from encore.plans import catalogue, collaborative, features, inputs


def test_dictionary_is_dense_and_reused(spark, small_dir):
    d = catalogue.encode_ids_dictionary(spark, small_dir)
    for kind in ("user", "item"):
        keys = sorted(r["key"] for r in d.where(F.col("kind") == kind).collect())
        assert keys == list(range(len(keys)))
    applied = catalogue.apply_id_dictionary(spark, small_dir)
    train = inputs.train_plays(spark, small_dir)
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    items = {r[0] for r in train.select("item_id").distinct().collect()}
    for r in applied.collect():
        assert (r["user_key"] is not None) == (r["user_id"] in users)
        assert (r["item_key"] is not None) == (r["item_id"] in items)


def test_als_factors_and_predictions(spark, small_dir):
    f = collaborative.als_fit(spark, small_dir).collect()
    assert all(len(r["factor"]) == 8 and all(math.isfinite(x) for x in r["factor"]) for r in f)
    keys = [(r["side"], r["id"]) for r in f]
    assert len(keys) == len(set(keys))
    train = collaborative.train_ratings(spark, small_dir)
    assert len([k for k in keys if k[0] == "user"]) == train.select("user_id").distinct().count()
    assert len([k for k in keys if k[0] == "item"]) == train.select("item_id").distinct().count()


def test_roundtrip_predicts_exactly_the_same(spark, small_dir):
    out = collaborative.als_model_roundtrip(spark, small_dir).collect()
    assert out and all(r["before"] == r["after"] for r in out)


def test_recommendations_are_ordered_and_distinct(spark, small_dir):
    recs = collaborative.recommend_top_songs(spark, small_dir).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["position"], r["prediction"], r["item_id"]))
    for items in by_user.values():
        items.sort()
        assert [p for p, _, _ in items] == list(range(1, len(items) + 1))
        preds = [p for _, p, _ in items]
        assert all(a >= b for a, b in zip(preds, preds[1:]))
        assert len({i for _, _, i in items}) == len(items)


def test_kmeans_fit_laws(spark, small_dir):
    cents = features.kmeans_fit(spark, small_dir).collect()
    points = [(r["artist_hotttnesss"], r["artist_familiarity"]) for r in
              features.track_points(spark, small_dir).collect()]
    assert sum(r["n_points"] for r in cents) == len(points)
    cs = sorted((r["cluster"], r["hotness"], r["familiarity"]) for r in cents)
    members = {j: [] for j, _, _ in cs}
    for p in points:
        j = min(cs, key=lambda c: ((p[0] - c[1]) ** 2 + (p[1] - c[2]) ** 2, c[0]))[0]
        members[j].append(p)
    for j, h, f in cs:
        if members[j]:
            mh = sum(p[0] for p in members[j]) / len(members[j])
            mf = sum(p[1] for p in members[j]) / len(members[j])
            assert abs(mh - h) < 1e-4 and abs(mf - f) < 1e-4


def test_kmeans_fixed_start_matches_numpy_lloyd(spark, small_dir):
    got = {r["cluster"]: r for r in features.kmeans_fixed_start(spark, small_dir).collect()}
    pts = np.array([(r["artist_hotttnesss"], r["artist_familiarity"]) for r in
                    features.track_points(spark, small_dir).collect()])
    cents = np.array(features.fixed_centroids(), dtype=float)
    for _ in range(20):
        d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = cents.copy()
        for j in range(len(cents)):
            if (lab == j).any():
                new[j] = pts[lab == j].mean(0)
        done = np.allclose(new, cents, atol=1e-12, rtol=0)
        cents = new
        if done:
            break
    for j in range(10):
        assert abs(got[j]["hotness"] - cents[j][0]) < 1e-9
        assert abs(got[j]["familiarity"] - cents[j][1]) < 1e-9
        assert got[j]["n_points"] == int((lab == j).sum())


def test_song_clustering_laws(spark, small_dir):
    out = features.song_clustering_job(spark, small_dir).collect()
    by_vec = {}
    for r in out:
        by_vec.setdefault((r["artist_hotttnesss"], r["artist_familiarity"]), set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_vec.values())
    assert len({r["cluster"] for r in out}) <= 10


def test_recommendation_coverage_counts_agree(spark, small_dir):
    cov = collaborative.recommendation_coverage(spark, small_dir).first()
    recs = collaborative.recommend_top_songs(spark, small_dir)
    assert cov["n_listeners"] == recs.select("user_id").distinct().count()
    assert cov["n_songs"] == recs.select("item_id").distinct().count()
    assert 0 <= cov["n_catalogue_songs_recommended"] <= cov["n_songs"]
    assert 0.0 <= cov["song_coverage"] <= 1.0 and 0.0 <= cov["cluster_coverage"] <= 1.0
