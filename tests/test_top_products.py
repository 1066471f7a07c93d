"""Top lists by dot product against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from encore.operators.top_products import top_products

VECTORS = "id int, features array<float>"


def vectors(spark, values: np.ndarray):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(values.astype(np.float32))], VECTORS).repartition(3)


def plain(users: np.ndarray, items: np.ndarray, k: int) -> dict:
    scores = users.astype(np.float32).astype(float) @ items.astype(np.float32).astype(float).T
    return {u: sorted(range(len(items)), key=lambda i: (-round(row[i], 9), i))[:k] for u, row in enumerate(scores)}


@pytest.mark.parametrize("block_items, part_values", [(16, 1 << 20), (8, 300), (512, 1 << 20)])
def test_equals_scoring_every_pair(spark, block_items, part_values):
    rng = np.random.default_rng(3)
    items = rng.normal(size=(200, 4)) * rng.pareto(1.5, size=(200, 1))
    items[50:60] = items[7]  # equal scores
    items[60] = 0
    users = rng.normal(size=(40, 4))
    users[5] = 0
    got = {row.user: row for row in top_products(vectors(spark, users), vectors(spark, items), 12, block_items, part_values).collect()}
    assert {u: [song.item for song in row.best] for u, row in got.items()} == plain(users, items, 12)
    if block_items < 100:
        assert sum(row.scored for row in got.values()) < 0.6 * 40 * 200


def test_share_of_scored_items_falls_as_the_catalogue_grows(spark):
    rng = np.random.default_rng(4)
    items = (1 + rng.normal(size=(8_000, 6)) / 4) * rng.pareto(2, size=(8_000, 1))
    users = vectors(spark, 1 + rng.normal(size=(50, 6)) / 4)
    small, large = (np.mean([row.scored for row in top_products(users, vectors(spark, items[:n]), 10, 64).collect()]) / n
                    for n in (1_000, 8_000))
    assert large < small / 2


@pytest.mark.parametrize("block_items, part_values", [(8, 300), (512, 1 << 20)])
def test_barred_items_stay_off_the_lists(spark, block_items, part_values):
    rng = np.random.default_rng(6)
    items, users = rng.normal(size=(200, 4)) * rng.pareto(1.5, size=(200, 1)), rng.normal(size=(30, 4))
    barred = {(u, i) for u in range(30) for i in range(200) if rng.random() < (0.97 if u == 0 else 0.3 if u < 20 else 0)}
    table = spark.createDataFrame(sorted(barred), "user long, item int")
    got = top_products(vectors(spark, users), vectors(spark, items), 12, block_items, part_values, table).collect()
    everything = plain(users, items, 200)
    assert {row.user: [song.item for song in row.best] for row in got} == {
        u: [i for i in order if (u, i) not in barred][:12] for u, order in everything.items()}
    if block_items < 100:
        assert sum(row.scored for row in got) < 0.7 * 30 * 200


def test_few_and_no_items(spark):
    users = vectors(spark, np.ones((2, 3)))
    assert [len(row.best) for row in top_products(users, vectors(spark, np.ones((4, 3)))).collect()] == [4, 4]
    assert top_products(users, vectors(spark, np.ones((0, 3)))).isEmpty()
