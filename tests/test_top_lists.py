"""Top lists of songs that a listener hasn't played, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from encore.plans import inputs, top_lists


def most_popular_new(known: dict[str, set], k: int) -> dict[str, set]:
    listeners = Counter(song for songs in known.values() for song in songs)
    order = sorted(listeners, key=lambda song: (-listeners[song], song))
    return {user: set([song for song in order if song not in songs][:k]) for user, songs in known.items()}


def test_popular_hits_across_blocks_of_ranks(spark, monkeypatch):
    monkeypatch.setattr(top_lists, "RANKS_PER_BLOCK", 4)
    chance = random.Random(5)
    rows = [(f"u{u}", f"s{s:02}", chance.random() < 0.7) for u in range(12) for s in range(40)
            if chance.random() < (1 if u == 0 else 0.4)]
    known = defaultdict(set)
    for user, song, trained in rows:
        if trained:
            known[user].add(song)
    lists = most_popular_new(known, 3)
    songs = spark.createDataFrame(rows, "user_id string, item_id string, trained boolean")
    found = sorted(tuple(row) for row in top_lists.popular_hits(songs, 3).collect())
    assert found == sorted((user, song) for user, song, trained in rows if not trained and song in lists[user])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_holdout_metrics(spark, request, folder):
    folder = request.getfixturevalue(folder)
    known, tested = defaultdict(set), defaultdict(set)
    for row in inputs.plays(spark, folder, with_split=True).where("plays > 0").collect():
        (known if row["split"] == "train" else tested)[row["user_id"]].add(row["item_id"])
    lists = most_popular_new(known, 10)
    targets = {user: songs - known[user] for user, songs in tested.items() if user in known and songs - known[user]}
    hits = {user: len(songs & lists[user]) for user, songs in targets.items()}
    found = top_lists.top_ten_holdout_metrics(spark, folder).first()
    assert found["n_listeners"] == len(targets)
    assert found["n_targets"] == sum(map(len, targets.values()))
    assert found["popular_hits"] == sum(hits.values())
    assert found["popular_recall"] == pytest.approx(sum(hits[u] / len(targets[u]) for u in targets) / len(targets))
    assert 0 <= found["als_hits"] <= found["n_targets"] and 0 <= found["als_recall"] <= 1
