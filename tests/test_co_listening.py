"""Songs with shared listeners, with listeners who have very many songs."""

from __future__ import annotations

import collections
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from compare import check_against_sql
from encore.operators.co_listening import count_pairs, lists_by_block, songs_with_shared_listeners
from encore.plans import listening
from encore.plans.reference_sql import reference_sql


def plain(heard: set, k: int) -> list[tuple]:
    listeners = collections.defaultdict(set)
    for user, song in heard:
        listeners[song].add(user)
    partners = collections.defaultdict(list)
    for a, b in itertools.permutations(listeners, 2):
        shared = len(listeners[a] & listeners[b])
        if shared >= 2:
            partners[a].append((-Fraction(shared * shared, len(listeners[b])), b, shared))
    return sorted((a, rank, b, shared) for a, found in partners.items()
                  for rank, (_, b, shared) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("listed_songs, block_songs", [(200, 1024), (5, 7), (0, 16), (12, 64)])
def test_equals_comparing_all_pairs(spark, listed_songs, block_songs):
    rng = random.Random(8)
    songs = [f"S{i:02}" for i in range(60)]
    heard = {(f"u{u}", rng.choice(songs[:5 + u % 50])) for u in range(90) for _ in range(9)}
    heard |= {(user, song) for user in ("all", "everything") for song in songs}  # two who played every song
    rows = spark.createDataFrame([*heard, *list(heard)[:20]], "user_id string, item_id string")
    got = songs_with_shared_listeners(rows, 4, listed_songs, block_songs).collect()
    assert sorted((r.item_a, r.rank, r.item_b, r.shared) for r in got) == plain(heard, 4)


def test_parts_of_the_lists_add_up(spark):
    rng = random.Random(9)
    heard = {(f"u{u}", f"S{rng.randrange(40):02}") for u in range(50) for _ in range(12)}
    rows = spark.createDataFrame(list(heard), "user_id string, item_id string")
    got = songs_with_shared_listeners(rows, 3, 5, 10, part_rows=150).collect()
    assert sorted((r.item_a, r.rank, r.item_b, r.shared) for r in got) == plain(heard, 3)


def test_songs_reach_only_blocks_with_a_common_listener(spark):
    lists = spark.createDataFrame([([i, i + 24],) for i in range(240)], "songs array<int>")
    dealt = lists_by_block(lists, 24, 2).selectExpr("sum(size(song)) AS own", "sum(size(partner)) AS partners").first()
    assert tuple(dealt) == (2 * 480, 480)


def test_pairs_are_counted_across_pieces():
    song, owner = np.array([3, 1, 3, 3, 1]), np.array([0, 0, 1, 2, 2])
    length, partner = np.array([2, 1, 3]), np.array([1, 3, 3, 1, 2, 3])
    for at_once in (1, 3, 100):
        found = [row for piece in count_pairs(song, owner, length, partner, at_once) for row in zip(*(x.tolist() for x in piece))]
        assert found == [(1, 1, 2), (1, 2, 1), (1, 3, 2), (3, 1, 2), (3, 2, 1), (3, 3, 3)]


def test_no_listeners(spark):
    assert songs_with_shared_listeners(spark.createDataFrame([], "user_id string, item_id string")).isEmpty()


def test_medium_table_matches_reference_sql(spark, medium_dir):
    check_against_sql(listening.songs_heard_together(spark, medium_dir), medium_dir, reference_sql("songs_heard_together"))
