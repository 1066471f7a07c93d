"""Steps of the set similarity join, against comparing every two sets."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm import set_join


def edited(rng: np.random.Generator, tokens: np.ndarray, edits: int) -> np.ndarray:
    tokens = tokens.copy()
    tokens[rng.integers(len(tokens), size=edits)] = rng.integers(1 << 60, size=edits)
    return np.unique(tokens).astype(np.uint64)


@pytest.fixture()
def sets() -> list[np.ndarray]:
    """Groups of near copies, sets that only share a passage, tiny ones and a repeated one."""
    rng = np.random.default_rng(3)
    bases = [rng.integers(1 << 60, size=size) for size in (1, 3, 40, 180, 200)]
    passage = rng.integers(1 << 60, size=25)
    near = [edited(rng, bases[i % 5], i % 30) for i in range(150)]
    return near + [np.unique(np.r_[passage, rng.integers(1 << 60, size=60)]).astype(np.uint64) for _ in range(40)] + near[:1]


def test_answers_of_similar_sets_are_corrected_exactly_and_save_comparisons(sets):
    common, read = set_join.common_elements(sets)
    for i, one in enumerate(sets):
        for j in range(i):
            assert common[i, j] == common[j, i] == len(np.intersect1d(one, sets[j]))
    _, lengths = np.unique(np.concatenate(sets), return_counts=True)
    every_list_of_every_set = int((lengths[lengths > 1] ** 2).sum())
    assert read < every_list_of_every_set / 3


def test_skipped_blocks_hold_no_similar_sets(sets, monkeypatch):
    monkeypatch.setattr(set_join, "LIST_BLOCK", 4)
    firsts = [s[:len(s) - (4 * len(s) + 4) // 5 + 1] for s in sets]
    similar_sets = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                    if 5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b))}
    met = set()
    for token in np.unique(np.concatenate(firsts)):
        members = [i for i, first in enumerate(firsts) if token in first]
        found = set_join.possible_partners(
            np.array([len(sets[i]) for i in members]), np.array([int(np.searchsorted(firsts[i], token)) for i in members]),
            [set_join.bitmap(sets[i]) for i in members])
        partners = {members[at] for at in found}
        met |= {(i, j) for i, j in similar_sets if i in partners and j in partners}
    assert met == similar_sets and len(met) > 100
