"""Lexical search, resampling and fingerprints against plain versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from encore.llm import fingerprints, jobs, lexical_search, resampling

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
WORDS = "river Boats past café quiet 日本 rain falls on green hills birds sing 42 the of".split()


def a_to_z(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents and queries with odd texts, a repeated row and clashing column names."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, weights=range(1, 17), k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", " .-! ", "x" * 20_000, "green hills " * 5_000, texts[0], texts[0]]
    queries = [" ".join(rng.sample(WORDS, rng.randrange(1, 9))) for _ in range(30)] + [None, "", "unheard", "rain rain on hills"]
    docs = spark.createDataFrame([(i, t, 0, "q") for i, t in enumerate(texts)], "doc_id long, text string, rank int, query string")
    items = spark.createDataFrame([(i, t, 0) for i, t in enumerate(queries)], "item_id long, text string, score int")
    return texts, queries, docs.repartition(5), items


def test_search_equals_scoring_every_pair(spark, corpus):
    texts, queries, docs, items = corpus
    found = [TERM.findall(a_to_z(text)) for text in texts]
    n, length = sum(map(bool, found)), sum(map(len, found))
    df = collections.Counter(term for terms in found for term in set(terms))
    want = []
    for item, query in enumerate(queries):
        scores = []
        for doc_id, terms in enumerate(found):
            tf, norm = collections.Counter(terms), 75 + 25 * len(terms) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
                        for t in TERM.findall(a_to_z(query)))
            if score > 0:
                scores.append((-score, doc_id))
        want += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == want
    none = docs.limit(0)
    assert lexical_search.search(none, items).isEmpty() and lexical_search.search(docs, items.limit(0)).isEmpty()


def test_blocks_of_queries_give_the_same_results(spark, corpus, monkeypatch):
    _, _, docs, items = corpus
    whole = sorted(map(tuple, lexical_search.search(docs, items).collect()))
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 12)
    assert sorted(map(tuple, lexical_search.search(docs, items).collect())) == whole


def test_queries_share_sums():
    left, levels = lexical_search.shared_sums([[0, 1, 2, 3], [0, 1, 2, 3, 4], [1, 2]])
    nodes = [(number,) for number in range(5)]
    for level in levels:
        nodes += [nodes[a] + nodes[b] for a, b in level]
    assert [sum((nodes[part] for part in query), ()) for query in left] == [(0, 1, 2, 3), (0, 1, 2, 3, 4), (1, 2)]
    assert sum(map(len, left)) + sum(map(len, levels)) < 11


def test_resampling_equals_sorting_all_documents(corpus):
    texts, queries, docs, items = corpus

    def buckets(text):
        return [zlib.crc32(word.encode()) % 10_000 for word in TERM.findall(a_to_z(text))]

    s, t = (collections.Counter(b for text in side for b in buckets(text)) for side in (texts, queries))
    total, wanted = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in enumerate(texts):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in buckets(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((row for row in rows if row[1] >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[:len(eligible) // 10], 1):
        row[4] = rank
    got = resampling.resample(docs, items)
    assert sorted(map(list, got.collect())) == rows
    assert resampling.resample(docs.limit(0), items).isEmpty()
    assert resampling.resample(docs, items.limit(0)).count() == len(texts)


def test_kth_highest_with_ties_and_repeated_rows(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(200), rng.randrange(9)) for _ in range(500)]
    frame = spark.createDataFrame(rows, "id long, score long").persist()
    in_order = sorted(((score, i) for i, score in rows), key=lambda key: (-key[0], key[1]))
    for k in (1, 250, 500):
        assert resampling.kth_highest(frame, k) == in_order[k - 1]


def test_fingerprints_of_edited_and_other_texts(spark, odd_dir):
    got = {row.doc_id: row for row in jobs.fingerprint_stability(spark, odd_dir).collect()}
    docs = sorted((row.doc_id, row.text or "") for row in jobs.documents(spark, odd_dir).collect())
    assert len(got) == len(docs)
    by_text = {}
    for (doc_id, text), (_, after) in zip(docs, [*docs[1:], docs[0]]):
        row, quarter = got[doc_id], len(text) // 4
        edited = text[:len(text) - quarter] + after[:quarter]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert 0 <= row.near_edited <= 1 and (edited != text or row.near_edited == 1)
    assert np.mean([row.near_edited for row in got.values()]) > 0.4
    assert np.mean([row.near_next for row in got.values()]) < 0.1


def test_fingerprints_of_odd_texts(corpus, spark):
    texts, _, docs, _ = corpus
    prints = {row.doc_id: row.fingerprint for row in fingerprints.fingerprint_texts(docs).collect()}
    assert len(prints) == len(texts) and prints[300] == prints[301] == "-" * 8 * fingerprints.PARTS
    assert prints[0] == prints[305] != prints[1]
    assert fingerprints.fingerprint_texts(docs.limit(0)).isEmpty()
    one = fingerprints.with_edited_texts(spark.createDataFrame([(1, "abcdefgh")], "doc_id long, text string")).first()
    assert one.edited == "abcdefab"
