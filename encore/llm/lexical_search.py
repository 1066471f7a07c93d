"""Rank documents for many query texts at once by the terms they share.

A term counts for more the fewer documents hold it, and for less with each
repetition and in long documents (a saturating term frequency score in integers, so that
results don't depend on the order of sums).

Queries of one collection have many terms in common. Their shared term sets are
mined first: pairs of terms that follow each other in several queries, when these are sorted by
how common their terms are, become a node; pairs of nodes do so again, until none repeats. A
task scores a block of documents by adding up each node once, for all queries that hold it, and
a query is the sum of the few nodes that are left of it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .terms import terms
from .texts import id_and_text

QUERIES_AT_ONCE = 1000
_CELLS = 1 << 22  # nodes x documents that a task scores at once
_MERGES = 64  # partial top lists of a query, before the last merge


@dataclass
class QueryPlan:
    """Sums that queries share. Numbers below ``len(weights)`` are terms with a count, the others nodes."""

    places: dict[bytes, int]  # term to its place in the documents' counts
    term: np.ndarray  # per counted term: its place
    repeats: np.ndarray  # and how often its queries have it
    levels: list[tuple[np.ndarray, np.ndarray]]  # nodes in order of dependence: the two that each adds up
    parts: np.ndarray  # the queries' parts, one query after another
    starts: np.ndarray  # where each query's parts start
    queries: list  # ids of the queries that have terms

    @property
    def nodes(self) -> int:
        return len(self.term) + sum(len(left) for left, _ in self.levels)


def shared_sums(queries: list[list]) -> tuple[list[list], list[list[tuple]]]:
    """Replace neighbours that occur together in several queries by a node, until none do.

    ``queries`` hold numbers from 0 without gaps. Returns what is left of each, and the nodes by
    level: pairs of earlier numbers. Nodes are numbered on from the highest number.
    """
    number = 1 + max((part for query in queries for part in query), default=-1)
    levels = []
    while True:
        pairs = Counter(pair for query in queries for pair in zip(query, query[1:]))
        made: dict[tuple, int] = {}
        shorter = []
        for query in queries:
            left, at = [], 0
            while at < len(query):
                pair = tuple(query[at:at + 2])
                # The more common of two overlapping pairs is taken.
                if pairs[pair] > 1 and pairs[pair] >= pairs[tuple(query[at + 1:at + 3])]:
                    left.append(made.setdefault(pair, number + len(made)))
                    at += 2
                else:
                    left.append(query[at])
                    at += 1
            shorter.append(left)
        if not made:
            return queries, levels
        queries, number = shorter, number + len(made)
        levels.append(list(made))


def plan_queries(texts: list[tuple]) -> QueryPlan:
    """Plan the sums for queries (id, text). A query without terms has no results."""
    counted = [(query, Counter(terms(text or ""))) for query, text in texts]
    counted = [(query, counts) for query, counts in counted if counts]
    held = Counter(item for _, counts in counted for item in counts.items())
    order = sorted(held, key=lambda item: (-held[item], item))
    number = {item: at for at, item in enumerate(order)}
    places = {term: at for at, term in enumerate(dict.fromkeys(term for term, _ in order))}
    left, levels = shared_sums([sorted(map(number.__getitem__, counts.items())) for _, counts in counted])
    return QueryPlan(places, np.array([places[term] for term, _ in order], dtype=np.int64),
                     np.array([repeats for _, repeats in order], dtype=np.int64),
                     [tuple(np.array(level, dtype=np.int64).T) for level in levels],
                     np.array([part for query in left for part in query], dtype=np.int64),
                     np.cumsum([0, *map(len, left)])[:-1], [query for query, _ in counted])


def term_statistics(texts: DataFrame, places: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have in all, and how many hold each of ``places``."""
    shared = texts.sparkSession.sparkContext.broadcast(places)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        holding = np.zeros(len(known) + 2, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if found := terms(text):
                    holding[-2:] += 1, len(found)
                    holding[[known[term] for term in known.keys() & set(found)]] += 1
        at = np.flatnonzero(holding)
        yield pd.DataFrame({"place": at, "documents": holding[at]})

    totals = np.zeros(len(places) + 2, dtype=np.int64)
    for row in texts.select("text").mapInPandas(count, "place long, documents long").groupBy("place").sum("documents").collect():
        totals[row[0]] = row[1]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def block_scores(plan: QueryPlan, weights: np.ndarray, documents: int, length: int, found: list[list[bytes]]) -> np.ndarray:
    """The scores of a block of documents, given as their terms: a row per planned query."""
    held = [np.array([place for place in map(plan.places.get, document) if place is not None], dtype=np.int64)
            for document in found]
    cells, counts = np.unique(np.concatenate([places * len(found) + at for at, places in enumerate(held)]), return_counts=True)
    place, at = np.divmod(cells, len(found))
    sizes = np.array([len(document) for document in found], dtype=np.int64)
    norm = 75 + 25 * sizes * documents // length
    values = np.zeros((len(weights), len(found)), dtype=np.int64)
    values[place, at] = weights[place] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[at]))
    scores = np.empty((plan.nodes, len(found)), dtype=np.int64)
    done = len(plan.term)
    scores[:done] = values[plan.term] * plan.repeats[:, None]
    for left, right in plan.levels:
        scores[done:done + len(left)] = scores[left] + scores[right]
        done += len(left)
    return np.add.reduceat(scores[plan.parts], plan.starts, axis=0)


def search(docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` documents of each query: its id, rank (from 1), the document's id and score.

    Documents are ranked by score, equal ones by ascending id, and only those with a
    score above 0 are listed. Null and empty texts have no terms, as documents
    and as queries. Repeated documents are ranked each, and so are repeated
    queries; other columns are ignored. Queries are taken in blocks of about QUERIES_AT_ONCE,
    each of which reads all documents.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col)
    kinds = [queries.schema[query_id].dataType.simpleString(), texts.schema[id_col].dataType.simpleString()]
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text"))
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block).collect()
        plan = plan_queries(sorted(((row["query"], row["text"]) for row in rows), key=str))
        documents, length, holding = term_statistics(texts, plan.places)
        if not plan.queries or not documents:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding],
                           dtype=np.int64)
        found.append(_best_of_tasks(texts, id_col, spark.sparkContext.broadcast((plan, weights, documents, length)), top,
                                    f"block int, number int, query {kinds[0]}, `{id_col}` {kinds[1]}, score long", block))
    if not found:
        return spark.createDataFrame([], f"`{query_id}` {kinds[0]}, rank int, `{id_col}` {kinds[1]}, score long")
    best = found[0]
    for other in found[1:]:
        best = best.union(other)
    in_order = [F.desc("score"), F.asc(id_col)]
    for keys in (["block", "number", "part"], ["block", "number"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*in_order))).where(F.col("rank") <= top)
    return best.select(F.col("query").alias(query_id), "rank", id_col, "score")


def _best_of_tasks(texts: DataFrame, id_col: str, shared, top: int, schema: str, block: int) -> DataFrame:
    """Each task's ``top`` documents of each query, and the part of the merge that the task belongs to."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, weights, documents, length = shared.value
        rows = max(1, _CELLS // (plan.nodes + len(plan.places)))
        best: list[list[tuple]] = [[] for _ in plan.queries]  # (-score, id), in order
        least = np.ones(len(best), dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start:start + rows]
                ids = part[id_col].tolist()
                scores = block_scores(plan, weights, documents, length, list(map(terms, part["text"])))
                good = scores >= least[:, None]
                for query in np.flatnonzero(good.any(axis=1)).tolist():
                    at = np.flatnonzero(good[query])
                    new = zip((-scores[query, at]).tolist(), [ids[i] for i in at])
                    best[query] = sorted([*best[query], *new])[:top]
                    if len(best[query]) == top:
                        least[query] = -best[query][-1][0]
        found = [(block, number, query, doc_id, -score) for number, (query, listed) in enumerate(zip(plan.queries, best))
                 for score, doc_id in listed]
        yield pd.DataFrame(found, columns=["block", "number", "query", id_col, "score"])

    return texts.mapInPandas(score, schema).withColumn("part", F.spark_partition_id() % _MERGES)
