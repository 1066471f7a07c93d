"""The items with the highest dot products for every user, without scoring every pair.

A dot product is at most the product of both vectors' lengths. Items are sorted by
length and dealt into blocks, the longest first. A user is done as soon as the next
block's longest item can't reach the user's k-th score any more.

Tasks hold a part of the items at a time, of a bounded size. Users who aren't done
after one part go on to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .quality import with_global_position

BLOCK_ITEMS = 512
PART_VALUES = 1 << 22  # numbers in the item vectors that a task holds
_USERS_AT_ONCE = 2048


def dot_products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """All dot products, summed in the order of the dimensions, so that a pair's never depends on its neighbours."""
    scores = np.zeros((len(users), len(items)))
    for a, b in zip(users.T, items.T):
        scores += a[:, None] * b
    return scores


class ItemPart:
    """A part of the items, in order of length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_items: int):
        self.ids, self.vectors = ids, vectors
        self.starts = range(0, len(ids), block_items)
        self.block_items = block_items
        self.lengths = np.sqrt((vectors ** 2).sum(axis=1)) * (1 + 1e-9)

    def improve(self, users: np.ndarray, ids: np.ndarray, scores: np.ndarray, barred: list[np.ndarray | None]) -> np.ndarray:
        """Update the users' best ids and scores (rows, best first) in place; how many items each user was scored with.

        ``barred`` has the places in this part of the items that each user mustn't get.
        """
        k = ids.shape[1]
        places = [np.zeros(0, dtype=np.int64) if some is None else np.asarray(some, dtype=np.int64) for some in barred]
        barred_users, places = np.repeat(np.arange(len(users)), [len(some) for some in places]), np.concatenate(places)
        by_place = np.argsort(places, kind="stable")
        barred_users, places = barred_users[by_place], places[by_place]
        lengths, scored = np.sqrt((users ** 2).sum(axis=1)), np.zeros(len(users), dtype=np.int64)
        for start in self.starts:
            open_users = np.flatnonzero(lengths * self.lengths[start] >= scores[:, -1])
            if not len(open_users):
                break
            block = slice(start, start + self.block_items)
            new = dot_products(users[open_users], self.vectors[block])
            here = slice(*np.searchsorted(places, (block.start, block.stop)))
            rows = np.full(len(users), -1)
            rows[open_users] = np.arange(len(open_users))
            rows = rows[barred_users[here]]
            new[rows[rows >= 0], places[here][rows >= 0] - start] = -np.inf
            scored[open_users] += new.shape[1]
            all_scores = np.concatenate([scores[open_users], new], axis=1)
            all_ids = np.concatenate([ids[open_users], np.broadcast_to(self.ids[block], new.shape)], axis=1)
            by_id = np.argsort(all_ids, axis=1, kind="stable")
            order = np.argsort(-np.take_along_axis(all_scores, by_id, axis=1), axis=1, kind="stable")[:, :k]
            order = np.take_along_axis(by_id, order, axis=1)
            ids[open_users] = np.take_along_axis(all_ids, order, axis=1)
            scores[open_users] = np.take_along_axis(all_scores, order, axis=1)
        return scored


def top_products(users: DataFrame, items: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS,
                 part_values: int = PART_VALUES, barred: DataFrame | None = None) -> DataFrame:
    """Each user's ``k`` items: user, scored, and best, an array of (item, score), the highest score first.

    Both tables have a unique integer ``id`` and ``features``, arrays of one length. Equal
    scores are ordered by item. ``scored`` is the number of items that the user was scored with.
    ``barred`` has distinct rows of user and item that stay off the user's list. A task holds those of
    a user for one part of the items at a time.
    """
    spark = users.sparkSession
    first = items.select(F.size("features")).first()
    if not first:
        return users.select(F.col("id").cast("long").alias("user"), F.lit(0).cast("long").alias("scored"),
                            F.expr("cast(array() as array<struct<item: long, score: double>>)").alias("best")).limit(0)
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    placed = stored(with_global_position(items.select("id", "features", length.alias("length")), [F.desc("length"), "id"],
                                         "place"), "items-by-length")
    part_items = max(block_items, part_values // first[0])
    schema = "user long, features array<float>, scored long, items array<long>, scores array<double>"
    left = users.select(F.col("id").cast("long").alias("user"), "features", F.lit(0).cast("long").alias("scored"),
                        F.expr("cast(array() as array<long>)").alias("items"), F.expr("cast(array() as array<double>)").alias("scores"))
    if barred is not None:
        tasks = 4 * spark.sparkContext.defaultParallelism
        barred = stored(barred.join(placed.select(F.col("id").alias("item"), "place"), "item").select("user", "place"), "barred-places")
    done = []
    for start in range(0, placed.count(), part_items):
        rows = placed.where(F.col("place").between(start + 1, start + part_items)).orderBy("place").collect()
        part = spark.sparkContext.broadcast(ItemPart(np.array([row["id"] for row in rows], dtype=np.int64),
                                                     np.array([row["features"] for row in rows], dtype=np.float64), block_items))

        def improve(batches: Iterator[pd.DataFrame], part=part) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), _USERS_AT_ONCE):
                    some = batch.iloc[at:at + _USERS_AT_ONCE].copy()
                    ids, scores = np.full((len(some), k), -1, dtype=np.int64), np.full((len(some), k), -np.inf)
                    for row, (known, reached) in enumerate(zip(some["items"], some["scores"])):
                        ids[row, :len(known)], scores[row, :len(known)] = known, reached
                    some["scored"] += part.value.improve(np.stack(some["features"]).astype(np.float64), ids, scores, list(some.pop("barred")))
                    some["items"] = [row[np.isfinite(reached)] for row, reached in zip(ids, scores)]
                    some["scores"] = [row[np.isfinite(row)] for row in scores]
                    yield some

        if barred is None:
            listed = left.withColumn("barred", F.expr("cast(null as array<int>)"))
        else:
            # A fixed number of partitions: the rows are small, but each takes much work.
            places = (barred.where(F.col("place").between(start + 1, start + part_items)).repartition(tasks, "user")
                      .groupBy("user").agg(F.collect_list((F.col("place") - (start + 1)).cast("int")).alias("barred")))
            listed = left.repartition(tasks, "user").join(places, "user", "left")
        improved = stored(listed.mapInPandas(improve, schema), "top-products")
        after = placed.where(F.col("place") == start + part_items + 1).select("length").first()
        if not after:
            done.append(improved)
            break
        own = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
        may_improve = (F.size("items") < k) | (own * (after["length"] ** 0.5 * (1 + 1e-9)) >= F.element_at("scores", -1))
        done.append(improved.where(~may_improve))
        left = improved.where(may_improve)
    best = done[0]
    for other in done[1:]:
        best = best.union(other)
    pairs = F.zip_with("items", "scores", lambda item, score: F.struct(item.alias("item"), score.alias("score")))
    return best.select("user", "scored", pairs.alias("best"))
