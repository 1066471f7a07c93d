"""Draw the documents that look most like a target text collection, at random but repeatably.

Words fall into a fixed number of buckets by hash. A bucket's gain is how much more
often the target uses it than the documents do, on a logarithmic scale, and a document's
weight is its words' mean gain. Gumbel noise from the document's id turns the largest sums of weight
and noise into a weighted draw without replacement.

The draw's last score is found without sorting: each round counts how many documents lie above,
at and between some random documents, and goes on between the two that enclose it. Only the
drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import with_global_position
from ..session import stored
from .terms import terms
from .texts import map_texts
from .words import WordCache, kept_for_tasks

BUCKETS = 10_000
PIVOTS = 24


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _word_buckets(text, buckets), 1)
        yield pd.DataFrame({"bucket": np.flatnonzero(counts), "words": counts[counts > 0]})

    totals = np.zeros(buckets, dtype=np.int64)
    counted = texts.select(F.coalesce(text_col, F.lit("")).alias("text")).mapInPandas(count, "bucket long, words long")
    for row in counted.groupBy("bucket").sum("words").collect():
        totals[row[0]] = row[1]
    return totals


def _word_buckets(text: str, buckets: int) -> np.ndarray:
    known = kept_for_tasks(("buckets", buckets), lambda: WordCache(lambda word: zlib.crc32(word) % buckets))
    return np.array([known[word] for word in terms(text)], dtype=np.int64)


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down, from its word counts in both collections."""
    held, wanted = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * held / ((s + 1) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Gumbel noise in thousandths, rounded down, the same for an id each time."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def kth_highest(scored: DataFrame, k: int, seed: int = 0) -> tuple:
    """The k-th (score, id) by descending score, then ascending id, of rows (id, score); there are at least k."""
    passed, high, low = 0, None, None  # how many rows come up to ``high``; the k-th is between the two

    def before(key: tuple):
        return (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("id") < F.lit(key[1])))

    def at(key: tuple):
        return (F.col("score") == key[0]) & (F.col("id") == F.lit(key[1]))

    while True:
        left = scored
        if high is not None:
            left = left.where(~before(high) & ~at(high))
        if low is not None:
            left = left.where(before(low))
        seed += 1
        drawn = left.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(PIVOTS).distinct().collect()
        pivots = sorted(((row["score"], row["id"]) for row in drawn), key=lambda key: (-key[0], key[1]))
        counts = left.agg(*[F.count(F.when(test(key), 1)) for key in pivots for test in (before, at)]).first()
        start = passed
        for key, earlier, equal in zip(pivots, counts[::2], counts[1::2]):
            if start + earlier >= k:
                low = key
                break
            if start + earlier + equal >= k:
                return key
            passed, high = start + earlier + equal, key


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text", target_text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words: id, n_features, weight, score and rank.

    Every document comes back; ``rank`` counts the drawn ones from the highest
    score, equal ones by ascending id, and is null for the others. Ids are not
    null. Null and empty texts have no words, weight 0, and are never drawn.
    Repeated rows are documents of their own; other columns are ignored. An
    empty target leaves gains that depend on the documents alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigher():
        gain = shared.value

        def weigh(text: str) -> tuple[int, int]:
            found = _word_buckets(text, len(gain))
            return len(found), int(gain[found].sum()) // max(1, len(found))

        return weigh

    def add_noise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["score"] = batch["weight"] + np.array([noise(i, seed) for i in batch["id"]], dtype=np.int64)
            yield batch

    weighed = map_texts(docs, weigher, "n_features long, weight long", id_col, text_col).withColumnRenamed(id_col, "id")
    kind = weighed.schema["id"].dataType.simpleString()
    scored = stored(weighed.mapInPandas(add_noise, f"id {kind}, n_features long, weight long, score long"), "resampling")
    eligible = scored.where(F.col("n_features") >= least_words)
    wanted = percent * eligible.count() // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, last = kth_highest(eligible.select("id", "score"), wanted)
    drawn = (F.col("n_features") >= least_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & (F.col("id") <= F.lit(last))))
    ranked = with_global_position(scored.where(drawn).withColumn("behind", -F.col("score")), ["behind", "id"], "rank")
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    return ranked.select(*columns, rank.alias("rank")).union(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
