"""Link embedding vectors whose cosine similarity reaches a threshold.

Exact. Vectors are turned to the axes of their principal components, so the
leading dimensions hold as much as possible, and dealt into bands along the first.
Two bands meet in one task unless they lie too far apart. There, tiles of
vectors are compared on the leading dimensions first. What the other dimensions
can add is at most the product of the remaining lengths, so most pairs stop
early. Tasks return each vector's number of links and one edge to the lowest
vector that it is connected with there, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import run_folder
from .components import link_labels

BAND = 4096  # vectors
TILE = 256
LEADING = 16  # dimensions compared first
MANY = 0.02  # share of pairs left after those from which a tile is compared as a whole
_ROUNDING = 1e-9


def unit_rows(vectors: list[bytes], size: int) -> np.ndarray:
    """Vectors (bytes of doubles) scaled to length one, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), size))
    for row, data in zip(rows, vectors):
        values = np.frombuffer(data)
        row[:len(values)] = values
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the rows of ``a`` and ``b`` (of length one) whose product reaches the threshold
    but for rounding, and the products."""
    k = min(LEADING, a.shape[1])
    rest_a, rest_b = (np.sqrt(np.maximum(0, 1 - np.square(x[:, :k]).sum(axis=1))) for x in (a, b))
    most = np.hstack([a[:, :k], rest_a[:, None]]) @ np.hstack([b[:, :k], rest_b[:, None]]).T
    i, j = np.nonzero(most >= threshold - _ROUNDING)
    if len(i) > MANY * most.size:
        products = a @ b.T
        i, j = np.nonzero(products >= threshold - _ROUNDING)
        return i, j, products[i, j]
    part = np.einsum("nd,nd->n", a[i, :k], b[j, :k])
    while k < a.shape[1] and len(i):
        stop = min(2 * k, a.shape[1])
        part = part + np.einsum("nd,nd->n", a[i, k:stop], b[j, k:stop])
        rest = np.sqrt(np.square(a[i, stop:]).sum(axis=1) * np.square(b[j, stop:]).sum(axis=1))
        left = part + rest >= threshold - _ROUNDING
        i, j, part, k = i[left], j[left], part[left], stop
    return i, j, part


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding") -> DataFrame:
    """Per vector: id, n_links (others with a cosine of at least ``threshold``), and component_id,
    the lowest id that chains of links reach, its own included.

    Ids are integers and not null. Null, empty and zero vectors, and those with a
    null or non-finite component, have no links. A shorter vector counts as
    filled up with zeros. Equal vectors are compared once and link with each
    other; other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-links")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def to_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = [None if v is None else np.asarray(v, dtype=float) + 0.0 for v in batch["vector"]]
            sound = [v is not None and len(v) and np.isfinite(v).all() and v.any() for v in values]
            yield pd.DataFrame({"id": batch["id"], "vector": [v.tobytes() if ok else None for v, ok in zip(values, sound)]})

    given = stored(vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                   .mapInPandas(to_bytes, "id long, vector binary"), "given")
    distinct = stored(given.where("vector is not null").groupBy("vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    shape = distinct.agg(F.count("*").alias("n"), F.max(F.length("vector")).alias("bytes")).first()
    size = (shape["bytes"] or 8) // 8

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"unit": list(unit_rows(batch["vector"], size))})

    axes = np.eye(size)
    if shape["n"] > 1:
        rows = distinct.select("vector").mapInPandas(units, "unit array<double>")
        found = PCA(k=size, inputCol="unit", outputCol="turned").fit(rows.select(array_to_vector("unit").alias("unit")))
        axes = np.linalg.qr(found.pc.toArray())[0]
    shared = spark.sparkContext.broadcast(axes)

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(lead=unit_rows(batch["vector"], size) @ shared.value[:, 0])

    led = stored(distinct.mapInPandas(turn, "vector binary, id long, copies long, lead double"), "led")
    bands = -(-shape["n"] // BAND)
    cuts = sorted(set(led.approxQuantile("lead", [i / bands for i in range(1, bands)], 0.1 / bands))) if bands > 1 else []
    reach = np.sqrt(2 - 2 * threshold) + _ROUNDING
    lower, upper = np.array([-np.inf, *cuts]), np.array([*cuts, np.inf])
    first = np.searchsorted(upper, lower - reach)  # the lowest and highest bands that may hold a partner
    last = np.searchsorted(lower, upper + reach, side="right") - 1
    dealt = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="lead", outputCol="band").transform(led) if cuts \
        else led.withColumn("band", F.lit(0))
    dealt = dealt.withColumn("band", F.col("band").cast("int"))
    ranges = spark.createDataFrame([(i, int(a), int(b)) for i, (a, b) in enumerate(zip(first, last))],
                                   "band int, first int, last int")
    met = (dealt.join(F.broadcast(ranges), "band").withColumn("other", F.explode(F.sequence("first", "last")))
           .select("id", "copies", "vector", "band", F.least("band", "other").alias("low"),
                   F.greatest("band", "other").alias("high")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        ids, copies, band = (group[c].to_numpy() for c in ("id", "copies", "band"))
        turned = unit_rows(group["vector"], size) @ shared.value
        links, labels = np.zeros(len(group), dtype=np.int64), np.arange(len(group))
        low, high = np.flatnonzero(band == key[0]), np.flatnonzero(band == key[1])
        for start in range(0, len(low), TILE):
            rows = low[start:start + TILE]
            columns = high[start:] if key[0] == key[1] else high
            i, j, products = close_pairs(turned[rows], turned[columns], threshold)
            i, j = rows[i], columns[j]
            if key[0] == key[1]:
                once = i < j
                i, j, products = i[once], j[once], products[once]
            edge = np.flatnonzero(products < threshold + _ROUNDING)
            if len(edge):  # decided on the vectors as they were given
                given_i, given_j = (unit_rows(group["vector"].iloc[x[edge]], size) for x in (i, j))
                kept = np.ones(len(i), dtype=bool)
                kept[edge] = np.einsum("nd,nd->n", given_i, given_j) >= threshold
                i, j = i[kept], j[kept]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            labels = link_labels(labels, i, j)
        return pd.DataFrame({"id": ids, "links": links, "lowest": ids[labels]})[links > 0]

    linked = stored(met.groupBy("low", "high").applyInPandas(compare, "id long, links long, lowest long"), "linked")
    components = stored(connected_components(linked.where("id <> lowest").select(
        F.col("id").alias("a"), F.col("lowest").alias("b"))), "components")
    results = stored(distinct.join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                     .join(components.withColumnRenamed("node", "id"), "id", "left")
                     .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")), "results")
    return given.join(results, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
