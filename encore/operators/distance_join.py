"""All pairs of items whose features lie within a radius of each other, without comparing every pair.

Space is cut into cells as wide as the radius, along the features that spread the items over
the most cells. An item's partners lie in its own cell or in one next to it, so items are joined by
cell. Each item looks only at half of the neighbouring cells; the other half looks back.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import distances as D
from ..session import stored

GRID_FEATURES = 3  # each more trebles the cells that an item looks at


def standardised(vectors: DataFrame, features: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The features in units of their population standard deviation, and the names of those that vary at all."""
    spread = vectors.agg(*[F.stddev_pop(name).alias(name) for name in features]).first()
    varying = [name for name in features if spread[name]]
    return vectors.withColumns({name: F.col(name) / F.lit(spread[name]) for name in varying}), varying


def pairs_within(vectors: DataFrame, features: Sequence[str], radius: float, id_col: str = "song_id",
                 grid_features: int = GRID_FEATURES) -> DataFrame:
    """Each pair of items at most ``radius`` apart: item_a (the lower id), item_b, distance (Euclidean).

    ``vectors`` has one row per item and no missing features. Items with equal
    features are pairs as well. Without features all items are at distance 0.
    """
    features = list(features)
    width = radius * (1 + 1e-9) or 1e-12
    cells = {name: F.floor(F.col(name) / F.lit(width)) for name in features}
    if len(features) > grid_features:
        spread = vectors.agg(*[F.approx_count_distinct(cell).alias(name) for name, cell in cells.items()]).first()
        cells = {name: cells[name] for name in sorted(features, key=lambda name: -spread[name])[:grid_features]}
    placed = stored(vectors.select(F.col(id_col).alias("id"), *features, F.array(*cells.values()).cast("array<long>").alias("cell")), "cells")
    # Of two opposite neighbours, the one that comes first in order is looked at from the other.
    offsets = [step for step in itertools.product((-1, 0, 1), repeat=len(cells)) if step >= (0,) * len(cells)]
    steps = F.array(*[F.array(*map(F.lit, step)).cast("array<long>") for step in offsets])
    looking = placed.withColumn("step", F.explode(steps)).withColumn("cell", F.zip_with("cell", "step", lambda at, by: at + by))
    same_cell = ~F.exists("a.step", lambda by: by != 0)
    distance = D.euclidean([F.col(f"a.{name}") for name in features], [F.col(f"b.{name}") for name in features]) if features else F.lit(0.0)
    return (looking.alias("a").join(placed.alias("b"), "cell").where(~same_cell | (F.col("a.id") < F.col("b.id")))
            .select(F.least("a.id", "b.id").alias("item_a"), F.greatest("a.id", "b.id").alias("item_b"), distance.alias("distance"))
            .where(F.col("distance") <= radius))
