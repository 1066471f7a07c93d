"""Connected components of links."""

from __future__ import annotations

import collections

from encore.operators.components import connected_components


def test_components_of_a_chain_a_star_and_a_ring(spark):
    edges = ([(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)]
             + [(800, 801), (801, 802), (802, 800), (800, 801)])
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert collections.Counter(r.component for r in found) == {100: 61, 500: 200, 800: 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
