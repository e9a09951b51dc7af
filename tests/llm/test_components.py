"""Connected components against plain union-find."""

import random

from pvfleet.llm.components import connected_components
from tests.llm.groups import least_reachable


def test_equals_union_find(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(1000, 1400)] + [(5, 5)]
    links += [(rng.randrange(900), rng.randrange(900)) for _ in range(400)] + [(2000, k) for k in range(2001, 2600)]
    rng.shuffle(links)
    ids = {x for a, b in links if a != b for x in (a, b)}
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = {r.node: r.component for r in connected_components(table).collect()}
    assert got == least_reachable(sorted(ids), [p for p in links if p[0] != p[1]])


def test_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
