"""Token budgets against a plain recursive computation."""

import random

import pytest
from pyspark.sql import functions as F

from pvfleet.llm.mixing import mix_sources, take_mixed

SCHEMA = "doc_id long, text string, d string, l string, s string, times string"


def tree():
    return {"domain": F.col("d"), "lang": F.col("l"), "source": F.col("s")}


def shared(budget, nodes):
    """Budget of each node (name, capacity, weight): full nodes drop out until the rest can take it."""
    got, rest = {}, dict((n, (c, w)) for n, c, w in nodes if w > 0)
    while rest:
        level = budget / sum(w for _, w in rest.values())
        full = [n for n, (c, w) in rest.items() if c <= level * w]
        if not full:
            return got | {n: level * w for n, (_, w) in rest.items()}
        for n in full:
            got[n] = rest.pop(n)[0]
            budget -= got[n]
    return got


def expected(leaves, budget, weights, depth=0, path=()):
    if depth == 3:
        return {path: budget}
    names = sorted({leaf[depth] for leaf in leaves if leaf[:depth] == path})
    nodes = [(n, sum(c for leaf, c in leaves.items() if leaf[: depth + 1] == (*path, n)), weights.get((*path, n), 1)) for n in names]
    out = {}
    for n, part in shared(budget, nodes).items():
        out |= expected(leaves, part, weights, depth + 1, (*path, n))
    return out


@pytest.mark.parametrize("share,epochs", [(0.5, 1), (0.9, 3), (2.5, 2)])
def test_budgets_equal_plain_recursion(spark, share, epochs):
    rng = random.Random(6)
    rows = [
        (k, "w " * rng.randrange(40), f"d{min(rng.randrange(6), 2)}", rng.choice(("en", "en", "fr", None)), f"s{rng.randrange(3)}", "x")
        for k in range(1500)
    ]
    rows += [(2000, None, "d0", "en", "s0", None), (2001, "", None, None, None, None)]
    weights = {("d0",): 3.0, ("d1", "fr"): 0.5}
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, tree(), share=share, epochs=epochs, weights=weights)
    got = mixed.collect()
    assert len(got) == len(rows) and max(r.times for r in got) <= epochs
    have, took = {}, {}
    for r in got:
        leaf = (r.domain, r.lang, r.source)
        have[leaf] = have.get(leaf, 0) + r.n_tokens
        took[leaf] = took.get(leaf, 0) + r.n_tokens * r.times
    plan = expected({leaf: n * epochs for leaf, n in have.items()}, share * sum(have.values()), weights)
    assert all(-1 <= took[leaf] - plan.get(leaf, 0) <= 40 for leaf in have)
    taken = take_mixed(docs, mixed)
    assert taken.columns == docs.columns and taken.count() == sum(r.times for r in got)


def test_siblings_take_over_what_a_weight_of_zero_holds_back(spark):
    rows = [(k, "w " * 10, *place, None) for k, place in enumerate([("d0", "en", "s0")] * 80 + [("d0", "fr", "s0")] * 10 + [("d1", "en", "s0")] * 90)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), tree(), share=0.5, epochs=1, weights={("d0", "en"): 0.0})
    took = {(r.domain, r.lang): r.n for r in mixed.groupBy("domain", "lang").agg(F.sum(F.col("n_tokens") * F.col("times")).alias("n")).collect()}
    assert took == {("d0", "en"): 0, ("d0", "fr"): 100, ("d1", "en"): 800}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA), tree()).collect() == []
