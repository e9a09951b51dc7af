"""The shingle join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from pvfleet.llm import shingle_join
from pvfleet.llm.shingle_join import BLOCK, jaccard_groups, least_shared, prefix_length, set_keys, shared_keys, shingle_sets
from tests.llm.groups import least_reachable


def shingles(text, width):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    ids = sorted(sets)
    links = [
        (a, b)
        for k, a in enumerate(ids)
        for b in ids[:k]
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    component = least_reachable(ids, links)
    return {i: (len(sets[i]), component[i]) for i in ids}


def joined(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, **options).collect()}


@pytest.mark.parametrize("width,percent,block", [(4, 85, BLOCK), (5, 80, BLOCK), (4, 85, 5), (5, 80, 5)])
def test_equals_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "one"), (6, "É one"), (7, "é one")]
    bases = [[rng.choice(words) for _ in range(rng.choice((6, 40, 150)))] for _ in range(12)]
    shared = [rng.choice(words) for _ in range(30)]
    for k in range(8, 300):
        text = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = rng.choice(words)
        if k % 3 == 0:
            text += shared
        rows.append((k, " ".join(text)))
    rows.append((300, "very long " * 60_000))
    assert joined(spark, rows, width=width, percent=percent) == brute_force(rows, width, percent)


def test_group_larger_than_a_block(spark):
    rng = random.Random(5)
    base = [f"t{k}" for k in range(120)]
    rows = []
    for k in range(3 * BLOCK):
        text = list(base)
        for _ in range(rng.randrange(3)):
            text[rng.randrange(len(text))] = f"edit{rng.randrange(9)}"
        rows.append((k, " ".join(text)))
    assert joined(spark, rows, width=4, percent=85) == brute_force(rows, 4, 85)


@pytest.mark.parametrize("part", [1000, 60])
def test_long_copies_whose_parts_also_stand_alone(spark, part):
    rng = random.Random(8)
    book = [f"b{k}" for k in range(20_000)]
    rows = []
    for k in range(2):
        text = list(book)
        for place in rng.sample(range(len(book)), 185):
            text[place] = f"edit{k}_{place}"
        rows.append((k, " ".join(text)))
    for start in range(0, len(book), part):
        chapter = " ".join(book[start : start + part + 4])
        rows += [(10 + start, f"{chapter} first"), (11 + start, f"second {chapter}")]
    got = joined(spark, rows, width=4, percent=85)
    assert got[0][1] == got[1][1] == 0
    assert got == brute_force(rows, 4, 85)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_groups(docs).collect() == []
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "a b", 6, "y")], "doc_id long, text string, component_id long, size string")
    assert sorted(map(tuple, jaccard_groups(docs).collect())) == [(1, 1, 1), (2, 1, 1)]


def test_prefix_grows_with_the_allowed_difference():
    assert prefix_length(0.95) < prefix_length(0.85) < prefix_length(0.8)


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_enough_keys(percent):
    rng = np.random.default_rng(2)
    length = prefix_length(percent / 100)
    least = least_shared(percent, length)
    for size in [*range(2, 100), 1000] * 20:
        a = rng.integers(0, 2**63, size, dtype=np.uint64)
        # The other set lacks some shingles and has some of its own, as many as a link allows.
        lost = rng.integers(0, size * (100 - percent) // 100 + 1)
        added = (size - lost) * 100 // percent - size
        b = np.concatenate([a[lost:], rng.integers(0, 2**63, added, dtype=np.uint64)])
        shared = np.intersect1d(*(set_keys(np.sort(s), percent, length) for s in (a, b)))
        assert len(shared) >= max(least[min(len(s), length + 1)] for s in (a, b)) or lost == added == 0


def test_texts_with_a_common_passage_are_no_candidates(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(k, f"{passage} " + " ".join(f"w{k}_{n}" for n in range(140))) for k in range(200)]
    rows += [(200, rows[0][1] + " more")]
    length = prefix_length(0.85)
    sets = shingle_sets(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 4, 85, length)
    found = shared_keys(sets, 85, length).select("set_id").distinct().join(sets, "set_id")
    assert sorted(r.id for r in found.collect()) == [0, 200]
