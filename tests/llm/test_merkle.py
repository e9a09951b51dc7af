"""Merkle proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from pvfleet.llm.merkle import RUN, prove_rows, row_digest

SCHEMA = "doc_id long, lang string, text string, tree int"


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def paths(nodes):
    """Root, and for each node the levels' (siblings before, siblings after)."""
    places, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(places):
            pair = nodes[at // 2 * 2 : at // 2 * 2 + 2]
            beside[k].append((pair[: at % 2], pair[at % 2 + 1 :]))
            places[k] = at // 2
        nodes = [H("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def brute_force(rows):
    groups = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append((i is not None, i, leaf_of(i, lang, text)))
    ordered = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: paths([x[2] for x in sorted(groups[g])]) for g in ordered}
    root, tops = paths([trees[g][0] for g in ordered])
    out = []
    for g, top in zip(ordered, tops):
        for (_, i, leaf), beside in zip(sorted(groups[g]), trees[g][1]):
            out.append((i, leaf, trees[g][0], root, beside + top))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    tampered = F.when(F.col("doc_id") % 5 == 0, row_digest("doc_id", "lang", F.concat("text", F.lit("!"))))
    leaf = row_digest("doc_id", "lang", "text")
    got = prove_rows(docs, leaf, claim=F.coalesce(tampered, leaf)).collect()
    texts = {leaf_of(*r[:3]): r[:3] for r in rows}
    expected = []
    for i, leaf, subroot, root, beside in brute_force(rows):
        _, lang, text = texts[leaf]
        folded = leaf_of(i, lang, None if text is None else text + "!") if i is not None and i % 5 == 0 else leaf
        for before, after in beside:
            folded = H("".join([*before, folded, *after]))
        proof = [s for before, after in beside for s in before + after]
        expected.append((i, leaf, subroot, root, proof, folded, folded == root))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_equals_a_plain_tree(spark):
    rows = [(k, ["de", "en", None][0 if k < 2 * RUN + 3 else k % 3], f"text {k}", 1) for k in range(3 * RUN)]
    rows += [(9000 + k, lang, None, 2) for k, lang in enumerate(["", "é", "z", "~"])]
    check(spark, rows)


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    check(spark, [(5, "de", "a", 1)] * 3 + [(5, "de", "b", 1), (None, "de", "c", 1), (None, None, None, 1)])


def test_a_single_row_is_the_root(spark):
    check(spark, [(1, "de", "a", 1)])


def test_deep_trees_take_several_steps(spark):
    check(spark, [(k, "de", str(k), 1) for k in range(RUN * RUN + 1)])


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert prove_rows(docs, row_digest("doc_id")).collect() == []
