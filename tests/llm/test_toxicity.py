"""Toxicity scores on held-out texts with made-up insults."""

import random

from pvfleet.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity

# Invented words that stand for insults in these tests.
BAD = [f"zorg{end}" for end in ("", "el", "in", "ata", "um")] + ["blarf", "quib", "snerd"]
SCHEMA = "doc_id long, text string, score string"


def rows(n, seed):
    rng = random.Random(seed)
    out = []
    for k in range(n):
        toxic = int(rng.random() < 0.2)
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice((20, 60, 300)))]
        for _ in range(toxic * max(4, len(words) // 20)):
            words[rng.randrange(len(words))] = rng.choice(BAD) + rng.choice(("", ",", "."))
        out.append((k, " ".join(words), "own", toxic))
    return out


def test_held_out_accuracy(spark):
    train, test = rows(700, 1), rows(300, 2)
    labels = spark.createDataFrame([(r[0], r[3]) for r in train] + [(9000, None), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(spark.createDataFrame([r[:3] for r in train], SCHEMA), labels)
    docs = spark.createDataFrame([r[:3] for r in test], SCHEMA)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = sum(got[r[0]].predicted == r[3] for r in test)
    assert right >= 294
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, r in got.items() if not r.predicted}


def test_odd_rows(spark):
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows(300, 3)], "doc_id long, toxic int")
    model = learn_toxicity(spark.createDataFrame([r[:3] for r in rows(300, 3)], SCHEMA), labels)
    odd = [(1, None, None), (2, "", None), (3, "blarf zorgel snerd quib " * 50_000, None), (3, " \n", None), (None, "fine words", None)]
    got = score_toxicity(spark.createDataFrame(odd, SCHEMA), model).collect()
    assert [r.predicted for r in got] == [0, 0, 1, 0, 0]
    assert score_toxicity(spark.createDataFrame([], SCHEMA), model).collect() == []


def test_without_toxic_examples(spark):
    docs = spark.createDataFrame([r[:3] for r in rows(20, 4)], SCHEMA)
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.predicted for r in score_toxicity(docs, model).collect()} == {0}
