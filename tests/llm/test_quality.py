"""Text counts against plain Python, and learned rules on held-out texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pvfleet.llm.quality import judge_quality, learn_rules, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, words string"


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b c a b c", "é é é é", "x\x0by\x0cz\r\nx", "a\xa0b", "<b>|#$%&*", "l\n\nl\n l\nl"]
    texts += ["".join(rng.choices(["a ", "b ", "cé ", "\n", "#", "  "], k=rng.choice((5, 60)))) for _ in range(300)]
    texts.append("one two three four " * 20_000)
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], SCHEMA)
    got = {r[0]: tuple(r)[1:6] for r in text_statistics(docs, "text", [F.col("doc_id")]).collect()}
    assert got == {k: counts(t) for k, t in enumerate(texts)}


def texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        poor = rng.random() < 0.3
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        if poor and k % 2:
            words = [w + "###" for w in words]
        elif poor:
            words = [w.upper() + "!!" for w in words]
        rows.append((k, " ".join(words), None, int(not poor)))
    return rows


def test_learned_rules_on_held_out_texts(spark):
    train, test = texts(600, 2), texts(200, 3)
    labels = spark.createDataFrame([(r[0], r[3]) for r in train] + [(None, 0), (5000, None)], "doc_id long, quality int")
    rules = learn_rules(spark.createDataFrame([r[:3] for r in train], SCHEMA), labels)
    assert 1 <= len(rules) <= 6
    got = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame([r[:3] for r in test], SCHEMA), rules).collect()}
    assert sum(got[r[0]] == bool(r[3]) for r in test) >= 196
    assert all(got[r[0]] for r in test if r[3])


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a " * 20, None), (2, None, None), (3, " ".join(map(str, range(60))), None)], SCHEMA)
    rules = learn_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rules == []
    assert [(r.base_failed, r.kept) for r in judge_quality(docs, rules).collect()] == [(True, False), (True, False), (False, True)]
    assert judge_quality(spark.createDataFrame([], SCHEMA), rules).collect() == []
