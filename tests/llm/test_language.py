"""Language identification on held-out sentences of made-up vocabulary."""

import random

from pvfleet.llm.language import identify_language, learn_dictionaries

WORDS = {
    "aa": "the and river stone walking under their morning light because".split(),
    "bb": "der und fluss steine gehend unter ihrem morgen licht weil".split(),
    "cc": "el rio piedra caminando bajo su manana luz porque también".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string"


def rows(n, seed):
    rng = random.Random(seed)
    return [(k, " ".join(rng.choices(WORDS[x], k=rng.choice((3, 8, 200)))), x, "own") for k in range(n) for x in [rng.choice("abc") * 2]]


def test_held_out_accuracy(spark):
    known = learn_dictionaries(spark.createDataFrame(rows(300, 1), SCHEMA))
    assert set(known) == set(WORDS)
    test = rows(200, 2)
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(test, SCHEMA), known).collect()}
    assert sum(got[k].lang_pred == x for k, _, x, _ in test) >= 198
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_rows(spark):
    train = rows(60, 3) + [(900, None, "aa", None), (901, "x y", None, None), (902, "", "bb", None)]
    known = learn_dictionaries(spark.createDataFrame(train, SCHEMA))
    texts = [(1, None), (2, ""), (3, "12 %% 34_"), (4, "THE RIVER and the stone " * 40_000), (4, "der fluss"), (None, "und weil")]
    got = identify_language(spark.createDataFrame(texts, "doc_id long, text string"), known).collect()
    assert [r.lang_pred for r in got] == ["und", "und", "und", "aa", "bb", "bb"]
    assert [r.score for r in got[:3]] == [0, 0, 0]


def test_nothing_learned(spark):
    known = learn_dictionaries(spark.createDataFrame([], SCHEMA))
    assert known == {}
    assert identify_language(spark.createDataFrame(rows(2, 4), SCHEMA), known).first().lang_pred == "und"
    assert identify_language(spark.createDataFrame([], SCHEMA), known).collect() == []


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "ein kleiner Text", "de"), (2, "½ ²", None), (3, "②", None)], "doc_id long, text string, lang string")
    got = identify_language(docs, learn_dictionaries(docs)).collect()
    assert [(r.lang_pred, r.score > 0) for r in got] == [("de", True), ("und", False), ("und", False)]
