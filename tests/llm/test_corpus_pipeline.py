"""Which documents of the corpus pipeline stay."""

import pytest

from corpus_pipeline import near_copies, personal_data
from pvfleet.llm import staging


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(200))
    rows = [
        (1, long, "b"), (1, long, "a"), (2, long + " more", "a"), (None, long, "a"), (None, "new " + long, "a"),
        (3, "another text", "a"), (3, "a different one", "a"), (3, long, "a"), (4, None, "a"), (4, None, "a"), (5, "", "a"), (6, " ", "a"),
        (None, "no id at all", "b"), (None, "no id at all", "a"), (None, None, "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([
        (1, long, "a"), (3, "another text", "a"), (3, "a different one", "a"), (4, None, "a"), (5, "", "a"), (6, " ", "a"),
        (None, "no id at all", "a"), (None, None, "a"),
    ], key=repr)


def test_whole_texts_are_not_shuffled(spark):
    rows = [(k, f"text{k} " + " ".join(f"w{k}_{n}" for n in range(20)), 9) for k in range(400)]
    copies = [(1000 + k, rows[k][1], 9) for k in range(0, 400, 4)]
    docs = staging.staged(spark.createDataFrame(rows + copies, "doc_id long, text string, n_chars long").coalesce(1), "test-documents")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the copies were too many to send to every task
    try:
        kept = [r.doc_id for r in near_copies(spark, docs, "").collect()]
        masked = [r.doc_id for r in personal_data(spark, docs, "").collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A shuffle would have dealt the rows out by hash.
    assert kept == list(range(400))
    assert masked == [r[0] for r in rows + copies]


@pytest.mark.parametrize("bits", [7, 24])
def test_rows_in_doubt_are_told_apart(spark, monkeypatch, bits):
    monkeypatch.setattr(staging, "BITS", bits)
    rows = [(k, f"text number {k // 2 if k % 5 else k} of many", "a") for k in range(300)] + [(7, "text number 3 of many", "a")] * 2
    kept = near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    least = {}
    for row in sorted(rows):
        least.setdefault(row[1], row)
    assert sorted(map(tuple, kept)) == sorted(least.values())
