"""Personal data against plain regular expressions, and identifiers found by context."""

import random
import re
import tempfile

from pvfleet.llm.jobs import personal_data
from pvfleet.llm.personal_data import KINDS, find_personal_data, fixed_spans, luhn, mask_personal_data

SCHEMA = "doc_id long, text string, spans string, n_chars long"


def plain(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(kinds) for m in re.finditer(p, text) if good(m))


def test_fixed_forms_equal_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "é", "@", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "10.0.0.1", "0", "(", ")", "me@x.org", "\n", "+27 82 555 0101"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert fixed_spans(text) == plain(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert fixed_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_contexts_find_unseen_identifiers(spark):
    # Invented people and numbers.
    rows = [(k, f"Note {k}. You can reach me at user{k}@mail.example for more.", "x", 1) for k in range(40)]
    rows += [(100, "é You can reach me at handle_4471 please", "x", 1), (101, "built in room 4471 at 12345 today", "x", 1)]
    rows += [(102, None, None, None), (103, "", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[100] == [(22, KINDS.index("context"), 33)]
    assert got[101] == got[102] == got[103] == []
    masked = mask_personal_data(docs, length_col="n_chars")
    assert masked.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars, r.spans) for r in masked.collect()}
    assert texts[100] == ("é You can reach me at [context] please", 38, "x")
    assert texts[3][0] == "Note 3. You can reach me at [email] for more."
    assert texts[102] == (None, None, None) and len(texts) == len(rows)


def test_found_identifiers_make_further_contexts_reliable(spark):
    # Invented people and handles.
    texts = [f"write me at user{k}@mail.example now" for k in range(100)]
    texts += [f"write me at handle_{k} now" for k in range(11)]
    texts += [f"here is my login: handle_{k} now" for k in range(12)]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[len(texts) - 1] == [(18, KINDS.index("context"), 27)]
    assert all(got.values())


def test_keys_of_any_length_after_a_common_context(spark):
    # Invented keys, some in quotes, one without the usual form and one very long.
    keys = [f"{k:02d}ab" * 10 for k in range(8)] + ["letmein2", "k7" * 100, "z9" * 50_000]
    texts = [f'é set token = "{key}" here' for key in keys] + ["opened in 12345 and 2024-01-05", "x" * 100_000 + " y a1b2c3"]
    docs = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert [got[k] for k in range(len(keys))] == [[(15, KINDS.index("context"), 15 + len(key))] for key in keys]
    assert got[len(keys)] == got[len(keys) + 1] == []


def test_masking_does_not_depend_on_ids(spark):
    rows = [(1, "mail a@b.org", "x", 1), (1, "or call +27 82 555 0101", "x", 1), (None, "from 10.0.0.1", "x", 1), (None, "from 10.0.0.1", "x", 1), (2, None, "x", 1)]
    got = mask_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text or "" for r in got) == ["", "from [ip]", "from [ip]", "mail [email]", "or call [phone]"]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_of_each_kind(spark):
    # Invented addresses and numbers, in another order than the kinds.
    rows = [(1, "+27 82 555 0101, 10.0.0.1 and 10.0.0.2", "x", 1), (2, "4111 1111 1111 1111 a@b.org c@d.org", "x", 1), (3, None, "x", 1)]
    base = tempfile.mkdtemp(prefix="pvfleet-personal-data-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(spark, base).collect()}
    assert got == {1: (0, 2, 0, 1), 2: (2, 0, 1, 0), 3: (0, 0, 0, 0)}
