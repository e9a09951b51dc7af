"""Piece ids against the SentencePiece library, and exact round trips."""

import random

import sentencepiece

from pvfleet.llm.pieces import PieceTransducer, encode_pieces, model_content

ALPHABET = "the  ingaof\n\té中文😀0123.,-_(){};='ABCxyz\x00²"


def test_equals_the_library():
    model = model_content()
    own, library = PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["Hello world, this isn't Mr. Smith's __init__.py!", " " * 37 + "x" + " " * 9, "ab" * 5000, "don't\n\n\nstop"]
    texts += [before + " " * n + after for n in (*range(190, 232), 999, 5003) for before in ("", "x") for after in ("", "word", "(", "\n")]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == text


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "word " * 100_000, "x"), (3, "é", "x"), (None, "a ▁ b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = encode_pieces(docs, model_content()).collect()
    assert [r.exact for r in got] == [None, True, True, True, False]
    assert got[0].pieces is None and got[1].pieces == [] and got[2].n_pieces == len(got[2].pieces) > 100_000
    assert encode_pieces(docs.limit(0), model_content()).collect() == []
