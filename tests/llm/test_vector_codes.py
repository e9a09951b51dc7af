"""Vector codes against rounds that compare every part with every entry."""

import numpy as np
import pytest

from pvfleet.llm import vector_codes
from pvfleet.llm.vector_codes import compress_vectors, nearest, reassign

SCHEMA = "vec_id long, embedding array<float>, label int, codes int"


def brute_force(rows, parts, entries, rounds):
    kept = sorted((i, [int(np.floor(x * 1024)) for x in v]) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all())
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def best(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for i in cut:
                members.setdefault(best(p, cut[i][p])[1], []).append(cut[i][p])
            for k, xs in members.items():
                books[p][k] = tuple(sum(c) // len(xs) for c in zip(*xs))
    found = {i: [best(p, cut[i][p]) for p in range(parts)] for i in cut}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_equals_full_comparison(spark):
    rng = np.random.default_rng(4)
    rows = [(k, np.float32(rng.standard_normal(8) * 0.2 + k % 3).tolist(), k % 4 or None, 1) for k in range(300)]
    rows += [(400 + k, rows[5][1], 1, 1) for k in range(50)]
    rows += [(500, None, 1, 1), (501, [], 1, 1), (502, [1.0, None] * 4, 1, 1), (503, [float("nan")] * 8, 1, 1), (504, [float("inf")] * 8, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    codes, books = compress_vectors(docs, parts=4, entries=16, rounds=4)
    expected, expected_books = brute_force(rows, 4, 16, 4)
    assert {r.vec_id: (r.codes, r.error) for r in codes.collect()} == expected
    assert books.tolist() == [[list(e) for e in b] for b in expected_books]


def test_bounds_never_change_a_result_and_save_comparisons(monkeypatch):
    rng = np.random.default_rng(1)
    parts = rng.integers(-50, 50, (500, 3)) + rng.integers(0, 6, (500, 1)) * 400
    history = [parts[:20].copy()]
    codes, rounds, bounds = np.zeros(500, np.int64), np.zeros(500, np.int64), np.full(500, -np.inf)
    scanned = []
    monkeypatch.setattr(vector_codes, "nearest", lambda x, e: scanned.append(len(x)) or nearest(x, e))
    for _ in range(8):
        squares = reassign(parts, history, codes, rounds, bounds)
        every = ((parts[:, None] - history[-1]) ** 2).sum(2)
        assert (codes == every.argmin(1)).all() and (squares == every.min(1)).all()
        history.append(np.array([parts[codes == k].sum(0) // max(1, (codes == k).sum()) for k in range(20)]))
    assert scanned[0] == 500 and sum(scanned[1:]) < 7 * 500 * 0.8


def test_equal_distances_take_the_lower_index():
    codes, squares, second = nearest(np.array([[0, 0]]), np.array([[3, 4], [5, 0], [0, -5]]))
    assert (codes[0], squares[0], second[0]) == (0, 25, 5.0)


def test_large_components_are_exact():
    x = np.array([[60_000_000, 1]])
    assert nearest(x, np.array([[-60_000_000, 0], [-60_000_000, 1]]))[:2] == ([1], [120_000_000**2])


def test_few_rows_odd_lengths_and_repeated_ids(spark):
    rows = [(1, [0.5] * 6, 1, 1), (1, [0.5] * 6, 1, 1), (None, [0.25] * 6, None, 1), (2, [0.5] * 3, 1, 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    # Six components fill three parts; the fourth is all zeros, and so are its entries.
    assert sorted((r.vec_id or 0, r.codes, r.error) for r in codes.collect()) == [(0, [2, 2, 2, 0], 0), (1, [0] * 4, 0), (1, [0] * 4, 0)]
    assert books.shape == (4, 3, 2)


def test_a_null_id_comes_last_and_other_columns_are_ignored(spark):
    rows = [(None, [0.25] * 4, None, 1), (2, [0.5] * 4, 1, 1)]
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books[0].tolist() == [[512], [256]]
    assert codes.columns == ["vec_id", "label", "codes", "error"]


def test_an_empty_table_gives_nothing(spark):
    codes, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.collect() == [] and books.size == 0


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e30] * 4, 1, 1)], SCHEMA))
