"""The vector linker against all cosines."""

import numpy as np

from pvfleet.llm.vector_links import BLOCK, link_vectors, tables_for
from tests.llm.groups import least_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, cosine):
    links = {i: 0 for i, _, _ in rows}
    pairs = []
    good = [(i, np.array(v, np.float64), k) for i, v, k in rows if v and k is not None and None not in v]
    good = [(i, v / np.linalg.norm(v), k) for i, v, k in good if np.isfinite(v).all() and v.any()]
    for n, (i, v, k) in enumerate(good):
        for j, w, m in good[:n]:
            if k == m and len(v) == len(w) and v @ w >= cosine:
                links[i] += 1
                links[j] += 1
                pairs.append((i, j))
    component = least_reachable([r[0] for r in rows], pairs)
    return {i: (links[i], component[i], component[i] == i) for i in links}


def test_equals_all_cosines(spark):
    rng = np.random.default_rng(2)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [1.0, None] * 4, 1), (3, [float("nan")] * 8, 1), (4, [float("inf")] * 8, 1)]
    rows += [(5, [1.0] * 8, None), (6, [1.0] * 8, 1), (7, [2.0] * 8, 1), (8, [1.0] * 8, 2), (9, [], 1), (10, [1.0] * 4, 1)]
    centres = rng.standard_normal((5, 8))
    for k in range(11, 11 + 2 * BLOCK):
        near = centres[0 if k % 2 else k % 5] + rng.standard_normal(8) * 0.25
        rows.append((k, np.float32(near).tolist(), k % 3 % 2))
    rows += [(5000 + k, rows[20][1], rows[20][2]) for k in range(40)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = brute_force(rows, 0.93)
    found = sum(v[0] for v in got.values()) / sum(v[0] for v in expected.values())
    assert 0.995 <= found <= 1
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert {i: v[1:] for i, v in got.items()} == {i: v[1:] for i, v in expected.items()}


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_more_rows_need_more_planes_and_tables():
    small, large = tables_for(1000, 0.93), tables_for(10**9, 0.93)
    assert small[0] < large[0] < 64 and small[1] < large[1] < 200
