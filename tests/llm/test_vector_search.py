"""Nearest vectors against brute force."""

import numpy as np
import pytest

from chunkhaus.llm import vector_search
from chunkhaus.llm.vector_search import nearest_vectors


def exact(rows, ids, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 12}
    out = {}
    for i in ids & usable.keys():
        scores = sorted((-(usable[i] * v).sum(), j) for j, v in usable.items() if j != i)
        out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def vectors(n, seed):
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.normal(size=12) * rng.uniform(0.5, 2)).tolist()) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(30)]  # ties
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12, [1.0, 2.0]]
    return rows + [(n + 40 + i, v) for i, v in enumerate(odd)]


@pytest.mark.parametrize("fit_rows", [10_000, 200])
def test_found_rows_equal_brute_force(spark, monkeypatch, fit_rows):
    monkeypatch.setattr(vector_search.fit_index, "__defaults__", (16, fit_rows, 5))
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    rows = vectors(1500, 1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect()
    wanted = exact(rows, {i for i, _ in rows if i % 20 == 0}, 10)
    own = {i: [(r.vec_id, r.score) for r in found if r.query_id == i] for i in wanted}
    assert len(found) == 10 * len(wanted)
    assert all([r.rank for r in found if r.query_id == i] == list(range(1, 11)) for i in wanted)
    if fit_rows > len(rows):
        assert {i: [j for j, _ in x] for i, x in own.items()} == {i: [j for j, _ in x] for i, x in wanted.items()}
    assert sum(len(set(own[i]) & set(wanted[i])) for i in wanted) >= 0.9 * len(found)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 0")).collect()] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_the_sample_is_full_and_the_same_for_any_layout(spark):
    table = spark.range(500).selectExpr("id AS vec_id", "array(1D + id, 2D) AS embedding")
    samples = [vector_search.fit_index(table.repartition(n), max_rows=20).sample_ids.tolist() for n in (1, 7)]
    assert samples[0] == samples[1] and len(set(samples[0])) == 20
    repeated = table.selectExpr("7L AS vec_id", "embedding")
    assert vector_search.fit_index(repeated, max_rows=20).sample_ids.tolist() == [7] * 20
