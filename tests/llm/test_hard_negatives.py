"""Hard negatives against brute force over all pairs."""

import re

import numpy as np
import pytest

from chunkhaus.llm import hard_negatives
from chunkhaus.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, codes string, block int"
ANCHOR = "vec_id % 10 = 0"


def brute_force(rows, positives=5, negatives=10):
    usable = [(i, label, v) for i, label, v, *_ in rows if None not in (i, label, v) and len(v) == 8 and None not in v and np.isfinite(v).all()]
    codes = [[int(np.floor(256 * x)) for x in v] for _, _, v in usable]
    found = set()
    for anchor, own, code in {i: (i, label, c) for (i, label, _), c in zip(usable, codes) if i % 10 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(code, c)), i, label) for (i, label, _), c in zip(usable, codes) if i != anchor)
        best = [(i, -s) for s, i, label in scored if label == own][:positives]
        for positive, score in best:
            hard = [(i, -s) for s, i, label in scored if label != own and 30 * score <= -100 * s <= 90 * score][:negatives]
            found |= {(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(hard, 1)}
    return found


def clustered(n, seed):
    """Vectors around a few centres, some repeated or all zero, and odd ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] * rng.uniform(0.2, 2) + rng.normal(size=8) * 0.1).tolist()) for i in range(n)]
    rows += [(n + i, i % 3, rows[4][2]) for i in range(40)] + [(n + 50, 1, [0.0] * 8)]
    odd = [None, [], [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] * 8, [1.0, 2.0]]
    rows += [(n + 60 + i, 0, v) for i, v in enumerate(odd)] + [(n + 80, None, rows[0][2]), (None, 1, rows[0][2])]
    return [(*row, "c", 1) for row in rows]


@pytest.mark.parametrize("rows_at_once", [8192, 70])
def test_results_equal_brute_force(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", rows_at_once)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", rows_at_once)
    rows = clustered(500, 2)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), ANCHOR)
    assert {tuple(row) for row in found.collect()} == brute_force(rows)


def test_bounds_hold_and_rule_runs_out():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 16)) * 300
    vectors = np.floor(centres[rng.integers(5, size=2000)] + rng.normal(size=(2000, 16)) * 10).astype(np.int64)
    references = hard_negatives.far_directions(vectors, 8)
    runs = hard_negatives.Runs.of(np.arange(2000), np.zeros(2000, int), vectors, references)
    least, most = runs.bounds(vectors[:50], references)
    scores = hard_negatives.inner_products(vectors[:50], runs.vectors)
    run = np.searchsorted(runs.starts, np.arange(2000), "right") - 1
    assert (least[:, run] <= scores).all() and (scores <= most[:, run]).all()
    assert (most < np.partition(scores, -5, axis=1)[:, -5:].min(axis=1)[:, None]).mean() > 0.5


def test_products_beyond_double_precision_stay_exact():
    a = np.array([[2**28 + 1, 3]])
    assert hard_negatives.inner_products(a, a).tolist() == [[(2**28 + 1) ** 2 + 9]]


def test_repeated_anchor_ids_and_empty_tables(spark):
    rows = [(0, 1, [1.0, 0.0]), (0, 0, [1.0, 0.5]), (1, 0, [1.0, 1.0]), (2, 1, [0.5, 0.0]), (3, 0, [0.0, -1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    # The row with the smaller label is the anchor.
    assert [tuple(r) for r in mine_hard_negatives(table, ANCHOR).collect()] == [(0, 1, 1, 2, 98304, 32768)]
    assert mine_hard_negatives(table.limit(0), ANCHOR).count() == 0
    assert mine_hard_negatives(table.where("vec_id > 0"), ANCHOR).count() == 0


def test_copies_of_anchors_do_not_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 5)
    found = mine_hard_negatives(spark.createDataFrame(clustered(500, 2), SCHEMA), ANCHOR)
    copies = [int(last) + 1 for last in re.findall(r"sequence\(0, (\d+)", found._jdf.queryExecution().analyzed().toString())]
    assert copies and max(copies) <= max(24, spark.sparkContext.defaultParallelism)
