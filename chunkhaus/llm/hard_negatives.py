"""Mine hard negatives: rows of another label that score almost as high as an anchor's best positives.

Scores are inner products of vectors in whole numbers. Every vector is stored with its
angles to a few reference directions. By the triangle inequality they give an interval
for the angle between two vectors and, times both norms, bounds of their score. Rows
with like angles stand together in short runs, and a run is scored only if its bounds
overlap the window of scores that an anchor asks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkhaus.session import ensure_importable

#: Reference directions, chosen far apart among so many rows at most.
REFERENCES, SAMPLE_ROWS = 32, 2000
#: Vectors scored at once, and anchors that a task holds.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 32768
#: Anchors, or windows of anchors, scored at once.
SLICE_ANCHORS = 256
#: Shares that many vectors are dealt to at least.
LEAST_SHARES = 24
#: Results sent back at once.
MAX_RESULTS = 100_000
#: Vectors in a run, which have one label.
RUN_ROWS = 64
#: More than the rounding of any stored angle.
ROUNDING = 1e-7
#: Whole numbers below this are exact in double precision.
EXACT = 2.0**53

_NO_SCORE = np.iinfo(np.int64).min


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(axis=1))


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole-number vectors, exact while they fit 64 bits."""
    if _norms(a).max(initial=0) * _norms(b).max(initial=0) < EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def far_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors, each the farthest from those before it."""
    norms = _norms(vectors)
    units = vectors[norms > 0] / norms[norms > 0, None]
    chosen, nearest = [], np.full(len(units), -2.0)
    while len(chosen) < min(count, len(units)):
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """The angle of each vector to each reference; a right one for a vector of zeros."""
    norms = _norms(vectors)
    return np.arccos(np.clip(vectors @ references.T / np.where(norms > 0, norms, 1)[:, None], -1, 1))


@dataclass(frozen=True)
class Runs:
    """Vectors in an order that puts those with one label and like angles together."""

    vec_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    angles: tuple[np.ndarray, np.ndarray]
    norms: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, vec_ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, references: np.ndarray) -> Runs:
        own = angles(vectors, references)
        nearest = own.argmin(axis=1) if own.size else np.zeros(len(own), int)
        order = np.lexsort((vec_ids, own.min(axis=1, initial=np.pi), nearest, labels))
        vec_ids, labels, vectors, own = vec_ids[order], labels[order], vectors[order], own[order]
        first = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
        place = np.arange(len(labels)) - np.repeat(first, np.diff([*first, len(labels)]))
        starts, norms = np.flatnonzero(place % RUN_ROWS == 0), _norms(vectors)
        both = lambda values: (np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts))
        return cls(vec_ids, labels, vectors, starts, both(own), both(norms))

    def bounds(self, anchors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest score that each run (column) can hold for each anchor (row)."""
        least = np.zeros((len(anchors), len(self.starts)))
        most = np.full(least.shape, np.pi)
        low, high = self.angles
        for i, own in enumerate(angles(anchors, references).T):
            own = own[:, None]
            least = np.maximum(least, np.maximum(own - high[:, i], low[:, i] - own))
            most = np.minimum(most, np.minimum(own + high[:, i], 2 * np.pi - own - low[:, i]))
        highest, lowest = np.cos(np.maximum(least - ROUNDING, 0)), np.cos(np.minimum(most + ROUNDING, np.pi))
        short, long = self.norms
        length = _norms(anchors)[:, None]
        highest *= length * np.where(highest > 0, long, short)
        lowest *= length * np.where(lowest > 0, short, long)
        margin = 1 + 1e-9 * length * long
        return lowest - margin, highest + margin

    def scores(self, anchors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Scores of all vectors of the wanted runs (a column of booleans for each); the others have none."""
        scores = np.full((len(anchors), len(self.vec_ids)), _NO_SCORE)
        ends = [*self.starts[1:], len(self.vec_ids)]
        for run in np.flatnonzero(wanted.any(axis=0)).tolist():
            rows, part = np.flatnonzero(wanted[:, run]), slice(self.starts[run], ends[run])
            scores[rows, part] = inner_products(anchors[rows], self.vectors[part])
        return scores


def _kth(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest value of each row, or the least there can be."""
    lowest = -np.inf if values.dtype == float else _NO_SCORE
    return np.partition(values, -k, axis=1)[:, -k] if values.shape[1] >= k else np.full(len(values), lowest)


def _best(scores: np.ndarray, vec_ids: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores of at least its ``floor``, ties to the smaller id."""
    floor = np.maximum(floor, _NO_SCORE + 1)
    found = scores >= floor[:, None]
    many = np.count_nonzero(found, axis=1) > 4 * k
    found[many] &= scores[many] >= _kth(scores[many], k)[:, None]
    row, column = np.nonzero(found)
    order = np.lexsort((vec_ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _without_anchor(runs: Runs, anchors: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the vectors with its own id, and the runs without any."""
    own = anchors["vec_id"][:, None] == runs.vec_ids
    return own, ~np.logical_or.reduceat(own, runs.starts, axis=1)


def best_positives(runs: Runs, anchors: dict[str, np.ndarray], references: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """The ``k`` highest-scoring vectors with each anchor's label."""
    same = anchors["label"][:, None] == runs.labels[runs.starts]
    least, most = runs.bounds(anchors["codes"], references)
    own, others = _without_anchor(runs, anchors)
    # Every run holds a vector, so k of them reach the k-th highest of their least scores.
    known = _kth(np.where(same & others, least, -np.inf), k)
    scores = runs.scores(anchors["codes"], same & (most >= known[:, None]))
    scores[own] = _NO_SCORE
    row, column = _best(scores, runs.vec_ids, k, anchors["floor"])
    return {"list": anchors["list"][row], "anchor_id": anchors["vec_id"][row], "positive_id": runs.vec_ids[column], "positive_score": scores[row, column]}


def best_negatives(runs: Runs, anchors: dict[str, np.ndarray], references: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """The ``k`` highest-scoring vectors of other labels whose scores lie between ``low`` and ``high``."""
    other = anchors["label"][:, None] != runs.labels[runs.starts]
    # The windows of one anchor stand together and share its scores.
    first = np.flatnonzero(np.r_[True, anchors["vec_id"][1:] != anchors["vec_id"][:-1]])
    codes, anchor = anchors["codes"][first], np.repeat(np.arange(len(first)), np.diff([*first, len(anchors["vec_id"])]))
    least, most = (bound[anchor] for bound in runs.bounds(codes, references))
    low, high = anchors["low"][:, None], anchors["high"][:, None]
    own, others = _without_anchor(runs, anchors)
    inside = other & others & (least >= low) & (most <= high)
    known = np.maximum(_kth(np.where(inside, least, -np.inf), k)[:, None], low)
    wanted = np.logical_or.reduceat(other & (most >= known) & (least <= high), first, axis=0)
    scores = runs.scores(codes, wanted)[anchor]
    scores[(scores < low) | (scores > high) | own] = _NO_SCORE
    row, column = _best(scores, runs.vec_ids, k, anchors["floor"])
    found = {name: anchors[name][row] for name in ("positive_id", "positive_score")}
    return {"list": anchors["list"][row], "anchor_id": anchors["vec_id"][row], **found, "negative_id": runs.vec_ids[column], "negative_score": scores[row, column]}


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.Table]]:
    """The sorted rows of a task: each share's anchors in one table, then its vectors in tables of BLOCK_ROWS and more."""
    pending, current = [], None
    for batch in batches:
        keys = 2 * batch.column("share").to_numpy() + batch.column("is_candidate").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]).tolist() if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if pending and keys[start] != current:
                yield current // 2, bool(current % 2), pa.Table.from_batches(pending)
                pending = []
            current = int(keys[start])
            pending.append(batch.slice(start, end - start))
            if current % 2 and sum(map(len, pending)) >= BLOCK_ROWS:
                yield current // 2, True, pa.Table.from_batches(pending)
                pending = []
    if pending:
        yield current // 2, bool(current % 2), pa.Table.from_batches(pending)


def _merged(parts: list[dict[str, np.ndarray]], k: int, floor: np.ndarray) -> dict[str, np.ndarray]:
    """The ``k`` best of each list; the last two columns are a vector's id and score.

    ``floor`` is set to the score that a vector needs to enter a list that is full.
    """
    rows = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    *_, vec_id, score = rows
    order = np.lexsort((rows[vec_id], -rows[score], rows["list"]))
    rows = {name: values[order] for name, values in rows.items()}
    place = np.arange(len(order)) - np.searchsorted(rows["list"], rows["list"])
    floor[rows["list"][place == k - 1]] = rows[score][place == k - 1]
    return {name: values[place < k] for name, values in rows.items()}


def _anchors_of(table: pa.Table) -> dict[str, np.ndarray]:
    """An anchor's values, once for each of its windows."""
    columns = {name: table.column(name).combine_chunks() for name in ("vec_id", "label", "codes", "windows")}
    windows = columns.pop("windows")
    times = windows.value_lengths().to_numpy()
    values = {name: _matrix(column) if name == "codes" else column.to_numpy() for name, column in columns.items()}
    flat = windows.flatten()
    anchors = {name: np.repeat(value, times, axis=0) for name, value in values.items()}
    anchors |= {field.name: flat.field(i).to_numpy(zero_copy_only=False) for i, field in enumerate(flat.type)}
    ids = np.column_stack([anchors["vec_id"], anchors.get("positive_id", anchors["vec_id"])])
    return anchors | {"list": np.unique(ids, axis=0, return_inverse=True)[1].ravel()}


def _meet(rows: DataFrame, n: int, anchors: DataFrame, groups: int, references: np.ndarray, search: Callable, k: int, result: str) -> DataFrame:
    """The ``k`` best that ``search`` finds for every anchor in every share of the ``n`` rows.

    ``anchors`` have ``windows``, an array of what is asked for. A share's rows stream past a
    group of anchors in one task, which keeps the best only. There are as many shares as tasks
    can run at once, so that copies of anchors and results don't grow with the square of the rows.
    """
    shares = min(-(-n // BLOCK_ROWS), max(LEAST_SHARES, rows.sparkSession.sparkContext.defaultParallelism))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    near = rows.select("*", dealt(shares).alias("_share"), every(groups).alias("_group"), F.lit(True).alias("is_candidate"))
    asked = anchors.select("*", every(shares).alias("_share"), dealt(groups).alias("_group"), F.lit(False).alias("is_candidate"))
    both = near.unionByName(asked, allowMissingColumns=True).withColumn("share", F.col("_share") * groups + F.col("_group"))
    both = both.drop("_share", "_group").repartitionById(shares * groups, F.col("share")).sortWithinPartitions("share", "is_candidate")
    types = [kind.split(" ")[0] for kind in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, asking, best, floor = None, None, None, None
        for share, is_candidate, table in _stretches(batches):
            if not is_candidate:
                if best:
                    yield from pa.table({name: best[name] for name in types}).to_batches(MAX_RESULTS)
                own, asking, best = _anchors_of(table), share, None
                floor = np.full(len(own["list"]), _NO_SCORE)
            elif share == asking:
                for first in range(0, len(table), BLOCK_ROWS):
                    part = table.slice(first, BLOCK_ROWS)
                    values = {name: part.column(name).combine_chunks() for name in ("vec_id", "label", "codes")}
                    runs = Runs.of(values["vec_id"].to_numpy(), values["label"].to_numpy(), _matrix(values["codes"]), references)
                    found, own["floor"] = [best] if best else [], floor[own["list"]]
                    for start in range(0, len(own["vec_id"]), SLICE_ANCHORS):
                        found.append(search(runs, {name: value[start : start + SLICE_ANCHORS] for name, value in own.items()}, references, k))
                    best = _merged(found, k, floor)
        if best:
            yield from pa.table({name: best[name] for name in types}).to_batches(MAX_RESULTS)

    return both.mapInArrow(run, result)


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``codes``: floor(``scale`` * x) of every component x."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    codes = F.transform(x, lambda x: F.floor(x * scale).cast("long"))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), codes.alias("codes"))


def mine_hard_negatives(
    vectors: DataFrame, anchor: str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256
) -> DataFrame:
    """The hardest admissible negatives for each anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor`` is a
    condition on ``vec_id`` that holds for anchors. Positives are the anchor's highest-scoring rows
    with its label, negatives those of other labels that score from ``least`` to
    ``most`` hundredths of the positive's score. Equal scores are ordered by
    ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if a value or a component is null, a component is not finite, or
    the vector has not the most frequent length. Of rows that repeat an anchor's id,
    the one with the smallest label and vector is the anchor and none is a candidate
    for it. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    result = "anchor_id long, positive_id long, positive_score long"
    rows = usable_vectors(vectors, scale)
    sizes = rows.groupBy(F.size("codes").alias("width")).agg(F.count("*").alias("n"), F.count_if(F.expr(anchor)).alias("anchors"))
    size = sizes.where("width > 0").orderBy(F.desc("n"), "width").first()
    if not size or not size.anchors:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("codes") == size.width)
    # Any directions give right results, so any rows will do.
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, size.n // (2 * SAMPLE_ROWS)))) == 0).limit(SAMPLE_ROWS)
    references = far_directions(np.array([row.codes for row in some.select("codes").collect()]).reshape(-1, size.width), REFERENCES)
    asked = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "codes")).alias("own")).select("vec_id", "own.*")
    groups = -(-size.anchors // BLOCK_ANCHORS)

    def ranked(found: DataFrame, by: list[str], score: str, vec_id: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), vec_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    once = F.array(F.struct(F.lit(True).alias("asked")))
    found = _meet(rows, size.n, asked.withColumn("windows", once), groups, references, best_positives, positives, result)
    best = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank")
    hundredth = lambda value: F.expr(f"({value} - pmod({value}, 100L)) div 100")  # rounded down
    low, high = -hundredth(f"(-{least} * positive_score)"), hundredth(f"({most} * positive_score)")
    window = F.struct("positive_id", "positive_score", low.alias("low"), high.alias("high"))
    windows = best.where(low <= high).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    result = f"{result}, negative_id long, negative_score long"
    found = _meet(rows, size.n, asked.join(windows, "vec_id"), groups, references, best_negatives, negatives, result)
    final = ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return final.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
