"""Find each query vector's nearest rows by inner product, reading few dimensions of most.

Vectors are dealt to lists around centroids. A query probes the lists nearest to it,
and the sample the centroids were fitted on, which bounds its k-th best score. Within
a list all vectors are turned by one random rotation, so that any first few dimensions
are a fair sample of the whole distance. Columns are read in blocks; after each, a
hypothesis test on the partial distance abandons the candidates that are almost surely
farther than the query's best so far. What is left is scored exactly, in double
precision, on the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkhaus.session import ensure_importable

#: Rows the index is fitted on, at most: those with the smallest hashes of their id.
MAX_FIT_ROWS = 10_000
#: Lists around centroids, at most.
LISTS = 64
#: The list of the rows the index is fitted on. Every query probes it, and so always finds k rows.
SAMPLE = -1
#: Share of the other lists that a query probes.
PROBED = 0.75
#: Dimensions read between two tests.
COLUMNS = 16
#: Standard deviations by which a partial distance must exceed the bound for a candidate to be abandoned.
CERTAINTY = 2.1
#: Vectors, and queries, that meet in one row of the join.
BLOCK_ROWS = 2048
#: Queries handled at once within a block.
SLICE_QUERIES = 256


@dataclass(frozen=True)
class VectorIndex:
    """Centroids, a rotation and a sample, for vectors made equally long by one more dimension.

    With sqrt(radius^2 - |x|^2) appended to every row and 0 to every query, the
    largest inner product is the smallest distance.
    """

    radius: float
    rotation: np.ndarray
    centroids: np.ndarray
    sample_ids: np.ndarray
    sample: np.ndarray

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def turned(self, lifted: np.ndarray) -> np.ndarray:
        return (lifted @ self.rotation).astype(np.float32)

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """Squared distance to each centroid, less the vector's own square."""
        return (self.centroids**2).sum(axis=1) - 2 * lifted @ self.centroids.T


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared.

    Left out are null ids and vectors that are null, all zero or hold a null or
    non-finite component, and those not of the most frequent length.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (length.n if length else 0))


def fit_index(rows: DataFrame, lists: int = LISTS, max_rows: int = MAX_FIT_ROWS, seed: int = 5) -> VectorIndex | None:
    """Fit centroids to a bounded sample of the usable rows; nothing for an empty table."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("norm")).first()
    if not size.n:
        return None
    radius = float(np.sqrt(size.norm))
    spread = F.xxhash64("vec_id")
    # The smallest hashes lie below twice their share of the range, so each task sends few rows.
    highest = min(2**63 - 1, 2**65 * max_rows // size.n - 2**63)
    sample = rows.where(spread <= highest).orderBy(spread, "vec_id").limit(max_rows).toPandas()
    if len(sample) < min(size.n, max_rows):  # ids repeated so often that their hashes are uneven
        sample = rows.orderBy(spread, "vec_id").limit(max_rows).toPandas()
    vectors = np.array(sample["embedding"].tolist())
    rng = np.random.default_rng(seed)
    width = vectors.shape[1] + 1
    index = VectorIndex(radius, np.linalg.qr(rng.normal(size=(width, width)))[0], np.empty(0), sample["vec_id"].to_numpy(), vectors)
    lifted = index.lifted(vectors)
    centroids = np.unique(lifted, axis=0)
    centroids = rng.permutation(centroids)[:lists]
    for _ in range(12):
        own = ((centroids**2).sum(axis=1) - 2 * lifted @ centroids.T).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, lifted)
        counts = np.bincount(own, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return VectorIndex(radius, index.rotation, centroids, index.sample_ids, vectors)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k best scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    first = np.r_[True, query[order][1:] != query[order][:-1]][: len(order)]
    rank = np.arange(len(order)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    return order[rank < k]


def search_block(index: VectorIndex, query_ids, queries, floors, vec_ids, vectors, k: int) -> tuple[np.ndarray, ...]:
    """Query id, vector id and score of up to ``k`` best vectors for each query.

    ``floors`` holds an inner product that each query's k-th best is known to reach.
    """
    turned = index.turned(index.lifted(vectors))
    found = []
    for start in range(0, len(queries), SLICE_QUERIES):
        part = slice(start, start + SLICE_QUERIES)
        own, ids = queries[part], query_ids[part]
        asked = index.turned(np.column_stack([own, np.zeros(len(own))]))
        bound = np.maximum((own**2).sum(axis=1) + index.radius**2 - 2 * floors[part], 0)
        width = turned.shape[1]
        squares, asked_squares = np.cumsum(turned**2, axis=1), np.cumsum(asked**2, axis=1)
        read = min(COLUMNS, width)
        partial = asked_squares[:, read - 1, None] + squares[None, :, read - 1] - 2 * asked[:, :read] @ turned[:, :read].T

        def limit(read: int) -> np.ndarray:
            return bound * (1 + 1e-5) * read / width * (1 + CERTAINTY * (read < width) / np.sqrt(read)) ** 2 + 1e-5 * index.radius**2

        query, vector = np.nonzero(partial <= limit(read)[:, None])
        partial = partial[query, vector]
        while read < width and len(query):
            columns = slice(read, min(read + COLUMNS, width))
            partial = partial + ((asked[query, columns] - turned[vector, columns]) ** 2).sum(axis=1)
            read = columns.stop
            near = partial <= limit(read)[query]
            query, vector, partial = query[near], vector[near], partial[near]
        other = ids[query] != vec_ids[vector]
        query, vector = query[other], vector[other]
        score = np.concatenate([(own[query[i : i + 50_000]] * vectors[vector[i : i + 50_000]]).sum(axis=1) for i in range(0, len(query), 50_000)] or [np.empty(0)])
        best = _best(query, vec_ids[vector], score, k)
        found.append((ids[query[best]], vec_ids[vector[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, probed: float = PROBED) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k nearest rows found for each query.

    Both tables hold ``vec_id`` and ``embedding``. A query's own id is no candidate.
    Queries and rows meet in blocks of bounded size, one join row for each pair of
    blocks in a probed list, so no list has to fit one task.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    result = "query_id long, vec_id long, score double"
    rows = usable_vectors(vectors)
    index = fit_index(rows)
    if index is None:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    probes = max(1, int(np.ceil(probed * len(index.centroids))))

    def deal(batches):
        for batch in batches:
            if batch.num_rows:
                own = index.distances(index.lifted(_matrix(batch.column("embedding")))).argmin(axis=1)
                own[np.isin(batch.column("vec_id").to_numpy(), index.sample_ids)] = SAMPLE
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], names=["vec_id", "embedding", "list"])

    def probe(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, SLICE_QUERIES):
                batch = whole.slice(start, SLICE_QUERIES)
                own, ids = _matrix(batch.column("embedding")), batch.column("vec_id").to_numpy()
                distance = index.distances(np.column_stack([own, np.zeros(len(own))]))
                chosen = np.argpartition(distance, probes - 1, axis=1)[:, :probes]
                chosen = np.column_stack([chosen, np.full(len(own), SAMPLE)])
                # The k-th best of the sample bounds the k-th best of all rows.
                scores = np.where(ids[:, None] == index.sample_ids, -np.inf, own @ index.sample.T)
                enough = scores.shape[1] > k
                floor = np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(own), -np.inf)
                floor = np.maximum(floor, -index.radius * np.sqrt((own**2).sum(axis=1)) - 1)
                taken = batch.take(pa.array(np.repeat(np.arange(len(own)), probes + 1)))
                extra = [pa.array(np.repeat(floor, probes + 1)), pa.array(chosen.ravel(), pa.int32())]
                yield pa.RecordBatch.from_arrays([*taken.columns, *extra], names=["vec_id", "embedding", "floor", "list"])

    def blocks(dealt: DataFrame, name: str, *columns: str) -> DataFrame:
        """Rows of a list gathered by BLOCK_ROWS; the number of blocks follows from the list's size."""
        sizes = F.broadcast(dealt.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
        block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block")
        gathered = dealt.join(sizes, "list").groupBy("list", block).agg(F.collect_list(F.struct("vec_id", *columns)).alias(name))
        return gathered.select("list", name)

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                near, asked = (batch.column(name).slice(row, 1).flatten() for name in ("near", "asked"))
                near, asked = (dict(zip([f.name for f in x.type], x.flatten())) for x in (near, asked))
                found = search_block(
                    index, asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), asked["floor"].to_numpy(),
                    near["vec_id"].to_numpy(), _matrix(near["embedding"]), k,
                )
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["query_id", "vec_id", "score"])

    rows = rows.withColumn("vec_id", F.col("vec_id").cast("long"))
    asked = usable_vectors(queries).withColumn("vec_id", F.col("vec_id").cast("long"))
    near = blocks(rows.mapInArrow(deal, "vec_id long, embedding array<double>, list int"), "near", "embedding")
    asked = blocks(asked.mapInArrow(probe, "vec_id long, embedding array<double>, floor double, list int"), "asked", "embedding", "floor")
    found = near.join(asked, "list").select("near", "asked").mapInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
