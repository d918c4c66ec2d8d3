"""Approximate vector search over cells of similar chunks.

``build_cells`` clusters embeddings with MLlib's k-means under the cosine
distance, writes one centroid per cell, and writes the embedded chunks
partitioned by cell. ``ann_search_many`` sends each request to its ``n_probe``
nearest cells (a top-k search over the centroid table) and scores exactly only
the chunks there: the cell filter prunes whole partitions from the scan, and
each batch of a cell is multiplied only with the queries that probe that cell.

Cosine k-means compares directions, so vectors need no scaling first. It is fitted
on all usable vectors, which are written once so that its rounds read nothing else.

``refresh_cells`` keeps the cells in step with the chunk table: new chunks join the cell
of their nearest centroid, removed ones leave theirs, and a cell that has grown too large
is split in two. Only cells that lose chunks or are split are rewritten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.functions.vectors import QueryBlock, top_k_cosine, usable_vector
from chunkhaus.operators.search import _rank, query_blocks
from chunkhaus.schema import EMBEDDING_DIM, MIN_SIMILARITY, RESULT_LIMIT
from chunkhaus.session import ensure_importable, fresh_folder
from chunkhaus.sources.chunk_table import replace_partitions

CELL_COL = "cell"
#: Chunks in a cell from which it is split.
CELL_ROWS = 1_000_000

_CELL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("category", T.StringType()),
        T.StructField("source_type", T.StringType()),
    ]
)


def build_cells(
    spark: SparkSession,
    chunks: DataFrame,
    n_cells: int,
    cells_path: str,
    centroids_path: str,
    dim: int = EMBEDDING_DIM,
    seed: int = 7,
    max_iter: int = 30,
) -> DataFrame:
    """Cluster usable embeddings into ``n_cells`` cells; returns ``id, cell``."""
    usable = chunks.where(usable_vector("embedding", dim)).select(
        "id", "embedding", "category", "source_type", array_to_vector("embedding").alias("features")
    )
    work = fresh_folder(spark, "cell-vectors")
    usable.write.parquet(work)
    usable = spark.read.parquet(work)
    model = KMeans(
        k=n_cells, distanceMeasure="cosine", seed=seed, maxIter=max_iter, featuresCol="features"
    ).fit(usable.select("features"))
    centers = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    spark.createDataFrame(centers, f"{CELL_COL} int, centroid array<double>").write.parquet(centroids_path)
    assigned = model.setPredictionCol(CELL_COL).transform(usable).drop("features")
    (
        assigned.repartitionByRange(CELL_COL, "id")
        .sortWithinPartitions(CELL_COL, "id")
        .write.partitionBy(CELL_COL)
        .parquet(cells_path)
    )
    return spark.read.parquet(cells_path).select("id", F.col(CELL_COL).cast("int").alias(CELL_COL))


def read_centroids(spark: SparkSession, centroids_path: str) -> DataFrame:
    """The centroid table as chunk-like rows (``id`` = cell, ``embedding``).

    A row without a centroid retires its cell.
    """
    table = spark.read.parquet(centroids_path)
    retired = table.where("centroid IS NULL").select(CELL_COL)
    return table.join(retired, CELL_COL, "left_anti").select(
        F.col(CELL_COL).cast("long").alias("id"), F.col("centroid").alias("embedding")
    )


def read_cells(spark: SparkSession, cells_path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*_CELL_SCHEMA.fields, T.StructField(CELL_COL, T.IntegerType())])).parquet(cells_path)


def _with_nearest_cell(vectors: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the cell whose centroid has the direction nearest to each vector's.

    All centroids go to every task, as they do while k-means is fitted.
    """
    ensure_importable(vectors.sparkSession)
    rows = centroids.orderBy("id").collect()
    cells = np.array([row.id for row in rows], np.int32)
    centers = np.array([row.embedding for row in rows])
    centers /= np.maximum(np.linalg.norm(centers, axis=1), 1e-300)[:, None]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, centers.shape[1])
            nearest = (own @ centers.T).argmax(axis=1) if batch.num_rows else np.empty(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[nearest])], names=[*batch.schema.names, CELL_COL])

    schema = T.StructType([*vectors.schema.fields, T.StructField(CELL_COL, T.IntegerType())])
    return vectors.mapInArrow(assign, schema)


def _write_cells(spark: SparkSession, rows: DataFrame, cells_path: str, touched: set[int]) -> None:
    """Replace the touched cells by ``rows``; those without rows are dropped."""
    work = fresh_folder(spark, "cells")
    rows.write.parquet(work)
    after = spark.read.parquet(work)
    filled = {row[CELL_COL] for row in after.select(CELL_COL).distinct().collect()}
    after = after.repartitionByRange(CELL_COL, "id").sortWithinPartitions(CELL_COL, "id")
    replace_partitions(spark, cells_path, after if filled else None, [str(cell) for cell in sorted(touched - filled)], _CELL_SCHEMA, CELL_COL)


def _split_cell(spark: SparkSession, cell: int, new: int, cells_path: str, centroids_path: str, seed: int) -> None:
    """Deal a cell's chunks to the cells ``new`` and ``new + 1``.

    The new centroids come first and the old one goes last, so a split that stops midway
    leaves every chunk in a cell with a centroid.
    """
    rows = read_cells(spark, cells_path).where(F.col(CELL_COL) == cell).drop(CELL_COL)
    features = rows.withColumn("features", array_to_vector("embedding"))
    model = KMeans(k=2, distanceMeasure="cosine", seed=seed, featuresCol="features", predictionCol=CELL_COL).fit(features)
    halves = model.transform(features).drop("features").withColumn(CELL_COL, F.col(CELL_COL) + new)
    centers = [(new + i, [float(x) for x in center]) for i, center in enumerate(model.clusterCenters())]
    note = lambda rows: spark.createDataFrame(rows, f"{CELL_COL} int, centroid array<double>").write.mode("append").parquet(centroids_path)
    note(centers)
    _write_cells(spark, halves, cells_path, {cell})
    note([(cell, None)])


def refresh_cells(
    spark: SparkSession,
    chunks: DataFrame,
    cells_path: str,
    centroids_path: str,
    cell_rows: int = CELL_ROWS,
    dim: int = EMBEDDING_DIM,
    seed: int = 7,
) -> DataFrame:
    """Bring the cells up to date with ``chunks``; returns ``id, cell``.

    Chunks are compared by id, so a chunk that takes a new vector needs a new id or a
    rebuild. A cell whose chunks are all alike cannot be split and stays large.
    """
    usable = chunks.where(usable_vector("embedding", dim)).select(*_CELL_SCHEMA.names)
    known = read_cells(spark, cells_path)
    work = fresh_folder(spark, "cell-changes")
    known.select("id", CELL_COL).join(usable.select("id"), "id", "left_anti").write.parquet(f"{work}/gone")
    _with_nearest_cell(usable.join(known.select("id"), "id", "left_anti"), read_centroids(spark, centroids_path)).write.parquet(f"{work}/new")
    gone, new = spark.read.parquet(f"{work}/gone"), spark.read.parquet(f"{work}/new")

    shrunk = {row[CELL_COL] for row in gone.select(CELL_COL).distinct().collect()}
    if shrunk:
        _write_cells(spark, known.where(F.col(CELL_COL).isin(sorted(shrunk))).join(gone.select("id"), "id", "left_anti"), cells_path, shrunk)
    new.repartitionByRange(CELL_COL, "id").sortWithinPartitions(CELL_COL, "id").write.mode("append").partitionBy(CELL_COL).parquet(cells_path)

    next_cell = spark.read.parquet(centroids_path).agg(F.max(CELL_COL)).first()[0] + 1
    stuck: set[int] = set()
    while large := [r[CELL_COL] for r in read_cells(spark, cells_path).groupBy(CELL_COL).count().where(F.col("count") > cell_rows).collect() if r[CELL_COL] not in stuck]:
        for cell in large:
            before = read_cells(spark, cells_path).where(F.col(CELL_COL) == cell)
            if before.agg(F.count_distinct("embedding")).first()[0] < 2:
                stuck.add(cell)
                continue
            _split_cell(spark, cell, next_cell, cells_path, centroids_path, seed)
            next_cell += 2
    return read_cells(spark, cells_path).select("id", F.col(CELL_COL).cast("int").alias(CELL_COL))


def route_queries(
    spark: SparkSession, ids, vecs, centroids_path: str, n_probe: int, dim: int
) -> dict[int, list[int]]:
    """For one block of queries: cell -> positions of the queries that probe it.

    Routing is itself a top-k cosine search, over the centroid table, so the
    centroids never pass through the driver; only ``n_probe`` cells per query come
    back.
    """
    block = QueryBlock.build(ids, vecs)
    nearest = _rank(
        top_k_cosine(read_centroids(spark, centroids_path), block, n_probe, None, (), dim), "similarity", n_probe
    )
    position = {int(q): i for i, q in enumerate(ids)}
    cells: dict[int, list[int]] = {}
    for row in nearest.select("query_id", "id").collect():
        cells.setdefault(int(row.id), []).append(position[int(row.query_id)])
    return cells


def ann_search_many(
    spark: SparkSession,
    requests: DataFrame,
    cells_path: str,
    centroids_path: str,
    n_probe: int = 4,
    result_limit: int = RESULT_LIMIT,
    min_similarity: float = MIN_SIMILARITY,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Approximate semantic search: ``query_id, position, id, similarity``."""
    cells = read_cells(spark, cells_path)
    usable = requests.where(usable_vector("query_embedding", dim))
    filters = {"category": "filter_category", "source_type": "filter_source_type"}
    parts = []
    for ids, vecs, fvals in query_blocks(usable, list(filters.values())):
        probes = route_queries(spark, ids, vecs, centroids_path, n_probe, dim)
        block = QueryBlock.build(ids, vecs, {c: fvals[r] for c, r in filters.items()}, cells=probes)
        scan = cells.where(F.col(CELL_COL).isin(sorted(probes)))
        parts.append(top_k_cosine(scan, block, result_limit, min_similarity, (), dim, cell_col=CELL_COL))
    if not parts:
        schema = T.StructType(
            [
                T.StructField("query_id", T.LongType()),
                T.StructField("id", T.LongType()),
                T.StructField("similarity", T.DoubleType()),
            ]
        )
        return spark.createDataFrame([], schema).withColumn("position", F.lit(1))
    hits = parts[0]
    for p in parts[1:]:
        hits = hits.unionByName(p)
    return _rank(hits, "similarity", result_limit).select("query_id", "position", "id", "similarity")
