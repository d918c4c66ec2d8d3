"""Cosine similarity: native predicates and a per-partition top-k kernel.

Spark has no dot product for arrays, so scoring runs as an Arrow batch function
over the chunk scan: each batch becomes a float64 matrix and is multiplied with
a broadcast block of query vectors. Only each query's best rows of a partition
leave the task, so the shuffle that follows carries
``queries x partitions x k`` rows at most, never query-chunk pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.schema import EMBEDDING_DIM
from chunkhaus.session import ensure_importable

# Queries scored per pass over the chunks; 4096 x 1024 doubles is 32 MiB.
QUERY_BLOCK = 4096
# Chunk rows scored at once, at most, and the similarities (8 MiB of doubles) that they may have.
ROW_SLICE, SIMILARITIES = 1024, 1 << 20
# Result rows sent back at once.
OUTPUT_ROWS = 4096


def _slices(batches: Iterator[pa.RecordBatch], queries: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, min(ROW_SLICE, SIMILARITIES // max(queries, 1)))
    for batch in batches:
        for offset in range(0, batch.num_rows, rows):
            yield batch.slice(offset, rows)


def usable_vector(col: Column | str, dim: int = EMBEDDING_DIM) -> Column:
    """Not NULL, exactly ``dim`` elements, none NULL, not all zero."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        c.isNotNull()
        & (F.size(c) == dim)
        & F.forall(c, lambda x: x.isNotNull())
        & F.exists(c, lambda x: x != 0)
    )


def cosine_sql(a: str, b: str) -> str:
    """SQL for the cosine of two equal-length arrays, computed in double."""

    def dot(x: str, y: str) -> str:
        return (
            f"aggregate(zip_with({x}, {y}, (u, v) -> CAST(u AS DOUBLE) * CAST(v AS DOUBLE)), "
            f"0D, (s, z) -> s + z)"
        )

    return f"try_divide({dot(a, b)}, sqrt({dot(a, a)} * {dot(b, b)}))"


@dataclass
class QueryBlock:
    """Query vectors scored in one pass, with their optional exact-match filters."""

    query_ids: np.ndarray
    vectors: np.ndarray  # (m, dim) float64, rows scaled to unit length
    filters: dict[str, list]  # chunk column -> per-query value or None
    cells: dict | None = None  # cell id -> indices of the queries that may read it

    @staticmethod
    def build(query_ids, vectors, filters=None, cells=None) -> "QueryBlock":
        q = np.asarray(vectors, dtype=np.float64).reshape(len(query_ids), -1)
        norms = np.sqrt(np.einsum("ij,ij->i", q, q))
        keep = np.isfinite(norms) & (norms > 0)
        q = q[keep] / norms[keep, None]
        ids = np.asarray(query_ids, dtype=np.int64)[keep]
        kept_filters = {
            k: [v for v, ok in zip(vals, keep) if ok] for k, vals in (filters or {}).items()
        }
        kept_cells = None
        if cells is not None:
            # Re-index the per-cell query lists to the kept queries.
            new_index = np.cumsum(keep) - 1
            kept_cells = {
                c: new_index[qs[keep[qs]]] for c, qs in ((c, np.asarray(v, dtype=np.int64)) for c, v in cells.items())
            }
        return QueryBlock(ids, q, kept_filters, kept_cells)


def _embedding_matrix(emb: pa.ListArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a finite, non-zero vector of ``dim`` elements, as (indices, matrix)."""
    lengths = pc.fill_null(pc.list_value_length(emb), 0).to_numpy(zero_copy_only=False)
    rows = np.nonzero(lengths == dim)[0]
    if len(rows) == 0:
        return rows, np.zeros((0, dim))
    sub = emb.take(pa.array(rows))
    vals = pc.list_flatten(sub).to_numpy(zero_copy_only=False).astype(np.float64)
    mat = vals.reshape(len(rows), dim)
    norms = np.sqrt(np.einsum("ij,ij->i", mat, mat))
    ok = np.isfinite(norms) & (norms > 0)
    return rows[ok], mat[ok] / norms[ok, None]


def _best_per_query(table: pa.Table, k: int | None) -> pa.Table:
    """Keep each query's k rows of highest similarity, ties to the smaller id."""
    if k is None or table.num_rows == 0:
        return table
    order = pc.sort_indices(
        table, sort_keys=[("_q", "ascending"), ("similarity", "descending"), ("id", "ascending")]
    )
    table = table.take(order)
    q = table.column("_q").to_numpy()
    starts = np.r_[0, np.nonzero(np.diff(q))[0] + 1]
    group_start = np.repeat(starts, np.diff(np.r_[starts, len(q)]))
    rank = np.arange(len(q)) - group_start
    return table.filter(pa.array(rank < k))


def top_k_cosine(
    chunks: DataFrame,
    block: QueryBlock,
    k: int | None,
    min_similarity: float | None,
    payload: Sequence[str] = (),
    dim: int = EMBEDDING_DIM,
    cell_col: str | None = None,
) -> DataFrame:
    """Per query of ``block``: the chunks of highest cosine similarity.

    Returns ``query_id, id, similarity`` plus ``payload`` columns, at most ``k``
    rows per query per partition (all rows when ``k`` is None) with similarity of
    at least ``min_similarity`` (no threshold when None). Chunks need a usable
    ``embedding`` of ``dim`` elements. The caller finishes the global top-k.
    """
    spark = chunks.sparkSession
    ensure_importable(spark)
    filter_cols = list(block.filters)
    extra = [c for c in filter_cols + ([cell_col] if cell_col else []) if c not in payload]
    cols = ["id", "embedding", *payload, *extra]
    src = chunks.select(*cols)
    out_fields = [
        T.StructField("query_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ] + [src.schema[c] for c in payload]
    out_schema = T.StructType(out_fields)
    bc = spark.sparkContext.broadcast(block)
    payload = list(payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blk: QueryBlock = bc.value
        m = len(blk.query_ids)
        # The best (query, chunk) pairs so far; a chunk's own columns are held once for all its queries.
        best, held = None, None
        # What a chunk must reach to be among a query's k best.
        floor = np.full(m, -np.inf)

        def output(pairs: pa.Table, found: pa.Table) -> Iterator[pa.RecordBatch]:
            for start in range(0, pairs.num_rows, OUTPUT_ROWS):
                part = pairs.slice(start, OUTPUT_ROWS)
                columns = found.take(part.column("_row"))
                query_ids = pa.array(blk.query_ids[part.column("_q").to_numpy()])
                out = [query_ids, part.column("id"), part.column("similarity"), *(columns.column(c) for c in payload)]
                yield from pa.table(out, names=["query_id", "id", "similarity", *payload]).to_batches()

        for batch in _slices(batches, m):
            if m == 0 or batch.num_rows == 0:
                continue
            rows, mat = _embedding_matrix(batch.column("embedding"), dim)
            if len(rows) == 0:
                continue
            if blk.cells is None:
                sims = mat @ blk.vectors.T  # (rows, queries)
            else:
                # Score each cell's rows only against the queries that probe it.
                cell = batch.column(cell_col).take(pa.array(rows)).to_numpy(zero_copy_only=False)
                cell = cell.astype(np.int64)
                sims = np.full((len(rows), m), -np.inf)
                for c in np.unique(cell):
                    q_sel = blk.cells.get(int(c))
                    if q_sel is not None and len(q_sel):
                        r_sel = np.nonzero(cell == c)[0]
                        sims[np.ix_(r_sel, q_sel)] = mat[r_sel] @ blk.vectors[q_sel].T
            for col, wanted in blk.filters.items():
                vals = np.asarray(batch.column(col).take(pa.array(rows)).to_pylist(), dtype=object)
                for value in {w for w in wanted if w is not None}:
                    qs = [j for j, w in enumerate(wanted) if w == value]
                    sims[np.ix_(vals != value, qs)] = -np.inf
            ok = np.isfinite(sims)
            if min_similarity is not None:
                ok &= sims >= min_similarity
            if k is not None:
                ok &= sims >= floor
                many = np.flatnonzero(np.count_nonzero(ok, axis=0) > k)
                if len(many):
                    some = np.where(ok[:, many], sims[:, many], -np.inf)
                    ok[:, many] &= some >= -np.partition(-some, k - 1, axis=0)[k - 1]
            r_idx, q_idx = np.nonzero(ok)
            if len(r_idx) == 0:
                continue
            used, place = np.unique(r_idx, return_inverse=True)
            found = pa.Table.from_batches([batch.select(["id", *payload]).take(pa.array(rows[used]))])
            pairs = pa.table(
                {
                    "_q": pa.array(q_idx.astype(np.int32)),
                    "id": found.column("id").take(pa.array(place)),
                    "similarity": pa.array(sims[r_idx, q_idx]),
                    "_row": pa.array(place + (held.num_rows if held else 0)),
                }
            )
            if k is None:
                yield from output(pairs, found)
                continue
            held = pa.concat_tables([held, found]) if held else found
            best = _best_per_query(pa.concat_tables([best, pairs]) if best else pairs, k)
            q = best.column("_q").to_numpy()
            full = np.arange(len(q)) - np.searchsorted(q, q) == k - 1
            floor[q[full]] = best.column("similarity").to_numpy()[full]
            used = np.unique(best.column("_row").to_numpy())
            if held.num_rows > 2 * len(used):
                held = held.take(pa.array(used)).combine_chunks()
                place = np.searchsorted(used, best.column("_row").to_numpy())
                best = best.set_column(best.schema.get_field_index("_row"), "_row", pa.array(place))
        if best:
            yield from output(best, held)

    return src.mapInArrow(run, out_schema)


def count_similar(
    chunks: DataFrame, block: QueryBlock, min_similarity: float, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Per query of ``block``: how many chunks reach ``min_similarity`` (``query_id, n``).

    Each task counts its own rows and emits one partial count per query; the
    caller sums them. No chunk rows leave the scan.
    """
    spark = chunks.sparkSession
    ensure_importable(spark)
    filter_cols = list(block.filters)
    src = chunks.select("id", "embedding", *filter_cols)
    bc = spark.sparkContext.broadcast(block)
    out_schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("n", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blk: QueryBlock = bc.value
        totals = np.zeros(len(blk.query_ids), dtype=np.int64)
        for batch in _slices(batches, len(totals)):
            if batch.num_rows == 0 or len(totals) == 0:
                continue
            rows, mat = _embedding_matrix(batch.column("embedding"), dim)
            if len(rows) == 0:
                continue
            sims = mat @ blk.vectors.T
            for col, wanted in blk.filters.items():
                vals = np.asarray(batch.column(col).take(pa.array(rows)).to_pylist(), dtype=object)
                for value in {w for w in wanted if w is not None}:
                    qs = [j for j, w in enumerate(wanted) if w == value]
                    sims[np.ix_(vals != value, qs)] = -np.inf
            totals += (sims >= min_similarity).sum(axis=0)
        keep = totals > 0
        if keep.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(blk.query_ids[keep]), pa.array(totals[keep])], names=["query_id", "n"]
            )

    return src.mapInArrow(run, out_schema).groupBy("query_id").agg(F.sum("n").alias("n"))
