"""Changes to the chunk table: insert-if-absent, deletions, purges and backfills.

The table is Parquet partitioned by file-hash bucket (``sources.chunk_table``).

* Inserts append only rows whose ``content_hash`` is new; stored rows always win,
  and within a batch the first row in the caller's order wins. New ids continue
  above the stored maximum in that order (``assign_ids``). What is stored is looked up
  in the table's keys (``content_keys``), not in the table.
* Deletions read only the buckets the deleted hashes fall in (partition
  pruning), stage the surviving rows of those buckets under the checkpoint
  folder, and let Spark swap the buckets; a bucket left empty is dropped.

One writer at a time is assumed; readers may see a bucket mid-swap.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkhaus.functions.embedding import HashingEmbedder, embed_chunks
from chunkhaus.functions.vectors import usable_vector
from chunkhaus.operators.staging import conform_chunks
from chunkhaus.plans.content_keys import changing, current_keys, stored_among
from chunkhaus.schema import CHUNK_COLUMNS, EMBEDDING_DIM
from chunkhaus.session import checkpoint_root, fresh_folder
from chunkhaus.sources.chunk_table import (
    BUCKET_COL,
    append_chunks,
    bucket_of,
    read_chunk_store,
    read_chunk_table_with_bucket,
    replace_buckets,
    write_new_table,
)

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def create_table_from(spark: SparkSession, rows: DataFrame, path: str) -> str:
    """Write existing chunk rows (with ids) as a new chunk table at ``path``."""
    write_new_table(rows, path)
    return path


def assign_ids(rows: DataFrame, order_cols: list[str], start: int, partitions: int | None = None) -> DataFrame:
    """Add ``id``: consecutive from ``start`` in ``order_cols`` order, with no global window.

    Rows are range-partitioned and sorted, checkpointed so both passes see the
    same layout, counted per partition, and numbered from per-partition offsets.
    """
    spark = rows.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    checkpoint_root(spark)
    ranged = (
        rows.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted(
        (r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect()
    )
    offsets, total = [], 0
    for pid, cnt in counts:
        offsets.append((pid, total))
        total += cnt
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return (
        ranged.join(F.broadcast(off_df), "_pid")
        .withColumn("id", F.lit(start) + F.col("_offset") + local)
        .drop("_pid", "_mono", "_offset")
    )


def first_per_key(rows: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """The first row of each ``key`` in ``order_cols`` order.

    A minimum over a struct led by the order columns is a plain aggregate, so
    it is combined map-side: a key repeated across much of the input costs one
    partial row per task rather than one task holding all its rows.
    """
    rest = [c for c in rows.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])
    return rows.groupBy(key).agg(F.min(packed).alias("_first")).select(key, "_first.*").select(*rows.columns)


def _file_buckets(files: DataFrame) -> list[str]:
    """The buckets that hold the files with the given hashes."""
    return sorted(r[BUCKET_COL] for r in files.select(bucket_of(F.col("file_hash"), F.lit(None).cast("string")).alias(BUCKET_COL)).distinct().collect())


def plan_inserts(
    spark: SparkSession,
    candidates: DataFrame,
    path: str,
    order_cols: list[str],
    out: str,
    replaced: DataFrame | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda winners: winners,
) -> DataFrame:
    """Write to ``out`` the candidates that would be inserted, with their new ids.

    A candidate is inserted when its content_hash is not stored; of several with
    one new hash, the first in ``order_cols`` order wins. Files in ``replaced`` count
    as already removed. ``finish`` adds columns, such as vectors, to these rows alone.
    """
    gone = None
    if replaced is not None:
        table = read_chunk_table_with_bucket(spark, path).where(F.col(BUCKET_COL).isin(_file_buckets(replaced)))
        gone = table.join(replaced.select("file_hash"), "file_hash", "left_semi")
    stored = stored_among(spark, path, candidates, gone)
    new = candidates.join(stored, "content_hash", "left_anti")
    winners = first_per_key(new, "content_hash", order_cols)
    with_ids = finish(assign_ids(winners, order_cols, current_keys(spark, path)[1] + 1))
    with_ids.select(*CHUNK_COLUMNS, *[c for c in order_cols if c not in CHUNK_COLUMNS]).write.parquet(out)
    return spark.read.parquet(out)


def commit_inserts(spark: SparkSession, planned: DataFrame, path: str) -> None:
    """Append planned rows whose content_hash the table does not hold yet.

    Re-running a commit appends nothing, so a replayed batch adds no duplicates.
    """
    new = planned.select(*CHUNK_COLUMNS)
    stored = stored_among(spark, path, planned)
    if not stored.isEmpty():
        # Written, so that the rows stay the same while the table and its keys change.
        work = fresh_folder(spark, "missing-chunks")
        new.join(stored, "content_hash", "left_anti").write.parquet(work)
        new = spark.read.parquet(work)
    with changing(spark, path) as change:
        append_chunks(new, path)
        change.added(new)


def insert_new_chunks(
    spark: SparkSession,
    candidates: DataFrame,
    path: str,
    order_cols: list[str],
) -> DataFrame:
    """Append candidates whose content_hash is not stored; returns the inserted rows."""
    planned = plan_inserts(spark, candidates, path, order_cols, fresh_folder(spark, "insert"))
    commit_inserts(spark, planned, path)
    return planned


def store_staged_chunks(
    spark: SparkSession,
    staged: DataFrame,
    path: str,
    rejects_path: str,
    now: dt.datetime | None = None,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Merge a staging batch into the chunk table; returns the inserted rows.

    Rejected rows are appended to ``rejects_path`` with their reason.
    """
    conformed = conform_chunks(staged, now, dim)
    conformed.where(~F.col("valid")).write.mode("append").parquet(rejects_path)
    accepted = conformed.where(F.col("valid")).select(*[c for c in CHUNK_COLUMNS if c != "id"], "staged_id")
    return insert_new_chunks(spark, accepted, path, ["staged_id"])


def remove_rows(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """Delete every chunk matching a row of ``keys`` on all of its columns.

    ``keys`` must contain ``file_hash``; other columns (such as ``source_file``)
    narrow the match. Rows with NULL ``file_hash`` are never removed. Returns the
    number deleted for each key that matched.
    """
    wanted = keys.where(F.col("file_hash").isNotNull())
    pruned = read_chunk_table_with_bucket(spark, path).where(F.col(BUCKET_COL).isin(_file_buckets(wanted)))
    return _remove_matches(spark, path, pruned, wanted, F.col("file_hash").isNotNull())


def replace_files(spark: SparkSession, path: str, files: DataFrame, rows: DataFrame) -> None:
    """Swap all chunks of ``files`` (by ``file_hash``) for ``rows``, which belong to the same files.

    A file's old and new chunks share a bucket, so one write job replaces them: a job
    that fails leaves the old chunks in place.
    """
    bucket = bucket_of(F.col("file_hash"), F.col("content_hash"))
    buckets = set(_file_buckets(files))
    if not buckets:
        return
    table = read_chunk_table_with_bucket(spark, path).where(F.col(BUCKET_COL).isin(sorted(buckets)))
    rest = table.join(files.select("file_hash"), "file_hash", "left_anti")
    work = fresh_folder(spark, "replace")
    rest.unionByName(rows.select(*CHUNK_COLUMNS, bucket.alias(BUCKET_COL))).write.parquet(work)
    after = spark.read.parquet(work)
    filled = {r[BUCKET_COL] for r in after.select(BUCKET_COL).distinct().collect()}
    with changing(spark, path) as change:
        change.removed(table.join(files.select("file_hash"), "file_hash", "left_semi"))
        replace_buckets(spark, path, after, sorted(buckets - filled))
        change.added(rows)


def _remove_matches(spark: SparkSession, path: str, table: DataFrame, keys: DataFrame, among: Column) -> DataFrame:
    """Delete the rows of ``table`` that satisfy ``among`` and equal a row of ``keys``.

    The matches are counted first, so that only buckets that lose rows are rewritten.
    """
    named = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns]).distinct()
    match = among
    for c in keys.columns:
        match = match & (F.col(c) == F.col(f"_{c}"))
    work = fresh_folder(spark, "delete")
    found = table.join(named, match, "left_semi").groupBy(BUCKET_COL, *keys.columns)
    found.agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    touched = {r[BUCKET_COL] for r in counts.select(BUCKET_COL).distinct().collect()}
    if touched:
        rest = table.where(F.col(BUCKET_COL).isin(sorted(touched))).join(named, match, "left_anti")
        rest.write.parquet(f"{work}/survivors")
        survivors = spark.read.parquet(f"{work}/survivors")
        kept = {r[BUCKET_COL] for r in survivors.select(BUCKET_COL).distinct().collect()}
        with changing(spark, path) as change:
            change.removed(table.where(F.col(BUCKET_COL).isin(sorted(touched))).join(named, match, "left_semi"))
            replace_buckets(spark, path, survivors, sorted(touched - kept))
    return counts.groupBy(*keys.columns).agg(F.sum("n").alias("deleted_count"))


def _per_request(deletions: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """What each request removed: the first one for a ``key`` removes all its rows."""
    first = Window.partitionBy(key).orderBy("requested_at", "request_id")
    ranked = deletions.withColumn("_n", F.row_number().over(first))
    removed = F.when(F.col("_n") == 1, F.col("deleted_count"))
    return ranked.join(counts, key, "left").select(
        "request_id", key, F.coalesce(removed, F.lit(0)).cast("bigint").alias("deleted_count")
    )


def apply_file_deletions(spark: SparkSession, deletions: DataFrame, path: str) -> DataFrame:
    """Apply requests in (requested_at, request_id) order; count what each removed."""
    counts = remove_rows(spark, path, deletions.select("file_hash"))
    return _per_request(deletions, counts, "file_hash")


def apply_payload_deletions(spark: SparkSession, deletions: DataFrame, path: str) -> DataFrame:
    """Remove webhook documents by name; count what each request removed.

    Only chunks without a ``file_hash`` are removed, so a file stored under the same
    name stays. Names must be equal in case, white space and Unicode form.
    """
    names = deletions.where(F.col("source_file").isNotNull()).select("source_file")
    table = read_chunk_table_with_bucket(spark, path)
    counts = _remove_matches(spark, path, table, names, F.col("file_hash").isNull())
    return _per_request(deletions, counts, "source_file")


# DuckDB statement of what each request removes, over ``payload_deletions`` and ``chunk_store`` views.
PAYLOAD_DELETIONS_SQL = """
SELECT request_id, source_file,
       CASE WHEN row_number() OVER (PARTITION BY source_file ORDER BY requested_at, request_id) = 1
            THEN coalesce(n, 0) ELSE 0 END AS deleted_count
FROM payload_deletions
LEFT JOIN (SELECT source_file, count(*) AS n FROM chunk_store WHERE file_hash IS NULL GROUP BY source_file)
USING (source_file)
"""


def delete_file_chunks(spark: SparkSession, path: str, file_hash: str | None) -> DataFrame:
    """Remove every chunk of one file; one row with the number removed."""
    keys = spark.createDataFrame([(file_hash,)], "file_hash string")
    counts = remove_rows(spark, path, keys)
    return counts.agg(F.coalesce(F.sum("deleted_count"), F.lit(0)).cast("int").alias("deleted_count"))


def purge_stale_versions(spark: SparkSession, path: str) -> DataFrame:
    """Delete every version but the newest of files stored more than once."""
    from chunkhaus.operators.versions import stale_versions_to_purge

    work = fresh_folder(spark, "purge")
    stale_versions_to_purge(read_chunk_store(spark, path)).write.parquet(work)
    stale = spark.read.parquet(work)
    counts = remove_rows(spark, path, stale.select("source_file", "file_hash"))
    return stale.select("source_file", "file_hash").join(counts, ["source_file", "file_hash"], "left").select(
        "source_file", "file_hash", F.coalesce(F.col("deleted_count"), F.lit(0)).cast("bigint").alias("deleted_count")
    )


def backfill_embeddings(
    spark: SparkSession,
    path: str,
    embedder_factory=HashingEmbedder,
    max_concurrency: int | None = None,
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Embed chunks without a usable vector and write the vectors into the table.

    Only the buckets holding such chunks are rewritten. Returns the backfilled
    rows (id, content_hash, embedding).
    """
    table = read_chunk_table_with_bucket(spark, path)
    missing = ~F.coalesce(usable_vector("embedding", dim), F.lit(False))
    work = fresh_folder(spark, "backfill")
    todo = table.where(missing)
    embed_chunks(todo.drop("embedding"), embedder_factory, max_concurrency).write.parquet(f"{work}/new")
    fresh = spark.read.parquet(f"{work}/new")
    buckets = sorted({r[BUCKET_COL] for r in fresh.select(BUCKET_COL).distinct().collect()})
    if not buckets:
        return fresh.select("id", "content_hash", "embedding")
    rest = table.where(F.col(BUCKET_COL).isin(buckets)).join(fresh.select("id"), "id", "left_anti")
    rest.unionByName(fresh.select(*rest.columns)).write.parquet(f"{work}/buckets")
    replace_buckets(spark, path, spark.read.parquet(f"{work}/buckets"), [])
    return fresh.select("id", "content_hash", "embedding")
