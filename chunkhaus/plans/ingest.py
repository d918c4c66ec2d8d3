"""End-to-end ingestion of inbox files and webhook payloads.

Files: listing -> fingerprint -> skip hashes already stored, one file per new
hash -> extract text -> sentence chunks -> drop chunk hashes already stored ->
first occurrence wins -> assign ids -> embed -> append -> ledger. Both the file
check and the chunk check run before anything is embedded. Only small key tables (paths and hashes) are joined back to rows that
carry file bytes, so the bytes are never shuffled when AQE can broadcast keys.

Payloads: parse -> quarantine what cannot be stored -> the same steps from
chunking on, in order of arrival. Payloads have no file-level check.

A file's or delivery's chunks are appended in one write job, and the ledger is
appended after the chunks of the same run.

A file may hold only text that other files already brought. Beside the ledger such a
file's content hashes are kept, and it counts as ingested only while all of them are
stored: once one of them is deleted with its own file, the file is ingested again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.functions.chunking import chunk_sentences, with_content_hash
from chunkhaus.functions.embedding import MODEL_TASKS, HashingEmbedder, embed_chunks
from chunkhaus.plans.content_keys import stored_among
from chunkhaus.plans.store import commit_inserts, first_per_key, plan_inserts, replace_files
from chunkhaus.schema import (
    LEDGER_FILE_SCHEMA,
    LEDGER_PAYLOAD_SCHEMA,
    MAX_SOURCE_FILE,
    MAX_SOURCE_PATH,
)
from chunkhaus.session import fresh_folder, path_exists
from chunkhaus.sources.chunk_table import read_chunk_store
from chunkhaus.sources.extract import extract_documents
from chunkhaus.sources.inbox import eligible, extension, file_hash, file_name
from chunkhaus.sources.payloads import dedup_deliveries, parse_payloads, storable_error


# A file's bytes have a ledger row for every run that read them.
FILE_LEDGER_KEY = ["source_path", "file_hash", "run"]


def _run_time(now: dt.datetime | None):
    return F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()


def append_missing(spark: SparkSession, rows: DataFrame, out_path: str, key: str | list[str]) -> None:
    """Append rows whose ``key`` the table at ``out_path`` does not hold yet."""
    if path_exists(spark, out_path):
        rows = rows.join(spark.read.parquet(out_path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(out_path)


def commit_plan(
    spark: SparkSession, plan: str, path: str, ledger_path: str, key: str | list[str],
    side_path: str | None = None,
) -> DataFrame:
    """Append a plan's new chunks, then its side rows, then its ledger rows.

    Each append skips rows already present, so committing a plan twice (a
    replayed batch) changes nothing. Returns the plan's ledger rows.
    """
    commit_inserts(spark, spark.read.parquet(f"{plan}/rows"), path)
    if side_path is not None and path_exists(spark, f"{plan}/side"):
        append_missing(spark, spark.read.parquet(f"{plan}/side"), side_path, key)
    ledger = spark.read.parquet(f"{plan}/ledger")
    append_missing(spark, ledger, ledger_path, key)
    return ledger


def read_file_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """All runs' rows; empty before the first run."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_FILE_SCHEMA)
    return spark.read.schema(LEDGER_FILE_SCHEMA).parquet(ledger_path)


def _borrowed_path(ledger_path: str) -> str:
    return f"{ledger_path.rstrip('/')}-borrowed"


def files_without_own_chunks(spark: SparkSession, path: str, ledger_path: str) -> DataFrame:
    """``file_hash`` and ``complete``: whether all text of a file that brought no chunk is still stored."""
    if not path_exists(spark, _borrowed_path(ledger_path)):
        return spark.createDataFrame([], "file_hash string, complete boolean")
    borrowed = spark.read.parquet(_borrowed_path(ledger_path)).select("file_hash", "content_hash").distinct()
    held = stored_among(spark, path, borrowed).withColumn("held", F.lit(True))
    return borrowed.join(held, "content_hash", "left").groupBy("file_hash").agg(F.every(F.col("held").isNotNull()).alias("complete"))


def commit_files(spark: SparkSession, plan: str, path: str, ledger_path: str) -> DataFrame:
    """Append a file plan's chunks and what it says about its files; a repeated commit changes nothing.

    A skipped file gets a ledger row only if it has none yet.
    """
    commit_inserts(spark, spark.read.parquet(f"{plan}/rows"), path)
    append_missing(spark, spark.read.parquet(f"{plan}/borrowed"), _borrowed_path(ledger_path), ["file_hash", "content_hash"])
    ledger = spark.read.parquet(f"{plan}/ledger")
    known = read_file_ledger(spark, ledger_path).select("source_path", "file_hash").distinct().withColumn("known", F.lit(True))
    news = ledger.join(known, ["source_path", "file_hash"], "left").where("status <> 'skipped' OR known IS NULL")
    append_missing(spark, news.select(*ledger.columns), ledger_path, FILE_LEDGER_KEY)
    return ledger


def ingest_files(
    spark: SparkSession,
    listing: DataFrame,
    path: str,
    ledger_path: str,
    embedder_factory=HashingEmbedder,
    now: dt.datetime | None = None,
    max_concurrency: int | None = MODEL_TASKS,
    pdf_partitions: int | None = None,
) -> DataFrame:
    """Ingest a listing of pending files; returns this run's ledger rows."""
    plan = fresh_folder(spark, "ingest-files")
    plan_files(spark, listing, path, plan, embedder_factory, now, max_concurrency, pdf_partitions, ledger_path)
    return commit_files(spark, plan, path, ledger_path)


def current_file_states(spark: SparkSession, listing: DataFrame, path: str, ledger_path: str) -> DataFrame:
    """Whether each listed file is stored now, and by which run of the ledger: 0 for one stored before the first.

    Returns ``source_path``, ``file_hash``, ``state`` (``processed`` or ``failed``),
    ``last_run`` and ``error``. Files with equal bytes share their state.
    """
    files = listing.where(eligible(listing)).select(F.col("path").alias("source_path"), file_hash("content").alias("file_hash"))
    own = read_chunk_store(spark, path).where(F.col("file_hash").isNotNull()).select("file_hash")
    borrowed = files_without_own_chunks(spark, path, ledger_path).where("complete").select("file_hash")
    stored = own.unionByName(borrowed).distinct().withColumn("stored", F.lit(True))
    processed = F.col("status") == "processed"
    runs = read_file_ledger(spark, ledger_path).groupBy("file_hash").agg(
        F.max(F.when(processed, F.col("run"))).alias("run"), F.max_by("error", F.when(F.col("status") == "failed", F.col("run"))).alias("reason")
    )
    is_stored = F.col("stored").isNotNull()
    return files.join(stored, "file_hash", "left").join(runs, "file_hash", "left").select(
        "source_path",
        "file_hash",
        F.when(is_stored, "processed").otherwise("failed").alias("state"),
        F.when(is_stored, F.coalesce("run", F.lit(0))).alias("last_run"),
        F.when(~is_stored, F.coalesce("reason", F.lit("not stored"))).alias("error"),
    )


def _name_error():
    """Why a file's ``path`` does not fit the chunk table, or NULL."""
    return F.when(
        F.length(file_name(F.col("path"))) > MAX_SOURCE_FILE, F.lit("source_file longer than 500")
    ).when(F.length("path") > MAX_SOURCE_PATH, F.lit("source_path longer than 1000"))


def read_documents(files: DataFrame, pdf_partitions: int | None = None) -> DataFrame:
    """The text of each listed file, or the error that keeps it from being stored."""
    docs = extract_documents(files.drop("file_hash"), pdf_partitions)
    return docs.select(
        "path", file_hash("content").alias("file_hash"), "modification_time", "text",
        F.coalesce(F.col("error"), _name_error()).alias("error"),
    )


def cut_documents(docs: DataFrame) -> DataFrame:
    """The hashed sentence chunks of every readable document."""
    readable = docs.where(F.col("error").isNull()).select(
        F.col("path").alias("source_path"),
        file_name(F.col("path")).alias("source_file"),
        extension(file_name(F.col("path"))).alias("source_type"),
        "file_hash",
        F.col("modification_time").alias("source_modified_at"),
        "text",
    )
    return with_content_hash(chunk_sentences(readable, "text")).drop("text", "chunk_offset")


def reingest_files(
    spark: SparkSession,
    listing: DataFrame,
    path: str,
    ledger_path: str,
    embedder_factory=HashingEmbedder,
    now: dt.datetime | None = None,
    max_concurrency: int | None = MODEL_TASKS,
    pdf_partitions: int | None = None,
) -> DataFrame:
    """Rebuild stored files whose bytes are listed again; returns this run's ledger rows.

    Everything is read, cut and embedded before the table changes. An unreadable file
    keeps its chunks. New chunks keep the category and tags on which the old ones agree.
    """
    work = fresh_folder(spark, "reingest-files")
    files = listing.where(eligible(listing)).withColumn("file_hash", file_hash("content"))
    chunks_before = read_chunk_store(spark, path).where(F.col("file_hash").isNotNull())
    labels = F.struct("category", "tags")
    before = chunks_before.groupBy("file_hash").agg(
        F.count(F.lit(1)).alias("chunks_deleted"), F.min(labels).alias("least"), F.max(labels).alias("most")
    )
    known = files.select("path", "file_hash").join(before.select("file_hash"), "file_hash", "left_semi")
    # The same bytes may be readable under one of their names only.
    kinds = known.groupBy("file_hash", extension(file_name(F.col("path"))), _name_error()).agg(F.min("path").alias("path"))
    kinds.select("path").write.parquet(f"{work}/chosen")
    chosen = files.join(spark.read.parquet(f"{work}/chosen"), "path", "left_semi")
    tried = read_documents(chosen, pdf_partitions).withColumn("unreadable", F.col("error").isNotNull())
    first_per_key(tried, "file_hash", ["unreadable", "path"]).write.parquet(f"{work}/docs")
    docs = spark.read.parquet(f"{work}/docs")
    replaced = docs.where(~F.col("unreadable")).select("file_hash")
    before.join(replaced, "file_hash", "left_semi").write.parquet(f"{work}/before")
    before = spark.read.parquet(f"{work}/before")
    cut_documents(docs).write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")

    agreed = F.when(F.col("least").eqNullSafe(F.col("most")), F.col("least"))
    candidates = (
        chunks.join(before.select("file_hash", agreed.alias("labels")), "file_hash")
        .select(*chunks.columns, "labels.category", "labels.tags", _run_time(now).alias("ingested_at"))
    )
    order = ["source_file", "file_hash", "chunk_index"]
    embed = lambda rows: embed_chunks(rows, embedder_factory, max_concurrency)
    inserted = plan_inserts(spark, candidates, path, order, f"{work}/rows", replaced, embed)
    replace_files(spark, path, replaced, inserted)

    totals = chunks.groupBy("file_hash").agg(F.count(F.lit(1)).alias("chunks_total"))
    new = inserted.groupBy("file_hash").agg(F.count(F.lit(1)).alias("chunks_inserted"))
    counts = docs.join(before, "file_hash", "left").join(totals, "file_hash", "left").join(new, "file_hash", "left")
    counts.select(
        "file_hash",
        F.when(F.col("unreadable"), "failed").otherwise("processed").alias("status"),
        F.coalesce("chunks_deleted", F.lit(0)).cast("bigint").alias("chunks_deleted"),
        F.coalesce("chunks_total", F.lit(0)).cast("int").alias("chunks_total"),
        F.coalesce("chunks_inserted", F.lit(0)).cast("int").alias("chunks_inserted"),
        F.col("path").alias("source_path"),
        "error",
    ).write.parquet(f"{work}/ledger")
    ledger = spark.read.parquet(f"{work}/ledger")
    ledger.write.mode("append").parquet(ledger_path)
    return ledger


def plan_files(
    spark: SparkSession,
    listing: DataFrame,
    path: str,
    work: str,
    embedder_factory=HashingEmbedder,
    now: dt.datetime | None = None,
    max_concurrency: int | None = MODEL_TASKS,
    pdf_partitions: int | None = None,
    ledger_path: str | None = None,
) -> None:
    """Decide, without changing the table, what ingesting ``listing`` inserts.

    Writes ``work/rows`` (new chunks with ids), ``work/borrowed`` (the texts of files
    without a chunk of their own) and ``work/ledger``. A file is skipped when its hash
    is stored, when the ledger shows that it failed, or when it brought no chunk and all
    its text is stored. Of files with equal bytes one that can be read is ingested.
    """
    files = listing.where(eligible(listing)).withColumn("file_hash", file_hash("content"))
    keys = files.select("path", "file_hash")
    settled = read_chunk_store(spark, path).where(F.col("file_hash").isNotNull()).select("file_hash")
    run = 1
    if ledger_path is not None:
        past = read_file_ledger(spark, ledger_path)
        run += past.agg(F.max("run")).first()[0] or 0
        elsewhere = files_without_own_chunks(spark, path, ledger_path).where("complete")
        settled = settled.unionByName(past.where("status = 'failed'").select("file_hash")).unionByName(elsewhere.select("file_hash"))
    new_keys = keys.join(settled.distinct(), "file_hash", "left_anti")
    # The same bytes may be readable under one of their names only.
    kinds = new_keys.groupBy("file_hash", extension(file_name(F.col("path"))), _name_error()).agg(F.min("path").alias("path"))
    kinds.select("path").write.parquet(f"{work}/chosen")

    proceed = files.join(spark.read.parquet(f"{work}/chosen"), "path", "left_semi")
    tried = read_documents(proceed, pdf_partitions).withColumn("unreadable", F.col("error").isNotNull())
    first_per_key(tried, "file_hash", ["unreadable", "path"]).write.parquet(f"{work}/docs")
    docs = spark.read.parquet(f"{work}/docs")
    cut_documents(docs).write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")

    candidates = chunks.select(
        "content", "content_hash", "source_file", "source_path", "source_type",
        "file_hash", "chunk_index", "total_chunks",
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("array<string>").alias("tags"),
        _run_time(now).alias("ingested_at"),
        "source_modified_at",
    )
    embed = lambda rows: embed_chunks(rows, embedder_factory, max_concurrency)
    inserted = plan_inserts(spark, candidates, path, ["source_file", "file_hash", "chunk_index"], f"{work}/rows", finish=embed)
    chunks.select("file_hash", "content_hash").join(inserted, "file_hash", "left_anti").distinct().write.parquet(f"{work}/borrowed")

    totals = chunks.groupBy("file_hash").agg(F.count(F.lit(1)).cast("int").alias("chunks_total"))
    ins = inserted.groupBy("file_hash").agg(F.count(F.lit(1)).cast("int").alias("chunks_inserted"))
    per_doc = (
        docs.join(totals, "file_hash", "left")
        .join(ins, "file_hash", "left")
        .select(
            F.col("path").alias("source_path"),
            "file_hash",
            F.when(F.col("error").isNull(), F.lit("processed")).otherwise(F.lit("failed")).alias("status"),
            "error",
            F.when(F.col("error").isNull(), F.coalesce("chunks_total", F.lit(0))).otherwise(F.lit(0)).alias("chunks_total"),
            F.when(F.col("error").isNull(), F.coalesce("chunks_inserted", F.lit(0))).otherwise(F.lit(0)).alias("chunks_inserted"),
        )
    )
    skipped = keys.join(docs.select("path"), "path", "left_anti").select(
        F.col("path").alias("source_path"),
        "file_hash",
        F.lit("skipped").alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.lit(0).alias("chunks_total"),
        F.lit(0).alias("chunks_inserted"),
    )
    ledger = per_doc.unionByName(skipped).withColumn("run", F.lit(run))
    ledger.select(*[f.name for f in LEDGER_FILE_SCHEMA.fields]).write.parquet(f"{work}/ledger")


def ingest_payloads(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    ledger_path: str,
    quarantine_path: str,
    embedder_factory=HashingEmbedder,
    now: dt.datetime | None = None,
    max_concurrency: int | None = MODEL_TASKS,
) -> DataFrame:
    """Ingest raw webhook bodies in arrival order; returns this run's ledger rows."""
    plan = fresh_folder(spark, "ingest-payloads")
    plan_payloads(spark, raw, path, plan, embedder_factory, now, max_concurrency)
    return commit_plan(spark, plan, path, ledger_path, "delivery_id", quarantine_path)


def plan_payloads(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    work: str,
    embedder_factory=HashingEmbedder,
    now: dt.datetime | None = None,
    max_concurrency: int | None = MODEL_TASKS,
) -> None:
    """Decide what ingesting ``raw`` bodies inserts: ``work/rows``, ``/side``, ``/ledger``.

    ``side`` holds the bodies that cannot be stored, with their reason.
    """
    parsed = parse_payloads(dedup_deliveries(raw))
    parsed = parsed.withColumn("reason", storable_error(parsed))
    parsed.write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    parsed.where(F.col("reason").isNotNull()).select(
        "delivery_id", "received_at", "body", "reason"
    ).write.parquet(f"{work}/side")

    good = parsed.where(F.col("reason").isNull())
    chunks = with_content_hash(
        chunk_sentences(good.withColumnRenamed("content", "text"), "text")
    ).select(
        "delivery_id", "received_at", "content", "content_hash", "source_file",
        F.coalesce("source_type", F.lit("unknown")).alias("source_type"),
        "chunk_index", "total_chunks", "category", "tags",
    )
    chunks.write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")

    candidates = chunks.select(
        "content", "content_hash", "source_file",
        F.lit(None).cast("string").alias("source_path"),
        "source_type",
        F.lit(None).cast("string").alias("file_hash"),
        "chunk_index", "total_chunks", "category", "tags",
        _run_time(now).alias("ingested_at"),
        F.lit(None).cast("timestamp_ntz").alias("source_modified_at"),
        "received_at", "delivery_id",
    )
    embed = lambda rows: embed_chunks(rows, embedder_factory, max_concurrency)
    inserted = plan_inserts(spark, candidates, path, ["received_at", "delivery_id", "chunk_index"], f"{work}/rows", finish=embed)

    totals = chunks.groupBy("delivery_id").agg(F.count(F.lit(1)).cast("int").alias("chunks_total"))
    ins = inserted.groupBy("delivery_id").agg(F.count(F.lit(1)).cast("int").alias("chunks_inserted"))
    ok = F.col("reason").isNull()
    ledger = (
        parsed.join(totals, "delivery_id", "left")
        .join(ins, "delivery_id", "left")
        .select(
            "delivery_id",
            "source_file",
            F.when(ok, F.lit("processed")).otherwise(F.lit("failed")).alias("status"),
            F.col("reason").alias("error"),
            F.when(ok, F.coalesce("chunks_total", F.lit(0))).otherwise(F.lit(0)).alias("chunks_total"),
            F.when(ok, F.coalesce("chunks_inserted", F.lit(0))).otherwise(F.lit(0)).alias("chunks_inserted"),
        )
    )
    ledger.select(*[f.name for f in LEDGER_PAYLOAD_SCHEMA.fields]).write.parquet(f"{work}/ledger")
