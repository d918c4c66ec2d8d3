"""Keeping webhook documents up to date: the newest text sent under a name replaces the earlier ones.

Chunks that an earlier text gave and the newest does not are removed, those that both
give keep their id and vector, and only texts that are new to the table are embedded.
The plan is written before the table changes. Removals come first, then one append; a
run that stops in between is completed by running the job again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.functions.chunking import chunk_sentences, with_content_hash
from chunkhaus.functions.embedding import HashingEmbedder, embed_chunks
from chunkhaus.plans.ingest import append_missing
from chunkhaus.plans.content_keys import changing, current_keys, stored_among
from chunkhaus.plans.store import assign_ids, commit_inserts, first_per_key
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.session import fresh_folder
from chunkhaus.sources.chunk_table import BUCKET_COL, read_chunk_table_with_bucket, replace_buckets
from chunkhaus.sources.payloads import dedup_deliveries, parse_payloads, storable_error

# What a kept chunk takes over from the newest text.
_UPDATED = ["source_type", "chunk_index", "total_chunks", "category", "tags"]
_DOCUMENT_CHUNK = ["source_file", "content_hash"]
_ARRIVAL = ["received_at", "delivery_id", "chunk_index"]


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def newest_documents(parsed: DataFrame) -> DataFrame:
    """The last delivery of each ``source_file``; of those received at once, the largest id."""
    arrival = F.struct("received_at", "delivery_id")
    sent = F.struct("content", F.coalesce("source_type", F.lit("unknown")).alias("source_type"), "category", "tags")
    newest = parsed.groupBy("source_file").agg(F.max(arrival).alias("arrival"), F.max_by(sent, arrival).alias("sent"))
    return newest.select("source_file", "arrival.*", "sent.*")


def replace_documents(
    spark: SparkSession,
    raw: DataFrame,
    path: str,
    quarantine_path: str,
    embedder_factory=HashingEmbedder,
    now: dt.datetime | None = None,
    max_concurrency: int | None = None,
) -> DataFrame:
    """Store the newest text of each document in ``raw``; returns what changed for each.

    Bodies that cannot be stored change nothing and go to ``quarantine_path`` with their
    reason. Chunks of files are never touched, also under the same name.
    """
    work = fresh_folder(spark, "replace-documents")
    parsed = parse_payloads(dedup_deliveries(raw))
    parsed = _written(parsed.withColumn("reason", storable_error(parsed)), f"{work}/parsed")
    refused = parsed.where(F.col("reason").isNotNull()).select("delivery_id", "received_at", "body", "reason")
    append_missing(spark, refused, quarantine_path, "delivery_id")

    documents = _written(newest_documents(parsed.where(F.col("reason").isNull())), f"{work}/documents")
    cut = with_content_hash(chunk_sentences(documents.withColumnRenamed("content", "text"), "text"))
    chunks = _written(cut.drop("text", "chunk_offset"), f"{work}/chunks")

    table = read_chunk_table_with_bucket(spark, path)
    changes = _written(_changed_rows(table, documents, chunks), f"{work}/changes")
    inserted = _written(
        _new_rows(spark, table, changes, chunks, path, embedder_factory, now, max_concurrency), f"{work}/rows"
    )

    totals = chunks.groupBy("source_file").agg(F.count(F.lit(1)).alias("total"))
    removed = changes.where("latest IS NULL").groupBy("source_file").agg(F.count(F.lit(1)).alias("removed"))
    new = inserted.groupBy("source_file").agg(F.count(F.lit(1)).alias("new"))
    counted = documents.join(totals, "source_file", "left").join(removed, "source_file", "left").join(new, "source_file", "left")
    report = _written(
        counted.select(
            "source_file",
            "delivery_id",
            F.coalesce("total", F.lit(0)).cast("int").alias("chunks_total"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("chunks_removed"),
            F.coalesce("new", F.lit(0)).cast("int").alias("chunks_inserted"),
        ),
        f"{work}/report",
    )
    _apply_changes(spark, table, changes, path, f"{work}/buckets")
    commit_inserts(spark, inserted, path)
    return report


def _changed_rows(table: DataFrame, documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """Stored chunks of the documents that go (``latest`` is NULL) or take new values."""
    latest = chunks.groupBy(*_DOCUMENT_CHUNK).agg(F.min_by(F.struct(*_UPDATED), "chunk_index").alias("latest"))
    stored = table.where(F.col("file_hash").isNull()).select(BUCKET_COL, *_DOCUMENT_CHUNK, *_UPDATED)
    stored = stored.join(documents.select("source_file"), "source_file", "left_semi").join(latest, _DOCUMENT_CHUNK, "left")
    same = F.lit(True)
    for name in _UPDATED:
        same = same & F.col(name).eqNullSafe(F.col(f"latest.{name}"))
    return stored.where(F.col("latest").isNull() | ~same).select(BUCKET_COL, *_DOCUMENT_CHUNK, "latest")


def _removed_rows(table: DataFrame, changes: DataFrame) -> DataFrame:
    gone = changes.where("latest IS NULL").select(*_DOCUMENT_CHUNK).distinct()
    return table.where(F.col("file_hash").isNull()).join(gone, _DOCUMENT_CHUNK, "left_semi")


def _new_rows(
    spark: SparkSession, table: DataFrame, changes: DataFrame, chunks: DataFrame, path: str,
    embedder_factory, now: dt.datetime | None, max_concurrency: int | None,
) -> DataFrame:
    """Rows for the chunks whose hash no remaining row holds, the first to arrive of each hash."""
    remaining = stored_among(spark, path, chunks, _removed_rows(table, changes))
    new = first_per_key(chunks.join(remaining, "content_hash", "left_anti"), "content_hash", _ARRIVAL)
    # Numbering reads its rows twice, so they are embedded after it.
    numbered = assign_ids(new, _ARRIVAL, current_keys(spark, path)[1] + 1)
    run_time = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    rows = embed_chunks(numbered, embedder_factory, max_concurrency).withColumn("ingested_at", run_time)
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in CHUNK_SCHEMA.fields
        ]
    )


def _apply_changes(spark: SparkSession, table: DataFrame, changes: DataFrame, path: str, work: str) -> None:
    """Rewrite the buckets that hold changed rows."""
    touched = {r[BUCKET_COL] for r in changes.select(BUCKET_COL).distinct().collect()}
    if not touched:
        return
    change = changes.select(*_DOCUMENT_CHUNK, "latest").dropDuplicates(_DOCUMENT_CHUNK).withColumn("changed", F.lit(True))
    rows = table.where(F.col(BUCKET_COL).isin(sorted(touched))).join(change, _DOCUMENT_CHUNK, "left")
    changed = F.col("changed").isNotNull() & F.col("file_hash").isNull()
    kept = rows.where(~changed | F.col("latest").isNotNull())
    after = _written(
        kept.select(
            *[
                (F.when(changed, F.col(f"latest.{c}")).otherwise(F.col(c)) if c in _UPDATED else F.col(c)).alias(c)
                for c in table.columns
            ]
        ),
        work,
    )
    filled = {r[BUCKET_COL] for r in after.select(BUCKET_COL).distinct().collect()}
    with changing(spark, path) as change:
        change.removed(_removed_rows(table, changes))
        replace_buckets(spark, path, after if filled else None, sorted(touched - filled))
