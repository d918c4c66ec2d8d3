"""Continuous ingestion with Structured Streaming.

Each micro-batch is ingested with the batch pipeline in two steps:

1. *Plan*: decide the batch's new chunks (with ids) and ledger rows against the
   table as it stands, and write them under ``<state>/plans/<batch_id>/<attempt>``.
   The ledger is written last, so its ``_SUCCESS`` marks a complete plan.
2. *Commit*: append the planned chunks, then the ledger rows, each skipping rows
   already present.

A replayed micro-batch finds its complete plan and commits it again, which adds
nothing; a batch that stopped while planning is planned afresh. Deduplication is
always against the whole stored table, never a time window, and no watermark is
set, so late rows are processed like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chunkhaus.functions.embedding import MODEL_TASKS, HashingEmbedder
from chunkhaus.plans.ingest import commit_files, commit_plan, plan_files, plan_payloads
from chunkhaus.schema import INBOX_SCHEMA, WEBHOOK_SCHEMA
from chunkhaus.session import path_exists

#: Size of the files that one micro-batch takes.
BATCH_BYTES = 256 << 20


def _complete_plan(spark: SparkSession, state: str, batch_id: int, last: str = "ledger") -> str | None:
    base = f"{state}/plans/{batch_id}"
    if not path_exists(spark, base):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(base)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
        attempt = status.getPath().toString()
        if path_exists(spark, f"{attempt}/{last}/_SUCCESS"):
            return attempt
    return None


def batch_runner(spark: SparkSession, state: str, plan_fn, commit_fn, last: str = "ledger"):
    """Run ``plan_fn`` once for a micro-batch and ``commit_fn`` on every replay; the plan writes ``last`` last."""

    def run(batch: DataFrame, batch_id: int) -> None:
        plan = _complete_plan(spark, state, batch_id, last)
        if plan is None:
            plan = f"{state}/plans/{batch_id}/{uuid.uuid4().hex}"
            plan_fn(batch, plan)
        commit_fn(plan)

    return run


def stream_ingest_files(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    ledger_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    embedder_factory=HashingEmbedder,
    max_concurrency: int | None = MODEL_TASKS,
) -> StreamingQuery:
    """Start ingesting a streaming listing of pending files into the chunk table.

    ``checkpoint`` holds the stream's offsets and the per-batch plans.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: availableNow).
    """
    run = batch_runner(
        spark,
        checkpoint,
        lambda batch, plan: plan_files(spark, batch, path, plan, embedder_factory, max_concurrency=max_concurrency, ledger_path=ledger_path),
        lambda plan: commit_files(spark, plan, path, ledger_path),
    )
    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/offsets")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stream_ingest_payloads(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    ledger_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    embedder_factory=HashingEmbedder,
    max_concurrency: int | None = MODEL_TASKS,
) -> StreamingQuery:
    """Start ingesting a stream of raw webhook bodies into the chunk table."""
    run = batch_runner(
        spark,
        checkpoint,
        lambda batch, plan: plan_payloads(spark, batch, path, plan, embedder_factory, max_concurrency=max_concurrency),
        lambda plan: commit_plan(spark, plan, path, ledger_path, "delivery_id", quarantine_path),
    )
    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/offsets")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_inbox_folder_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of files arriving in an inbox folder, with the fixed listing schema.

    Spark's binaryFile source needs its schema given for a stream; only the
    accepted extensions are read.
    """
    from pyspark.sql import functions as F

    from chunkhaus.sources.inbox import INGEST_GLOB

    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", INGEST_GLOB)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        "path",
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def read_table_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> DataFrame:
    """A stream of rows from Parquet files arriving in ``folder``.

    Every micro-batch has costs of its own, such as looking up what is stored, so it takes
    as many waiting files as fit ``max_bytes_per_trigger``, unless their number is limited.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(folder)


def read_listing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of inbox listing rows from Parquet files arriving in ``folder``."""
    return read_table_stream(spark, folder, INBOX_SCHEMA, max_files_per_trigger)


def read_webhook_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw webhook rows from Parquet files arriving in ``folder``."""
    return read_table_stream(spark, folder, WEBHOOK_SCHEMA, max_files_per_trigger)
