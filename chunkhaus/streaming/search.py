"""Answering a stream of search requests with hybrid search.

Each micro-batch of requests is answered once, against the chunk table as it stands.
The answers are written under the batch's number first and appended to a results table
from there, so a replayed micro-batch adds nothing, even if the chunk table has changed
since. Requests that already have answers, from any stream, are not answered again.

Lexemes come from a postings table. Each micro-batch first brings it up to date with
the chunk table, which analyses only the buckets that changed, so a stream that runs
for long also finds chunks stored after its start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chunkhaus.operators.search import search_many_hybrid
from chunkhaus.plans import postings_table
from chunkhaus.plans.ingest import append_missing
from chunkhaus.schema import REQUEST_SCHEMA, RESULT_LIMIT, VECTOR_WEIGHT
from chunkhaus.session import fresh_folder, path_exists
from chunkhaus.sources.chunk_table import read_chunk_store
from chunkhaus.streaming.ingest import batch_runner, read_table_stream


def stream_search_requests(
    spark: SparkSession,
    source: DataFrame,
    table_path: str,
    results_path: str,
    checkpoint: str,
    result_limit: int = RESULT_LIMIT,
    vector_weight: float = VECTOR_WEIGHT,
    trigger: dict | None = None,
    postings_path: str | None = None,
) -> StreamingQuery:
    """Start answering a stream of requests; answers go to ``results_path``.

    ``table_path`` is a chunk table in buckets. ``postings_path`` names its postings
    table, which is kept up to date; without it the stream builds its own.
    """
    postings = postings_path or fresh_folder(spark, "stream-postings")

    def answer(batch: DataFrame, plan: str) -> None:
        if path_exists(spark, results_path):
            batch = batch.join(spark.read.parquet(results_path).select("query_id").distinct(), "query_id", "left_anti")
        postings_table.refresh(spark, table_path, postings)
        chunks = read_chunk_store(spark, table_path)
        answers = search_many_hybrid(chunks, batch, result_limit, vector_weight, postings_path=postings)
        answers.write.parquet(f"{plan}/answers")

    def commit(plan: str) -> None:
        append_missing(spark, spark.read.parquet(f"{plan}/answers"), results_path, ["query_id", "id"])

    run = batch_runner(spark, checkpoint, answer, commit, last="answers")
    writer = source.writeStream.foreachBatch(run).option("checkpointLocation", f"{checkpoint}/offsets")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_request_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of search requests from Parquet files arriving in ``folder``."""
    return read_table_stream(spark, folder, REQUEST_SCHEMA, max_files_per_trigger)
