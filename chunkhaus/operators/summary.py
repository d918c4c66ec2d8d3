"""One-row summaries of the chunk table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ingest_summary(chunks: DataFrame) -> DataFrame:
    """Chunks, distinct files, sorted source types and newest ingestion, as one row.

    A global aggregate always yields one row, so an empty table gives
    ``(0, 0, NULL, NULL)``. The types list is a set of a handful of values.
    """
    types = F.array_sort(F.collect_set("source_type"))
    return chunks.agg(
        F.count(F.lit(1)).alias("total_chunks"),
        F.count_distinct("file_hash").alias("total_files"),
        F.when(F.size(types) > 0, F.array_join(types, ", ")).alias("types"),
        F.max("ingested_at").alias("newest"),
    )


# DuckDB statement of the same result over a ``chunk_store`` view.
CHUNK_TABLE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_chunks, count(DISTINCT file_hash)::BIGINT AS total_files,
       string_agg(DISTINCT source_type, ', ' ORDER BY source_type) AS types,
       max(ingested_at) AS newest
FROM chunk_store
"""
