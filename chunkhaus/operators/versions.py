"""Health of stored files: versions, truncated files and gaps in chunk positions.

A stored file is a (source_file, file_hash) group of chunks. Groups are
aggregated with map-side partial aggregation, so even a file name that holds a
large share of the table costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_versions(chunks: DataFrame) -> DataFrame:
    """One row per (source_file, file_hash): first ingestion time and chunk count."""
    return (
        chunks.where(F.col("file_hash").isNotNull())
        .groupBy("source_file", "file_hash")
        .agg(
            F.min("ingested_at").alias("first_ingested_at"),
            F.count(F.lit(1)).alias("chunk_count"),
        )
    )


def stale_file_versions(chunks: DataFrame) -> DataFrame:
    """Every version of files stored under one name more than once; newest marked."""
    versions = file_versions(chunks)
    by_file = Window.partitionBy("source_file")
    newest_first = by_file.orderBy(F.col("first_ingested_at").desc_nulls_last(), F.col("file_hash").desc())
    return (
        versions.withColumn("_n", F.count(F.lit(1)).over(by_file))
        .withColumn("_rank", F.row_number().over(newest_first))
        .where(F.col("_n") >= 2)
        .select(
            "source_file",
            "file_hash",
            "first_ingested_at",
            "chunk_count",
            (F.col("_rank") == 1).alias("is_latest"),
        )
    )


def incomplete_files(chunks: DataFrame) -> DataFrame:
    """Stored files whose last chunks are missing."""
    return (
        chunks.where(F.col("file_hash").isNotNull())
        .groupBy("file_hash", "source_file")
        .agg(
            F.count(F.lit(1)).alias("stored_chunks"),
            F.max("chunk_index").alias("last_index"),
            F.max("total_chunks").alias("expected"),
        )
        .where(F.col("expected").isNotNull() & (F.col("last_index") + 1 < F.col("expected")))
    )


def chunk_index_gaps(chunks: DataFrame) -> DataFrame:
    """Chunk positions missing inside stored files, up to each file's last position.

    Each present position is compared with the previous one of its file, so no
    file's positions are ever gathered into one list.
    """
    present = (
        chunks.where(F.col("file_hash").isNotNull() & F.col("chunk_index").isNotNull())
        .select("file_hash", "source_file", "chunk_index")
        .distinct()
    )
    w = Window.partitionBy("file_hash", "source_file").orderBy("chunk_index")
    prev = F.coalesce(F.lag("chunk_index").over(w), F.lit(-1))
    stepped = present.withColumn("_prev", prev).where(F.col("chunk_index") - F.col("_prev") > 1)
    return stepped.select(
        "file_hash",
        "source_file",
        F.explode(F.sequence(F.col("_prev") + 1, F.col("chunk_index") - 1)).alias("chunk_index"),
    )


def stale_versions_to_purge(chunks: DataFrame) -> DataFrame:
    """(source_file, file_hash, deleted_count) of every version but the newest."""
    return stale_file_versions(chunks).where(~F.col("is_latest")).select(
        "source_file", "file_hash", F.col("chunk_count").alias("deleted_count")
    )


# DuckDB statements of the same results over a ``chunk_store`` view.

STORED_FILE_VERSIONS_SQL = """
WITH v AS (SELECT source_file, file_hash, min(ingested_at) AS first_ingested_at, count(*)::BIGINT AS chunk_count
           FROM chunk_store WHERE file_hash IS NOT NULL GROUP BY source_file, file_hash),
r AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS n,
             row_number() OVER (PARTITION BY source_file ORDER BY first_ingested_at DESC NULLS LAST,
                                file_hash DESC) AS rk FROM v)
SELECT source_file, file_hash, first_ingested_at, chunk_count, rk = 1 AS is_latest FROM r WHERE n >= 2
"""

TRUNCATED_FILES_SQL = """
SELECT file_hash, source_file, count(*)::BIGINT AS stored_chunks, max(chunk_index) AS last_index,
       max(total_chunks) AS expected
FROM chunk_store WHERE file_hash IS NOT NULL
GROUP BY file_hash, source_file
HAVING max(total_chunks) IS NOT NULL AND max(chunk_index) + 1 < max(total_chunks)
"""

MISSING_CHUNK_POSITIONS_SQL = """
WITH g AS (SELECT file_hash, source_file, max(chunk_index) AS m
           FROM chunk_store WHERE file_hash IS NOT NULL GROUP BY file_hash, source_file),
a AS (SELECT file_hash, source_file, unnest(range(0, m + 1))::INT AS chunk_index FROM g)
SELECT file_hash, source_file, chunk_index FROM a
EXCEPT
SELECT file_hash, source_file, chunk_index FROM chunk_store WHERE file_hash IS NOT NULL
"""
