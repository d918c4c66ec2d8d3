"""Staged chunks: defaults, validity rules and deduplication against the table.

The table's rules: content, content_hash and source_file are required;
source_file holds at most 500 characters, source_path 1000, source_type 20
(NULL meaning 'unknown') and category 100; an embedding is NULL or has exactly
the table's dimension. Stored rows win over staged ones, and within a staging
table the smallest staged_id wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkhaus.schema import (
    EMBEDDING_DIM,
    MAX_CATEGORY,
    MAX_SOURCE_FILE,
    MAX_SOURCE_PATH,
    MAX_SOURCE_TYPE,
)


def distinct_staged(staged: DataFrame) -> DataFrame:
    """One row per staged_id: a retried batch repeats whole rows."""
    return staged.dropDuplicates(["staged_id"])


def with_defaults(staged: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """NULL source_type becomes 'unknown', NULL chunk_index 0, NULL ingested_at ``now``."""
    run_time = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    return (
        staged.withColumn("source_type", F.coalesce(F.col("source_type"), F.lit("unknown")))
        .withColumn("chunk_index", F.coalesce(F.col("chunk_index"), F.lit(0)))
        .withColumn("ingested_at", F.coalesce(F.col("ingested_at"), run_time))
    )


def rule_violations(dim: int = EMBEDDING_DIM) -> Column:
    """An array naming every rule a (defaulted) chunk row breaks; empty when valid."""
    checks = [
        (F.col("content").isNull(), "content is NULL"),
        (F.col("content_hash").isNull(), "content_hash is NULL"),
        (F.col("source_file").isNull(), "source_file is NULL"),
        (F.length("source_file") > MAX_SOURCE_FILE, "source_file longer than 500"),
        (F.length("source_path") > MAX_SOURCE_PATH, "source_path longer than 1000"),
        (F.length("source_type") > MAX_SOURCE_TYPE, "source_type longer than 20"),
        (F.length("category") > MAX_CATEGORY, "category longer than 100"),
        (
            F.col("embedding").isNotNull() & (F.size("embedding") != dim),
            f"embedding does not have {dim} elements",
        ),
    ]
    return F.filter(
        F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]), lambda x: x.isNotNull()
    )


def conform_chunks(
    staged: DataFrame, now: dt.datetime | None = None, dim: int = EMBEDDING_DIM
) -> DataFrame:
    """Staged rows after defaults, with ``valid`` and a ``reason`` for rejected rows."""
    conformed = with_defaults(distinct_staged(staged), now).withColumn(
        "_violations", rule_violations(dim)
    )
    return conformed.withColumn("valid", F.size("_violations") == 0).withColumn(
        "reason",
        F.when(F.size("_violations") > 0, F.array_join("_violations", "; ")),
    ).drop("_violations")


def valid_staged(staged: DataFrame, now: dt.datetime | None = None, dim: int = EMBEDDING_DIM) -> DataFrame:
    return conform_chunks(staged, now, dim).where(F.col("valid")).drop("valid", "reason")


def dedup_staged_chunks(staged: DataFrame, chunks: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per new content hash: the winning (smallest) staged_id and the candidate count."""
    valid = valid_staged(staged, dim=dim).select("content_hash", "staged_id")
    stored = chunks.select("content_hash")
    return (
        valid.join(stored, "content_hash", "left_anti")
        .groupBy("content_hash")
        .agg(F.min("staged_id").alias("staged_id"), F.count(F.lit(1)).alias("n_candidates"))
    )


def cross_file_duplicate_chunks(staged: DataFrame, chunks: DataFrame) -> DataFrame:
    """Staged chunks whose content is already stored under a different file."""
    s = distinct_staged(staged).where(F.col("content_hash").isNotNull()).alias("s")
    c = chunks.select("id", "content_hash", "source_file", "file_hash").alias("c")
    differs = (
        F.col("s.file_hash").isNull()
        | F.col("c.file_hash").isNull()
        | (F.col("s.file_hash") != F.col("c.file_hash"))
    )
    return s.join(c, F.col("s.content_hash") == F.col("c.content_hash")).where(differs).select(
        F.col("s.staged_id").alias("staged_id"),
        F.col("s.content_hash").alias("content_hash"),
        F.col("s.source_file").alias("source_file"),
        F.col("c.id").alias("stored_id"),
        F.col("c.source_file").alias("stored_source_file"),
        F.col("c.file_hash").alias("stored_file_hash"),
    )


# DuckDB statements of the same results over ``staged_chunks`` and
# ``chunk_store`` views.

_DISTINCT_STAGED = "SELECT DISTINCT ON (staged_id) * FROM staged_chunks"

_VIOLATIONS = """concat_ws('; ',
    CASE WHEN content IS NULL THEN 'content is NULL' END,
    CASE WHEN content_hash IS NULL THEN 'content_hash is NULL' END,
    CASE WHEN source_file IS NULL THEN 'source_file is NULL' END,
    CASE WHEN length(source_file) > 500 THEN 'source_file longer than 500' END,
    CASE WHEN length(source_path) > 1000 THEN 'source_path longer than 1000' END,
    CASE WHEN length(coalesce(source_type, 'unknown')) > 20 THEN 'source_type longer than 20' END,
    CASE WHEN length(category) > 100 THEN 'category longer than 100' END,
    CASE WHEN embedding IS NOT NULL AND len(embedding) <> 1024
         THEN 'embedding does not have 1024 elements' END)"""

CONFORMED_STAGED_SQL = f"""
SELECT staged_id, batch_id, v = '' AS valid, coalesce(source_type, 'unknown') AS source_type,
       coalesce(chunk_index, 0) AS chunk_index, CASE WHEN v <> '' THEN v END AS reason
FROM (SELECT *, {_VIOLATIONS} AS v FROM ({_DISTINCT_STAGED}))
"""

NEW_STAGED_HASHES_SQL = f"""
SELECT content_hash, min(staged_id) AS staged_id, count(*)::BIGINT AS n_candidates
FROM (SELECT *, {_VIOLATIONS} AS v FROM ({_DISTINCT_STAGED}))
WHERE v = '' AND content_hash NOT IN (SELECT content_hash FROM chunk_store)
GROUP BY content_hash
"""

STORED_UNDER_OTHER_FILE_SQL = f"""
SELECT s.staged_id, s.content_hash, s.source_file, c.id AS stored_id,
       c.source_file AS stored_source_file, c.file_hash AS stored_file_hash
FROM ({_DISTINCT_STAGED}) s JOIN chunk_store c ON s.content_hash = c.content_hash
WHERE s.file_hash IS NULL OR c.file_hash IS NULL OR s.file_hash <> c.file_hash
"""
