"""File-level checks of the inbox against the chunk table.

A file is known by the SHA-256 of its bytes. The chunk table is always reduced
to the hashes the inbox actually holds (a semi-join, broadcast by AQE when the
inbox side is small) before anything is counted, so the counting shuffle only
carries the inbox's own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.sources.inbox import eligible, file_hash, file_name


def _hashed(listing: DataFrame) -> DataFrame:
    return listing.withColumn("file_hash", file_hash("content"))


def stored_file_stats(chunks: DataFrame, hashes: DataFrame) -> DataFrame:
    """Per file hash in ``hashes``: stored chunk count and first ingestion time."""
    return (
        chunks.select("file_hash", "ingested_at")
        .join(hashes.select("file_hash").distinct(), "file_hash", "left_semi")
        .groupBy("file_hash")
        .agg(F.count(F.lit(1)).alias("chunk_count"), F.min("ingested_at").alias("ingested_at"))
    )


def check_files_ingested(listing: DataFrame, chunks: DataFrame) -> DataFrame:
    """Whether each file's bytes are stored, with chunk count and first ingestion."""
    files = _hashed(listing).select("path", "file_hash")
    stats = stored_file_stats(chunks, files)
    count = F.coalesce(F.col("chunk_count"), F.lit(0)).cast("bigint")
    return files.join(stats, "file_hash", "left").select(
        "path",
        "file_hash",
        (count > 0).alias("is_ingested"),
        count.alias("chunk_count"),
        F.col("ingested_at"),
    )


def check_file_ingested(chunks: DataFrame, file_hash: str | None) -> DataFrame:
    """One row for one hash: ``is_ingested, chunk_count, ingested_at``; (false, 0, NULL) if unknown."""
    count = F.count(F.lit(1))
    return (
        chunks.where(F.col("file_hash") == F.lit(file_hash))
        .agg((count > 0).alias("is_ingested"), count.alias("chunk_count"), F.min("ingested_at").alias("ingested_at"))
    )


def skip_ingested_files(listing: DataFrame, chunks: DataFrame) -> DataFrame:
    """One eligible file per fingerprint that the chunk table does not hold yet."""
    files = _hashed(listing.where(eligible(listing)))
    stored = chunks.select("file_hash").where(F.col("file_hash").isNotNull())
    new = files.join(stored, "file_hash", "left_anti")
    return new.groupBy("file_hash").agg(F.min("path").alias("source_path"))


def duplicate_file_groups(listing: DataFrame, chunks: DataFrame) -> DataFrame:
    """Fingerprints shared by several eligible files, or by one and the chunk table."""
    files = _hashed(listing.where(eligible(listing))).select("path", "file_hash")
    groups = files.groupBy("file_hash").agg(
        F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("path")).alias("paths")
    )
    stats = stored_file_stats(chunks, files)
    stored_chunks = F.coalesce(F.col("chunk_count"), F.lit(0)).cast("bigint")
    return (
        groups.join(stats, "file_hash", "left")
        .select(
            "file_hash",
            "n_files",
            "paths",
            (stored_chunks > 0).alias("already_stored"),
            stored_chunks.alias("stored_chunks"),
        )
        .where((F.col("n_files") >= 2) | F.col("already_stored"))
    )


def edited_inbox_files(listing: DataFrame, chunks: DataFrame) -> DataFrame:
    """New versions of stored files: same name, bytes not stored, with the old hashes."""
    files = _hashed(listing.where(eligible(listing))).select(
        "path", file_name(F.col("path")).alias("source_file"), "file_hash"
    )
    stored = chunks.select("source_file", "file_hash")
    unseen = files.join(
        stored.where(F.col("file_hash").isNotNull()).select("file_hash"), "file_hash", "left_anti"
    )
    versions = (
        stored.join(unseen.select("source_file").distinct(), "source_file", "left_semi")
        .groupBy("source_file")
        .agg(F.array_sort(F.collect_set("file_hash")).alias("old_hashes"))
    )
    return unseen.join(versions, "source_file", "inner").select(
        "path", "source_file", "file_hash", "old_hashes"
    )


# DuckDB statements of the same results over ``inbox_files`` and
# ``chunk_store`` views; tests compare the jobs with them.

_ELIGIBLE_FILES = r"""
  SELECT path, content, sha256(content) AS file_hash,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM inbox_files
  WHERE lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^./]*)$', 1))
        IN ('pdf', 'txt', 'md', 'docx')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
"""

FILES_INGESTED_SQL = """
WITH f AS (SELECT path, sha256(content) AS file_hash FROM inbox_files),
s AS (SELECT file_hash, count(*) AS n, min(ingested_at) AS first_at
      FROM chunk_store WHERE file_hash IS NOT NULL GROUP BY file_hash)
SELECT f.path, f.file_hash, coalesce(s.n, 0) > 0 AS is_ingested,
       coalesce(s.n, 0)::BIGINT AS chunk_count, s.first_at AS ingested_at
FROM f LEFT JOIN s USING (file_hash)
"""

NEW_FILE_FINGERPRINTS_SQL = f"""
WITH f AS ({_ELIGIBLE_FILES})
SELECT file_hash, min(path) AS source_path FROM f
WHERE file_hash NOT IN (SELECT file_hash FROM chunk_store WHERE file_hash IS NOT NULL)
GROUP BY file_hash
"""

SHARED_FINGERPRINTS_SQL = f"""
WITH f AS ({_ELIGIBLE_FILES}),
g AS (SELECT file_hash, count(*)::BIGINT AS n_files, list_sort(list(path)) AS paths FROM f GROUP BY file_hash),
s AS (SELECT file_hash, count(*)::BIGINT AS n FROM chunk_store WHERE file_hash IS NOT NULL GROUP BY file_hash)
SELECT g.file_hash, g.n_files, g.paths, coalesce(s.n, 0) > 0 AS already_stored,
       coalesce(s.n, 0)::BIGINT AS stored_chunks
FROM g LEFT JOIN s USING (file_hash)
WHERE g.n_files >= 2 OR coalesce(s.n, 0) > 0
"""

NEW_VERSIONS_OF_STORED_FILES_SQL = f"""
WITH f AS ({_ELIGIBLE_FILES}),
v AS (SELECT source_file,
             coalesce(list_sort(list(DISTINCT file_hash) FILTER (WHERE file_hash IS NOT NULL)), []) AS old_hashes
      FROM chunk_store GROUP BY source_file)
SELECT f.path, f.name AS source_file, f.file_hash, v.old_hashes
FROM f JOIN v ON v.source_file = f.name
WHERE f.file_hash NOT IN (SELECT file_hash FROM chunk_store WHERE file_hash IS NOT NULL)
"""
