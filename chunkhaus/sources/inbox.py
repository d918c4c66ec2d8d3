"""The inbox: a folder of pending files, listed as a binary-file DataFrame.

A listing has the fixed schema ``path, modification_time, length, content``. It
comes from ``read_inbox_folder`` (Spark's binaryFile source) or from a Parquet
export of such a listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.schema import INBOX_SCHEMA, INGEST_EXTENSIONS

# Case-insensitive globs for the accepted extensions.
INGEST_GLOB = "*.{" + ",".join(
    "".join(f"[{c.lower()}{c.upper()}]" for c in ext) for ext in INGEST_EXTENSIONS
) + "}"


def read_inbox_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a folder of pending files with the fixed binary-file schema.

    Spark's binaryFile source skips empty files and names starting with '.' or '_'.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", INGEST_GLOB)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.load(folder)
    return df.select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def read_inbox_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet export of an inbox listing with its fixed schema."""
    return spark.read.schema(INBOX_SCHEMA).parquet(path)


def file_name(path: Column) -> Column:
    """The part of a path after the last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def extension(name: Column) -> Column:
    """Lower-case extension without the dot, '' when there is none."""
    return F.lower(F.regexp_extract(name, r"\.([^./]*)$", 1))


def file_hash(content: Column | str = "content") -> Column:
    """Lower-case hex SHA-256 of the raw bytes."""
    c = F.col(content) if isinstance(content, str) else content
    return F.sha2(c, 256)


def eligible(listing: DataFrame) -> Column:
    """Files the ingest picks up: an accepted extension, not hidden by '.' or '_'."""
    name = file_name(F.col("path"))
    return extension(name).isin(*INGEST_EXTENSIONS) & ~name.startswith(".") & ~name.startswith("_")


def scan_inbox(listing: DataFrame) -> DataFrame:
    """Pending files the ingest would pick up, with name, type, time and size."""
    name = file_name(F.col("path"))
    return listing.where(eligible(listing)).select(
        F.col("path").alias("source_path"),
        name.alias("source_file"),
        extension(name).alias("source_type"),
        F.col("modification_time").alias("source_modified_at"),
        F.col("length"),
    )


def fingerprint_files(listing: DataFrame) -> DataFrame:
    """SHA-256 of every file's bytes, whatever its type."""
    return listing.select("path", file_hash().alias("file_hash"), "length")


# DuckDB statements of the same results over an ``inbox_files`` view.

PENDING_FILES_SQL = r"""
SELECT path AS source_path, name AS source_file, ext AS source_type,
       modification_time AS source_modified_at, length
FROM (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name,
             lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^./]*)$', 1)) AS ext
      FROM inbox_files)
WHERE ext IN ('pdf', 'txt', 'md', 'docx') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
"""

FILE_FINGERPRINTS_SQL = "SELECT path, sha256(content) AS file_hash, length FROM inbox_files"
