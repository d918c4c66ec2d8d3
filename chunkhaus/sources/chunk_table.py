"""The chunk table on storage: Parquet, partitioned by a file-hash bucket.

Rows are laid out in ``bucket=xx`` folders, where ``xx`` is the first hex digits
of ``file_hash`` (of ``content_hash`` for chunks without a file), so deleting a
file rewrites only its bucket and a file lookup reads one folder. Within a
bucket, rows are sorted by file hash and position, which keeps Parquet row-group
statistics selective for ``file_hash`` predicates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.schema import CHUNK_COLUMNS, CHUNK_SCHEMA
from chunkhaus.session import path_exists

BUCKET_COL = "bucket"
# Hex digits of the hash that name a bucket: 2 gives 256 buckets.
BUCKET_DIGITS = 2
_ORDER = ("file_hash", "chunk_index", "id")


def bucket_of(file_hash: Column, content_hash: Column) -> Column:
    return F.substring(F.coalesce(file_hash, content_hash), 1, BUCKET_DIGITS)


def read_chunk_store(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table with its declared schema; empty when nothing is stored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHUNK_SCHEMA)
    return spark.read.schema(CHUNK_SCHEMA).parquet(path).select(*CHUNK_COLUMNS)


def read_chunk_table_with_bucket(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table including its bucket column, for pruned rewrites."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CHUNK_SCHEMA).withColumn(BUCKET_COL, F.lit(None).cast("string"))
    return spark.read.schema(with_bucket(CHUNK_SCHEMA)).parquet(path)


def with_bucket(schema: T.StructType) -> T.StructType:
    """The schema with its bucket as text; Spark would read a folder like ``bucket=05`` as a number."""
    return T.StructType([*schema.fields, T.StructField(BUCKET_COL, T.StringType())])


def laid_out(chunks: DataFrame) -> DataFrame:
    """Chunk rows with their bucket, sorted for the partitioned write."""
    rows = chunks.select(*CHUNK_COLUMNS)
    return in_order(rows.withColumn(BUCKET_COL, bucket_of(F.col("file_hash"), F.col("content_hash"))), *_ORDER)


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows in the order of bucket and ``columns``; a large bucket is spread over several tasks."""
    return rows.repartitionByRange(BUCKET_COL, *columns).sortWithinPartitions(BUCKET_COL, *columns)


def write_new_table(chunks: DataFrame, path: str) -> None:
    """Create a chunk table at ``path`` from rows that already have ids."""
    laid_out(chunks).write.mode("errorifexists").partitionBy(BUCKET_COL).parquet(path)


def append_chunks(chunks: DataFrame, path: str) -> None:
    """Append rows to the chunk table (creating it when absent)."""
    laid_out(chunks).write.mode("append").partitionBy(BUCKET_COL).parquet(path)


def _catalog_name(path: str) -> str:
    return "chunk_table_" + hashlib.sha256(path.encode()).hexdigest()[:16]


def replace_buckets(
    spark: SparkSession, path: str, survivors: DataFrame | None, emptied: list[str]
) -> None:
    """Replace the chunk-table buckets present in ``survivors``; drop the ``emptied`` ones."""
    if survivors is not None:
        survivors = in_order(survivors.select(*CHUNK_COLUMNS, BUCKET_COL), *_ORDER)
    replace_partitions(spark, path, survivors, emptied, CHUNK_SCHEMA)


def replace_partitions(
    spark: SparkSession,
    path: str,
    rows: DataFrame | None,
    emptied: list[str],
    schema: T.StructType,
    part_col: str = BUCKET_COL,
) -> None:
    """Swap the partitions of a Parquet table at ``path`` that ``rows`` covers.

    ``rows`` must be sorted and must not read from ``path`` (materialise it first). Partitions not
    named are left as they are. Spark's dynamic partition overwrite swaps the
    partitions that have rows; a static overwrite of each ``emptied`` partition
    with no rows makes Spark drop that partition's folder.
    """
    if rows is not None:
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(part_col)
            .parquet(path)
        )
    if emptied:
        name = _catalog_name(path)
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}, {part_col} string) "
            f"USING parquet PARTITIONED BY ({part_col}) LOCATION '{path}'"
        )
        cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema.fields)
        for b in emptied:
            literal = b.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({part_col} = '{literal}')")
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION ({part_col} = '{literal}') "
                f"SELECT {cols} FROM range(0)"
            )
        spark.sql(f"DROP TABLE IF EXISTS {name}")


# DuckDB statement of the same result over a ``chunk_store`` view.
STORED_CHUNKS_SQL = "SELECT * FROM chunk_store"
