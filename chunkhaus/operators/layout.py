"""How well the files of a chunk table let lookups by file hash skip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkhaus.sources.chunk_table import BUCKET_COL, read_chunk_table_with_bucket


def chunk_table_layout(spark: SparkSession, path: str) -> DataFrame:
    """One row per bucket and scanned block of a file: its rows, hash range and overlap.

    A block is the part of a Parquet file that one task reads; set
    ``spark.sql.files.maxPartitionBytes`` to the row group size to see single row
    groups. ``overlaps`` tells that its range runs into that of another block of the
    bucket, so that some lookups must read both although one holds the file. Many such
    blocks mean that the bucket is worth rewriting. Chunks without a file hash count as
    rows, but have no place in a range.
    """
    blocks = (
        read_chunk_table_with_bucket(spark, path)
        .select(
            BUCKET_COL,
            "file_hash",
            F.col("_metadata.file_path").alias("data_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
        .groupBy(BUCKET_COL, "data_file", "block_start")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("file_hash").alias("first_hash"),
            F.max("file_hash").alias("last_hash"),
        )
    )
    by_range = Window.partitionBy(BUCKET_COL).orderBy("first_hash", "last_hash", "data_file", "block_start")
    earlier = F.max("last_hash").over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = F.coalesce(F.col("first_hash") < earlier, F.lit(False)) | F.coalesce(
        F.lead("first_hash").over(by_range) < F.col("last_hash"), F.lit(False)
    )
    return blocks.withColumn("overlaps", overlaps)
