"""Which letter triples occur in which blocks of chunks.

A block holds the chunks whose file hash (content hash, for chunks without a file) starts
with the same BLOCK_DIGITS digits. The chunk table is sorted by file hash inside its
buckets, so a block lies together on storage. Rows are ``(triple, block)`` under the
buckets of the chunk table, sorted by triple.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.plans import derived_table
from chunkhaus.session import path_exists
from chunkhaus.sources.chunk_table import BUCKET_COL, with_bucket

#: Hex digits of the hash that name a block: 5 give a million blocks.
BLOCK_DIGITS = 5

_SCHEMA = T.StructType([T.StructField("triple", T.StringType()), T.StructField("block", T.StringType())])


def triples(text: Column) -> Column:
    """The distinct runs of three characters of a text, in lower case.

    A sigma's lower case depends on what follows it, so both forms count as one.
    """
    folded = F.translate(F.lower(text), "ς", "σ")
    return F.array_distinct(F.regexp_extract_all(folded, F.lit("(?s)(?=(...))"), F.lit(1)))


def block_of(file_hash: Column, content_hash: Column) -> Column:
    return F.substring(F.coalesce(file_hash, content_hash), 1, BLOCK_DIGITS)


def _triples_of(chunks: DataFrame) -> DataFrame:
    block = block_of(F.col("file_hash"), F.col("content_hash")).alias("block")
    return chunks.select(F.explode(triples(F.col("content"))).alias("triple"), block, BUCKET_COL).distinct()


def refresh(spark: SparkSession, table_path: str, triples_path: str) -> list[str]:
    """Bring the table up to date with the chunk table, or build it; returns the changed buckets."""
    return derived_table.refresh(spark, table_path, triples_path, _triples_of, _SCHEMA, ("triple", "block"))


def read(spark: SparkSession, triples_path: str) -> DataFrame:
    if not path_exists(spark, triples_path):
        return spark.createDataFrame([], with_bucket(_SCHEMA))
    return spark.read.schema(with_bucket(_SCHEMA)).parquet(triples_path)
