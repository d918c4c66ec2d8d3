"""The stored term-to-chunk table that full-text search reads.

Rows are ``(lexeme, content_hash, id, positions, category)`` under the same file-hash
buckets as the chunk table, sorted by lexeme inside each bucket, so a lookup of
a few lexemes skips most row groups by their min/max statistics, and a change
to the chunk table rewrites only the buckets it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.functions.text import analyze
from chunkhaus.plans import derived_table
from chunkhaus.session import path_exists
from chunkhaus.sources.chunk_table import BUCKET_COL, with_bucket

_ORDER = ("lexeme", "content_hash")

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("lexeme", T.StringType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("category", T.StringType()),
    ]
)


def postings_of(chunks_with_bucket: DataFrame, language: str = "german") -> DataFrame:
    lex = analyze(chunks_with_bucket, ["id", "content_hash", "category", BUCKET_COL], "content", language)
    return lex.select("lexeme", "content_hash", "id", "positions", "category", BUCKET_COL)


def rebuild(spark: SparkSession, table_path: str, postings_path: str, language: str = "german") -> None:
    """Write the whole postings table for the chunk table at ``table_path``."""
    derived_table.rebuild(spark, table_path, postings_path, lambda chunks: postings_of(chunks, language), _ORDER)


def read(spark: SparkSession, postings_path: str) -> DataFrame:
    if not path_exists(spark, postings_path):
        return spark.createDataFrame([], POSTINGS_SCHEMA).withColumn(BUCKET_COL, F.lit(None).cast("string"))
    return spark.read.schema(with_bucket(POSTINGS_SCHEMA)).parquet(postings_path)


def refresh(spark: SparkSession, table_path: str, postings_path: str, language: str = "german") -> list[str]:
    """Rewrite the postings of every bucket that changed; returns these buckets.

    Unchanged buckets are told by the names of their files, so none of their rows are read.
    """
    return derived_table.refresh(spark, table_path, postings_path, lambda chunks: postings_of(chunks, language), POSTINGS_SCHEMA, _ORDER)


def lexemes_for(spark: SparkSession, postings_path: str, query_lexemes: DataFrame) -> DataFrame:
    """The postings of the lexemes in ``query_lexemes``, whatever their number."""
    postings = read(spark, postings_path).select("id", "lexeme", "positions", "category")
    return postings.join(query_lexemes.select("lexeme").distinct(), "lexeme", "left_semi")
