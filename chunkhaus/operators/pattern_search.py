"""Search a stored chunk table for a LIKE pattern, reading only blocks that can hold it.

A text that matches holds every letter triple of the pattern's fixed parts. The triples
table names the blocks of chunks that hold them all; their texts are then compared with
the pattern. A pattern without three fixed characters in a row is compared with all texts.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.operators.filters import substring_search
from chunkhaus.plans import letter_triples
from chunkhaus.schema import CHUNK_COLUMNS
from chunkhaus.sources.chunk_table import BUCKET_COL, read_chunk_table_with_bucket

#: So many blocks at most are named in the scan's filter, which then skips row groups.
PUSHED_BLOCKS = 200


def fixed_parts(pattern: str) -> list[str]:
    """The runs of characters between the wildcards of a LIKE pattern."""
    parts = [""]
    for escaped, wildcard, plain in re.findall(r"(\\.?)|([%_])|([^\\%_]+)", pattern, re.DOTALL):
        if wildcard:
            parts.append("")
        else:
            parts[-1] += plain or escaped[1:] or "\\"
    return [part for part in parts if part]


def _in_block(block: str) -> Column:
    without_file = F.col("file_hash").isNull() & F.col("content_hash").startswith(block)
    return F.col("file_hash").startswith(block) | without_file


def _chunks_holding(spark: SparkSession, table_path: str, triples_path: str, pattern: str) -> DataFrame:
    """The chunks of all blocks in which every triple of the pattern occurs."""
    chunks = read_chunk_table_with_bucket(spark, table_path)
    parts = [letter_triples.triples(F.lit(part)) for part in fixed_parts(pattern) if len(part) > 2]
    if not parts:
        return chunks
    wanted = spark.range(1).select(F.array_distinct(F.flatten(F.array(*parts)))).first()[0]
    found = letter_triples.read(spark, triples_path).where(F.col("triple").isin(wanted))
    holding = found.groupBy(BUCKET_COL, "block").count().where(F.col("count") == len(wanted))
    blocks = holding.select(BUCKET_COL, "block").limit(PUSHED_BLOCKS + 1).collect()
    if len(blocks) <= PUSHED_BLOCKS:
        buckets = sorted({row[BUCKET_COL] for row in blocks})
        return chunks.where(F.col(BUCKET_COL).isin(buckets) & reduce(or_, [_in_block(row.block) for row in blocks], F.lit(False)))
    block = letter_triples.block_of(F.col("file_hash"), F.col("content_hash"))
    return chunks.withColumn("block", block).join(holding, [BUCKET_COL, "block"], "left_semi")


def search_stored_substring(
    spark: SparkSession, table_path: str, triples_path: str, pattern: str, case_sensitive: bool = False
) -> DataFrame:
    """``substring_search`` over a stored chunk table whose letter triples are up to date."""
    chunks = _chunks_holding(spark, table_path, triples_path, pattern)
    return substring_search(chunks, pattern, case_sensitive).select(*CHUNK_COLUMNS)
