"""Postings in blocks that tell how well their chunks can score at best.

A block holds one lexeme's entries for the chunks of one file-hash bucket and one range
of ids, and the highest number of times any of them has the lexeme. Blocks are dealt to
PARTS folders by a hash of their lexeme and sorted by it, so a search reads its own
lexemes; and as all lexemes cut the chunks in the same way, it can bound the scores of a
block of chunks before it reads a single entry.

Blocks are never rewritten. A refresh adds the changed buckets as a new segment, and a
small table tells which segment of each bucket counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.plans import postings_table
from chunkhaus.session import path_exists
from chunkhaus.sources.chunk_table import BUCKET_COL

#: Folders that lexemes are dealt to.
PARTS = 64
#: Ids in a range. With 256 buckets, a block has entries for about 4096 chunks at most.
ID_RANGE = 1 << 20

_SCHEMA = (
    f"lexeme string, {BUCKET_COL} string, id_range long, segment int, most int, "
    "entries array<struct<id: bigint, category: string, positions: array<int>>>, part int"
)


def part_of(lexeme: str = "lexeme"):
    return F.pmod(F.xxhash64(lexeme), F.lit(PARTS)).cast("int")


def _segments(spark: SparkSession, blocks_path: str) -> DataFrame:
    """The ``segment`` that counts for each bucket."""
    path = f"{blocks_path}/segments"
    table = spark.read.schema(f"{BUCKET_COL} string, segment int").parquet(path) if path_exists(spark, path) else spark.createDataFrame([], f"{BUCKET_COL} string, segment int")
    return table.groupBy(BUCKET_COL).agg(F.max("segment").alias("segment"))


def refresh(spark: SparkSession, postings_path: str, blocks_path: str, buckets: list[str] | None = None) -> None:
    """Add blocks for the given buckets of a postings table, or for all of them.

    ``postings_table.refresh`` returns the buckets that changed.
    """
    postings = postings_table.read(spark, postings_path)
    known = _segments(spark, blocks_path)
    segment = (known.agg(F.max("segment")).first()[0] or 0) + 1
    if buckets is None:
        changed = postings.select(BUCKET_COL).unionByName(known.select(BUCKET_COL)).distinct()
    else:
        postings = postings.where(F.col(BUCKET_COL).isin(buckets))
        changed = spark.createDataFrame([(bucket,) for bucket in buckets], f"{BUCKET_COL} string")
    blocks = postings.groupBy("lexeme", BUCKET_COL, F.floor(F.col("id") / ID_RANGE).alias("id_range")).agg(
        F.max(F.size("positions")).alias("most"), F.collect_list(F.struct("id", "category", "positions")).alias("entries")
    )
    rows = blocks.select("lexeme", BUCKET_COL, "id_range", F.lit(segment).alias("segment"), "most", "entries", part_of().alias("part"))
    rows = rows.repartitionByRange("part", "lexeme", BUCKET_COL).sortWithinPartitions("part", "lexeme", BUCKET_COL)
    rows.write.mode("append").partitionBy("part").parquet(f"{blocks_path}/blocks")
    # Blocks count only from here on, so a refresh that stops earlier changes nothing.
    changed.select(BUCKET_COL, F.lit(segment).alias("segment")).coalesce(1).write.mode("append").parquet(f"{blocks_path}/segments")


def read(spark: SparkSession, blocks_path: str) -> DataFrame:
    """All blocks that count."""
    path = f"{blocks_path}/blocks"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _SCHEMA)
    # At most one row for each bucket of the chunk table.
    return spark.read.schema(_SCHEMA).parquet(path).join(F.broadcast(_segments(spark, blocks_path)), [BUCKET_COL, "segment"], "left_semi")
