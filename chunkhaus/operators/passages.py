"""Longer texts put back together from overlapping chunks.

Neighbouring chunks of a text share ``CHUNK_OVERLAP`` characters. Two chunks are
joined only where these are equal, and the shared characters are written once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkhaus.schema import CHUNK_OVERLAP


def _head(content: str) -> Column:
    return F.when(F.length(content) >= CHUNK_OVERLAP, F.substring(content, 1, CHUNK_OVERLAP))


def _tail(content: str) -> Column:
    return F.when(F.length(content) >= CHUNK_OVERLAP, F.substring(content, -CHUNK_OVERLAP, CHUNK_OVERLAP))


def _after_overlap(content: str) -> Column:
    return F.expr(f"substring({content}, {CHUNK_OVERLAP + 1})")


def rebuild_file_texts(chunks: DataFrame) -> DataFrame:
    """The full text of every stored file, or NULL where chunks are missing or do not fit.

    One shuffle by file serves the checks and the joining. Text is gathered only for
    files that are complete, so a task holds no more than one file's text.
    """
    file = ("file_hash", "source_file")
    whole = Window.partitionBy(*file)
    ordered = whole.orderBy("chunk_index")
    rows = (
        chunks.where(F.col("file_hash").isNotNull())
        .select(*file, "chunk_index", "total_chunks", "content", _tail("content").alias("tail"))
        .withColumn("n", F.count(F.lit(1)).over(whole))
        .withColumn("place", F.row_number().over(ordered) - 1)
        .withColumn("joins", (F.col("place") == 0) | (_head("content") == F.lag("tail").over(ordered)))
    )
    fits = F.col("joins") & (F.col("chunk_index") == F.col("place")) & (F.col("total_chunks") == F.col("n"))
    part = F.when(F.col("place") == 0, F.col("content")).otherwise(_after_overlap("content"))
    return (
        rows.withColumn("complete", F.min(F.coalesce(fits, F.lit(False))).over(whole))
        .groupBy(*file)
        .agg(
            F.count(F.lit(1)).alias("chunk_count"),
            F.min("complete").alias("complete"),
            F.array_sort(F.collect_list(F.when(F.col("complete"), F.struct("place", part.alias("part"))))).alias("parts"),
        )
        .withColumn("text", F.when(F.col("complete"), F.array_join("parts.part", "")))
        .select(*file, "chunk_count", "complete", "text", (F.sha2("text", 256) == F.col("file_hash")).alias("verified"))
    )


def _with_neighbour(hits: DataFrame, chunks: DataFrame, name: str, step: int) -> DataFrame:
    """Add ``name``: the (id, content) of the chunk ``step`` places on that overlaps the hit, or NULL."""
    near_edge, hit_edge = (_tail, _head) if step < 0 else (_head, _tail)
    near = chunks.select(
        F.col("source_file").alias("near_file"),
        F.col("file_hash").alias("near_hash"),
        (F.col("chunk_index") - step).alias("near_index"),
        near_edge("content").alias("near_edge"),
        F.struct("id", "content").alias("near"),
    )
    same_text = F.col("source_file").eqNullSafe(F.col("near_file")) & F.col("file_hash").eqNullSafe(F.col("near_hash"))
    beside = (F.col("chunk_index") == F.col("near_index")) & (hit_edge("content") == F.col("near_edge"))
    return hits.join(near, same_text & beside, "left").groupBy(*hits.columns).agg(F.min("near").alias(name))


def answer_contexts(hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Search hits (``query_id``, ``position``, ``id``) widened by the chunks before and after.

    Of several chunks that fit beside a hit, the one with the smallest id is taken.
    """
    own = chunks.select("id", "source_file", "file_hash", "chunk_index", "content")
    found = hits.select("query_id", F.col("position").cast("int").alias("position"), "id").join(own, "id")
    wide = _with_neighbour(_with_neighbour(found, chunks, "before", -1), chunks, "after", 1)
    lead = F.expr(f"left(before.content, length(before.content) - {CHUNK_OVERLAP})")
    none = F.lit("")
    return wide.select(
        "query_id",
        "position",
        "id",
        "source_file",
        (F.col("chunk_index") - F.col("before").isNotNull().cast("int")).alias("first_index"),
        (F.col("chunk_index") + F.col("after").isNotNull().cast("int")).alias("last_index"),
        F.concat(F.coalesce(lead, none), "content", F.coalesce(_after_overlap("after.content"), none)).alias("context"),
    )


# DuckDB statement of the rebuilt texts over a ``chunk_store`` view.
REBUILT_FILE_TEXTS_SQL = f"""
WITH c AS (
    SELECT *, lag(content) OVER (PARTITION BY file_hash, source_file ORDER BY chunk_index) AS p,
           row_number() OVER (PARTITION BY file_hash, source_file ORDER BY chunk_index) - 1 AS i,
           count(*) OVER (PARTITION BY file_hash, source_file) AS n
    FROM chunk_store WHERE file_hash IS NOT NULL),
f AS (
    SELECT file_hash, source_file, count(*) AS chunk_count,
           bool_and(coalesce(chunk_index = i AND total_chunks = n AND (i = 0 OR (
               least(length(content), length(p)) >= {CHUNK_OVERLAP}
               AND substr(content, 1, {CHUNK_OVERLAP}) = right(p, {CHUNK_OVERLAP}))), false)) AS complete,
           string_agg(CASE WHEN i = 0 THEN content ELSE substr(content, {CHUNK_OVERLAP + 1}) END, '' ORDER BY i) AS t
    FROM c GROUP BY file_hash, source_file)
SELECT file_hash, source_file, chunk_count, complete, CASE WHEN complete THEN t END AS text,
       CASE WHEN complete THEN sha256(t) = file_hash END AS verified
FROM f
"""
