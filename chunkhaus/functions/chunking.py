"""Overlapping chunk windows over document texts.

Both modes are narrow: each text is cut where it lies, with no shuffle.

* Fixed windows: chunk i starts at ``i * (size - overlap)`` and holds the next
  ``size`` characters; a text of n characters gives
  ``1 + max(0, ceil((n - size) / stride))`` chunks. Pure Spark expressions.
* Sentence windows: start at s = 0; if ``s + size >= n`` the rest is the last
  chunk; otherwise the chunk is the longest prefix of the ``size`` characters at
  s that has at least ``max(size // 2, overlap) + 1`` characters, ends in '.',
  '!' or '?' and is followed inside the window by a space, tab, CR or LF (the
  whole window when there is none); the next chunk starts ``overlap`` characters
  before the end of this one. The boundary search runs in a Python UDF
  that returns only the start offsets; the substrings are cut on the JVM.

Characters are Unicode code points; chunks are not trimmed or normalised.
A NULL or blank text gives no chunks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.schema import CHUNK_OVERLAP, CHUNK_SIZE
from chunkhaus.session import ensure_importable

NON_BLANK = r"(?U)\S"
_SENTENCE_END = re.compile(r"[.!?][ \t\r\n]")


def _check(size: int, overlap: int) -> None:
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")


def sentence_offsets(text: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> list[int]:
    """Start offsets of the sentence windows of one text."""
    n = len(text)
    min_len = max(size // 2, overlap) + 1
    starts = []
    s = 0
    while True:
        starts.append(s)
        if s + size >= n:
            return starts
        window = text[s : s + size]
        length = size
        pos = -1
        for m in _SENTENCE_END.finditer(window, min_len - 1):
            pos = m.start() + 1
        if pos >= min_len:
            length = pos
        s = s + length - overlap


def _explode_offsets(docs: DataFrame, text_col: str, offsets: Column, size: int, overlap: int) -> DataFrame:
    """One row per offset: chunk_index, total_chunks, chunk_offset and content."""
    with_offsets = docs.withColumn("_offsets", offsets)
    # Each text has an offset. A plain posexplode would filter for that and compute the offsets twice.
    exploded = with_offsets.select(
        "*", F.posexplode_outer("_offsets").alias("chunk_index", "chunk_offset")
    )
    total = F.size("_offsets")
    next_start = F.element_at("_offsets", F.least(F.col("chunk_index") + 2, total))
    length = F.when(
        F.col("chunk_index") + 1 < total, next_start - F.col("chunk_offset") + F.lit(overlap)
    ).otherwise(F.length(text_col) - F.col("chunk_offset"))
    return exploded.select(
        *[c for c in docs.columns],
        F.col("chunk_index").cast("int").alias("chunk_index"),
        total.cast("int").alias("total_chunks"),
        F.col("chunk_offset").cast("int").alias("chunk_offset"),
        F.substring(F.col(text_col), F.col("chunk_offset") + 1, length).alias("content"),
    )


def chunk_fixed(
    docs: DataFrame, text_col: str = "text", size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Fixed overlapping windows; keeps ``docs``' columns and adds chunk columns."""
    _check(size, overlap)
    stride = size - overlap
    n = F.length(text_col)
    total = F.lit(1) + F.greatest(F.lit(0), F.ceil((n - F.lit(size)) / F.lit(stride)).cast("int"))
    offsets = F.transform(F.sequence(F.lit(0), total - 1), lambda i: i * F.lit(stride))
    usable = docs.where(F.col(text_col).rlike(NON_BLANK))
    return _explode_offsets(usable, text_col, offsets, size, overlap)


def chunk_sentences(
    docs: DataFrame, text_col: str = "text", size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Sentence-aware overlapping windows; keeps ``docs``' columns, adds chunk columns."""
    _check(size, overlap)
    ensure_importable(docs.sparkSession)

    # Rows go to a plain UDF a hundred at a time, so few whole texts are held at once.
    @F.udf(T.ArrayType(T.IntegerType()), useArrow=False)
    def offsets_udf(text):
        return sentence_offsets(text, size, overlap)

    usable = docs.where(F.col(text_col).rlike(NON_BLANK))
    return _explode_offsets(usable, text_col, offsets_udf(F.col(text_col)), size, overlap)


def with_content_hash(chunks: DataFrame) -> DataFrame:
    """Add the lower-case hex SHA-256 of each chunk's UTF-8 text."""
    return chunks.withColumn("content_hash", F.sha2(F.col("content"), 256))


def fixed_windows_sql(texts_sql: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> str:
    """DuckDB statement of the fixed windows of ``texts_sql`` (delivery_id, text)."""
    stride = size - overlap
    return f"""
WITH c AS (SELECT delivery_id, text,
                  (1 + greatest(0, ceil((length(text) - {size}) / {stride})))::INT AS total
           FROM ({texts_sql})),
e AS (SELECT delivery_id, text, total, unnest(range(total)) AS i FROM c)
SELECT delivery_id, i::INT AS chunk_index, total AS total_chunks, (i * {stride})::INT AS chunk_offset,
       substring(text, i * {stride} + 1, {size}) AS content,
       sha256(substring(text, i * {stride} + 1, {size})) AS content_hash
FROM e
"""
