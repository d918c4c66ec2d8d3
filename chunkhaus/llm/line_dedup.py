"""Drop lines that an earlier document already holds.

Lines are compared by a 128-bit hash of their trimmed, lower-case form. Rows of
(hash, document, position) are range-partitioned by hash and sorted by document and
position, and each hash's first document is read off the sorted stream. Only one
bit a line travels back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkhaus.llm.expressions import BLANKS, let, lines, lower_ascii

#: Shorter lines are never dropped.
MIN_CHARS = 10

_HASH = ["hash_1", "hash_2"]


def _with_first_document(rows: DataFrame, part: Column) -> DataFrame:
    """Add ``first_id``, the smallest ``doc_id`` among the rows of a hash in the same part."""
    stream = Window.partitionBy(*_HASH, "part").orderBy("doc_id", "line_no")
    dealt = rows.withColumn("part", part).repartitionByRange("hash_1", "part")
    return dealt.withColumn("first_id", F.first("doc_id").over(stream))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Bitmaps of the lines to drop: ``doc_id``, ``text_hash``, ``dropped``.

    ``dropped`` is an array of (word, bits), sorted by word: bit b of word w stands
    for line 64 * w + b, and words without a dropped line are left out. Only
    documents that lose a line have a row.

    A line held by a large share of all documents would fill one partition. So a
    hash is first split into parts by document; a line behind its part's first
    document is settled there, and only the firsts meet again in one partition.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = F.posexplode(lines(lower_ascii(F.col("text")))).alias("line_no", "line")
    key = F.btrim("line", F.lit(BLANKS))
    rows = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.xxhash64("text").alias("text_hash"), line)
        .where(F.length(key) >= min_chars)
        .select("doc_id", "text_hash", "line_no", F.xxhash64(key).alias("hash_1"), F.xxhash64(F.lit(1), key).alias("hash_2"))
    )
    rows = _with_first_document(rows, F.pmod(F.xxhash64("doc_id"), F.lit(parts)) + 1)
    settled = F.col("doc_id") > F.col("first_id")
    rows = _with_first_document(rows.withColumn("settled", settled), F.when(F.col("settled"), F.col("part")).otherwise(0))
    return (
        rows.where(F.col("settled") | (F.col("doc_id") > F.col("first_id")))
        .groupBy("doc_id", "text_hash", F.expr("line_no div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line_no % 64)")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def _kept_lines(own: Column, dropped: Column) -> Column:
    """The lines of ``own`` that the bitmap does not mark: the stretches between marked lines."""

    def positions(word: Column) -> Column:
        marked = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.call_function("getbit", word["bits"], bit) == 1)
        return F.transform(marked, lambda bit: word["word"] * 64 + bit)

    def stretches(own: Column, at: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.when(i == 0, 0).otherwise(F.get(at, i - 1) + 1)
            return F.slice(own, start + 1, F.coalesce(F.get(at, i), F.size(own)) - start)

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(at)), stretch))

    marked = F.flatten(F.transform(dropped, positions))
    return let(own, lambda own: let(marked, lambda at: stretches(own, at)))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep of each repeated line only those in the document with the smallest ``doc_id``.

    A line's key is the line without white space at its ends and with A-Z in lower
    case. Keys of at least ``min_chars`` characters found in several documents lose
    their lines everywhere else; the other lines stay as they are.

    Returns ``row`` (a struct of all columns as given, whatever their names),
    ``n_lines``, ``n_dropped`` and ``kept_text``. A null or empty text is one empty
    line. Rows without ``doc_id`` keep their lines and are compared with none. Rows
    that repeat a ``doc_id`` count as one document and each keep their own row.
    """
    bitmaps = repeated_lines(docs, min_chars).select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "dropped")
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    joined = rows.join(bitmaps, (F.col("row.doc_id") == F.col("id")) & (F.xxhash64(text) == F.col("hash")), "left")
    n_dropped = F.aggregate("dropped", F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word["bits"]))
    return joined.select(
        "row",
        F.size(lines(text)).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit("")))
        .otherwise(F.array_join(_kept_lines(lines(text), F.col("dropped")), "\n"))
        .alias("kept_text"),
    )
