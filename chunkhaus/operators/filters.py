"""Row filters over the chunk table: metadata, tags, substrings, unusable vectors.

All are plain predicates, so Catalyst pushes the equality filters into the
Parquet scan and prunes every column that is not returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.schema import EMBEDDING_DIM


def filter_metadata(
    chunks: DataFrame,
    category: str | None = None,
    source_type: str | None = None,
    source_file: str | None = None,
    file_hash: str | None = None,
) -> DataFrame:
    """Chunks equal to every given value; a None argument places no condition."""
    cond = F.lit(True)
    for col, value in (
        ("category", category),
        ("source_type", source_type),
        ("source_file", source_file),
        ("file_hash", file_hash),
    ):
        if value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return chunks.where(cond)


def filter_tags_any(chunks: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Chunks carrying at least one of ``tags`` (exact comparison)."""
    wanted = sorted(set(tags))
    if not wanted:
        raise ValueError("tags must not be empty")
    arr = F.array(*[F.lit(t) for t in wanted])
    return chunks.where(F.coalesce(F.arrays_overlap(F.col("tags"), arr), F.lit(False)))


def filter_tags_all(chunks: DataFrame, tags: Iterable[str]) -> DataFrame:
    """Chunks carrying every one of ``tags`` (exact comparison)."""
    wanted = sorted(set(tags))
    if not wanted:
        raise ValueError("tags must not be empty")
    cond = F.lit(True)
    for t in wanted:
        cond = cond & F.coalesce(F.array_contains(F.col("tags"), F.lit(t)), F.lit(False))
    return chunks.where(cond)


def substring_search(chunks: DataFrame, pattern: str, case_sensitive: bool = False) -> DataFrame:
    """Chunks whose whole content matches a LIKE pattern ('\\' escapes)."""
    # LIKE accepts a backslash only before a wildcard or another backslash.
    pattern = re.sub(r"\\(.?)", lambda m: m[0] if m[1] and m[1] in "%_\\" else m[1] or r"\\", pattern, flags=re.DOTALL)
    content = F.col("content")
    cond = content.like(pattern) if case_sensitive else content.ilike(pattern)
    return chunks.where(cond)


def missing_embeddings(chunks: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Chunks vector search can never return, with the problem: null, dimension or zero."""
    emb = F.col("embedding")
    problem = (
        F.when(emb.isNull(), F.lit("null"))
        .when(F.size(emb) != dim, F.lit("dimension"))
        .when(F.forall(emb, lambda x: x == 0), F.lit("zero"))
    )
    return chunks.select("id", "content_hash", "source_file", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


# DuckDB statements of the same results over a ``chunk_store`` view, with the
# parameters the packaged jobs use; tests compare the jobs with them.

INFRASTRUKTUR_PDF_CHUNKS_SQL = """
SELECT id, source_file, source_type, category, file_hash, chunk_index
FROM chunk_store WHERE category = 'infrastruktur' AND source_type = 'pdf'
"""

VPN_OR_BACKUP_TAGGED_SQL = """
SELECT id, tags FROM chunk_store WHERE coalesce(list_has_any(tags, ['vpn', 'backup']), false)
"""

ANLEITUNG_AND_INTERN_TAGGED_SQL = """
SELECT id, tags FROM chunk_store
WHERE coalesce(list_contains(tags, 'anleitung') AND list_contains(tags, 'intern'), false)
"""

ERROR_CODE_CHUNKS_SQL = r"""
SELECT id, source_file, chunk_index FROM chunk_store
WHERE lower(content) LIKE lower('%ERR-0%') ESCAPE '\'
"""

UNUSABLE_EMBEDDINGS_SQL = """
SELECT * FROM (
  SELECT id, content_hash, source_file,
    CASE WHEN embedding IS NULL THEN 'null'
         WHEN len(embedding) <> 1024 THEN 'dimension'
         WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'zero' END AS problem
  FROM chunk_store)
WHERE problem IS NOT NULL
"""
