"""How well each search request can be answered, per search mode.

For every request: whether it has a usable vector and a usable text query, how
many chunks reach the similarity threshold, how many chunks hold all its
lexemes, and which mode, if any, can answer it. Requests that no mode can answer
point at missing content or broken clients; requests answered only by text
point at chunks without usable embeddings.

Counts come from the same per-partition kernels as the searches: each task counts
its own chunks for every request, so no chunk rows leave the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.functions.vectors import QueryBlock, count_similar, usable_vector
from chunkhaus.operators.fulltext import analyze_chunks, analyze_query_text, count_matching
from chunkhaus.operators.requests import validate_search_requests
from chunkhaus.operators.search import query_blocks
from chunkhaus.schema import EMBEDDING_DIM, MIN_SIMILARITY


def search_coverage(
    chunks: DataFrame,
    requests: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    language: str = "german",
    dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Per request: ``vector_ok, text_ok, vector_hits, text_hits, answerable_by``.

    Hits honour the request's category and source-type filters (text matches
    honour the category only, as the full-text search does).
    """
    checks = validate_search_requests(requests, language, dim)
    usable = requests.where(usable_vector("query_embedding", dim))
    filters = {"category": "filter_category", "source_type": "filter_source_type"}
    counts = None
    for ids, vecs, fvals in query_blocks(usable, list(filters.values())):
        block = QueryBlock.build(ids, vecs, {c: fvals[r] for c, r in filters.items()})
        part = count_similar(chunks, block, min_similarity, dim).withColumnRenamed("n", "vector_hits")
        counts = part if counts is None else counts.unionByName(part)
    q = analyze_query_text(requests, language, keys=("query_id", "filter_category"))
    text_hits = count_matching(analyze_chunks(chunks, language), q).withColumnRenamed("n", "text_hits")
    out = checks.join(text_hits, "query_id", "left")
    if counts is not None:
        out = out.join(counts, "query_id", "left")
    else:
        out = out.withColumn("vector_hits", F.lit(None).cast("bigint"))
    v = F.coalesce(F.col("vector_hits"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("text_hits"), F.lit(0)).cast("bigint")
    mode = (
        F.when((v > 0) & (t > 0), F.lit("both"))
        .when(v > 0, F.lit("semantic"))
        .when(t > 0, F.lit("fulltext"))
        .otherwise(F.lit("none"))
    )
    return out.select(
        "query_id", "vector_ok", "text_ok", v.alias("vector_hits"), t.alias("text_hits"), mode.alias("answerable_by")
    )
