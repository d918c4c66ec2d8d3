"""Semantic, full-text and hybrid search, for one query or a table of queries.

Every search is the table-of-queries form; a single search is a one-row table.

* Vector lists come from the per-partition cosine kernel; each query keeps its
  k best rows per task, and a per-query window finishes the top-k (planned as a
  window group limit).
* Text lists come from ``fulltext``, which matches and scores chunks in their own
  tasks and sends on each query's k best.
* Hybrid search joins the two bounded candidate lists per query and fuses their ranks.
* Content is fetched for the final hits only; candidates are ids and scores.

Query vectors are scored in blocks of at most ``QUERY_BLOCK`` rows; each block is
a bounded broadcast and a single pass over the chunk table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.functions.scoring import rrf_score
from chunkhaus.functions.vectors import QUERY_BLOCK, QueryBlock, top_k_cosine, usable_vector
from chunkhaus.operators.fulltext import analyze_chunks, analyze_query_text, match_lexemes, terms_of_chunks
from chunkhaus.schema import EMBEDDING_DIM, MIN_SIMILARITY, RESULT_LIMIT, VECTOR_WEIGHT

HIT_COLUMNS = ["content", "source_file", "source_type", "category", "tags"]
CANDIDATE_FACTOR = 3

_VECTOR_OUT = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def query_blocks(
    requests: DataFrame, filter_cols: Sequence[str], block_size: int = QUERY_BLOCK
) -> Iterator[tuple[np.ndarray, np.ndarray, dict[str, list]]]:
    """Bounded blocks of (query ids, vectors, filters) from a table of requests.

    Requests are split by a hash of query_id into blocks of about ``block_size``
    rows, and each block is brought to the driver alone, so the broadcast that
    follows has a known size.
    """
    sel = requests.select("query_id", "query_embedding", *filter_cols)
    n = sel.count()
    if n == 0:
        return
    n_blocks = max(1, -(-n // block_size))
    for b in range(n_blocks):
        part = sel if n_blocks == 1 else sel.where(
            F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == b
        )
        tbl = part.toArrow()
        if tbl.num_rows == 0:
            continue
        ids = tbl.column("query_id").to_numpy()
        emb = tbl.column("query_embedding").combine_chunks()
        dim = len(emb[0]) if len(emb) else 0
        vecs = emb.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dim)
        filters = {c: tbl.column(c).to_pylist() for c in filter_cols}
        yield ids, vecs, filters


def _rank(df: DataFrame, score: str, k: int | None, name: str = "position") -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col(score).desc(), F.col("id").asc())
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(name) <= k)


def vector_candidates(
    chunks: DataFrame,
    requests: DataFrame,
    k: int | None,
    min_similarity: float | None,
    filters: dict[str, str],
    payload: Sequence[str] = (),
    dim: int = EMBEDDING_DIM,
    vector_blocks=None,
) -> DataFrame:
    """(query_id, id, similarity, payload..., position) of each request's best chunks.

    ``filters`` maps a chunk column to the request column holding its filter.
    ``vector_blocks`` replaces reading the request vectors from ``requests``
    when the caller already holds them (a single query's literal vector).
    """
    spark = chunks.sparkSession
    req_cols = list(filters.values())
    parts = []
    blocks = query_blocks(requests, req_cols) if vector_blocks is None else vector_blocks
    for ids, vecs, fvals in blocks:
        block = QueryBlock.build(
            ids, vecs, {chunk_col: fvals[req_col] for chunk_col, req_col in filters.items()}
        )
        parts.append(top_k_cosine(chunks, block, k, min_similarity, payload, dim))
    if not parts:
        schema = T.StructType(_VECTOR_OUT.fields + [chunks.schema[c] for c in payload])
        return spark.createDataFrame([], schema).withColumn("position", F.lit(1))
    return _rank(reduce(DataFrame.unionByName, parts), "similarity", k)


def fetch_hits(hits: DataFrame, chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Attach chunk columns to ranked hits (a small side AQE can broadcast)."""
    return hits.join(chunks.select("id", *columns), "id")


def text_candidates(
    chunks: DataFrame,
    requests: DataFrame,
    k: int | None,
    use_filter: bool,
    language: str = "german",
    postings_path: str | None = None,
) -> DataFrame:
    """(query_id, id, score, position) of each request's best text matches.

    With ``postings_path`` (a table kept by ``plans.postings_table``), chunk
    lexemes are read from it for the query lexemes only, instead of analysing
    every chunk's text.
    """
    keys = ("query_id", "filter_category") if use_filter else ("query_id",)
    q = analyze_query_text(requests, language, keys=keys)
    if postings_path is None:
        c = analyze_chunks(chunks, language)
    else:
        from chunkhaus.plans.postings_table import lexemes_for

        c = terms_of_chunks(lexemes_for(chunks.sparkSession, postings_path, q))
    return _rank(match_lexemes(c, q, k).drop("n_terms"), "score", k)


def _usable_requests(requests: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    return requests.where(usable_vector("query_embedding", dim))


def search_many_semantic(
    chunks: DataFrame,
    requests: DataFrame,
    result_limit: int | None = RESULT_LIMIT,
    min_similarity: float = MIN_SIMILARITY,
    dim: int = EMBEDDING_DIM,
    vector_blocks=None,
) -> DataFrame:
    """Each request's chunks most similar to its vector, above the threshold."""
    hits = vector_candidates(
        chunks,
        _usable_requests(requests, dim),
        result_limit,
        min_similarity,
        {"category": "filter_category", "source_type": "filter_source_type"},
        dim=dim,
        vector_blocks=vector_blocks,
    )
    return fetch_hits(hits, chunks, [*HIT_COLUMNS, "chunk_index"]).select(
        "query_id", "position", "id", *HIT_COLUMNS, "chunk_index", "similarity"
    )


def search_many_fulltext(
    chunks: DataFrame,
    requests: DataFrame,
    result_limit: int | None = RESULT_LIMIT,
    language: str = "german",
    postings_path: str | None = None,
) -> DataFrame:
    """Each request's best chunks holding all its lexemes, by text score."""
    top = text_candidates(chunks, requests, result_limit, True, language, postings_path)
    return fetch_hits(top, chunks, HIT_COLUMNS).select(
        "query_id", "position", "id", *HIT_COLUMNS, F.col("score").alias("rank")
    )


def rrf_fuse(
    vector_hits: DataFrame, text_hits: DataFrame, vector_weight: float = VECTOR_WEIGHT
) -> DataFrame:
    """Fuse two ranked candidate lists per query by weighted reciprocal rank.

    ``vector_hits`` has ``query_id, id, similarity, v_rank``, ``text_hits`` has
    ``query_id, id, score, t_rank``. A chunk missing from a list counts rank 1000
    there and reports 0 for that list's score.
    """
    return vector_hits.join(text_hits, ["query_id", "id"], "full_outer").select(
        "query_id",
        "id",
        F.coalesce(F.col("similarity"), F.lit(0.0)).alias("vector_similarity"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("text_rank"),
        rrf_score(F.col("v_rank"), F.col("t_rank"), vector_weight).alias("combined_score"),
    )


def search_many_hybrid(
    chunks: DataFrame,
    requests: DataFrame,
    result_limit: int = RESULT_LIMIT,
    vector_weight: float = VECTOR_WEIGHT,
    language: str = "german",
    dim: int = EMBEDDING_DIM,
    postings_path: str | None = None,
    vector_blocks=None,
) -> DataFrame:
    """Fuse each request's vector and text candidate lists by weighted RRF."""
    n = CANDIDATE_FACTOR * result_limit
    usable = _usable_requests(requests, dim)
    vec = vector_candidates(
        chunks, usable, n, None, {"category": "filter_category"}, dim=dim,
        vector_blocks=vector_blocks,
    ).withColumnRenamed("position", "v_rank")
    txt = text_candidates(chunks, usable, n, True, language, postings_path).withColumnRenamed(
        "position", "t_rank"
    )
    top = _rank(rrf_fuse(vec, txt, vector_weight), "combined_score", result_limit)
    return fetch_hits(top, chunks, HIT_COLUMNS).select(
        "query_id",
        "position",
        "id",
        *HIT_COLUMNS,
        "vector_similarity",
        "text_rank",
        "combined_score",
    )


# Single-query forms -----------------------------------------------------------

_ONE_REQUEST = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("query_embedding", T.ArrayType(T.FloatType())),
        T.StructField("filter_category", T.StringType()),
        T.StructField("filter_source_type", T.StringType()),
    ]
)


def one_request(
    spark: SparkSession,
    query_embedding: Sequence[float] | None = None,
    search_text: str | None = None,
    filter_category: str | None = None,
    filter_source_type: str | None = None,
) -> DataFrame:
    vec = None if query_embedding is None else [float(x) for x in query_embedding]
    return spark.createDataFrame(
        [(0, search_text, vec, filter_category, filter_source_type)], _ONE_REQUEST
    )


def _literal_block(query_embedding, filter_category=None, filter_source_type=None):
    """The one-query block of a literal vector, skipping the round trip through a table."""
    vec = np.asarray([float(x) for x in query_embedding], dtype=np.float64).reshape(1, -1)
    filters = {"filter_category": [filter_category], "filter_source_type": [filter_source_type]}
    return [(np.array([0], dtype=np.int64), vec, filters)]


def _check_limit(result_limit: int | None) -> None:
    if result_limit is not None and result_limit < 0:
        raise ValueError("result_limit must not be negative")


def semantic_search(
    chunks: DataFrame,
    query_embedding: Sequence[float],
    result_limit: int | None = RESULT_LIMIT,
    min_similarity: float | None = MIN_SIMILARITY,
    filter_category: str | None = None,
    filter_source_type: str | None = None,
) -> DataFrame:
    """The chunks most similar to one vector, above a threshold (inclusive)."""
    _check_limit(result_limit)
    spark = chunks.sparkSession
    req = one_request(spark, query_embedding, None, filter_category, filter_source_type)
    if min_similarity is None or result_limit == 0:
        req = req.where(F.lit(False))
    blocks = [] if (min_similarity is None or result_limit == 0) else _literal_block(
        query_embedding, filter_category, filter_source_type
    )
    res = search_many_semantic(
        chunks, req, result_limit, min_similarity if min_similarity is not None else 0.0,
        dim=len(query_embedding), vector_blocks=blocks,
    )
    return res.orderBy("position").drop("query_id", "position")


def similar_chunks(
    chunks: DataFrame, query_embedding: Sequence[float], min_similarity: float | None = MIN_SIMILARITY
) -> DataFrame:
    """Every chunk at least ``min_similarity`` similar to one vector, no limit."""
    spark = chunks.sparkSession
    blocks = [] if min_similarity is None else _literal_block(query_embedding)
    parts = [
        top_k_cosine(chunks, QueryBlock.build(ids, vecs), None, min_similarity, (), len(query_embedding))
        for ids, vecs, _ in blocks
    ]
    if not parts:
        return spark.createDataFrame([], _VECTOR_OUT).select("id", "similarity")
    return parts[0].select("id", "similarity")


def fulltext_search(
    chunks: DataFrame,
    search_query: str | None,
    result_limit: int | None = RESULT_LIMIT,
    filter_category: str | None = None,
    language: str = "german",
) -> DataFrame:
    """Chunks holding every lexeme of one text query, best score first."""
    _check_limit(result_limit)
    req = one_request(chunks.sparkSession, None, search_query, filter_category)
    res = search_many_fulltext(chunks, req, result_limit, language)
    return res.orderBy("position").drop("query_id", "position")


def match_text(chunks: DataFrame, search_query: str | None, language: str = "german") -> DataFrame:
    """(id, n_terms) of chunks holding every lexeme of one text query."""
    req = one_request(chunks.sparkSession, None, search_query)
    return match_lexemes(analyze_chunks(chunks, language), analyze_query_text(req, language)).select("id", "n_terms")


def hybrid_search(
    chunks: DataFrame,
    query_embedding: Sequence[float],
    search_text: str | None,
    result_limit: int = RESULT_LIMIT,
    vector_weight: float = VECTOR_WEIGHT,
    filter_category: str | None = None,
    language: str = "german",
) -> DataFrame:
    """The best chunks for one question by fusing its vector and text rankings."""
    _check_limit(result_limit)
    req = one_request(chunks.sparkSession, query_embedding, search_text, filter_category)
    res = search_many_hybrid(
        chunks, req, result_limit, vector_weight, language, dim=len(query_embedding),
        vector_blocks=_literal_block(query_embedding, filter_category),
    )
    return res.orderBy("position").drop("query_id", "position")


# DuckDB statements over ``chunk_store`` and ``search_requests`` views.

_USABLE = "{c} IS NOT NULL AND len({c}) = 1024 AND list_bool_and(list_transform({c}, lambda x: x IS NOT NULL)) " \
    "AND list_bool_or(list_transform({c}, lambda x: x <> 0))"

BEST_SIMILAR_CHUNKS_PER_REQUEST_SQL = f"""
WITH r AS (SELECT query_id, query_embedding::DOUBLE[] AS q, filter_category, filter_source_type
           FROM search_requests WHERE {_USABLE.format(c='query_embedding')}),
c AS (SELECT *, embedding::DOUBLE[] AS e FROM chunk_store WHERE {_USABLE.format(c='embedding')}),
p AS (SELECT r.query_id, c.id, c.content, c.source_file, c.source_type, c.category, c.tags, c.chunk_index,
             list_cosine_similarity(c.e, r.q) AS similarity
      FROM r JOIN c ON (r.filter_category IS NULL OR c.category = r.filter_category)
                   AND (r.filter_source_type IS NULL OR c.source_type = r.filter_source_type)),
k AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, id) AS position
      FROM p WHERE similarity >= 0.3)
SELECT query_id, position::INT AS position, id, content, source_file, source_type, category, tags,
       chunk_index, similarity
FROM k WHERE position <= 5
"""
