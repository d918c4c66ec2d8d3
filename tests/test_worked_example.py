"""A worked search example over documents and 64-dimension embeddings.

The corpus is built by the test from the shared ``documents`` and ``embeddings``
tables: one chunk per document, embedded when a vector of the same id exists.
"""

import pytest
from pyspark.sql import functions as F

from chunkhaus.operators import search


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    emb = spark.read.parquet(f"{tables}/embeddings.parquet")
    types = F.when(F.col("doc_id") % 3 == 0, "txt").when(F.col("doc_id") % 3 == 1, "md").otherwise("pdf")
    return docs.join(emb, docs.doc_id == emb.vec_id, "left").select(
        F.col("doc_id").alias("id"),
        F.col("text").alias("content"),
        F.col("embedding"),
        F.concat(F.lit("doc_"), F.lpad(F.col("doc_id").cast("string"), 6, "0"), F.lit("."), types).alias("source_file"),
        types.alias("source_type"),
        F.lit(0).alias("chunk_index"),
        F.col("lang").alias("category"),
        F.array("lang", "source").alias("tags"),
    )


@pytest.fixture(scope="module")
def vector_zero(spark, data_root):
    row = spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").where("vec_id = 0").first()
    return list(row.embedding)


def test_semantic_example(corpus, vector_zero):
    res = search.semantic_search(corpus, vector_zero).collect()
    assert [r.id for r in res] == [0, 365, 334, 387]
    assert [round(r.similarity, 6) for r in res] == [1.0, 0.369994, 0.362722, 0.331139]


def test_hybrid_example(corpus, vector_zero):
    res = search.hybrid_search(corpus, vector_zero, "keit heit", language="simple").collect()
    assert [r.id for r in res] == [423, 0, 365, 334, 387]
    assert [round(r.vector_similarity, 6) for r in res] == [0.296934, 1.0, 0.369994, 0.362722, 0.331139]
    assert [round(r.text_rank, 6) for r in res] == [0.001547, 0.0, 0.0, 0.0, 0.0]
    assert [round(r.combined_score, 8) for r in res] == [0.01499458, 0.01175843, 0.01157334, 0.01139413, 0.01122052]


def test_simple_text_match_counts(corpus):
    counts = [search.match_text(corpus, q, language="simple").count() for q in ("keit", "keit heit", "keit heit lich")]
    assert counts == [54, 35, 18]


@pytest.mark.parametrize(
    "scale, mode, chunks, distinct",
    [
        ("sf0.01", "fixed", 4892, 4538),
        ("sf0.01", "sentence", 5514, 5116),
        ("sf0.1", "sentence", 56812, 52817),
    ],
)
def test_chunk_counts_over_documents(spark, data_root, scale, mode, chunks, distinct):
    from chunkhaus.functions.chunking import chunk_fixed, chunk_sentences, with_content_hash

    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").repartition(8)
    fn = chunk_fixed if mode == "fixed" else chunk_sentences
    out = with_content_hash(fn(docs, "text"))
    assert out.count() == chunks
    assert out.select("content_hash").distinct().count() == distinct


def test_case_insensitive_like_over_documents(spark, data_root):
    from chunkhaus.operators.filters import substring_search

    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").withColumnRenamed("text", "content")
    assert substring_search(docs, "%token = %").count() == 12
    assert substring_search(docs, "%token = %", case_sensitive=True).count() <= 12
