"""Jobs over a folder of tables; each takes (spark, tables_dir) and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.llm import (
    backoff_scores, hard_negatives, lexical_search, line_dedup, packing, piece_codec, quality_rules, simhash_dedup, substring_dedup, token_counts,
    toxicity, url_filter, vector_search,
)
from chunkhaus.llm.url_filter import UrlRule

#: Which parts of the web a crawl may take pages from.
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram piece model."""
    return token_counts.count_tokens(_documents(spark, tables_dir), tokenizer_path("piece_bpe_32k.model"))


def run_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's piece ids and of the text they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = piece_codec.decode_pieces(piece_codec.encode_pieces(_documents(spark, tables_dir), model), model)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because an earlier one holds them, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(_documents(spark, tables_dir))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return packing.pack_documents(_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it is kept."""
    judged = quality_rules.judge_quality(_documents(spark, tables_dir))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"]
    return judged.select("row.doc_id", *measures)


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest document its near copies lead to."""
    groups = simhash_dedup.group_near_copies(_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids, by hash, is held out of the training."""
    docs, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows found for every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def run_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language-model score of every document under counts of all the others."""
    return backoff_scores.score_documents(_documents(spark, tables_dir))


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document because an earlier one holds their passage, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(_documents(spark, tables_dir))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def run_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten hard negatives for each of the five best positives of every hundredth embedding.

    A seventh of the rows first moves to the next of the ten labels, so that near rows differ in label.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", label), "vec_id % 100 = 0")


def run_document_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page may be used, by its URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")
