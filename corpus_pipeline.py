"""From raw documents to packed training sequences, in five steps.

Each stage takes the session, the documents that the stage before it kept, and the
folder of tables. Its result is written as Parquet and read again for the next one,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.llm.jobs import tokenizer_path
from chunkhaus.llm.line_dedup import drop_repeated_lines
from chunkhaus.llm.packing import pack_documents
from chunkhaus.llm.quality_rules import judge_quality
from chunkhaus.llm.simhash_dedup import group_near_copies
from chunkhaus.llm.substring_dedup import remove_repeated_passages
from chunkhaus.session import fresh_folder


def _with_text(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``kept_text`` as their text."""
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rows.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select("row.*")


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds."""
    return _with_text(drop_repeated_lines(docs), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    copies = group_near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds."""
    return _with_text(remove_repeated_passages(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_lines),
    ("near copies", keep_one_of_near_copies),
    ("passage dedup", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
