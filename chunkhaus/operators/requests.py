"""Checks on incoming search requests before they are routed to a search mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.functions.text import has_lexeme
from chunkhaus.functions.vectors import usable_vector
from chunkhaus.schema import EMBEDDING_DIM


def validate_search_requests(
    requests: DataFrame, language: str = "german", dim: int = EMBEDDING_DIM
) -> DataFrame:
    """(query_id, vector_ok, text_ok) per request."""
    spark = requests.sparkSession
    return requests.select(
        "query_id",
        F.coalesce(usable_vector("query_embedding", dim), F.lit(False)).alias("vector_ok"),
        F.coalesce(has_lexeme("search_text", spark, language), F.lit(False)).alias("text_ok"),
    )
