"""Batch embedding of texts with a pluggable model, at bounded load.

An embedder is any object with a ``dim`` and a ``__call__`` from a list of
strings to an ``(n, dim)`` array. It is created once per task inside an
iterator pandas UDF, so a model is loaded once and fed MODEL_ROWS texts at a time. The
number of tasks calling it at the same time is bounded by repartitioning the
input into ``max_concurrency`` partitions.

The default ``HashingEmbedder`` is signed feature hashing (Weinberger et al.,
2009): each token adds +1 or -1 to the bucket given by its MD5. It measures word
overlap, not meaning, and stands in for a real model where none is reachable.
"""

from __future__ import annotations

import hashlib
from typing import Iterator, Protocol

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.schema import DOCUMENT_PREFIX, EMBEDDING_DIM, QUERY_PREFIX
from chunkhaus.session import ensure_importable

#: Texts embedded at once, so that a task holds few vectors however long its Arrow batches are.
MODEL_ROWS = 256

_TOKEN = regex.compile(r"[\p{L}\p{N}]+")


class Embedder(Protocol):
    dim: int

    def __call__(self, texts: list[str]) -> np.ndarray: ...


class HashingEmbedder:
    """Signed feature hashing of lower-case tokens into ``dim`` buckets."""

    def __init__(self, dim: int = EMBEDDING_DIM):
        self.dim = dim

    def __call__(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            if text is None:
                continue
            for tok in _TOKEN.findall(text.lower()):
                digest = hashlib.md5(tok.encode("utf-8")).hexdigest()
                sign = 1.0 if int(digest[8], 16) < 8 else -1.0
                out[i, int(digest[:8], 16) % self.dim] += sign
        return out


def embed_column(
    df: DataFrame,
    text_col: str,
    out_col: str = "embedding",
    embedder_factory=HashingEmbedder,
    prefix: str = "",
    max_concurrency: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the embedding of ``prefix + text`` (NULL for NULL text).

    ``embedder_factory`` is called once per task, on the executor.
    """
    ensure_importable(df.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = embedder_factory()
        for texts in (batch.iloc[i : i + MODEL_ROWS] for batch in batches for i in range(0, len(batch), MODEL_ROWS)):
            mask = texts.notna().to_numpy()
            result = [None] * len(texts)
            if mask.any():
                vecs = model([prefix + t for t in texts[mask]])
                for j, v in zip(np.nonzero(mask)[0], vecs):
                    result[j] = v.astype(np.float32)
            yield pd.Series(result)

    src = df if max_concurrency is None else df.repartition(max_concurrency)
    return src.withColumn(out_col, embed(F.col(text_col)))


#: Tasks that call the embedding model at once while chunks are ingested.
MODEL_TASKS = 8


def embed_chunks(
    chunks: DataFrame, embedder_factory=HashingEmbedder, max_concurrency: int | None = None
) -> DataFrame:
    """Embed each chunk's content behind the document prefix."""
    return embed_column(chunks, "content", "embedding", embedder_factory, DOCUMENT_PREFIX, max_concurrency)


def embed_queries(
    requests: DataFrame, embedder_factory=HashingEmbedder, max_concurrency: int | None = None
) -> DataFrame:
    """Embed each request's search_text behind the query prefix."""
    return embed_column(
        requests, "search_text", "query_embedding", embedder_factory, QUERY_PREFIX, max_concurrency
    )
