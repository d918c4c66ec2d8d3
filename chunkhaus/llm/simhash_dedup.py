"""Group documents whose SimHash fingerprints differ in few bits.

Two fingerprints within r bits agree on all but r of any m blocks of their bits.
Distinct fingerprints are therefore dealt out once for each choice of m - r blocks,
by the value of those blocks, and each such shard is searched with a BK-tree. A
shard hands back links to the smallest fingerprint of each of its groups, never its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.llm.arrow import map_batches, raw_texts
from chunkhaus.llm.bk_forest import BKForest
from chunkhaus.llm.components import connected_components
from chunkhaus.session import checkpoint_root, ensure_importable

#: Words in a shingle.
SHINGLE = 3
#: Most bits in which linked fingerprints differ.
RADIUS = 3
#: Fingerprints that a tree holds on average, at most.
TREE_SIZE = 256
#: Rows of (shard, fingerprint) that one task searches together, about.
TASK_ROWS = 400_000


def simhash(text: bytes, shingle: int = SHINGLE) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's word shingles, repeats included."""
    words = text.lower().split()
    size = min(shingle, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint_documents(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of each row's whole ``text``; null counts as empty."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([simhash(text, shingle) for text in raw_texts(batch)], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return map_batches(docs.select("doc_id", "text"), hashed, schema)


def block_masks(fingerprints: int, radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` agree on at least one.

    More and smaller blocks leave more agreeing bits in each mask, so the number of
    blocks follows from the number of fingerprints and keeps the trees small.
    """
    blocks = radius + 1
    while blocks < 2 * radius + 2 and fingerprints / 2 ** (64 * (blocks - radius) / blocks) > TREE_SIZE:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    ensure_importable(prints.sparkSession)
    count = prints.count()
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in block_masks(count, radius)]
    tasks = max(1, count * len(masks) // TASK_ROWS, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shards = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("fingerprint", kind="stable")
        prints = rows["fingerprint"].to_numpy()
        root = BKForest(rows["shard"].to_numpy(), prints.view(np.uint64)).components(radius)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": prints[linked], "b": prints[root[linked]]}).drop_duplicates()

    dealt = prints.select("fingerprint", shards.alias("shard")).withColumn("task", F.pmod("shard", F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(search, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``radius``
    differing bits lead to. Texts without words share the fingerprint zero. Rows
    that repeat a ``doc_id`` each keep their row; null ids belong to their group but
    never name it, unless the group has no other.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprint_documents(docs, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(link_fingerprints(prints, radius))
    root = F.coalesce("root", "fingerprint").alias("root")
    grouped = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_id", root)
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id").checkpoint()
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
