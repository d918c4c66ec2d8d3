"""Rank all documents for each of a set of text queries, pruning by the length of impact vectors.

A document's vector holds the impact of each query term in it. The vectors of every
partition are read longest first, in buckets of similar length. By the Cauchy-Schwarz
inequality a bucket's longest vector bounds all scores in it, so a query drops the
rest of a partition once that bound falls below its best results. Inside a bucket the
coordinates of the query's rarest terms bound each document's score, and only what is
left is scored exactly, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chunkhaus.llm.arrow import map_batches, raw_texts
from chunkhaus.session import fresh_folder

#: Query terms that are sent to the tasks at once, about; more take further passes over the documents.
PASS_TERMS = 500_000
#: Documents in a bucket.
BUCKET_ROWS = 1024
#: Share of a query's terms, the rarest ones, whose coordinates bound the scores in a bucket.
FOCUS = 0.5
#: Keeps floating-point bounds on the safe side of the integer scores.
SAFE = 1 + 1e-9

#: Every byte to itself, A-Z in lower case, and all other ASCII characters but digits to a blank.
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

_RESULT = "item_id long, doc_id long, score long"


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents: how many hold a term, and their terms with repeats."""

    documents: int
    terms: int

    def damping(self, own: list[int]) -> np.ndarray:
        """How much each document's number of terms damps its counts."""
        return np.array([10 + 90 * n * self.documents // max(self.terms, 1) for n in own], np.int64)

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class Query:
    """A query's terms, rarest first, with their weights."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


def query_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` and ``term`` (binary) of the items' texts."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [sorted(set(terms(text))) for text in raw_texts(batch)]
        ids = batch.column("item_id").take(pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own])))
        return pa.RecordBatch.from_arrays([ids, pa.array([t for x in own for t in x], pa.binary())], names=["item_id", "term"])

    rows = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    return map_batches(rows, split, "item_id long, term binary").distinct()


def count_terms(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` (all terms), and the ``terms`` of the vocabulary, as places in it, with their ``counts``."""
    places = {term: i for i, term in enumerate(vocabulary)}

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        own = [terms(text) for text in raw_texts(batch)]
        n = np.array([len(x) for x in own], np.int64)
        found = np.fromiter((places.get(term, -1) for x in own for term in x), np.int64, n.sum())
        keys = np.repeat(np.arange(len(n)), n) * max(1, len(places)) + found
        keys, counts = np.unique(keys[found >= 0], return_counts=True)
        row, term = np.divmod(keys, max(1, len(places)))
        ends = np.r_[0, np.cumsum(np.bincount(row, minlength=len(n)))].astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, values.astype(np.int32)) for values in (term, counts)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], names=["doc_id", "n", "terms", "counts"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_batches(rows, count, "doc_id long, n long, terms array<int>, counts array<int>")


def weigh_impacts(counted: DataFrame, corpus: Corpus, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``terms``, their ``impacts``, and the ``length`` of the vector that these make.

    The root of a term's weight is taken to both sides of a score, so that rare terms
    count in the length.
    """

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        term, counts = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
        offsets = batch.column("terms").offsets.to_numpy()
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * corpus.damping(batch.column("n").to_pylist())[row])
        length = np.sqrt(np.bincount(row, weights[term] * impacts.astype(float) ** 2, batch.num_rows))
        lists = [pa.ListArray.from_arrays(offsets - offsets[0], values.astype(np.int32)) for values in (term, impacts)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists, pa.array(length)], names=["doc_id", "terms", "impacts", "length"])

    return map_batches(counted.where(F.size("terms") > 0), weigh, "doc_id long, terms array<int>, impacts array<int>, length double")


class Bucket:
    """Impact vectors of similar length, the longest first, as entries sorted by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.doc_ids, length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        term, impact = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "impacts"))
        order = np.argsort(term, kind="stable")
        row = np.repeat(np.arange(len(length)), np.diff(batch.column("terms").offsets.to_numpy()))
        self.term, self.row, self.impact = term[order], row[order], impact[order]
        self.longest, self.squares = length[0], length**2
        self.square = weights[self.term] * self.impact.astype(float) ** 2

    def entries(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all entries of the wanted terms, and which of the terms each belongs to."""
        starts, ends = np.searchsorted(self.term, wanted), np.searchsorted(self.term, wanted, "right")
        size = ends - starts
        which = np.repeat(np.arange(len(wanted)), size)
        return np.arange(size.sum()) + (starts - np.cumsum(size) + size)[which], which

    def best(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, with their exact scores."""
        focus = math.ceil(FOCUS * len(query.terms))
        at, which = self.entries(query.terms[:focus])
        known = np.bincount(self.row[at], query.weights[:focus][which] * self.impact[at].astype(float), len(self.doc_ids))
        rest = np.maximum(self.squares * SAFE - np.bincount(self.row[at], self.square[at], len(self.doc_ids)), 0)
        left = (known + np.sqrt(query.weights[focus:].sum() * rest)) * SAFE + 1 >= least
        if not left.any():
            return self.doc_ids[:0], np.empty(0, np.int64)
        at, which = self.entries(query.terms)
        kept = left[self.row[at]]
        scores = np.zeros(len(self.doc_ids), np.int64)
        np.add.at(scores, self.row[at][kept], query.weights[which[kept]] * self.impact[at][kept])
        good = np.flatnonzero(scores >= least)
        return self.doc_ids[good], scores[good]


def search_buckets(buckets: Iterator[Bucket], queries: list[Query], k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with its ``k`` best documents and their scores, from buckets in falling order of length."""
    none = np.empty(0, np.int64)
    best = {i: (none, none, 1) for i in range(len(queries))}
    reach = [math.sqrt(query.weights.sum()) for query in queries]
    going = list(best)
    for bucket in buckets:
        going = [i for i in going if reach[i] * bucket.longest * SAFE + 1 >= best[i][2]]
        if not going:
            break
        for i in going:
            doc_ids, scores, least = best[i]
            found = bucket.best(queries[i], least)
            if len(found[0]):
                doc_ids, scores = np.r_[doc_ids, found[0]], np.r_[scores, found[1]]
                order = np.lexsort((doc_ids, -scores))[:k]
                best[i] = doc_ids[order], scores[order], int(scores[order][-1]) if len(order) == k else 1
    for i, (doc_ids, scores, _) in best.items():
        yield queries[i].item_id, doc_ids, scores


def _search_pass(docs: DataFrame, pairs: list, k: int) -> DataFrame:
    """The ``k`` best documents of every partition for the queries whose terms are given."""
    spark = docs.sparkSession
    vocabulary = sorted({bytes(pair.term) for pair in pairs})
    path = fresh_folder(spark, "term-counts")
    count_terms(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    size = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    corpus = Corpus(*size)
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([corpus.weight(holders.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    places = {term: i for i, term in enumerate(vocabulary)}
    own: dict[int, list[int]] = {}
    for pair in pairs:
        own.setdefault(pair.item_id, []).append(places[bytes(pair.term)])
    queries = []
    for item_id, at in own.items():
        at = np.array(at)
        at = at[np.lexsort((at, -weights[at]))]
        queries.append(Query(item_id, at, weights[at]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(i, BUCKET_ROWS) for batch in batches for i in range(0, batch.num_rows, BUCKET_ROWS))
        for item_id, doc_ids, scores in search_buckets((Bucket(part, weights) for part in parts), queries, k):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc_ids), item_id)), pa.array(doc_ids), pa.array(scores)], names=["item_id", "doc_id", "score"])

    longest_first = weigh_impacts(counted, corpus, weights).sortWithinPartitions(F.desc("length"))
    return longest_first.mapInArrow(search, _RESULT)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    Documents have ``doc_id`` and ``text``, items ``item_id`` and ``text``. A score sums,
    over the item's distinct terms, the term's weight times its impact in the document;
    both are integers. Documents without any of the terms are not returned, and equal
    scores are ordered by ``doc_id``. A null or empty text has no terms, and rows without
    an id take no part. Rows that repeat a ``doc_id`` are documents of their own; rows
    that repeat an ``item_id`` are one item.
    """
    pairs = query_terms(items)
    passes = max(1, -(-pairs.count() // PASS_TERMS))
    found = docs.sparkSession.createDataFrame([], _RESULT)
    for number in range(passes):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        found = found.union(_search_pass(docs, own, k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
