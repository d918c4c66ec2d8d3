"""Ranked search against a plain scoring of every document."""

import math
import re
from collections import Counter

import pytest

from chunkhaus.llm import lexical_search
from chunkhaus.llm.lexical_search import rank_documents

from .samples import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def brute_force(docs, items, k=10):
    counts = {i: Counter(terms(text)) for i, text in docs}
    n, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    found = []
    for item, text in items:
        scores = []
        for i, own in counts.items():
            m = 100 - 90 + 90 * own.total() * n // max(total, 1)
            weight = lambda term: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
            score = sum(weight(term) * (10**9 * own[term] // (1000 * own[term] + 8 * m)) for term in set(terms(text)) if own[term])
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("bucket_rows, pass_terms", [(1024, 500_000), (7, 20)])
def test_ranks_equal_brute_force(spark, monkeypatch, bucket_rows, pass_terms):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    docs = documents(spark)
    queries = ["alpha beta ÜBER Über the", "lorem ipsum", "nowhere", None, "", "of OF of 漢字 ﬁ", "line many words here", "unbroken" * 900]
    items = spark.createDataFrame([(i, text, 0) for i, text in enumerate(queries)], "item_id int, text string, doc_id int")
    found = sorted(map(tuple, rank_documents(docs, items).collect()))
    assert found == brute_force([(3 * i + 1, text) for i, text in enumerate(odd_texts())], enumerate(queries))


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red"), (2, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red"), (5, "fox"), (None, "blue")], "item_id long, text string")
    found = [tuple(row) for row in rank_documents(docs, items).orderBy("rank").collect()]
    assert [row[:3] for row in found] == [(5, 1, 1), (5, 2, 1)] and found[0][3] == found[1][3]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_a_long_vector_bound_ends_the_search():
    """Buckets come longest first, so the later ones are never built once all queries are settled."""
    import numpy as np
    import pyarrow as pa

    weights = np.array([100, 1])

    def bucket(doc_id, impact):
        lists = [pa.array([[0]], pa.list_(pa.int32())), pa.array([[impact]], pa.list_(pa.int32()))]
        length = pa.array([10.0 * impact])
        return lexical_search.Bucket(pa.RecordBatch.from_arrays([pa.array([doc_id]), *lists, length], names=["doc_id", "terms", "impacts", "length"]), weights)

    def buckets():
        yield bucket(1, 900)
        yield bucket(2, 100)
        raise AssertionError("read on")

    query = lexical_search.Query(7, np.array([0]), np.array([100]))
    [(item, doc_ids, scores)] = lexical_search.search_buckets(buckets(), [query], 1)
    assert (item, doc_ids.tolist(), scores.tolist()) == (7, [1], [90_000])
