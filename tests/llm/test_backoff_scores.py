"""Language-model scores against plain counting."""

import math
import re
from collections import Counter

import pytest

from chunkhaus.llm import word_blocks
from chunkhaus.llm.backoff_scores import score_documents

from .samples import documents, text_by_id


def plain_scores(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    grams = {i: Counter(tuple(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1)) for i, w in words.items()}
    total, size = sum(grams.values(), Counter()), sum(map(len, words.values()))

    def score(i, w, k):
        count = lambda gram: total[gram] - grams[i][gram]
        for cut, n in enumerate(range(min(3, k + 1), 1, -1)):
            gram = tuple(w[k - n + 1 : k + 1])
            if count(gram):
                return cut * math.log(0.4) + math.log(count(gram) / count(gram[:-1]))
        return min(2, k) * math.log(0.4) + math.log(max(count((w[k],)), 1) / max(size - len(w), 1))

    return {i: sum(score(i, w, k) for k in range(len(w))) for i, w in words.items()}


@pytest.mark.parametrize("block_bytes", [1 << 22, 2000])
def test_scores_equal_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", block_bytes)
    docs = documents(spark)
    rows = {r.doc_id: r.log_score for r in score_documents(docs).collect()}
    assert rows == pytest.approx(plain_scores(text_by_id(docs)))


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c"), (2, "a b c"), (2, "a b c"), (2, None)]
    scored = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(scored) == 4 and len({r.log_score for r in scored if r.n_words}) == 1
    assert score_documents(documents(spark).limit(0)).count() == 0


def test_wide_hashes_keep_counts_apart(spark):
    """With 7 bits many n-grams of these texts share a count; with 64 none do."""
    docs = documents(spark)
    exact = pytest.approx(plain_scores(text_by_id(docs)))
    assert {r.doc_id: r.log_score for r in score_documents(docs, hash_bits=64).collect()} == exact
    assert {r.doc_id: r.log_score for r in score_documents(docs, hash_bits=7).collect()} != exact
