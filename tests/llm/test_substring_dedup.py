"""Removed passages against a plain search of all windows."""

import random
import re

import numpy as np
import pytest

from chunkhaus.llm import word_blocks
from chunkhaus.llm.fm_index import FMIndex
from chunkhaus.llm.substring_dedup import remove_repeated_passages

from .samples import documents, odd_texts, text_by_id


def expected(texts, window=13):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for j in range(window)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def shared_passages():
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    passages = [[word() for _ in range(size)] for size in (12, 13, 14, 60, 300)]
    texts = []
    for _ in range(70):
        parts = [[word() for _ in range(rng.randint(0, 30))] for _ in range(3)]
        parts += rng.sample(passages, 2) + [rng.choice(passages)[rng.randint(0, 9) :]]
        rng.shuffle(parts)
        texts.append(" ".join(w for part in parts for w in part))
    return texts + texts[:5]


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_words_kept_equal_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", block_bytes)
    docs = documents(spark, shared_passages() + odd_texts())
    rows = remove_repeated_passages(docs).select("row.doc_id", "row.line", "n_words", "n_removed", "kept_text").collect()
    assert {r.doc_id: tuple(r)[2:] for r in rows} == expected(text_by_id(docs))
    assert {r.line for r in rows} == {"l"}


def test_index_finds_the_first_holder_of_any_window():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 3, 4000).astype(np.uint64)
    document = np.sort(rng.integers(0, 50, 4000))
    for window in (2, 5, 8, 13):
        index = FMIndex(codes, document, window)
        first = {}
        for i in range(len(codes) - window + 1):
            if document[i] == document[i + window - 1]:
                first.setdefault(codes[i : i + window].tobytes(), document[i])
        asked = rng.integers(0, 4, 900).astype(np.uint64)
        asked[100:400] = codes[1000:1300]
        starts, ends = np.array([0, 100, 450]), np.array([100, 450, 900])
        found = index.first_documents(asked, starts, ends)
        for start, end in zip(starts, ends):
            for i in range(start, end):
                wanted = first.get(asked[i : i + window].tobytes(), -1) if i + window <= end else -1
                assert found[i] == wanted


def test_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(20))
    rows = [(None, text), (2, text), (2, text), (5, text), (1, None)]
    kept = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "kept_text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, ""), (2, text), (2, text), (5, ""), (1, "")], key=str)
    assert remove_repeated_passages(documents(spark).limit(0)).count() == 0
