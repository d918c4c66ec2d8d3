"""Score documents with an n-gram language model counted over all other documents.

Counts of all one-, two- and three-word sequences stand in tables partitioned by
hash. Each document's sequences are joined to them, its own counts are taken off,
and the stupid-backoff scores of its words are summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chunkhaus.llm.word_blocks import BLOCK_BYTES, BlockWords, answers_of, ask_buckets, document_blocks

#: Longest word sequence that is counted.
ORDER = 3
#: Factor for each word by which a sequence is shortened.
BACKOFF = 0.4
#: Bits of an n-gram's hash beyond those that number the corpus's bytes, unless the caller
#: asks for more. One n-gram in two million, at any size, shares its hash, and so its count,
#: with another.
SPARE_BITS = 20


def _all_ngrams(words: BlockWords, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct hashes, their counts, and for each length where its n-grams stand among them.

    The hash 0 counts all words.
    """
    hashes = [np.maximum(words.ngrams(n, bits)[1], 1) for n in range(1, order + 1)]
    distinct, at, counts = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]), return_inverse=True, return_counts=True)
    counts[0] = len(words.codes)
    return distinct, counts, np.split(at[1:], np.cumsum([len(h) for h in hashes])[:-1])


def _elsewhere(words: BlockWords, starts: np.ndarray, at: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often other documents hold each n-gram."""
    own = words.row[starts] * len(totals) + at
    _, place, counts = np.unique(own, return_inverse=True, return_counts=True)
    return totals[at] - counts[place]


def word_scores(words: BlockWords, totals: np.ndarray, at: list[np.ndarray], backoff: float = BACKOFF) -> np.ndarray:
    """Natural log of every word's score, given its document's words before it.

    The longest sequence that ends in the word and that other documents hold gives
    its share of their uses of the sequence before the word. A word that no other
    document holds counts as held once.
    """
    size = len(words.codes)
    others = np.maximum(totals[0] - np.diff(words.ends)[words.row], 1)
    before = np.zeros(size)
    score = np.zeros(size)
    for n, places in enumerate(at, 1):
        starts = words.ngrams(n)[0]
        count = np.zeros(size)
        count[starts] = _elsewhere(words, starts, places, totals)
        if n == 1:
            score = np.log(np.maximum(count, 1) / others)
        else:
            # An n-gram's score belongs to its last word; where it is unknown the shorter one stands, at a cost.
            last, known = starts + n - 1, count[starts] > 0
            longer = np.log(np.maximum(count[starts], 1) / np.maximum(before[starts], 1))
            score[last] = np.where(known, longer, np.log(backoff) + score[last])
        before = count
    return score


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, hash_bits: int | None = None) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (the sum over its words) and ``mean_log_score`` of each row.

    Words are separated by white space and compared as they are. Texts without words
    score 0 and have a null mean. Rows that repeat a ``doc_id`` are documents of
    their own. With 64 ``hash_bits`` no two n-grams share a count, at about twice the
    shuffle.
    """
    blocks, count = document_blocks(docs.select("doc_id", "text"))
    bits = hash_bits or min(64, SPARE_BITS + (count * BLOCK_BYTES).bit_length())

    def ask(words: BlockWords) -> tuple[np.ndarray, np.ndarray]:
        return _all_ngrams(words, order, bits)[:2]

    def total(counts: np.ndarray, _: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(counts, starts), np.diff([*starts, len(counts)]))

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        words = BlockWords(table)
        scores = word_scores(words, answers_of(answers), _all_ngrams(words, order, bits)[2], backoff)
        n_words = np.diff(words.ends)
        sums = np.bincount(words.row, scores, len(n_words)).astype(float)
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": words.doc_ids, "n_words": n_words, "log_score": sums, "mean_log_score": mean})

    answers = ask_buckets(blocks, count, ask, total, bits)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, log_score double, mean_log_score double"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
