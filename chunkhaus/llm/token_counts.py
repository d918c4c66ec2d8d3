"""Count each document's tokens under a unigram piece model.

A unigram model cuts a text into the pieces whose probabilities have the largest
product. No piece reaches over the start of a word, so a document's count is the
sum over its pre-tokens. Each task inserts the distinct pre-tokens it meets in a
trie, in sorted order, so that only the path to the current one is held. The forward score of a node (the cheapest cut of the path to it) is computed
once, when the node is made, and so is shared by every pre-token with that prefix;
the count at a pre-token's last node is stored and looked up from then on.
"""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from chunkhaus.llm.arrow import MEMO_WORDS, map_batches, texts
from chunkhaus.llm.pieces import pretokens, read_vocabulary

#: Longer pre-tokens are counted without being stored.
STORED_LENGTH = 256
#: Letters by which the pieces that end a prefix are looked up.
TAIL = 4
#: Bits of a score that hold the token count.
COUNT_BITS = 40


def piece_costs(model: bytes) -> dict[str, int]:
    """Cost of each piece: minus the log of its probability, in millionths.

    A merge-ordered vocabulary lists its pieces by falling frequency, so the piece
    of rank r gets probability proportional to 1 / (r + 1) (Zipf's law).
    """
    scores = read_vocabulary(model).scores
    ranked = sorted(scores, key=lambda piece: (-scores[piece], piece))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ranked))))
    return {piece: round(1e6 * (math.log(rank + 1) + total)) for rank, piece in enumerate(ranked)}


class PreTokenTrie:
    """Token counts of pre-tokens; ties go to the cut with fewer tokens.

    A character outside the vocabulary counts one token for each of its UTF-8
    bytes, each at a cost above every piece's. A score is one whole number, the
    cost above COUNT_BITS and the count below, so that both add up and compare at once.
    """

    def __init__(self, costs: dict[str, int]):
        self.scores = {piece: (cost << COUNT_BITS) + 1 for piece, cost in costs.items()}
        self.longest = max(map(len, costs))
        self.byte_score = (max(costs.values()) + 10_000_000 << COUNT_BITS) + 1
        self.longer: dict[str, set[int]] = {}
        for piece in costs:
            if len(piece) > TAIL:
                self.longer.setdefault(piece[-TAIL:], set()).add(len(piece))
        self.terminal: dict[str, int] = {}
        self.endings: dict[str, tuple[list[tuple[int, int]], list[int]]] = {}

    def _ending(self, tail: str) -> tuple[list[tuple[int, int]], list[int]]:
        """Pieces that end a prefix with this tail: length and score of the short ones, lengths of others."""
        short = [(n, self.scores[tail[-n:]]) for n in range(1, len(tail) + 1) if tail[-n:] in self.scores]
        if tail[-1] not in self.scores:
            short.append((1, len(tail[-1].encode()) * self.byte_score))
        found = self.endings[tail] = short, sorted(self.longer.get(tail, ()))
        return found

    def _forward(self, word: str, end: int, before: list[int]) -> int:
        """Score of the best cut of word[:end], from the scores of its shorter prefixes."""
        tail = word[max(0, end - TAIL) : end]
        short, longer = self.endings.get(tail) or self._ending(tail)
        best = min([before[-length] + score for length, score in short])
        for length in longer:
            if length <= end and (score := self.scores.get(word[end - length : end])) and before[-length] + score < best:
                best = before[-length] + score
        return best

    def insert(self, words: list[str]) -> None:
        """Store the counts of distinct pre-tokens.

        In sorted order the trie is filled depth first: of the earlier nodes, a
        pre-token shares only those on the path to the one before it.
        """
        path, last = [0], ""
        for word in sorted(words):
            if len(word) > STORED_LENGTH:
                continue
            shared = 0
            for letter, other in zip(word, last):
                if letter != other:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                path.append(self._forward(word, end, path))
            self.terminal[word] = path[-1] & (1 << COUNT_BITS) - 1
            last = word

    def _count_long(self, word: str) -> int:
        """The same forward scores, of which only the last few are kept."""
        before = [0]
        for end in range(1, len(word) + 1):
            before.append(self._forward(word, end, before))
            if len(before) > 2 * STORED_LENGTH:
                del before[: -self.longest]
        return before[-1] & (1 << COUNT_BITS) - 1

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its pre-tokens."""
        if len(self.terminal) > MEMO_WORDS:
            self.terminal.clear()
            self.endings.clear()
        self.insert(list({word for words in texts for word in words}.difference(self.terminal)))
        return [sum([self.terminal.get(word) or self._count_long(word) for word in words]) for words in texts]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Count the tokens of each row's whole ``text``: ``doc_id``, ``n_tokens``, ``n_pretokens``.

    ``model_file`` is a sentencepiece model, read on the driver. A null or empty
    text has no tokens. Repeated rows are counted each; other columns are left out.
    Nothing is shuffled, and a task's memory does not grow with its input.
    """
    costs = piece_costs(Path(model_file).read_bytes())
    tries: list[PreTokenTrie] = []

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not tries:
            tries.append(PreTokenTrie(costs))
        words = [pretokens(text) for text in texts(batch)]
        counts = tries[0].count(words)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(map(len, words), pa.int64())],
            names=["doc_id", "n_tokens", "n_pretokens"],
        )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_pretokens long"
    return map_batches(docs.select("doc_id", "text"), count, schema)
