"""Encode texts into sentencepiece ids and decode them again, in vectorised merge rounds.

All distinct words of a batch stand in one flat array of symbols. In each round
every word finds the best-ranked pair of neighbours with a segmented minimum, all
words merge that pair at once, and the array is compacted; a word leaves when it
has no pair left.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chunkhaus.llm.arrow import MEMO_WORDS, map_batches, texts
from chunkhaus.llm.pieces import pretokens, read_vocabulary

#: Rank of a pair that no piece joins.
NO_RANK = np.int32(2**31 - 1)
#: Bits of a symbol: an id, or the number of ids plus a code point.
SYMBOL_BITS = 21
#: Odd factor that spreads pairs over the lookup table.
SPREAD = np.int64(0x1E3779B97F4A7C15)


class PieceCodec:
    """The ids that the sentencepiece library gives for a merge-ordered model with byte fallback."""

    def __init__(self, model: bytes):
        self.vocabulary = vocabulary = read_vocabulary(model)
        self.size = len(vocabulary.surfaces)
        self.first = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in vocabulary.ids.items():
            if len(piece) == 1:
                self.first[ord(piece)] = i
        levels = {score: rank for rank, score in enumerate(sorted(set(vocabulary.scores.values()), reverse=True))}
        pairs = []
        for piece, i in vocabulary.ids.items():
            for cut in range(1, len(piece)):
                left, right = self._symbol(piece[:cut]), self._symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << SYMBOL_BITS | right, levels[vocabulary.scores[piece]], i))
        self._fill(np.array(sorted(pairs), np.int64).reshape(-1, 3))
        self.memo: dict[str, bytes] = {}

    def _symbol(self, part: str) -> int | None:
        return int(self.first[ord(part)]) if len(part) == 1 else self.vocabulary.ids.get(part)

    def _fill(self, pairs: np.ndarray) -> None:
        """Spread the pairs over a sparse table with linear probing, so that most are found at once."""
        self.mask = (1 << (16 * len(pairs)).bit_length()) - 1
        self.keys = np.full(self.mask + 1, -1, np.int64)
        self.ranks = np.full(self.mask + 1, NO_RANK, np.int32)
        self.merged = np.zeros(self.mask + 1, np.int32)
        for (key, rank, piece), at in zip(pairs.tolist(), self._slot(pairs[:, 0]).tolist()):
            while self.keys[at] != -1:
                at = at + 1 & self.mask
            self.keys[at], self.ranks[at], self.merged[at] = key, rank, piece

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return key * SPREAD >> 36 & self.mask

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols."""
        key = left << SYMBOL_BITS | right
        at = self._slot(key)
        there = self.keys[at]
        while len(missed := np.flatnonzero((there != key) & (there != -1))):
            at[missed] = at[missed] + 1 & self.mask
            there[missed] = self.keys[at[missed]]
        return self.ranks[at], self.merged[at]

    def _ranked(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the pairs that start at ``at``; none over the end of a word."""
        behind = np.minimum(at + 1, len(symbol) - 1)
        rank, piece = self._join(symbol[at], symbol[behind])
        return np.where((word[at] == word[behind]) & (behind > at), rank, NO_RANK), piece

    def _chosen(self, symbol: np.ndarray, word: np.ndarray, rank: np.ndarray, piece: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Where to merge: each word's leftmost best pair, and the later equal ones it leaves next in turn."""
        at = np.flatnonzero((rank == least) & (rank != NO_RANK))
        start = np.r_[True, np.diff(at) != 1]
        at = at[(np.arange(len(at)) - np.flatnonzero(start)[np.cumsum(start) - 1]) % 2 == 0]
        first = np.r_[True, word[at[1:]] != word[at[:-1]]]
        if first.all():
            return at
        # A merge makes new pairs at its sides. Where one of them ranks as high, later places wait.
        new, last = piece[at], len(symbol) - 1
        touching = np.r_[False, np.diff(at) == 2] & ~first
        left = np.where(touching, np.roll(new, 1), symbol[np.maximum(at - 1, 0)])
        before = (at > 0) & (word[np.maximum(at - 1, 0)] == word[at]) & (self._join(left, new)[0] <= rank[at])
        behind = np.minimum(at + 2, last)
        after = (at + 2 <= last) & (word[behind] == word[at]) & (self._join(new, symbol[behind])[0] <= rank[at])
        waits = np.cumsum(before | after) - (before | after)
        return at[waits == waits[np.flatnonzero(first)][np.cumsum(first) - 1]]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian unsigned 32-bit integers."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbol = self.first[points]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank, piece = self._ranked(symbol, word, np.arange(len(symbol)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            start = np.r_[True, word[1:] != word[:-1]]
            least = np.minimum.reduceat(rank, np.flatnonzero(start))[np.cumsum(start) - 1]
            over = least == NO_RANK
            if over.any():
                done.append((word[over], symbol[over]))
                symbol, word, rank, piece, least = (x[~over] for x in (symbol, word, rank, piece, least))
                if not len(symbol):
                    break
            at = self._chosen(symbol, word, rank, piece, least)
            symbol[at] = piece[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbol, word, rank, piece = (x[keep] for x in (symbol, word, rank, piece))
            beside = np.zeros(len(symbol), bool)
            beside[at] = beside[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(beside)
            rank[changed], piece[changed] = self._ranked(symbol, word, changed)
        return self._as_bytes(done, len(words))

    def _as_bytes(self, done: list[tuple[np.ndarray, np.ndarray]], words: int) -> list[bytes]:
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbol = word[order], symbol[order]
        for i in np.flatnonzero(symbol >= self.size)[::-1] if (symbol >= self.size).sum() < 64 else ():
            ids = [self.vocabulary.byte_ids[b] for b in chr(symbol[i] - self.size).encode()]
            symbol, word = np.r_[symbol[:i], ids, symbol[i + 1 :]], np.r_[word[:i], [word[i]] * len(ids), word[i + 1 :]]
        if (unknown := symbol >= self.size).any():
            spelled = [[self.vocabulary.byte_ids[b] for b in chr(s).encode()] for s in (symbol[unknown] - self.size).tolist()]
            width = np.ones(len(symbol), np.int64)
            width[unknown] = [len(ids) for ids in spelled]
            symbol, word, unknown = (np.repeat(x, width) for x in (symbol, word, unknown))
            symbol[unknown] = [i for ids in spelled for i in ids]
        data = symbol.astype("<u4").tobytes()
        ends = (4 * np.searchsorted(word, np.arange(words + 1))).tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, with begin and end ids, as little-endian unsigned 32-bit integers."""
        split = [pretokens(text) for text in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = list({word for words in split for word in words if word not in self.memo})
        if new:
            self.memo.update(zip(new, self.encode_words(new)))
        begin, end = (int(i).to_bytes(4, "little") for i in (self.vocabulary.begin, self.vocabulary.end))
        return [b"".join([begin, *map(self.memo.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of some ids: pieces joined, without the space put before the first."""
        surfaces = self.vocabulary.surfaces
        text = b"".join(map(surfaces.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each row's whole ``text``: ``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit).

    A null text counts as empty and gives the begin and end ids alone. Repeated
    rows are encoded each; other columns are left out. Nothing is shuffled.
    """
    model = Path(model_file).read_bytes()
    codecs: list[PieceCodec] = []

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not codecs:
            codecs.append(PieceCodec(model))
        ids = pa.array(codecs[0].encode(texts(batch)), pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary"
    return map_batches(docs.select("doc_id", "text"), encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add to ``doc_id`` and ``ids`` the ``text`` they stand for; null ids give an empty text."""
    model = Path(model_file).read_bytes()
    codecs: list[PieceCodec] = []

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not codecs:
            codecs.append(PieceCodec(model))
        decoded = [codecs[0].decode(ids or b"") for ids in batch.column("ids").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.string())], names=["doc_id", "ids", "text"]
        )

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string"
    return map_batches(encoded.select("doc_id", "ids"), decode, schema)
