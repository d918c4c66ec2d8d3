"""Blocks of documents that ask a hashed table about all their word n-grams.

Documents are dealt to blocks of bounded size, in the order of their ids. A block
sends its distinct n-gram hashes, sorted and packed, to buckets by hash, and gets
one number back for each. This is a join of exploded n-grams with a table of them,
at a few bytes an n-gram instead of a row, and an n-gram that most documents hold
costs a bucket one entry a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.session import ensure_importable

#: Bytes of text in a block, about; a longer document stands alone.
BLOCK_BYTES = 4 << 20
#: Hashes that meet in a bucket, about; fewer do while there are no more buckets than partitions.
BUCKET_HASHES = 4 << 20
#: Bytes that are hashed at once; a longer word is digested by itself.
HASHED_BYTES = 1 << 20
#: Odd factors that mix hashes.
FACTOR, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
#: White space between words.
BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
#: A random number for every byte, none for white space.
BYTE_VALUES = np.where(BLANKS, 0, np.random.default_rng(11).integers(2**64, size=256, dtype=np.uint64)).astype(np.uint64)


def document_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``block`` with the columns ``doc_id``, ``text`` and ``row`` (a struct) of ``docs``, and the number of blocks.

    ``row`` may be missing. The result is partitioned by block.

    A larger ``doc_id`` is never in an earlier block. Rows without one form the last block.
    """
    ensure_importable(docs.sparkSession)
    columns = [name for name in ("doc_id", "text", "row") if name in docs.columns]
    rows = docs.select(*columns, F.col("doc_id").cast("double").alias("place"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(partitions, -(-size // BLOCK_BYTES))
    cuts = rows.approxQuantile("place", [i / blocks for i in range(1, blocks)], 1 / (8 * blocks))
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="bucket", handleInvalid="keep").transform(rows)
    block = F.coalesce("bucket", F.lit(len(splits))).cast("int").alias("block")
    return dealt.select(block, *columns).repartition(partitions, "block"), len(splits)


@lru_cache
def _powers(factor: int) -> np.ndarray:
    powers = np.full(HASHED_BYTES, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches of bytes from ``starts`` to ``ends``, with nothing but white space between them."""
    codes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(ends, starts[first] + HASHED_BYTES, "right"))
        if last == first:
            word = data[starts[first] : ends[first]].tobytes()
            codes[first] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest())
            first += 1
            continue
        begin, end = starts[first], ends[last - 1]
        # A polynomial over the bytes' values, divided by the power of the factor at the word's place.
        powers, inverse = (_powers(factor) for factor in (int(FACTOR), pow(int(FACTOR), -1, 2**64)))
        at = starts[first:last] - begin
        sums = np.add.reduceat(BYTE_VALUES[data[begin:end]] * powers[: end - begin], at)
        codes[first:last] = sums * inverse[at]
        first = last
    return (codes ^ codes >> np.uint64(31)) * MIX


class BlockWords:
    """The words of a block's documents in one array, by document."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        order = pa.compute.sort_indices(table.select(["doc_id", "text"]), [("doc_id", "ascending"), ("text", "ascending")])
        self.table = table = table.take(order)
        self.doc_ids = table.column("doc_id")
        text = pa.compute.fill_null(table.column("text").cast(pa.large_binary()), b"").combine_chunks()
        if isinstance(text, pa.ChunkedArray):
            text = pa.concat_arrays(text.chunks or [pa.array([], pa.large_binary())])
        _, offsets, data = text.buffers()
        bounds = np.frombuffer(offsets or bytes(8), np.int64)[text.offset : text.offset + len(text) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)[: bounds[-1]]
        # White space, and the end of a text, end a word.
        inside = ~BLANKS[self.data]
        new = np.r_[True, ~inside[:-1]][: len(inside)]
        new[bounds[:-1][bounds[:-1] < len(new)]] = True
        self.starts = np.flatnonzero(inside & new)
        self.stops = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True][: len(inside)]) + 1
        self.codes = hash_words(self.data, self.starts, self.stops)
        self.ends = np.searchsorted(self.starts, bounds)
        self.row = np.repeat(np.arange(len(text)), np.diff(self.ends))

    def texts(self, kept: np.ndarray) -> pa.Array:
        """Every document's kept words, joined by one space."""
        lengths = np.where(kept, self.stops - self.starts + 1, 0)
        size = np.r_[0, np.cumsum(lengths)]
        bounds = size[self.ends]
        # The byte behind each word, if there is one, becomes the space.
        shift = np.repeat((self.starts - size[:-1])[kept], lengths[kept])
        data = np.r_[self.data, np.uint8(32)][np.arange(size[-1]) + shift]
        data[size[1:][kept] - 1] = 32
        full = bounds[1:] > bounds[:-1]
        data = np.delete(data, bounds[1:][full] - 1)
        bounds = bounds - np.r_[0, np.cumsum(full)]
        return pa.Array.from_buffers(pa.large_string(), len(full), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())

    def ngrams(self, n: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash, of so many bits, of every n-gram that lies within one document."""
        count = max(0, len(self.codes) - n + 1)
        hashed = np.full(count, n, np.uint64)
        for k in range(n):
            hashed = hashed * FACTOR + self.codes[k : k + count]
        hashed = (hashed ^ hashed >> np.uint64(32)) * MIX
        inside = np.flatnonzero(self.row[:count] == self.row[n - 1 : n - 1 + count])
        return inside, (hashed ^ hashed >> np.uint64(29))[inside] >> np.uint64(64 - bits)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in ascending order, a place of each, and where each of ``hashes`` stands among them."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)]
    at = np.empty(len(order), np.int64)
    at[order] = np.cumsum(new) - 1
    return ranked[new], order[new], at


def packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers by byte position, so that their empty upper bytes compress to nothing."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    planes = pa.decompress(data[8:], 8 * int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


Asked = Callable[[BlockWords], tuple[np.ndarray, np.ndarray]]
Answered = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def ask_buckets(blocks: DataFrame, count: int, ask: Asked, answer: Answered, bits: int = 64) -> DataFrame:
    """Rows (``block``, ``bucket``, ``answers``) with one number for each hash a block asks about.

    ``ask`` gives a block's distinct hashes in ascending order, with a number each.
    ``answer`` gets these numbers from all blocks that ask a bucket, with the blocks,
    sorted by hash and block, and the start of each hash; it returns a number for each.
    Hashes have ``bits`` bits.
    """
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A text has a hash for every fifth byte or so, as often as n-grams of different length are asked about.
    buckets = max(partitions, count * BLOCK_BYTES // 5 // BUCKET_HASHES)
    shift = np.uint64(bits - max(1, int(buckets - 1).bit_length()))

    def send(table: pa.Table) -> pa.Table:
        hashes, numbers = ask(BlockWords(table))
        bucket = (hashes >> shift).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
        parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(hashes)])]
        return pa.table({
            "bucket": pa.array(bucket[cuts], pa.int32()),
            "block": pa.array([table.column("block")[0].as_py()] * len(parts), pa.int32()),
            "hashes": pa.array([packed(np.diff(hashes[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "numbers": pa.array([packed(numbers[p]) for p in parts], pa.binary()),
        })

    def reply(table: pa.Table) -> pa.Table:
        blocks = table.column("block").to_numpy()
        rows = np.argsort(blocks)
        hashes = [np.cumsum(unpacked(table.column("hashes")[i].as_py(), np.uint64), dtype=np.uint64) for i in rows.tolist()]
        numbers = np.concatenate([unpacked(table.column("numbers")[i].as_py()) for i in rows.tolist()])
        sizes = [len(h) for h in hashes]
        merged = np.concatenate(hashes)
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        starts = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]])
        answers = np.empty(len(order), np.int64)
        answers[order] = answer(numbers[order], np.repeat(blocks[rows], sizes)[order].astype(np.int64), starts)
        parts = np.split(answers, np.cumsum(sizes)[:-1])
        return pa.table({
            "block": pa.array(blocks[rows], pa.int32()),
            "bucket": table.column("bucket").combine_chunks(),
            "answers": pa.array([packed(part) for part in parts], pa.binary()),
        })

    sent = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, hashes binary, numbers binary")
    return sent.groupBy("bucket").applyInArrow(reply, "block int, bucket int, answers binary")


def answers_of(table: pa.Table) -> np.ndarray:
    """A block's answers in the order of the hashes it asked about."""
    rows = np.argsort(table.column("bucket").to_numpy()).tolist()
    return np.concatenate([unpacked(table.column("answers")[i].as_py()) for i in rows] or [np.empty(0, np.int64)])
