"""Remove passages that an earlier document already holds.

Every block of documents is a shard with an index of its own. Hashes of all word
windows tell which earlier shard may hold a window, so a document's passages are
streamed past that one shard instead of all of them. There a backward search finds
the first document with each window, and the words of windows that an earlier
document holds are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.llm.fm_index import FMIndex
from chunkhaus.llm.word_blocks import BlockWords, answers_of, ask_buckets, distinct, document_blocks, packed, unpacked

#: Words in a window; shorter repeats stay.
WINDOW = 13
#: Windows in a streamed passage, at most.
PASSAGE = 64
#: Stands for a missing ``doc_id``, after all others.
NO_ID = np.iinfo(np.int64).max

_MESSAGE = "block int, shard int, number int, data binary"


def _block_windows(words: BlockWords, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct window hashes, whether several rows hold each, and the place of every word's window or -1."""
    starts, hashes = words.ngrams(window)
    known, some, at = distinct(hashes)
    row = words.row[starts]
    shared = np.bincount(at, row != row[some][at], len(known)) > 0
    place = np.full(len(words.codes), -1, np.int64)
    place[starts] = at
    return known, shared.astype(np.int64), place


def _earlier_shards(shared: np.ndarray, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The last block before the asking one that holds each window, so that no shard answers for all.

    The first block with a window asks itself if several of its rows hold it, and -1 stands for no shard.
    """
    earlier = np.roll(blocks, 1)
    earlier[starts] = np.where(shared[starts] > 0, blocks[starts], -1)
    return earlier


def _passages(words: BlockWords, shards: np.ndarray, window: int) -> tuple[list[tuple[int, int, int]], np.ndarray, np.ndarray]:
    """Distinct passages to stream (shard, first and last word), with each window's passage and place in it.

    A passage is a run of windows that one shard may hold. Equal passages of a block
    are streamed once.
    """
    starts = np.flatnonzero(shards >= 0)
    new = np.r_[True, (np.diff(starts) != 1) | (np.diff(shards[starts]) != 0)][: len(starts)]
    place = np.arange(len(starts)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    new |= place % PASSAGE == 0
    place %= PASSAGE
    run = np.cumsum(new) - 1
    first, count = starts[new], np.bincount(run)
    known: dict[tuple[int, bytes], int] = {}
    passages, number = [], np.empty(len(first), np.int64)
    for i, (start, end) in enumerate(zip(first.tolist(), (first + count + window - 1).tolist())):
        key = int(shards[start]), words.codes[start:end].tobytes()
        if key not in known:
            known[key] = len(passages)
            passages.append((key[0], start, end))
        number[i] = known[key]
    return passages, number[run], place


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that a document with a smaller ``doc_id`` also holds.

    Windows are judged on the texts as given, and words are separated by white space
    and compared as they are. Returns ``row`` (a struct of all columns as given),
    ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by one space.
    A null text has no words. Rows without ``doc_id`` come after all others; rows
    that share one remove nothing from each other.
    """
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row"))
    blocks, count = document_blocks(rows)
    shards = ask_buckets(blocks, count, lambda words: _block_windows(words, window)[:2], _earlier_shards)

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Passages for the shards, and for the block itself the shard of each window."""
        words, block = BlockWords(table), table.column("block")[0].as_py()
        place = _block_windows(words, window)[2]
        own = np.r_[answers_of(answers), -1][place]
        passages = _passages(words, own, window)[0]
        codes = [words.codes[start:end].tobytes() for _, start, end in passages]
        return pa.table({
            "block": pa.array([block] * (len(codes) + 1), pa.int32()),
            "shard": pa.array([block, *[shard for shard, _, _ in passages]], pa.int32()),
            "number": pa.array(range(-1, len(codes)), pa.int32()),
            "data": pa.array([packed(own), *codes], pa.binary()),
        })

    def search(table: pa.Table, sent: pa.Table) -> pa.Table:
        """The first document of the shard with each window of the passages; the rest is passed on."""
        asked = np.flatnonzero(sent.column("number").to_numpy() >= 0)
        data = sent.column("data").to_pylist()
        if len(asked):
            words = BlockWords(table)
            index = FMIndex(words.codes, words.row, window)
            ids = np.array([NO_ID if i is None else i for i in words.doc_ids.to_pylist()] + [NO_ID], np.int64)
            codes = np.frombuffer(b"".join([data[i] for i in asked.tolist()]), np.uint64)
            ends = np.cumsum([len(data[i]) // 8 for i in asked.tolist()])
            starts = np.r_[0, ends[:-1]]
            found = ids[index.first_documents(codes, starts, ends)]
            for i, start, end in zip(asked.tolist(), starts.tolist(), ends.tolist()):
                data[i] = packed(found[start : end - window + 1])
        return pa.table([*[sent.column(name) for name in ("block", "shard", "number")], pa.array(data, pa.binary())], names=["block", "shard", "number", "data"])

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        words = BlockWords(table)
        number, data = found.column("number").to_numpy(), found.column("data").to_pylist()
        order = np.argsort(number).tolist()
        own = unpacked(data[order[0]])
        passages, passage, place = _passages(words, own, window)
        holders = [unpacked(data[i]) for i in order[1:]]
        begins = np.r_[0, np.cumsum([len(h) for h in holders])].astype(np.int64)
        holder = np.concatenate([*holders, np.empty(0, np.int64)])[begins[passage] + place]
        ids = np.array([NO_ID if i is None else i for i in words.doc_ids.to_pylist()], np.int64)
        starts = np.flatnonzero(own >= 0)
        starts = starts[holder < ids[words.row[starts]]]
        edges = np.bincount(starts, minlength=len(own) + 1) - np.bincount(starts + window, minlength=len(own) + 1)
        gone = np.cumsum(edges)[: len(own)] > 0
        return pa.table({
            "row": words.table.column("row"),
            "n_words": np.diff(words.ends),
            "n_removed": np.bincount(words.row, gone, len(words.doc_ids)).astype(np.int64),
            "kept_text": words.texts(~gone),
        })

    by_block = blocks.groupBy("block")
    sent = by_block.cogroup(shards.groupBy("block")).applyInArrow(send, _MESSAGE)
    found = by_block.cogroup(sent.groupBy("shard")).applyInArrow(search, _MESSAGE)
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_words long, n_removed long, kept_text string"
    return by_block.cogroup(found.groupBy("block")).applyInArrow(remove, schema)
