"""Pack whole documents into training sequences of a fixed number of tokens.

Only a document longer than a sequence is cut. Sum-of-squares packing keeps, for
every residual gap, the number of open sequences with that gap, and puts each piece
where the sum of the squares of these counts becomes smallest. That keeps a varied
stock of gaps, so that later pieces find one they fill exactly.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkhaus.llm.arrow import MEMO_WORDS, map_batches, texts
from chunkhaus.session import ensure_importable

#: Tokens in a training sequence.
CAPACITY = 2048
#: Documents that one task packs together, about.
GROUP_DOCUMENTS = 5_000
#: The split of the byte-level vocabulary into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches of text that the split never crosses: white space with what follows it.
#: The four separators are white space to Python, but not to the split.
STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


def added_tokens(tokenizer: dict) -> dict[str, int]:
    """Ids of the tokens that stand for themselves wherever a text holds them."""
    return {token["content"]: token["id"] for token in tokenizer["added_tokens"]}


def read_ranks(tokenizer: dict) -> dict[bytes, int]:
    """Merge ranks of a byte-level vocabulary whose ids stand in merge order.

    The file spells bytes as characters: printable Latin-1 stands for itself and
    the other bytes, in order, for the characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = added_tokens(tokenizer)
    return {bytes(map(byte.get, piece)): i for piece, i in tokenizer["model"]["vocab"].items() if piece not in special}


def byte_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from text to ids, as little-endian unsigned 32-bit integers, with no tokens around them."""
    tokenizer = json.loads(tokenizer_json)
    ranks, added = read_ranks(tokenizer), added_tokens(tokenizer)
    marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    class Memo(dict):
        def __missing__(self, stretch: str) -> bytes:
            ids = pack(f"<{len(ids := encoding.encode_ordinary(stretch))}I", *ids)
            if len(stretch) < 64:
                self[stretch] = ids
            return ids

    memo = Memo()

    def encode(text: str) -> bytes:
        if len(memo) > MEMO_WORDS:
            memo.clear()
        if not any(token in text for token in added):
            return b"".join(map(memo.__getitem__, STRETCH.findall(text)))
        # Added tokens cut a text into parts that are split by themselves.
        parts = marks.split(text)
        return b"".join(pack("<I", added[part]) if part in added else b"".join(map(memo.__getitem__, STRETCH.findall(part))) for part in parts)

    return encode


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise each row's whole ``text``, end it with id 0, and cut it to at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, the CRC-32
    of the piece's ids as little-endian unsigned 32-bit integers. Of a document that
    is cut, all pieces but the first are full. A null text counts as empty. Repeated
    rows give their pieces each.
    """
    tokenizer = Path(tokenizer_file).read_text()
    encoders: list[Callable[[str], bytes]] = []

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoders:
            encoders.append(byte_encoder(tokenizer))
        row, piece, start, length, crc = [], [], [], [], []
        for i, text in enumerate(texts(batch)):
            ids = encoders[0](text) + bytes(4)
            total = len(ids) // 4
            begin, end = 0, (total - 1) % capacity + 1
            for number in range((total + capacity - 1) // capacity):
                row.append(i)
                piece.append(number)
                start.append(begin)
                length.append(end - begin)
                crc.append(zlib.crc32(ids[4 * begin : 4 * end]))
                begin, end = end, end + capacity
        columns = [pa.array(x, kind) for x, kind in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64()))]
        ids = batch.column("doc_id").take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return map_batches(docs.select("doc_id", "text"), cut, schema)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order.

    A new sequence is opened only for a piece that fits no open one.
    """
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(counts[length:]) + length
        if len(gaps):
            # Taking a sequence from gap g to g - length changes the sum of squares by
            # 2 * (counts[g - length] - counts[g] + 1), or by 1 - 2 * counts[g] if it is full then.
            change = 2 * (counts[gaps - length] - counts[gaps] + 1) - (gaps == length)
            gap = int(gaps[change.argmin()])
            number = open_with[gap].pop()
            counts[gap] -= 1
        else:
            gap, number, opened = capacity, opened, opened + 1
        if left := gap - length:
            open_with[left].append(number)
            counts[left] += 1
        sequence[i], offset[i] = number, capacity - gap
    return sequence, offset


def pack_pieces(pieces: DataFrame, documents: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity`` tokens.

    Pieces are dealt by a hash of ``doc_id`` and ``piece`` to groups of about
    GROUP_DOCUMENTS; a task packs one group, longest pieces first, so each group
    leaves at most a few sequences that are not full. ``documents`` is the number
    of documents the pieces come from. Sequences have no gaps between their pieces.
    """
    ensure_importable(pieces.sparkSession)
    groups = max(1, round(documents / GROUP_DOCUMENTS))

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequence, offset = sum_of_squares(group["length"].to_numpy(), capacity)
        number = group.pop("packing_group").to_numpy()
        return group.assign(sequence_id=(number << 32) + sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInPandas(pack_group, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack all rows: the columns of ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(cut_documents(docs, tokenizer_file, capacity), docs.count(), capacity)
