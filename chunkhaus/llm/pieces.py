"""Piece vocabularies of sentencepiece models, and the stretches of text no piece crosses."""

from __future__ import annotations

import re
from dataclasses import dataclass

import sentencepiece

#: What stands for a space in pieces.
SPACE = "▁"
#: Runs of spaces with the word behind them; a line feed alone.
PRETOKEN = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


@dataclass(frozen=True)
class PieceVocabulary:
    """Ordinary pieces with their scores, the ids of single bytes, begin and end ids."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin: int
    end: int


def read_vocabulary(model: bytes) -> PieceVocabulary:
    """Read a serialised model with byte fallback, an added first space and no normalisation."""
    reader = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids, scores, surfaces = {}, {}, []
    for i in range(reader.get_piece_size()):
        piece = reader.id_to_piece(i)
        if reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i):
            surfaces.append(b"")
        elif reader.is_byte(i):
            surfaces.append(bytes([int(piece[1:-1], 16)]))
        else:
            ids[piece], scores[piece] = i, reader.get_score(i)
            surfaces.append(piece.replace(SPACE, " ").encode())
    if any(len(PRETOKEN.findall(piece)) != 1 for piece in ids):
        raise ValueError("a piece of this model reaches over the start of a word")
    byte_ids = [reader.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return PieceVocabulary(ids, scores, byte_ids, surfaces, reader.bos_id(), reader.eos_id())


def pretokens(text: str) -> list[str]:
    """Cut a text, with a space put before it, where no piece can cross; nothing for an empty text."""
    return PRETOKEN.findall((SPACE + text).replace(" ", SPACE)) if text else []
