"""Words, hashes and packed numbers of a block of documents."""

import numpy as np
import pyarrow as pa
import pytest

from chunkhaus.llm import word_blocks
from chunkhaus.llm.word_blocks import BlockWords, packed, unpacked

from .samples import odd_texts


@pytest.mark.parametrize("hashed_bytes", [1 << 20, 50])
def test_words_and_codes_follow_the_texts(monkeypatch, hashed_bytes):
    monkeypatch.setattr(word_blocks, "HASHED_BYTES", hashed_bytes)
    texts = ["ab", "cd ab", " ", "", None, *odd_texts(), "ba", ""]
    words = BlockWords(pa.table({"doc_id": range(len(texts)), "text": texts}).slice(1))
    own = [(text or "").encode().split() for text in texts[1:]]
    found = [words.data[a:b].tobytes() for a, b in zip(words.starts, words.stops)]
    assert found == [word for text in own for word in text]
    assert words.ends.tolist() == [0, *np.cumsum([len(text) for text in own]).tolist()]
    code_of = dict(zip(found, words.codes.tolist()))
    assert [code_of[word] for word in found] == words.codes.tolist() and len(set(code_of.values())) == len(code_of)
    kept = np.arange(len(found)) % 3 > 0
    of_text = np.split(np.arange(len(found)), words.ends[1:-1])
    assert words.texts(kept).to_pylist() == [b" ".join(found[i] for i in text if kept[i]).decode() for text in of_text]


def test_no_words_at_all():
    words = BlockWords(pa.table({"doc_id": [1, 2], "text": pa.array([None, " "], pa.string())}))
    assert words.texts(np.empty(0, bool)).to_pylist() == ["", ""] and len(words.codes) == 0


def test_packed_numbers_come_back():
    for numbers in ([], [-1, 5, 2**63 - 1], [7] * 1000):
        assert unpacked(packed(np.array(numbers, np.int64))).tolist() == numbers
