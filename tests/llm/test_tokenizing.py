"""Token counts, piece ids and packed sequences against the public libraries and brute force."""

import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
import sentencepiece
import tokenizers

from chunkhaus.llm import packing, piece_codec, token_counts
from chunkhaus.llm.pieces import pretokens

from .samples import documents, odd_texts, text_by_id


@pytest.fixture(scope="module")
def model(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def test_piece_ids_equal_the_library_and_decode_back(spark, model):
    docs = documents(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = text_by_id(docs)
    rows = piece_codec.decode_pieces(piece_codec.encode_pieces(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids)


def test_merge_order_where_equal_pairs_touch(model):
    codec, library = piece_codec.PieceCodec(open(model, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=model)
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list(letters), size)) for letters in ("a=", "ings-", "*/ ", "the n") for size in range(1, 150)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_token_counts_equal_the_cheapest_cut(spark, model):
    costs = token_counts.piece_costs(open(model, "rb").read())
    unknown = max(costs.values()) + 10_000_000

    @lru_cache(None)
    def cheapest(word):
        best = [(0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + size * unknown, best[end - 1][1] + size)]
            options += [(best[s][0] + costs[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in costs]
            best.append(min(options))
        return best[-1][1]

    docs = documents(spark, [t for t in odd_texts() if len(t or "") < 1000])
    texts = text_by_id(docs)
    rows = token_counts.count_tokens(docs, model).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: sum(map(cheapest, pretokens(t or ""))) for i, t in texts.items()}


def test_long_words_count_as_when_stored(model):
    trie = token_counts.PreTokenTrie(token_counts.piece_costs(open(model, "rb").read()))
    word = "▁" + "thingsandother" * 15
    assert trie.count([[word]]) == [trie._count_long(word)]


def test_packed_sequences_hold_every_token_once(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    docs = documents(spark, odd_texts() + ["<|endoftext|>", "a  <|endoftext|>  b<|endoftext|><|endoftext|> c <|endoftext"])
    capacity = 256
    rows = packing.pack_documents(docs, path, capacity).toPandas()
    for doc_id, text in text_by_id(docs).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own)))
        assert len(own) == -(-len(ids) // capacity)
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= capacity
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // capacity) + 1


def test_empty_tables(spark, model, tokenizers_dir):
    none = documents(spark).limit(0)
    assert token_counts.count_tokens(none, model).count() == 0
    assert piece_codec.decode_pieces(piece_codec.encode_pieces(none, model), model).count() == 0
    assert packing.pack_documents(none, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0
