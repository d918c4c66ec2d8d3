"""The jobs' own columns: digests, flags and choices, over small tables that the tests build."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import sentencepiece

from chunkhaus.llm import jobs

from .samples import documents, odd_texts, text_by_id


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    # Made-up labels: texts with symbols count as toxic.
    labels = [(3 * i + 1, 1, int("$$$" in (text or ""))) for i, text in enumerate(odd_texts())]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist(), i % 10) for i in range(300)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_piece_digests_equal_the_library(spark, tables, tokenizers_dir):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers_dir, "piece_bpe_32k.model"))
    wanted = {}
    for i, text in text_by_id(documents(spark)).items():
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        wanted[i] = len(ids), digest(np.array(ids, "<u4").tobytes()), digest(model.decode(ids))
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.run_piece_round_trip(spark, tables).collect()} == wanted


def test_digests_of_texts_that_lose_nothing(spark, tables):
    """A text without repeats keeps its lines, or its words joined by one space."""
    texts = {i: text or "" for i, text in text_by_id(documents(spark)).items()}
    lines = jobs.run_line_dedup(spark, tables).where("n_dropped = 0").collect()
    assert lines and all(r.kept_sha256 == digest(texts[r.doc_id]) and r.n_lines == texts[r.doc_id].count("\n") + 1 for r in lines)
    words = jobs.run_substring_dedup(spark, tables).where("n_removed = 0").collect()
    assert words and all(r.kept_sha256 == digest(b" ".join(texts[r.doc_id].encode().split())) for r in words)


def test_fingerprints_are_sixteen_digits_and_groups_hold_their_smallest_id(spark, tables):
    rows = jobs.run_near_copies(spark, tables).collect()
    assert len(rows) == len(odd_texts()) and all(len(r.fingerprint) == 16 and r.fingerprint == r.fingerprint.lower() for r in rows)
    groups = {r.doc_id: r.component_id for r in rows}
    assert all(groups[root] == root <= i for i, root in groups.items())
    empty = [r for r in rows if r.fingerprint == "0" * 16]
    assert len(empty) > 3 and len({r.component_id for r in empty}) == 1


def test_a_fifth_of_the_ids_is_held_out(spark, tables):
    rows = jobs.run_toxicity_scores(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in text_by_id(documents(spark))}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_every_twentieth_and_hundredth_vector_asks(spark, tables):
    nearest = jobs.run_nearest_vectors(spark, tables).collect()
    assert {r.query_id for r in nearest} == set(range(0, 300, 20)) and max(r.rank for r in nearest) == 20
    label = lambda i: (i + 1) % 10 if i % 7 == 0 else i % 10
    hard = jobs.run_hard_negatives(spark, tables).collect()
    assert {r.anchor_id for r in hard} == {0, 100, 200}
    assert all(label(r.anchor_id) == label(r.positive_id) != label(r.negative_id) for r in hard)
