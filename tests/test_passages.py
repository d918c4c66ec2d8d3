"""Texts joined from overlapping chunks, and layout reports; all content is made up."""

import hashlib

from chunkhaus.operators.layout import chunk_table_layout
from chunkhaus.operators.passages import answer_contexts, rebuild_file_texts
from chunkhaus.plans import store
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.sources.chunk_table import append_chunks, read_chunk_store

TEXT = "".join(chr(0x4E00 + i) for i in range(1500))
PARTS = [TEXT[:800], TEXT[480:1280], TEXT[960:]]
HASH = hashlib.sha256(TEXT.encode()).hexdigest()


def row(i, content, index, total, file_hash=HASH, name="a.txt"):
    content_hash = hashlib.sha256(f"{i}{content}".encode()).hexdigest()
    known = {"id": i, "content": content, "content_hash": content_hash, "source_file": name, "file_hash": file_hash}
    return dict.fromkeys(CHUNK_SCHEMA.names) | known | {"chunk_index": index, "total_chunks": total}


def test_file_texts_are_rebuilt_only_from_fitting_chunks(spark):
    rows = [row(9 - i, part, i, 3) for i, part in enumerate(PARTS)]
    rows += [row(20, PARTS[0], 0, 3, "gap"), row(21, PARTS[2], 2, 3, "gap")]
    rows += [row(30, PARTS[0], 0, 2, "unfit"), row(31, PARTS[2], 1, 2, "unfit")]
    rows += [row(40, "short", 0, 1, "one"), row(50, "webhook", 0, 1, None)]
    found = {r.file_hash: tuple(r)[2:] for r in rebuild_file_texts(spark.createDataFrame(rows, CHUNK_SCHEMA)).collect()}
    assert found == {
        HASH: (3, True, TEXT, True),
        "gap": (2, False, None, None),
        "unfit": (2, False, None, None),
        "one": (1, True, "short", False),
    }


def test_hits_are_widened_by_their_neighbours(spark):
    rows = [row(i, part, i, 3, None) for i, part in enumerate(PARTS)]
    rows += [row(7, "x" + PARTS[0][1:], 0, 3, None), row(8, PARTS[0], 0, 3, "other"), row(9, "y" * 400, 2, 3, None)]
    chunks = spark.createDataFrame(rows, CHUNK_SCHEMA)
    hits = spark.createDataFrame([(1, 1, 1), (1, 2, 0), (2, 1, 9), (2, 2, 8)], "query_id long, position int, id long")
    found = {(r.query_id, r.id): (r.first_index, r.last_index, r.context) for r in answer_contexts(hits, chunks).collect()}
    assert found == {
        (1, 1): (0, 2, TEXT),
        (1, 0): (0, 1, TEXT[:1280]),
        (2, 9): (2, 2, "y" * 400),
        (2, 8): (0, 0, PARTS[0]),
    }


def test_webhook_documents_are_removed_by_exact_name(spark, tmp_dir):
    path = f"{tmp_dir}/chunks"
    rows = [row(1, "a", 0, 2, None), row(2, "b", 1, 2, None), row(3, "c", 0, 1), row(4, "d", 0, 1, None, "A.txt")]
    store.create_table_from(spark, spark.createDataFrame(rows, CHUNK_SCHEMA), path)
    asked = [(1, "a.txt "), (2, "a.txt"), (3, "a.txt"), (4, None)]
    requests = spark.createDataFrame(asked, "request_id long, source_file string").selectExpr(
        "request_id", "timestamp_ntz'2025-01-01' AS requested_at", "source_file"
    )
    removed = {r.request_id: r.deleted_count for r in store.apply_payload_deletions(spark, requests, path).collect()}
    assert removed == {1: 0, 2: 2, 3: 0, 4: 0}
    assert sorted(r.id for r in read_chunk_store(spark, path).collect()) == [3, 4]
    again = store.apply_payload_deletions(spark, requests, path)
    assert {r.deleted_count for r in again.collect()} == {0}


def test_layout_report_finds_overlapping_files(spark, tmp_dir):
    path = f"{tmp_dir}/chunks"
    for hashes in (["05a", "05c", "12a"], ["05b", "12b"]):
        rows = [row(i, h, 0, 1, h) for i, h in enumerate(hashes)]
        append_chunks(spark.createDataFrame(rows, CHUNK_SCHEMA).coalesce(1), path)
    found = chunk_table_layout(spark, path).collect()
    assert sum(r.n_rows for r in found) == 5
    assert {r.bucket for r in found if r.overlaps} == {"05"}
