"""Changes to small chunk tables with hand-written expected rows; all content is made up."""

import datetime as dt
import hashlib

import pytest

from chunkhaus.operators.filters import substring_search
from chunkhaus.plans import ingest, postings_table, store
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.sources.chunk_table import read_chunk_store
from chunkhaus.sources.payloads import parse_payloads

NOW = dt.datetime(2025, 3, 1)


def chunk(i, file_hash, content):
    content_hash = hashlib.sha256(content.encode()).hexdigest()
    row = dict.fromkeys(CHUNK_SCHEMA.names)
    row |= {"id": i, "content": content, "content_hash": content_hash, "source_file": "a.txt", "source_type": "txt"}
    return row | {"file_hash": file_hash, "chunk_index": 0, "total_chunks": 1, "ingested_at": NOW}


@pytest.fixture()
def table(spark, tmp_dir):
    rows = [chunk(1, "05" + "a" * 62, "Netzwerk gestört"), chunk(2, "05" + "b" * 62, "Drucker defekt"), chunk(3, "12" + "c" * 62, "Server läuft")]
    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, spark.createDataFrame(rows, CHUNK_SCHEMA), path)
    return path


def ids(spark, path):
    return sorted(r.id for r in read_chunk_store(spark, path).collect())


def test_deletions_in_buckets_named_by_digits(spark, table):
    assert store.delete_file_chunks(spark, table, "05" + "a" * 62).first().deleted_count == 1
    assert ids(spark, table) == [2, 3]
    assert store.delete_file_chunks(spark, table, "12" + "c" * 62).first().deleted_count == 1
    assert ids(spark, table) == [2]


def test_postings_follow_new_ids_and_texts_without_lexemes(spark, table, tmp_dir):
    postings = f"{tmp_dir}/postings"
    postings_table.rebuild(spark, table, postings)
    store.delete_file_chunks(spark, table, "12" + "c" * 62)
    new = [chunk(9, "12" + "c" * 62, "Server läuft"), chunk(10, "12" + "d" * 62, "...")]
    store.append_chunks(spark.createDataFrame(new, CHUNK_SCHEMA), table)
    postings_table.refresh(spark, table, postings)
    assert sorted({r.id for r in postings_table.read(spark, postings).collect()}) == [1, 2, 9]
    store.delete_file_chunks(spark, table, "12" + "c" * 62)
    postings_table.refresh(spark, table, postings)
    assert sorted({r.id for r in postings_table.read(spark, postings).collect()}) == [1, 2]


def test_deleted_and_edited_files_are_ingested_again(spark, tmp_dir):
    path, ledger = f"{tmp_dir}/chunks", f"{tmp_dir}/ledger"

    def run(text):
        rows = [("file:///inbox/note.txt", NOW, len(text), bytearray(text.encode()))]
        listing = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")
        return [r.status for r in ingest.ingest_files(spark, listing, path, ledger).collect()]

    first = "Das Netzwerk ist heute gestört."
    assert run(first) == ["processed"] and run(first) == ["skipped"]
    store.delete_file_chunks(spark, path, hashlib.sha256(first.encode()).hexdigest())
    assert run(first) == ["processed"] and len(ids(spark, path)) == 1
    assert run("Der Drucker geht wieder.") == ["processed"]
    assert {r.file_hash for r in spark.read.parquet(ledger).collect()} == {hashlib.sha256(t.encode()).hexdigest() for t in (first, "Der Drucker geht wieder.")}


def test_listed_files_replace_their_stored_chunks(spark, tmp_dir):
    path, ledger = f"{tmp_dir}/chunks", f"{tmp_dir}/ledger"
    text, image = "Das Netzwerk ist heute gestört.", "kein PDF"
    hashes = [hashlib.sha256(t.encode()).hexdigest() for t in (text, image)]
    rows = [chunk(1, hashes[0], "alter Rest"), chunk(2, hashes[0], text), chunk(3, hashes[1], "bleibt"), chunk(4, None, "Meldung")]
    rows[0]["category"] = rows[1]["category"] = "netz"
    store.create_table_from(spark, spark.createDataFrame(rows, CHUNK_SCHEMA), path)
    files = [("/in/a.docx", text), ("/in/b.txt", text), ("/in/c.pdf", image), ("/in/new.txt", "Neu.")]
    listing = spark.createDataFrame(
        [(name, NOW, len(body), bytearray(body.encode())) for name, body in files],
        "path string, modification_time timestamp_ntz, length long, content binary",
    )
    for removed in (2, 1):
        found = {tuple(r)[:5] for r in ingest.reingest_files(spark, listing, path, ledger).collect()}
        assert found == {(hashes[0], "processed", removed, 1, 1), (hashes[1], "failed", 0, 0, 0)}
        stored = {(r.content, r.category) for r in read_chunk_store(spark, path).collect()}
        assert stored == {(text, "netz"), ("bleibt", None), ("Meldung", None)}
    assert spark.read.parquet(ledger).count() == 4


def test_a_body_must_be_one_object_and_tags_all_strings(spark):
    body = '{"content": "Text", "metadata": {"source_file": "a", "tags": %s}}'
    bodies = [body % '["q"]', body % '["q", null]', body % "[null]", body % "[]", body % "[]" + " more", body % "[]" + ", {}"]
    bodies += [body % "[]" + ending for ending in ("]", "] more", "], [1", "}", " ")]
    rows = [(i, NOW, text) for i, text in enumerate(bodies)]
    parsed = parse_payloads(spark.createDataFrame(rows, "delivery_id long, received_at timestamp_ntz, body string"))
    found = [(r.valid, r.tags) for r in parsed.orderBy("delivery_id").collect()]
    assert found == [(True, ["q"]), (True, None), (True, None), (True, []), (False, None), (False, None), *[(False, None)] * 4, (True, [])]


def test_a_backslash_makes_any_next_character_literal(spark):
    chunks = spark.createDataFrame([(1, "in C:dir now"), (2, "50% done"), (3, "500 done")], "id long, content string")
    assert [r.id for r in substring_search(chunks, r"%C\:dir%").collect()] == [1]
    assert [r.id for r in substring_search(chunks, r"50\% done").collect()] == [2]


def test_a_repeated_key_takes_its_last_value(spark):
    body = '{"content": "Entwurf", "content": "Text", "metadata": {"source_file": "a"}}'
    row = parse_payloads(spark.createDataFrame([(1, NOW, body)], "delivery_id long, received_at timestamp_ntz, body string")).first()
    assert (row.valid, row.content) == (True, "Text")
