"""Changes to the chunk table: inserts, deletions, purges, postings and ingest."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chunkhaus import jobs
from chunkhaus.plans import ingest, postings_table, store
from chunkhaus.sources.chunk_table import read_chunk_store
from chunkhaus.sources.inbox import read_inbox_folder

NOW = dt.datetime(2026, 7, 2, 12, 0, 0)


def _table(spark, data_root, tmp_dir, scale="sf0.01"):
    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, jobs.chunks_of(spark, f"{data_root}/{scale}"), path)
    return path


def test_store_staged_chunks_inserts_new_hashes_once(spark, data_root, tmp_dir):
    tables = f"{data_root}/odd"
    path = _table(spark, data_root, tmp_dir, "odd")
    before = read_chunk_store(spark, path).collect()
    top = max(r.id for r in before)
    staged = jobs.staged_of(spark, tables)
    inserted = store.store_staged_chunks(spark, staged, path, f"{tmp_dir}/rejected", now=NOW).collect()
    after = read_chunk_store(spark, path)
    assert after.count() == len(before) + len(inserted)
    assert after.select("content_hash").distinct().count() == after.count()
    assert sorted(r.id for r in inserted) == list(range(top + 1, top + 1 + len(inserted)))
    by_staged = sorted(inserted, key=lambda r: r.staged_id)
    assert [r.id for r in by_staged] == sorted(r.id for r in inserted)
    expected = jobs.run_dedup_staged_chunks(spark, tables).select("content_hash", "staged_id").collect()
    assert sorted((r.content_hash, r.staged_id) for r in inserted) == sorted(
        (r.content_hash, r.staged_id) for r in expected
    )
    stored_rows = {r.content_hash: r for r in before}
    kept = {r.content_hash: r for r in after.collect()}
    assert all(kept[h] == row for h, row in stored_rows.items())
    assert spark.read.parquet(f"{tmp_dir}/rejected").where(F.col("reason").isNull()).count() == 0
    again = store.store_staged_chunks(spark, staged, path, f"{tmp_dir}/rejected2", now=NOW)
    assert again.count() == 0
    assert read_chunk_store(spark, path).count() == after.count()


def _buckets(path):
    return sorted(d for d in os.listdir(path) if d.startswith("bucket="))


def test_delete_file_chunks_removes_only_that_file(spark, data_root, tmp_dir):
    path = _table(spark, data_root, tmp_dir)
    chunks = read_chunk_store(spark, path)
    target = chunks.where(F.col("file_hash").isNotNull()).groupBy("file_hash").count().orderBy("file_hash").first()
    n_before = chunks.count()
    got = store.delete_file_chunks(spark, path, target.file_hash).first().deleted_count
    assert got == target["count"]
    after = read_chunk_store(spark, path)
    assert after.count() == n_before - got
    assert after.where(F.col("file_hash") == target.file_hash).count() == 0
    assert store.delete_file_chunks(spark, path, target.file_hash).first().deleted_count == 0
    assert store.delete_file_chunks(spark, path, None).first().deleted_count == 0
    assert store.delete_file_chunks(spark, path, target.file_hash.upper()).first().deleted_count == 0


def test_deleting_the_only_file_of_a_bucket_drops_the_bucket(spark, tmp_dir):
    rows = [
        (1, "eins", "h1", None, "a.txt", None, "txt", "aa" + "0" * 62, 0, 1, None, None, NOW, None),
        (2, "zwei", "h2", None, "b.txt", None, "txt", "bb" + "0" * 62, 0, 1, None, None, NOW, None),
    ]
    from chunkhaus.schema import CHUNK_SCHEMA

    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, spark.createDataFrame(rows, CHUNK_SCHEMA), path)
    assert _buckets(path) == ["bucket=aa", "bucket=bb"]
    assert store.delete_file_chunks(spark, path, "aa" + "0" * 62).first().deleted_count == 1
    assert _buckets(path) == ["bucket=bb"]
    assert [r.id for r in read_chunk_store(spark, path).collect()] == [2]


def test_apply_file_deletions_counts_first_request_only(spark, data_root, tmp_dir):
    tables = f"{data_root}/odd"
    path = _table(spark, data_root, tmp_dir, "odd")
    chunks = read_chunk_store(spark, path).collect()
    requests = jobs.deletions_of(spark, tables)
    result = {r.request_id: r.deleted_count for r in store.apply_file_deletions(spark, requests, path).collect()}
    reqs = sorted(requests.collect(), key=lambda r: (r.requested_at, r.request_id))
    seen, expected = set(), {}
    for r in reqs:
        n = sum(1 for c in chunks if r.file_hash is not None and c.file_hash == r.file_hash)
        expected[r.request_id] = 0 if r.file_hash in seen else n
        seen.add(r.file_hash)
    assert result == expected
    named = {r.file_hash for r in reqs if r.file_hash is not None}
    left = sorted(r.id for r in read_chunk_store(spark, path).collect())
    assert left == sorted(c.id for c in chunks if c.file_hash is None or c.file_hash not in named)


def test_purge_keeps_newest_version(spark, data_root, tmp_dir):
    path = _table(spark, data_root, tmp_dir, "odd")
    versions = jobs.versions.stale_file_versions(read_chunk_store(spark, path)).collect()
    purged = store.purge_stale_versions(spark, path).collect()
    assert sorted((r.source_file, r.file_hash, r.deleted_count) for r in purged) == sorted(
        (v.source_file, v.file_hash, v.chunk_count) for v in versions if not v.is_latest
    )
    assert jobs.versions.stale_file_versions(read_chunk_store(spark, path)).count() == 0


def test_postings_refresh_equals_rebuild(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.01"
    path = _table(spark, data_root, tmp_dir)
    postings = f"{tmp_dir}/postings"
    postings_table.rebuild(spark, path, postings)
    store.store_staged_chunks(spark, jobs.staged_of(spark, tables), path, f"{tmp_dir}/rej", now=NOW)
    store.apply_file_deletions(spark, jobs.deletions_of(spark, tables), path).collect()
    changed = postings_table.refresh(spark, path, postings)
    assert changed
    fresh = f"{tmp_dir}/fresh"
    postings_table.rebuild(spark, path, fresh)
    cols = ["lexeme", "content_hash", "positions"]
    a = sorted(tuple(r) for r in postings_table.read(spark, postings).select(*cols).collect())
    b = sorted(tuple(r) for r in postings_table.read(spark, fresh).select(*cols).collect())
    assert a == b
    assert postings_table.refresh(spark, path, postings) == []


def test_backfill_gives_every_chunk_a_vector(spark, data_root, tmp_dir):
    path = _table(spark, data_root, tmp_dir, "odd")
    n = read_chunk_store(spark, path).count()
    store.backfill_embeddings(spark, path)
    after = read_chunk_store(spark, path)
    assert after.count() == n
    assert jobs.filters.missing_embeddings(after).count() == 0


def _write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def test_ingest_folder_end_to_end(spark, tmp_dir):
    inbox = f"{tmp_dir}/inbox"
    # Invented file contents for the test.
    text = ("Der Server startet neu. " * 60).encode()
    _write(inbox, "a.txt", text)
    _write(inbox, "Kopie von a.txt", text)
    _write(inbox, "b .TXT", b"Fehler ERR-0042 im Netz\xff\xfe. " * 3)
    _write(inbox, "c.md", b"   \n\t ")
    _write(inbox, "d.docx", b"PK\x03\x04 not really a document")
    _write(inbox, "e.png", b"\x89PNG")
    path, ledger = f"{tmp_dir}/chunks", f"{tmp_dir}/ledger"
    listing = read_inbox_folder(spark, inbox)
    first = {os.path.basename(r.source_path): r for r in ingest.ingest_files(spark, listing, path, ledger, now=NOW).collect()}
    assert set(first) == {"a.txt", "Kopie%20von%20a.txt", "b%20.TXT", "c.md", "d.docx"} or set(first) == {
        "a.txt", "Kopie von a.txt", "b .TXT", "c.md", "d.docx"
    }
    by_status = sorted((r.status, r.chunks_total > 0) for r in first.values())
    assert by_status == [("failed", False), ("failed", False), ("processed", True), ("processed", True), ("skipped", False)]
    stored = read_chunk_store(spark, path)
    assert stored.where(F.col("content").contains("�")).count() > 0
    assert stored.count() == sum(r.chunks_inserted for r in first.values())
    second = ingest.ingest_files(spark, listing, path, ledger, now=NOW).collect()
    assert {r.status for r in second} == {"skipped"}
    assert spark.read.parquet(ledger).count() == len(first)
    assert read_chunk_store(spark, path).count() == stored.count()


def test_ingest_payloads_then_rerun_inserts_nothing(spark, data_root, tmp_dir):
    tables = f"{data_root}/odd"
    path = _table(spark, data_root, tmp_dir, "odd")
    raw = jobs.webhooks_of(spark, tables)
    n0 = read_chunk_store(spark, path).count()
    led = ingest.ingest_payloads(spark, raw, path, f"{tmp_dir}/l1", f"{tmp_dir}/q1", now=NOW).collect()
    n1 = read_chunk_store(spark, path).count()
    assert n1 - n0 == sum(r.chunks_inserted for r in led)
    assert len(led) == raw.select("delivery_id").distinct().count()
    failed = {r.delivery_id for r in led if r.status == "failed"}
    quarantined = {r.delivery_id for r in spark.read.parquet(f"{tmp_dir}/q1").collect()}
    assert failed == quarantined
    again = ingest.ingest_payloads(spark, raw, path, f"{tmp_dir}/l2", f"{tmp_dir}/q2", now=NOW).collect()
    assert sum(r.chunks_inserted for r in again) == 0
    assert read_chunk_store(spark, path).count() == n1
