"""Streams equal their batch jobs; search forms agree with each other."""

import datetime as dt
import shutil
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chunkhaus import jobs
from chunkhaus.functions.vectors import usable_vector
from chunkhaus.operators import ann, search
from chunkhaus.plans import ingest, store
from chunkhaus.sources.chunk_table import read_chunk_store
from chunkhaus.streaming import ingest as stream_ingest
from chunkhaus.streaming import search as stream_search

NOW = dt.datetime(2026, 7, 2, 12, 0, 0)


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, in its row order."""
    rows = df.withColumn("_n", F.monotonically_increasing_id())
    n = rows.count()
    bounds = np.linspace(0, n, parts + 1).astype(int)
    ordered = rows.orderBy("_n").collect()
    for i in range(parts):
        chunk = ordered[bounds[i] : bounds[i + 1]]
        if chunk:
            df.sparkSession.createDataFrame(chunk, rows.schema).drop("_n").coalesce(1).write.parquet(
                f"{folder}/part-{i:03d}"
            )


def _table(spark, data_root, tmp_dir, scale, name="chunks"):
    path = f"{tmp_dir}/{name}"
    store.create_table_from(spark, jobs.chunks_of(spark, f"{data_root}/{scale}"), path)
    return path


def test_payload_stream_equals_batch_across_restart_and_replay(spark, data_root, tmp_dir):
    tables = f"{data_root}/odd"
    raw = jobs.webhooks_of(spark, tables)
    batch_path = _table(spark, data_root, tmp_dir, "odd", "batch")
    batch_ledger = ingest.ingest_payloads(spark, raw, batch_path, f"{tmp_dir}/bl", f"{tmp_dir}/bq", now=NOW)
    batch = {r.delivery_id: (r.source_file, r.status) for r in batch_ledger.collect()}

    src = f"{tmp_dir}/src"
    _split(raw, f"{src}/a", 3)
    path = _table(spark, data_root, tmp_dir, "odd", "stream")
    ckpt, ledger, quarantine = f"{tmp_dir}/ckpt", f"{tmp_dir}/sl", f"{tmp_dir}/sq"

    def run():
        source = stream_ingest.read_webhook_stream(spark, f"{src}/*/*", max_files_per_trigger=1)
        stream_ingest.stream_ingest_payloads(spark, source, path, ledger, quarantine, ckpt).awaitTermination()

    run()
    _split(raw, f"{src}/b", 2)
    run()
    got = spark.read.parquet(ledger).collect()
    assert len(got) == len({r.delivery_id for r in got}) == len(batch)
    assert {r.delivery_id: (r.source_file, r.status) for r in got} == batch

    def hashes(p):
        return sorted(r.content_hash for r in read_chunk_store(spark, p).select("content_hash").collect())

    assert hashes(path) == hashes(batch_path)
    n_new = read_chunk_store(spark, path).count() - jobs.chunks_of(spark, tables).count()
    assert sum(r.chunks_inserted for r in got) == n_new

    plan_dir = stream_ingest._complete_plan(spark, ckpt, 0)
    ingest.commit_plan(spark, plan_dir, path, ledger, "delivery_id", quarantine)
    assert spark.read.parquet(ledger).count() == len(batch)
    assert hashes(path) == hashes(batch_path)


def test_inbox_stream_equals_batch(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.01"
    listing = jobs.listing_of(spark, tables)
    batch_path = _table(spark, data_root, tmp_dir, "sf0.01", "batch")
    batch = ingest.ingest_files(spark, listing, batch_path, f"{tmp_dir}/bl", now=NOW).collect()
    src = f"{tmp_dir}/src"
    _split(listing, src, 4)
    path = _table(spark, data_root, tmp_dir, "sf0.01", "stream")
    source = stream_ingest.read_listing_stream(spark, f"{src}/*", max_files_per_trigger=1)
    stream_ingest.stream_ingest_files(spark, source, path, f"{tmp_dir}/sl", f"{tmp_dir}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/sl").collect()

    def key(r):
        return (r.source_path, r.file_hash, r.status != "failed")

    assert sorted(map(key, got)) == sorted(map(key, batch))
    assert sum(r.status != "skipped" for r in got) == sum(r.status != "skipped" for r in batch)
    cols = ["content_hash", "content", "source_path", "chunk_index", "total_chunks"]
    a = sorted(tuple(r) for r in read_chunk_store(spark, path).select(*cols).collect())
    b = sorted(tuple(r) for r in read_chunk_store(spark, batch_path).select(*cols).collect())
    assert len(a) == len(b)
    assert {r[0] for r in a} == {r[0] for r in b}


def _without_commits(checkpoint, tmp_dir):
    """A copy of a stream's state as it is when the stream stops before it notes its batches as done."""
    copy = f"{tmp_dir}/uncommitted"
    shutil.copytree(checkpoint, copy, ignore=shutil.ignore_patterns("commits"))
    return copy


def test_request_stream_equals_search_many_hybrid(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.01"
    chunks = jobs.chunks_of(spark, tables)
    path, postings = _table(spark, data_root, tmp_dir, "sf0.01"), f"{tmp_dir}/postings"
    requests = jobs.requests_of(spark, tables)
    src = f"{tmp_dir}/src"
    _split(requests, src, 3)
    out, ckpt = f"{tmp_dir}/answers", f"{tmp_dir}/ckpt"
    source = stream_search.read_request_stream(spark, f"{src}/*", max_files_per_trigger=1)
    stream_search.stream_search_requests(spark, source, path, out, ckpt, postings_path=postings).awaitTermination()
    source = stream_search.read_request_stream(spark, f"{src}/*", max_files_per_trigger=1)
    stream_search.stream_search_requests(spark, source, path, out, ckpt, postings_path=postings).awaitTermination()
    cols = ["query_id", "position", "id", "combined_score"]
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())
    want = sorted(tuple(r) for r in search.search_many_hybrid(chunks, requests).select(*cols).collect())
    assert got == want

    # A stream that finds its postings out of date brings them up to date first.
    gone = chunks.where("file_hash IS NOT NULL").select("file_hash").distinct()
    store.remove_rows(spark, path, gone)

    # Batches that are replayed after the table has changed, with or without their old answers' plan, add nothing.
    for state in (_without_commits(ckpt, tmp_dir), f"{tmp_dir}/new-ckpt"):
        source = stream_search.read_request_stream(spark, f"{src}/*", max_files_per_trigger=1)
        stream_search.stream_search_requests(spark, source, path, out, state, postings_path=postings).awaitTermination()
        assert spark.read.parquet(out).select("query_id", "id").distinct().count() == spark.read.parquet(out).count()
        answered = {r.query_id for r in chunks.sparkSession.read.parquet(out).select("query_id").distinct().collect()}
        again = sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect() if r.query_id in {w[0] for w in want})
        assert again == want and answered >= {w[0] for w in want}
    left, late = read_chunk_store(spark, path), f"{tmp_dir}/late"
    source = stream_search.read_request_stream(spark, f"{src}/*")
    stream_search.stream_search_requests(spark, source, path, late, f"{late}-ckpt", postings_path=postings).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(late).select(*cols).collect())
    assert got == sorted(tuple(r) for r in search.search_many_hybrid(left, requests).select(*cols).collect())


def test_many_equals_single_searches(spark, data_root):
    tables = f"{data_root}/sf0.01"
    chunks = jobs.chunks_of(spark, tables)
    reqs = jobs.requests_of(spark, tables).orderBy("query_id").collect()
    many = search.search_many_hybrid(chunks, jobs.requests_of(spark, tables)).collect()
    for r in reqs[:4]:
        if r.query_embedding is None or len(r.query_embedding) != 1024 or not any(r.query_embedding):
            continue
        one = search.hybrid_search(chunks, r.query_embedding, r.search_text, filter_category=r.filter_category)
        assert [x.id for x in one.collect()] == [
            x.id for x in sorted((m for m in many if m.query_id == r.query_id), key=lambda m: m.position)
        ]


def test_text_only_hits_win_at_low_vector_weight(spark, data_root):
    tables = f"{data_root}/sf0.01"
    chunks = jobs.chunks_of(spark, tables)
    r = jobs.sample_request(spark, tables, need_vector=True, need_text=True)
    res = search.hybrid_search(chunks, r.query_embedding, r.search_text, vector_weight=0.0).collect()
    text = search.fulltext_search(chunks, r.search_text, result_limit=5).collect()
    assert [x.id for x in res][: len(text)] == [x.id for x in text]


def test_ann_recall_and_cell_law(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.1"
    chunks = jobs.chunks_of(spark, tables)
    cells = ann.build_cells(spark, chunks, 32, f"{tmp_dir}/cells", f"{tmp_dir}/centroids")
    rows = sorted(ann.read_centroids(spark, f"{tmp_dir}/centroids").collect(), key=lambda r: r.id)
    centroids = np.array([r.embedding for r in rows], dtype=np.float64)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    emb = {r.id: np.array(r.embedding, dtype=np.float64) for r in spark.read.parquet(f"{tmp_dir}/cells").collect()}
    for r in cells.collect():
        v = emb[r.id] / np.linalg.norm(emb[r.id])
        sims = centroids @ v
        assert sims[r.cell] >= sims.max() - 1e-6
    requests = jobs.requests_of(spark, tables)
    approx = ann.ann_search_many(spark, requests, f"{tmp_dir}/cells", f"{tmp_dir}/centroids")
    exact = search.search_many_semantic(chunks, requests)
    got = {}
    for r in approx.collect():
        got.setdefault(r.query_id, set()).add(r.id)
    want = {}
    for r in exact.collect():
        want.setdefault(r.query_id, set()).add(r.id)
    recall = np.mean([len(got.get(q, set()) & ids) / len(ids) for q, ids in want.items()])
    assert recall >= 0.9


def test_cells_follow_the_chunk_table(spark, data_root, tmp_dir):
    """Half of the chunks are added and a tenth removed after the cells were built."""
    tables = f"{data_root}/sf0.1"
    chunks, paths = jobs.chunks_of(spark, tables), (f"{tmp_dir}/cells", f"{tmp_dir}/centroids")
    ann.build_cells(spark, chunks.where("id % 2 = 0"), 8, *paths)
    left = chunks.where("id % 10 <> 4")
    cells = {r.id: r.cell for r in ann.refresh_cells(spark, left, *paths, cell_rows=200).collect()}
    assert cells.keys() == {r.id for r in left.where(usable_vector("embedding")).select("id").collect()}
    assert max(Counter(cells.values()).values()) <= 200
    assert set(cells.values()) <= {r.id for r in ann.read_centroids(spark, paths[1]).collect()}
    requests = jobs.requests_of(spark, tables)
    got = {(r.query_id, r.id) for r in ann.ann_search_many(spark, requests, *paths).collect()}
    want = {(r.query_id, r.id) for r in search.search_many_semantic(left, requests).select("query_id", "id").collect()}
    assert len(got & want) >= 0.9 * len(want)
    assert ann.refresh_cells(spark, left.limit(0), *paths).count() == 0


def test_fulltext_from_postings_equals_analysis(spark, data_root, tmp_dir):
    from chunkhaus.plans import postings_table

    tables = f"{data_root}/sf0.01"
    path = _table(spark, data_root, tmp_dir, "sf0.01")
    postings = f"{tmp_dir}/postings"
    postings_table.rebuild(spark, path, postings)
    chunks = read_chunk_store(spark, path)
    requests = jobs.requests_of(spark, tables)
    cols = ["query_id", "position", "id", "rank"]
    a = sorted(tuple(r) for r in search.search_many_fulltext(chunks, requests).select(*cols).collect())
    b = sorted(
        tuple(r)
        for r in search.search_many_fulltext(chunks, requests, postings_path=postings).select(*cols).collect()
    )
    assert a == b and a
    c = search.search_many_hybrid(chunks, requests, postings_path=postings).select("query_id", "id").collect()
    d = search.search_many_hybrid(chunks, requests).select("query_id", "id").collect()
    assert sorted(map(tuple, c)) == sorted(map(tuple, d))


def test_search_coverage_counts_agree_with_unlimited_searches(spark, data_root):
    from chunkhaus.operators.coverage import search_coverage

    tables = f"{data_root}/sf0.1"
    chunks = jobs.chunks_of(spark, tables)
    requests = jobs.requests_of(spark, tables)
    got = {r.query_id: r for r in search_coverage(chunks, requests).collect()}
    assert len(got) == requests.count()
    sem = search.search_many_semantic(chunks, requests, result_limit=None).groupBy("query_id").count().collect()
    ft = search.search_many_fulltext(chunks, requests, result_limit=None).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in sem} == {q: r.vector_hits for q, r in got.items() if r.vector_hits}
    assert {r.query_id: r["count"] for r in ft} == {q: r.text_hits for q, r in got.items() if r.text_hits}
    for r in got.values():
        assert r.answerable_by == {(True, True): "both", (True, False): "semantic", (False, True): "fulltext",
                                   (False, False): "none"}[(r.vector_hits > 0, r.text_hits > 0)]


def test_folder_stream_equals_folder_batch(spark, tmp_dir):
    import os

    from chunkhaus.sources.inbox import read_inbox_folder

    inbox = f"{tmp_dir}/inbox"
    os.makedirs(inbox)
    # Invented file contents for the test; two files share their bytes.
    texts = {
        "a.txt": "Der Dienst startet neu. " * 50,
        "b.md": "Der Dienst startet neu. " * 50,
        "c.TXT": "Backup der Datenbank. " * 70,
        "d.docx": "PK not a document",
        "e.csv": "x,y",
    }
    for name, text in texts.items():
        with open(os.path.join(inbox, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    batch = ingest.ingest_files(spark, read_inbox_folder(spark, inbox), f"{tmp_dir}/bt", f"{tmp_dir}/bl", now=NOW)
    source = stream_ingest.read_inbox_folder_stream(spark, inbox, max_files_per_trigger=1)
    stream_ingest.stream_ingest_files(spark, source, f"{tmp_dir}/st", f"{tmp_dir}/sl", f"{tmp_dir}/ck").awaitTermination()
    got = spark.read.parquet(f"{tmp_dir}/sl").collect()
    assert len(got) == 4
    assert sorted((r.file_hash, r.status == "failed") for r in got) == sorted(
        (r.file_hash, r.status == "failed") for r in batch.collect()
    )
    assert sum(r.status == "processed" for r in got) == 2
    def hashes(p):
        return sorted(r.content_hash for r in read_chunk_store(spark, p).collect())

    assert hashes(f"{tmp_dir}/st") == hashes(f"{tmp_dir}/bt")


def test_a_micro_batch_takes_all_small_files_that_wait(spark, tmp_path, monkeypatch):
    rows = [(i, dt.datetime(2024, 1, 1), "{}") for i in range(6)]
    table = spark.createDataFrame(rows, "delivery_id long, received_at timestamp_ntz, body string")
    table.repartition(3, "delivery_id").write.parquet(str(tmp_path / "in/webhook_payloads.parquet"))
    search.one_request(spark).limit(0).selectExpr("query_id AS id").write.parquet(str(tmp_path / "in/chunk_store.parquet"))
    monkeypatch.setattr(jobs, "fresh_folder", lambda spark, label: str(tmp_path / label))
    assert jobs.run_stream_ingest_payloads(spark, str(tmp_path / "in")).count() == 6
    assert [plan.name for plan in (tmp_path / "stream/plans").iterdir()] == ["0"]
