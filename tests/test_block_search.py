"""Searches over score blocks equal searches that analyse every chunk; made-up texts."""

import datetime as dt
import hashlib
import random
import re

import pytest

from chunkhaus import jobs
from chunkhaus.operators import block_search, search
from chunkhaus.plans import postings_table, score_blocks, store
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.sources.chunk_table import read_chunk_store

REQUEST = "query_id long, search_text string, filter_category string"
WORDS = ["netzwerk", "drucker", "server", "konto", "lizenz", "router"]


def table_of(spark, path, texts):
    rows = []
    for i, text in enumerate(texts, 1):
        digest = hashlib.sha256(f"{i} {text}".encode()).hexdigest()
        row = dict.fromkeys(CHUNK_SCHEMA.names) | {"id": i, "content": text, "content_hash": digest, "source_file": "a", "source_type": "txt"}
        rows.append(row | {"file_hash": digest, "chunk_index": 0, "category": "ab"[i % 2], "ingested_at": dt.datetime(2025, 3, 1)})
    store.create_table_from(spark, spark.createDataFrame(rows, CHUNK_SCHEMA), path)


def hits(frame):
    return sorted((r.query_id, r.position, r.id, r.content, r.rank) for r in frame.collect())


@pytest.fixture()
def stored(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(score_blocks, "ID_RANGE", 100)
    monkeypatch.setattr(block_search, "FIRST_BLOCKS", 2)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, weights=[9, 5, 3, 2, 1, 1], k=rng.randint(1, 12))) for _ in range(600)] + ["router router router", "", "der die das"]
    table, postings, blocks = (f"{tmp_dir}/{name}" for name in ("chunks", "postings", "blocks"))
    table_of(spark, table, texts)
    postings_table.rebuild(spark, table, postings)
    score_blocks.refresh(spark, postings, blocks)
    return table, postings, blocks


def test_hits_equal_a_full_search_also_after_changes(spark, stored):
    table, postings, blocks = stored
    texts = ["Router", "Netzwerk", "Netzwerk Drucker", "Lizenz Router Konto", "der", None, "fehlt", "Server Server", "Netzwerk Drucker Server Konto Lizenz Router"]
    requests = spark.createDataFrame([(i, t, c) for i, t in enumerate(texts * 2) for c in ["a" if i >= len(texts) else None]], REQUEST)

    def both():
        found = hits(block_search.search_stored_fulltext(spark, table, blocks, requests))
        assert found == hits(search.search_many_fulltext(read_chunk_store(spark, table), requests))
        return found

    before = both()
    gone = spark.createDataFrame([(i,) for _, position, i, *_ in before if position == 1], "id long")
    store.remove_rows(spark, table, read_chunk_store(spark, table).join(gone, "id").select("file_hash"))
    score_blocks.refresh(spark, postings, blocks, postings_table.refresh(spark, table, postings))
    after = both()
    assert not {row.id for row in gone.collect()} & {i for _, _, i, *_ in after} and after


def test_blocks_that_cannot_win_are_left_out(spark, stored):
    blocks = score_blocks.read(spark, stored[2])
    queries = spark.createDataFrame([(1, "rout", 1, None)], "query_id long, lexeme string, n_terms long, filter_category string")
    found = block_search.promising_blocks(blocks, queries).collect()
    scores = {r.id: r.rank for r in search.fulltext_search(read_chunk_store(spark, stored[0]), "Router", None).collect()}
    own = {(r.bucket, r.id_range): [e.id for e in r.entries] for r in blocks.where("lexeme = 'rout'").collect()}
    assert all(r.bound >= max(scores[i] for i in own[r.bucket, r.id_range]) for r in found) and len(found) == len(own)
    best = sorted(scores.values())[-5]
    assert sum(r.bound < best for r in found) > len(found) / 2


def test_a_search_reads_its_lexemes_and_the_buckets_of_its_hits(spark, stored):
    requests = spark.createDataFrame([(1, "Router", None)], REQUEST)
    plan = block_search.search_stored_fulltext(spark, stored[0], stored[2], requests)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert any(re.search(r"PartitionFilters: .*\(part#\d+ = \d+\).*EqualTo\(lexeme,rout\)", scan) for scan in scans)
    assert any("/chunks]" in scan and "dynamicpruning" in scan for scan in scans)


def test_stored_requests(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert hits(jobs.run_search_many_fulltext_postings(spark, tables)) == hits(jobs.run_search_many_fulltext(spark, tables))


def test_queries_that_choose_the_same_blocks_get_only_their_best(spark, stored):
    blocks = score_blocks.read(spark, stored[2])
    queries = spark.createDataFrame([(i, "rout", 1, None) for i in range(9)], "query_id long, lexeme string, n_terms long, filter_category string")
    scores = block_search._scores(blocks, queries, block_search.promising_blocks(blocks, queries), 2).collect()
    assert sorted(row.query_id for row in scores) == [i for i in range(9) for _ in range(2)]
