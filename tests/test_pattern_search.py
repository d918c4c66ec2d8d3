"""Pattern searches over letter triples equal searches that read every text; made-up texts."""

import datetime as dt
import hashlib
import re

import pytest

from chunkhaus import jobs
from chunkhaus.operators import pattern_search
from chunkhaus.operators.filters import substring_search
from chunkhaus.plans import derived_table, letter_triples, postings_table, store
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.sources.chunk_table import read_chunk_store

TEXTS = [
    "Fehler ERR-0815 im Log", "err-0815", "ERR 0815", "100% sicher", "100 Prozent", "Pfad C:\\Temp\\neu", "a\nb\nERR-0\n",
    "ΟΔΟΣ", "ΟΔΟΣΑ οδοσ", "ÄRGER mit Umlaut", "ärger", "\U0001f600abc", "ab", "", "snake_case", "snakeXcase", "İstanbul",
]
PATTERNS = [
    "%ERR-0%", "%err-0815", "ERR%", "%100\\%%", "%C:\\\\Temp%", "%\\", "%ΟΔΟΣ%", "%οδος%", "%Ärger%", "%\U0001f600abc%", "%ab%", "", "%", "___",
    "%e\\_case", "%e_case", "%fehlt ganz%", "%İstan%", "%istan%", "%Log%ERR%", "%Fehler%Log%",
]


def rows_of(texts, first_id=1):
    rows = []
    for i, text in enumerate(texts, first_id):
        digest = hashlib.sha256(f"{i} {text}".encode()).hexdigest()
        row = dict.fromkeys(CHUNK_SCHEMA.names) | {"id": i, "content": text, "content_hash": digest, "source_file": "a", "source_type": "txt"}
        rows.append(row | {"file_hash": digest if i % 3 else None, "chunk_index": 0, "ingested_at": dt.datetime(2025, 3, 1)})
    return rows


@pytest.fixture()
def stored(spark, tmp_dir):
    table, triples = f"{tmp_dir}/chunks", f"{tmp_dir}/triples"
    store.create_table_from(spark, spark.createDataFrame(rows_of(TEXTS), CHUNK_SCHEMA), table)
    letter_triples.refresh(spark, table, triples)
    return table, triples


def ids(frame):
    return sorted(row.id for row in frame.select("id").collect())


@pytest.mark.parametrize("pushed", [200, 0])
def test_hits_equal_a_full_scan(spark, stored, monkeypatch, pushed):
    monkeypatch.setattr(pattern_search, "PUSHED_BLOCKS", pushed)
    chunks = read_chunk_store(spark, stored[0]).cache()
    for pattern in PATTERNS:
        for case_sensitive in (False, True):
            found = ids(pattern_search.search_stored_substring(spark, *stored, pattern, case_sensitive))
            assert found == ids(substring_search(chunks, pattern, case_sensitive)), (pattern, case_sensitive)


def test_only_blocks_that_can_hold_the_pattern_are_read(spark, stored):
    plan = pattern_search.search_stored_substring(spark, *stored, "%Fehler%Log%")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket#\d+ = \w\w", plan) and "StringStartsWith(file_hash" in plan


def test_a_refresh_reads_changed_buckets_only(spark, stored, tmp_dir, monkeypatch):
    table, triples = stored
    postings = f"{tmp_dir}/postings"
    postings_table.rebuild(spark, table, postings)
    assert letter_triples.refresh(spark, table, triples) == postings_table.refresh(spark, table, postings) == []

    first = read_chunk_store(spark, table).where("id = 1").first().file_hash
    store.delete_file_chunks(spark, table, first)
    assert letter_triples.refresh(spark, table, triples) == postings_table.refresh(spark, table, postings) == [first[:2]]
    assert ids(pattern_search.search_stored_substring(spark, *stored, "%ERR-0%")) == [2, 7]
    assert not postings_table.read(spark, postings).where("id = 1").count()

    # A refresh that stops before its rows are in place is done again.
    monkeypatch.setattr(derived_table, "replace_partitions", lambda *_: 1 / 0)
    store.delete_file_chunks(spark, table, read_chunk_store(spark, table).where("id = 2").first().file_hash)
    with pytest.raises(ZeroDivisionError):
        letter_triples.refresh(spark, table, triples)
    monkeypatch.undo()
    assert len(letter_triples.refresh(spark, table, triples)) == 1


def test_fixed_parts():
    assert pattern_search.fixed_parts("%a\\%b_c\\d%\\\\%e\\") == ["a%b", "cd", "\\", "e\\"]


def test_stored_pattern(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = ids(jobs.run_substring_search_stored(spark, tables))
    assert found and found == ids(jobs.run_substring_search(spark, tables))
