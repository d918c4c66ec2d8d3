"""The chunk table's keys follow its changes, and files never lose their text; all content is made up."""

import datetime as dt
import hashlib

import pytest

from chunkhaus import jobs
from chunkhaus.plans import content_keys, ingest, store
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.sources.chunk_table import append_chunks, read_chunk_store

NOW = dt.datetime(2025, 3, 1)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def chunks(spark, rows):
    """Rows of (id, file, content)."""
    full = [dict.fromkeys(CHUNK_SCHEMA.names) | {"id": i, "file_hash": f and digest(f), "content": c, "content_hash": digest(c), "source_file": "a", "source_type": "txt", "chunk_index": 0} for i, f, c in rows]
    return spark.createDataFrame(full, CHUNK_SCHEMA)


def held(spark, path, texts):
    wanted = spark.createDataFrame([(digest(t),) for t in texts], "content_hash string")
    found = {r.content_hash for r in content_keys.stored_among(spark, path, wanted).collect()}
    return {t for t in texts if digest(t) in found}


@pytest.fixture()
def table(spark, tmp_dir):
    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, chunks(spark, [(1, "f", "one"), (2, "f", "two"), (7, "g", "three"), (8, None, "four")]), path)
    return path


def generations(spark, path):
    return content_keys._generations(spark, path)


def test_keys_follow_inserts_deletions_and_replacements(spark, table):
    texts = ["one", "two", "three", "four", "five", *map(str, range(20))]
    assert held(spark, table, texts) == {"one", "two", "three", "four"}
    inserted = store.insert_new_chunks(spark, chunks(spark, [(None, "h", "five"), (None, "h", "one")]), table, ["content"])
    assert [(r.id, r.content) for r in inserted.collect()] == [(9, "five")]
    store.delete_file_chunks(spark, table, digest("f"))
    assert held(spark, table, texts) == {"three", "four", "five"}
    # A text that returns is stored again; ids never come back.
    inserted = store.insert_new_chunks(spark, chunks(spark, [(None, "f", "one")]), table, ["content"])
    assert [r.id for r in inserted.collect()] == [10]
    store.replace_files(spark, table, chunks(spark, [(None, "g", "x")]).select("file_hash"), chunks(spark, [(11, "g", "0")]))
    assert held(spark, table, texts) == {"one", "four", "five", "0"}
    assert held(spark, table, texts) == {r.content for r in read_chunk_store(spark, table).collect()}
    assert generations(spark, table) == [1]


def test_a_change_that_stops_midway_is_noticed(spark, table):
    assert held(spark, table, ["one", "late"]) == {"one"}
    with pytest.raises(RuntimeError), content_keys.changing(spark, table):
        append_chunks(chunks(spark, [(20, "k", "late")]), table)
        raise RuntimeError("stopped")
    assert held(spark, table, ["one", "late"]) == {"one", "late"} and generations(spark, table) == [1, 2]
    assert content_keys.current_keys(spark, table)[1] == 20


def test_a_small_insert_reads_only_the_folders_of_its_hashes(spark, data_root, tmp_dir):
    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, jobs.chunks_of(spark, f"{data_root}/sf0.01"), path)
    wanted = spark.createDataFrame([(digest("new"),), (digest("newer"),)], "content_hash string")
    plan = content_keys.stored_among(spark, path, wanted)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [part" in text and "In(content_hash" in text and f"Location: InMemoryFileIndex(1 paths)[file:{path}-keys" in text
    folders = {name.split("part=")[1].split("/")[0] for name in plan.inputFiles()}
    assert plan.count() == 0 and len(folders) > 2  # the whole table has more folders than the plan's filter keeps


def listing(spark, files):
    rows = [(f"file:///inbox/{name}", NOW, len(text), bytearray(text.encode())) for name, text in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length long, content binary")


def test_text_shared_by_two_files_outlives_the_deletion_of_one(spark, tmp_dir):
    path, ledger = f"{tmp_dir}/chunks", f"{tmp_dir}/ledger"
    long = "".join(f"wort{i} " for i in range(130))
    files = listing(spark, {"a.txt": long, "b.txt": long[480:], "b.docx": long[480:], "c.pdf": "kein PDF"})

    def run(files):
        return {r.source_path[14:]: (r.status, r.chunks_inserted, r.run) for r in ingest.ingest_files(spark, files, path, ledger).collect()}

    def states():
        return {r.source_path[14:]: (r.state, r.last_run, r.error is None) for r in ingest.current_file_states(spark, files, path, ledger).collect()}

    assert run(files) == {"a.txt": ("processed", 2, 1), "b.txt": ("processed", 0, 1), "b.docx": ("skipped", 0, 1), "c.pdf": ("failed", 0, 1)}
    assert {status for status, _, _ in run(files).values()} == {"skipped"}
    store.delete_file_chunks(spark, path, digest(long))
    assert states() == {"a.txt": ("failed", None, False), "b.txt": ("failed", None, False), "b.docx": ("failed", None, False), "c.pdf": ("failed", None, False)}
    only_b = files.where("path LIKE '%b.txt'")
    assert run(only_b) == {"b.txt": ("processed", 1, 2)} and run(only_b) == {"b.txt": ("skipped", 0, 3)}
    assert run(files)["a.txt"] == ("processed", 1, 3)
    assert states() == {"a.txt": ("processed", 3, True), "b.txt": ("processed", 2, True), "b.docx": ("processed", 2, True), "c.pdf": ("failed", None, False)}
