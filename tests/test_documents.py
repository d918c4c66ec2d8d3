"""Replacing webhook documents in a small chunk table; names and texts are made up."""

import datetime as dt
import hashlib
import json

from chunkhaus.functions.embedding import HashingEmbedder
from chunkhaus.plans import store
from chunkhaus.plans.documents import replace_documents
from chunkhaus.schema import CHUNK_SCHEMA, WEBHOOK_SCHEMA
from chunkhaus.sources.chunk_table import read_chunk_store

DAY = dt.datetime(2025, 3, 1)


def stored(i, name, text, file_hash=None):
    row = dict.fromkeys(CHUNK_SCHEMA.names)
    row |= {"id": i, "content": text, "content_hash": hashlib.sha256(text.encode()).hexdigest(), "source_file": name}
    return row | {"source_type": "wiki", "file_hash": file_hash, "chunk_index": 3, "total_chunks": 4, "ingested_at": DAY}


def delivery(i, day, name, text, **metadata):
    body = json.dumps({"content": text, "metadata": {"source_file": name, **metadata}})
    return (i, DAY + dt.timedelta(days=day), body)


def test_newest_text_replaces_the_earlier_ones(spark, tmp_dir):
    path, refused = f"{tmp_dir}/chunks", f"{tmp_dir}/refused"
    rows = [
        stored(1, "a", "Alter Text."),
        stored(2, "a", "Neuer Text."),
        stored(3, "a", "Aus einer Datei.", "05" + "a" * 62),
        stored(4, "b", "Anderes Dokument."),
        stored(5, "c", "Gemeinsam."),
    ]
    store.create_table_from(spark, spark.createDataFrame(rows, CHUNK_SCHEMA), path)
    sent = [
        delivery(10, 1, "a", "Alter Text."),
        delivery(11, 2, "a", "Zwischenstand."),
        delivery(12, 2, "a", "Neuer Text.", category="netz", tags=["x"]),
        delivery(13, 1, "c", "Ganz neu."),
        delivery(14, 3, "d", "Gemeinsam."),
        delivery(15, 9, "b", "   "),
    ]
    raw = spark.createDataFrame([*sent, sent[0]], WEBHOOK_SCHEMA)

    report = replace_documents(spark, raw, path, refused, max_concurrency=2)
    assert sorted(tuple(r) for r in report.collect()) == [("a", 12, 1, 1, 0), ("c", 13, 1, 1, 1), ("d", 14, 1, 0, 1)]
    after = {r.id: r for r in read_chunk_store(spark, path).collect()}
    assert {i: (r.source_file, r.content) for i, r in after.items()} == {
        2: ("a", "Neuer Text."),
        3: ("a", "Aus einer Datei."),
        4: ("b", "Anderes Dokument."),
        6: ("c", "Ganz neu."),
        7: ("d", "Gemeinsam."),
    }
    kept = after[2]
    assert (kept.source_type, kept.chunk_index, kept.total_chunks, kept.category, kept.tags) == ("unknown", 0, 1, "netz", ["x"])
    assert (after[3].chunk_index, after[4].chunk_index) == (3, 3)
    assert len(after[6].embedding) == 1024
    assert [r.delivery_id for r in spark.read.parquet(refused).collect()] == [15]

    again = replace_documents(spark, raw, path, refused)
    assert {(r.chunks_removed, r.chunks_inserted) for r in again.collect()} == {(0, 0)}
    assert sorted(r.id for r in read_chunk_store(spark, path).collect()) == [2, 3, 4, 6, 7]
    assert spark.read.parquet(refused).count() == 1


def test_no_deliveries_change_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, spark.createDataFrame([stored(1, "a", "Text.")], CHUNK_SCHEMA), path)
    assert replace_documents(spark, spark.createDataFrame([], WEBHOOK_SCHEMA), path, f"{tmp_dir}/refused").count() == 0
    assert read_chunk_store(spark, path).count() == 1


def test_each_new_text_is_embedded_once(spark, tmp_dir):
    embedded = spark.sparkContext.accumulator(0)

    class CountingEmbedder(HashingEmbedder):
        def __call__(self, texts):
            embedded.add(len(texts))
            return super().__call__(texts)

    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, spark.createDataFrame([stored(1, "a", "Text 0.")], CHUNK_SCHEMA), path)
    raw = spark.createDataFrame([delivery(i, i, f"name {i}", f"Text {i}.") for i in range(20)], WEBHOOK_SCHEMA)
    report = replace_documents(spark, raw, path, f"{tmp_dir}/refused", CountingEmbedder, max_concurrency=2)
    assert sum(r.chunks_inserted for r in report.collect()) == 19
    assert embedded.value == 19
    assert all(len(r.embedding) == 1024 for r in read_chunk_store(spark, path).where("id > 1").collect())
