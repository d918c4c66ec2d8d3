"""Edge cases of the searches and of an empty chunk table."""

import datetime as dt

from chunkhaus.operators import files, search, summary
from chunkhaus.plans import store
from chunkhaus.schema import CHUNK_SCHEMA
from chunkhaus.sources.chunk_table import read_chunk_store

NOW = dt.datetime(2026, 1, 1)


def _vec(*head, dim=1024):
    return [float(x) for x in head] + [0.0] * (dim - len(head))


def _chunks(spark):
    rows = [
        (1, "Netzwerk eins", "h1", _vec(3, 4), "a.txt", None, "txt", "f1", 0, 1, "it", ["vpn"], NOW, None),
        (2, "Netzwerk zwei", "h2", _vec(1, 0), "b.txt", None, "pdf", "f2", 0, 1, "it", None, NOW, None),
        (3, "Netzwerk drei", "h3", _vec(0), "c.txt", None, "txt", "f3", 0, 1, "it", [], NOW, None),
        (4, "Netzwerk vier", "h4", None, "d.txt", None, "txt", "f4", 0, 1, None, None, NOW, None),
        (5, "Netzwerk fünf", "h5", _vec(1, dim=768), "e.txt", None, "txt", "f5", 0, 1, "it", None, NOW, None),
        (6, "nur Text", "h6", _vec(0, 1), "f.txt", None, "txt", "f6", 0, 1, "ops", None, NOW, None),
    ]
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def test_threshold_is_inclusive_and_unusable_vectors_never_match(spark):
    res = search.semantic_search(_chunks(spark), _vec(1), min_similarity=0.6).collect()
    assert [(r.id, r.similarity) for r in res] == [(2, 1.0), (1, 0.6)]


def test_zero_query_and_null_threshold_give_nothing(spark):
    chunks = _chunks(spark)
    assert search.semantic_search(chunks, _vec(0)).count() == 0
    assert search.semantic_search(chunks, _vec(1), min_similarity=None).count() == 0
    assert search.similar_chunks(chunks, _vec(0)).count() == 0


def test_null_limit_means_no_limit_and_filters_apply(spark):
    chunks = _chunks(spark)
    assert search.semantic_search(chunks, _vec(1, 1), result_limit=None, min_similarity=0.0).count() == 3
    only_pdf = search.semantic_search(chunks, _vec(1, 1), min_similarity=0.0, filter_source_type="pdf")
    assert [r.id for r in only_pdf.collect()] == [2]


def test_unembedded_chunks_are_still_text_hits(spark):
    res = search.fulltext_search(_chunks(spark), "Netzwerke", result_limit=None).collect()
    assert sorted(r.id for r in res) == [1, 2, 3, 4, 5]
    assert search.fulltext_search(_chunks(spark), "der die das").count() == 0


def test_hybrid_reports_zero_similarity_outside_the_vector_list(spark):
    res = search.hybrid_search(_chunks(spark), _vec(1), "Netzwerk", result_limit=2).collect()
    assert [r.id for r in res] == [2, 1]
    assert all(r.text_rank > 0 for r in res)
    text_only = search.hybrid_search(_chunks(spark), _vec(1), "Netzwerk", result_limit=6, vector_weight=0.0)
    by_id = {r.id: r for r in text_only.collect()}
    assert by_id[4].vector_similarity == 0.0 and by_id[4].text_rank > 0


def test_empty_table(spark, tmp_dir):
    empty = read_chunk_store(spark, f"{tmp_dir}/nothing-here")
    assert empty.count() == 0 and empty.schema == CHUNK_SCHEMA
    assert tuple(summary.ingest_summary(empty).first()) == (0, 0, None, None)
    assert tuple(files.check_file_ingested(empty, "abc").first()) == (False, 0, None)
    assert store.delete_file_chunks(spark, f"{tmp_dir}/nothing-here", "abc").first().deleted_count == 0


def test_file_hash_of_known_bytes(spark):
    listing = spark.createDataFrame([("file:///x/a.txt", NOW, 3, bytearray(b"abc"))], "path string, modification_time timestamp_ntz, length bigint, content binary")
    from chunkhaus.sources.inbox import fingerprint_files

    assert fingerprint_files(listing).first().file_hash.startswith("ba7816bf8f01cfea")
