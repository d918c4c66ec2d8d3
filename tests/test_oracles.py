"""Each packaged job against a DuckDB statement of its result, on every scale."""

import pytest

from chunkhaus import jobs
from chunkhaus.functions import chunking, text
from chunkhaus.operators import files, filters, passages, search, staging, summary, versions
from chunkhaus.plans import store
from chunkhaus.sources import chunk_table, inbox, payloads

from compare import assert_same

CASES = {
    "read_chunk_store": (jobs.run_read_chunk_store, chunk_table.STORED_CHUNKS_SQL),
    "scan_inbox": (jobs.run_scan_inbox, inbox.PENDING_FILES_SQL),
    "fingerprint_files": (jobs.run_fingerprint_files, inbox.FILE_FINGERPRINTS_SQL),
    "parse_payloads": (jobs.run_parse_payloads, payloads.PARSED_PAYLOADS_SQL),
    "quarantine_payloads": (jobs.run_quarantine_payloads, payloads.UNSTORABLE_PAYLOADS_SQL),
    "chunk_fixed": (jobs.run_chunk_fixed, chunking.fixed_windows_sql(payloads.PAYLOAD_TEXTS_SQL)),
    "filter_metadata": (jobs.run_filter_metadata, filters.INFRASTRUKTUR_PDF_CHUNKS_SQL),
    "filter_tags_any": (jobs.run_filter_tags_any, filters.VPN_OR_BACKUP_TAGGED_SQL),
    "filter_tags_all": (jobs.run_filter_tags_all, filters.ANLEITUNG_AND_INTERN_TAGGED_SQL),
    "substring_search": (jobs.run_substring_search, filters.ERROR_CODE_CHUNKS_SQL),
    "missing_embeddings": (jobs.run_missing_embeddings, filters.UNUSABLE_EMBEDDINGS_SQL),
    "check_files_ingested": (jobs.run_check_files_ingested, files.FILES_INGESTED_SQL),
    "skip_ingested_files": (jobs.run_skip_ingested_files, files.NEW_FILE_FINGERPRINTS_SQL),
    "duplicate_file_groups": (jobs.run_duplicate_file_groups, files.SHARED_FINGERPRINTS_SQL),
    "edited_inbox_files": (jobs.run_edited_inbox_files, files.NEW_VERSIONS_OF_STORED_FILES_SQL),
    "ingest_summary": (jobs.run_ingest_summary, summary.CHUNK_TABLE_SUMMARY_SQL),
    "stale_file_versions": (jobs.run_stale_file_versions, versions.STORED_FILE_VERSIONS_SQL),
    "incomplete_files": (jobs.run_incomplete_files, versions.TRUNCATED_FILES_SQL),
    "chunk_index_gaps": (jobs.run_chunk_index_gaps, versions.MISSING_CHUNK_POSITIONS_SQL),
    "conform_staged_chunks": (jobs.run_conform_staged_chunks, staging.CONFORMED_STAGED_SQL),
    "delete_payload_chunks": (jobs.run_delete_payload_chunks, store.PAYLOAD_DELETIONS_SQL),
    "rebuild_file_texts": (jobs.run_rebuild_file_texts, passages.REBUILT_FILE_TEXTS_SQL),
    "dedup_staged_chunks": (jobs.run_dedup_staged_chunks, staging.NEW_STAGED_HASHES_SQL),
    "cross_file_duplicate_chunks": (jobs.run_cross_file_duplicate_chunks, staging.STORED_UNDER_OTHER_FILE_SQL),
    "analyze_text_simple": (jobs.run_analyze_text_simple, text.SIMPLE_LEXEMES_SQL),
    "search_many_semantic": (jobs.run_search_many_semantic, search.BEST_SIMILAR_CHUNKS_PER_REQUEST_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables = f"{data_root}/{scale}"
    assert_same(job(spark, tables), tables, sql)
