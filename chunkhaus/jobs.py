"""Ready-made jobs over a folder of Parquet tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding
``chunk_store.parquet``, ``inbox_files.parquet``, ``webhook_payloads.parquet``,
``staged_chunks.parquet``, ``search_requests.parquet``, ``file_deletions.parquet``
and ``payload_deletions.parquet``, and returns the job's result as a DataFrame.
Jobs that change the chunk table first copy it into a new table under the
session's ``spark.checkpoint.dir`` and work on that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chunkhaus.functions.text import has_lexeme
from chunkhaus.functions.vectors import usable_vector
from chunkhaus.functions import chunking, embedding
from chunkhaus.operators import ann, block_search, coverage, files, filters, fulltext, layout, passages, pattern_search, requests, search, staging, summary, versions
from chunkhaus.plans import documents, ingest, letter_triples, postings_table, score_blocks, sql_functions, store
from chunkhaus.schema import (
    DELETION_SCHEMA,
    EMBEDDING_DIM,
    PAYLOAD_DELETION_SCHEMA,
    REQUEST_SCHEMA,
    STAGED_SCHEMA,
    WEBHOOK_SCHEMA,
)
from chunkhaus.session import fresh_folder
from chunkhaus.sources import extract, inbox, payloads
from chunkhaus.sources.chunk_table import read_chunk_store
from chunkhaus.streaming import ingest as stream_ingest
from chunkhaus.streaming import search as stream_search

HOT_FILE = "handbuch/Betriebshandbuch gesamt.pdf"


def _path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def _glob(tables: str, name: str) -> str:
    """A file pattern for a table, as a file stream source needs."""
    return f"{tables.rstrip('/')}/{name}.parquet*"


def chunks_of(spark: SparkSession, tables: str) -> DataFrame:
    return read_chunk_store(spark, _path(tables, "chunk_store"))


def listing_of(spark: SparkSession, tables: str) -> DataFrame:
    return inbox.read_inbox_listing(spark, _path(tables, "inbox_files"))


def webhooks_of(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(WEBHOOK_SCHEMA).parquet(_path(tables, "webhook_payloads"))


def staged_of(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(_path(tables, "staged_chunks"))


def requests_of(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(_path(tables, "search_requests"))


def deletions_of(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(DELETION_SCHEMA).parquet(_path(tables, "file_deletions"))


def sample_request(spark: SparkSession, tables: str, need_vector: bool, need_text: bool):
    """The usable request with the smallest query_id; without one, a request that finds nothing."""
    req = requests_of(spark, tables)
    cond = F.lit(True)
    if need_vector:
        cond = cond & F.coalesce(usable_vector("query_embedding"), F.lit(False))
    if need_text:
        cond = cond & F.coalesce(has_lexeme("search_text", spark), F.lit(False))
    found = req.where(cond).orderBy("query_id").select("query_embedding", "search_text").first()
    return found or Row(query_embedding=[0.0] * EMBEDDING_DIM, search_text=None)


# Reads and scans -------------------------------------------------------------


def run_read_chunk_store(spark: SparkSession, tables: str) -> DataFrame:
    return chunks_of(spark, tables)


def run_scan_inbox(spark: SparkSession, tables: str) -> DataFrame:
    return inbox.scan_inbox(listing_of(spark, tables))


def run_fingerprint_files(spark: SparkSession, tables: str) -> DataFrame:
    return inbox.fingerprint_files(listing_of(spark, tables))


def run_parse_payloads(spark: SparkSession, tables: str) -> DataFrame:
    parsed = payloads.parse_payloads(payloads.dedup_deliveries(webhooks_of(spark, tables)))
    return parsed.select(
        "delivery_id", "received_at", "content", "source_file", "source_type",
        "category", "tags", "valid", "error",
    )


def run_quarantine_payloads(spark: SparkSession, tables: str) -> DataFrame:
    return payloads.quarantine_payloads(webhooks_of(spark, tables))


# Filters ---------------------------------------------------------------------


def run_filter_metadata(spark: SparkSession, tables: str) -> DataFrame:
    res = filters.filter_metadata(chunks_of(spark, tables), category="infrastruktur", source_type="pdf")
    return res.select("id", "source_file", "source_type", "category", "file_hash", "chunk_index")


def run_filter_tags_any(spark: SparkSession, tables: str) -> DataFrame:
    return filters.filter_tags_any(chunks_of(spark, tables), ["vpn", "backup"]).select("id", "tags")


def run_filter_tags_all(spark: SparkSession, tables: str) -> DataFrame:
    return filters.filter_tags_all(chunks_of(spark, tables), ["anleitung", "intern"]).select("id", "tags")


def run_substring_search(spark: SparkSession, tables: str) -> DataFrame:
    res = filters.substring_search(chunks_of(spark, tables), "%ERR-0%")
    return res.select("id", "source_file", "chunk_index")


def run_missing_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    return filters.missing_embeddings(chunks_of(spark, tables))


# File checks -----------------------------------------------------------------


def run_check_files_ingested(spark: SparkSession, tables: str) -> DataFrame:
    return files.check_files_ingested(listing_of(spark, tables), chunks_of(spark, tables))


def run_skip_ingested_files(spark: SparkSession, tables: str) -> DataFrame:
    return files.skip_ingested_files(listing_of(spark, tables), chunks_of(spark, tables))


def run_duplicate_file_groups(spark: SparkSession, tables: str) -> DataFrame:
    return files.duplicate_file_groups(listing_of(spark, tables), chunks_of(spark, tables))


def run_edited_inbox_files(spark: SparkSession, tables: str) -> DataFrame:
    return files.edited_inbox_files(listing_of(spark, tables), chunks_of(spark, tables))


# Stored files ----------------------------------------------------------------


def run_ingest_summary(spark: SparkSession, tables: str) -> DataFrame:
    return summary.ingest_summary(chunks_of(spark, tables))


def run_stale_file_versions(spark: SparkSession, tables: str) -> DataFrame:
    return versions.stale_file_versions(chunks_of(spark, tables))


def run_incomplete_files(spark: SparkSession, tables: str) -> DataFrame:
    return versions.incomplete_files(chunks_of(spark, tables))


def run_rebuild_file_texts(spark: SparkSession, tables: str) -> DataFrame:
    return passages.rebuild_file_texts(chunks_of(spark, tables))


def run_chunk_store_layout_check(spark: SparkSession, tables: str) -> DataFrame:
    """The layout of a chunk table after a staging batch was appended to it."""
    path = working_table(spark, tables)
    store.store_staged_chunks(spark, staged_of(spark, tables), path, fresh_folder(spark, "rejected"))
    return layout.chunk_table_layout(spark, path)


def run_chunk_index_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return versions.chunk_index_gaps(chunks_of(spark, tables))


# Staging ---------------------------------------------------------------------


def run_dedup_staged_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return staging.dedup_staged_chunks(staged_of(spark, tables), chunks_of(spark, tables))


def run_cross_file_duplicate_chunks(spark: SparkSession, tables: str) -> DataFrame:
    return staging.cross_file_duplicate_chunks(staged_of(spark, tables), chunks_of(spark, tables))


# Text analysis and search ----------------------------------------------------


def run_analyze_text_german(spark: SparkSession, tables: str) -> DataFrame:
    return fulltext.analyze_text(chunks_of(spark, tables), "german")


def run_analyze_text_simple(spark: SparkSession, tables: str) -> DataFrame:
    return fulltext.analyze_text(chunks_of(spark, tables), "simple")


def run_analyze_query_text(spark: SparkSession, tables: str) -> DataFrame:
    res = fulltext.analyze_query_text(requests_of(spark, tables))
    return res.select("query_id", "lexeme", F.col("n_terms").cast("int").alias("n_terms"))


def run_validate_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    return requests.validate_search_requests(requests_of(spark, tables))


def run_score_text_many(spark: SparkSession, tables: str) -> DataFrame:
    return fulltext.score_text_many(chunks_of(spark, tables), requests_of(spark, tables))


def run_match_text(spark: SparkSession, tables: str) -> DataFrame:
    row = sample_request(spark, tables, need_vector=False, need_text=True)
    return search.match_text(chunks_of(spark, tables), row.search_text)


def run_fulltext_search(spark: SparkSession, tables: str) -> DataFrame:
    row = sample_request(spark, tables, need_vector=False, need_text=True)
    return search.fulltext_search(chunks_of(spark, tables), row.search_text)


def run_similar_chunks(spark: SparkSession, tables: str) -> DataFrame:
    row = sample_request(spark, tables, need_vector=True, need_text=False)
    return search.similar_chunks(chunks_of(spark, tables), row.query_embedding)


def run_semantic_search(spark: SparkSession, tables: str) -> DataFrame:
    row = sample_request(spark, tables, need_vector=True, need_text=False)
    return search.semantic_search(chunks_of(spark, tables), row.query_embedding)


def run_hybrid_search(spark: SparkSession, tables: str) -> DataFrame:
    row = sample_request(spark, tables, need_vector=True, need_text=False)
    return search.hybrid_search(chunks_of(spark, tables), row.query_embedding, row.search_text)


def run_search_many_semantic(spark: SparkSession, tables: str) -> DataFrame:
    return search.search_many_semantic(chunks_of(spark, tables), requests_of(spark, tables))


def run_search_many_fulltext(spark: SparkSession, tables: str) -> DataFrame:
    return search.search_many_fulltext(chunks_of(spark, tables), requests_of(spark, tables))


def run_search_many_hybrid(spark: SparkSession, tables: str) -> DataFrame:
    return search.search_many_hybrid(chunks_of(spark, tables), requests_of(spark, tables))


def run_build_answer_contexts(spark: SparkSession, tables: str) -> DataFrame:
    """Passages for a language model: each request's hybrid hits with their neighbours."""
    chunks = chunks_of(spark, tables)
    return passages.answer_contexts(search.search_many_hybrid(chunks, requests_of(spark, tables)), chunks)


# Chunking and embedding ------------------------------------------------------


def payload_texts(spark: SparkSession, tables: str) -> DataFrame:
    """One text per delivery whose body carries non-blank string content."""
    parsed = payloads.parse_payloads(payloads.dedup_deliveries(webhooks_of(spark, tables)))
    return parsed.where(F.col("content").rlike(payloads.NON_BLANK)).select(
        "delivery_id", F.col("content").alias("text")
    )


def run_chunk_fixed(spark: SparkSession, tables: str) -> DataFrame:
    chunks = chunking.with_content_hash(chunking.chunk_fixed(payload_texts(spark, tables)))
    return chunks.select("delivery_id", "chunk_index", "total_chunks", "chunk_offset", "content", "content_hash")


def run_chunk_sentences(spark: SparkSession, tables: str) -> DataFrame:
    chunks = chunking.with_content_hash(chunking.chunk_sentences(payload_texts(spark, tables)))
    return chunks.select("delivery_id", "chunk_index", "total_chunks", "chunk_offset", "content", "content_hash")


def run_embed_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each distinct sentence chunk of the webhook texts once."""
    chunks = run_chunk_sentences(spark, tables).select("content_hash", "content").dropDuplicates(["content_hash"])
    return embedding.embed_chunks(chunks, max_concurrency=spark.sparkContext.defaultParallelism).select(
        "content_hash", "embedding"
    )


def run_embed_queries(spark: SparkSession, tables: str) -> DataFrame:
    req = requests_of(spark, tables).where(has_lexeme("search_text", spark))
    return embedding.embed_queries(req, max_concurrency=spark.sparkContext.defaultParallelism).select(
        "query_id", "query_embedding"
    )


def run_search_text_only_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Requests with text but no usable vector: embed the text, then hybrid search."""
    req = requests_of(spark, tables)
    text_only = req.where(
        ~F.coalesce(usable_vector("query_embedding"), F.lit(False))
        & F.coalesce(has_lexeme("search_text", spark), F.lit(False))
    )
    embedded = embedding.embed_queries(text_only.drop("query_embedding"))
    return search.search_many_hybrid(chunks_of(spark, tables), embedded)


# Extraction ------------------------------------------------------------------


def run_extract_text(spark: SparkSession, tables: str) -> DataFrame:
    return extract.extract_text(listing_of(spark, tables))


def run_extract_pdf_text(spark: SparkSession, tables: str) -> DataFrame:
    return extract.extract_pdf(listing_of(spark, tables), partitions=spark.sparkContext.defaultParallelism)


# Jobs that change the chunk table ------------------------------------------------


def working_table(spark: SparkSession, tables: str) -> str:
    """A new chunk table under the checkpoint folder, holding chunk_store's rows."""
    path = fresh_folder(spark, "chunk-table")
    store.create_table_from(spark, chunks_of(spark, tables), path)
    return path


def run_store_staged_chunks(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    store.store_staged_chunks(spark, staged_of(spark, tables), path, fresh_folder(spark, "rejected"))
    res = read_chunk_store(spark, path)
    return res.select("content_hash", *[c for c in res.columns if c != "content_hash"])


def run_conform_staged_chunks(spark: SparkSession, tables: str) -> DataFrame:
    conformed = staging.conform_chunks(staged_of(spark, tables))
    conformed.where(~F.col("valid")).write.parquet(fresh_folder(spark, "rejected"))
    return conformed.select("staged_id", "batch_id", "valid", "source_type", "chunk_index", "reason")


def run_delete_file_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Delete the smallest stored version hash of the largest stored file name."""
    path = working_table(spark, tables)
    chunks = read_chunk_store(spark, path)
    row = (
        chunks.where((F.col("source_file") == HOT_FILE) & F.col("file_hash").isNotNull())
        .agg(F.min("file_hash").alias("h"))
        .first()
    )
    target = row.h if row else None
    return store.delete_file_chunks(spark, path, target)


def run_apply_file_deletions(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    postings = fresh_folder(spark, "postings")
    postings_table.rebuild(spark, path, postings)
    result = store.apply_file_deletions(spark, deletions_of(spark, tables), path)
    result.write.parquet(fresh_folder(spark, "deletions"))
    postings_table.refresh(spark, path, postings)
    return result


def run_delete_payload_chunks(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    postings = fresh_folder(spark, "postings")
    postings_table.rebuild(spark, path, postings)
    requests = spark.read.schema(PAYLOAD_DELETION_SCHEMA).parquet(_path(tables, "payload_deletions"))
    result = store.apply_payload_deletions(spark, requests, path)
    postings_table.refresh(spark, path, postings)
    return result


def run_purge_stale_versions(spark: SparkSession, tables: str) -> DataFrame:
    return store.purge_stale_versions(spark, working_table(spark, tables))


def run_backfill_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    return store.backfill_embeddings(spark, path, max_concurrency=spark.sparkContext.defaultParallelism)


def run_build_postings(spark: SparkSession, tables: str) -> DataFrame:
    out = fresh_folder(spark, "postings")
    fulltext.postings_rows(chunks_of(spark, tables)).write.parquet(out)
    return fulltext.build_postings(spark.read.parquet(out))


def run_refresh_postings(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    postings = fresh_folder(spark, "postings")
    postings_table.rebuild(spark, path, postings)
    store.store_staged_chunks(spark, staged_of(spark, tables), path, fresh_folder(spark, "rejected"))
    store.apply_file_deletions(spark, deletions_of(spark, tables), path).write.parquet(
        fresh_folder(spark, "deletions")
    )
    postings_table.refresh(spark, path, postings)
    return postings_table.read(spark, postings).select("lexeme", "content_hash", "positions")


def run_ingest_inbox_files(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    ledger = fresh_folder(spark, "ledger")
    ingest.ingest_files(spark, listing_of(spark, tables), path, ledger)
    return ingest.read_file_ledger(spark, ledger).drop("run")


def run_current_file_states(spark: SparkSession, tables: str) -> DataFrame:
    """Every inbox file's state after an ingest, the deletion of all Markdown files, and a second ingest."""
    path, ledger = working_table(spark, tables), fresh_folder(spark, "ledger")
    listing = listing_of(spark, tables)
    ingest.ingest_files(spark, listing, path, ledger)
    markdown = inbox.fingerprint_files(listing.where(inbox.eligible(listing) & (inbox.extension(inbox.file_name(F.col("path"))) == "md")))
    store.remove_rows(spark, path, markdown.select("file_hash").distinct())
    ingest.ingest_files(spark, listing, path, ledger)
    return ingest.current_file_states(spark, listing, path, ledger)


def run_reingest_inbox_files(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the stored files that lie in the inbox again."""
    ledger = ingest.reingest_files(
        spark, listing_of(spark, tables), working_table(spark, tables), fresh_folder(spark, "ledger"),
        max_concurrency=spark.sparkContext.defaultParallelism,
    )
    return ledger.drop("source_path", "error")


def run_ingest_webhook_payloads(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    ledger = fresh_folder(spark, "ledger")
    ingest.ingest_payloads(
        spark, webhooks_of(spark, tables), path, ledger, fresh_folder(spark, "quarantine")
    )
    return spark.read.parquet(ledger)


def run_replace_webhook_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Store the newest text sent under each name in place of the earlier ones."""
    return documents.replace_documents(
        spark, webhooks_of(spark, tables), working_table(spark, tables), fresh_folder(spark, "quarantine"),
        max_concurrency=spark.sparkContext.defaultParallelism,
    )


# Approximate search ------------------------------------------------------------

ANN_CELLS = 32


def run_ann_build_cells(spark: SparkSession, tables: str) -> DataFrame:
    base = fresh_folder(spark, "ann")
    return ann.build_cells(spark, chunks_of(spark, tables), ANN_CELLS, f"{base}/cells", f"{base}/centroids")


def run_ann_refresh_cells(spark: SparkSession, tables: str) -> DataFrame:
    """The cells of a chunk table after a staging batch was stored and deletion requests were applied."""
    path, base = working_table(spark, tables), fresh_folder(spark, "ann")
    ann.build_cells(spark, read_chunk_store(spark, path), ANN_CELLS, f"{base}/cells", f"{base}/centroids")
    store.store_staged_chunks(spark, staged_of(spark, tables), path, fresh_folder(spark, "rejected"))
    store.apply_file_deletions(spark, deletions_of(spark, tables), path)
    return ann.refresh_cells(spark, read_chunk_store(spark, path), f"{base}/cells", f"{base}/centroids")


def run_ann_search_many(spark: SparkSession, tables: str) -> DataFrame:
    base = fresh_folder(spark, "ann")
    ann.build_cells(spark, chunks_of(spark, tables), ANN_CELLS, f"{base}/cells", f"{base}/centroids")
    return ann.ann_search_many(spark, requests_of(spark, tables), f"{base}/cells", f"{base}/centroids")


# Streams -----------------------------------------------------------------------


def run_stream_ingest_inbox(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    ledger = fresh_folder(spark, "ledger")
    source = stream_ingest.read_listing_stream(spark, _glob(tables, "inbox_files"))
    q = stream_ingest.stream_ingest_files(spark, source, path, ledger, fresh_folder(spark, "stream"))
    q.awaitTermination()
    return ingest.read_file_ledger(spark, ledger).drop("run")


def run_stream_ingest_payloads(spark: SparkSession, tables: str) -> DataFrame:
    path = working_table(spark, tables)
    ledger = fresh_folder(spark, "ledger")
    source = stream_ingest.read_webhook_stream(spark, _glob(tables, "webhook_payloads"))
    q = stream_ingest.stream_ingest_payloads(
        spark, source, path, ledger, fresh_folder(spark, "quarantine"), fresh_folder(spark, "stream")
    )
    q.awaitTermination()
    return spark.read.parquet(ledger)


def run_stream_search_requests(spark: SparkSession, tables: str) -> DataFrame:
    results = fresh_folder(spark, "answers")
    source = stream_search.read_request_stream(spark, _glob(tables, "search_requests"))
    q = stream_search.stream_search_requests(
        spark, source, working_table(spark, tables), results, fresh_folder(spark, "stream")
    )
    q.awaitTermination()
    return spark.read.parquet(results)


# SQL ---------------------------------------------------------------------------


def run_sql_search_functions(spark: SparkSession, tables: str) -> DataFrame:
    """Register the SQL table functions and call each with a stored request.

    Returns one row per function call: the function name and its row count.
    """
    chunks_of(spark, tables).createOrReplaceTempView("document_chunks")
    sql_functions.register_sql_functions(spark, "document_chunks")
    vec_row = sample_request(spark, tables, need_vector=True, need_text=False)
    text_row = sample_request(spark, tables, need_vector=False, need_text=True)
    spark.createDataFrame(
        [(vec_row.query_embedding, vec_row.search_text, text_row.search_text)],
        "v array<float>, vt string, t string",
    ).createOrReplaceTempView("sample_request")
    calls = {
        "semantic_search": "SELECT * FROM semantic_search((SELECT v FROM sample_request))",
        "fulltext_search": "SELECT * FROM fulltext_search((SELECT t FROM sample_request), result_limit => 5)",
        "hybrid_search": "SELECT * FROM hybrid_search((SELECT v FROM sample_request), "
        "(SELECT vt FROM sample_request))",
        "check_file_ingested": "SELECT * FROM check_file_ingested((SELECT min(file_hash) FROM document_chunks))",
        "get_ingest_summary": "SELECT * FROM get_ingest_summary()",
    }
    parts = [
        spark.sql(sql).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("function"), "rows")
        for name, sql in calls.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reports -----------------------------------------------------------------------


def run_search_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return coverage.search_coverage(chunks_of(spark, tables), requests_of(spark, tables))


def run_search_many_fulltext_postings(spark: SparkSession, tables: str) -> DataFrame:
    """search_many_fulltext answered from score blocks built from chunk_store.

    The blocks are written once; the search then reads only its requests' lexemes, and of
    these only the blocks whose chunks can be among the best.
    """
    path = working_table(spark, tables)
    postings, blocks = fresh_folder(spark, "postings"), fresh_folder(spark, "blocks")
    postings_table.rebuild(spark, path, postings)
    score_blocks.refresh(spark, postings, blocks)
    return block_search.search_stored_fulltext(spark, path, blocks, requests_of(spark, tables))


def run_substring_search_stored(spark: SparkSession, tables: str) -> DataFrame:
    """substring_search over a stored table, reading only blocks that hold the pattern's letter triples."""
    path, triples = working_table(spark, tables), fresh_folder(spark, "triples")
    letter_triples.refresh(spark, path, triples)
    return pattern_search.search_stored_substring(spark, path, triples, "%ERR-0%").select("id", "source_file", "chunk_index")
