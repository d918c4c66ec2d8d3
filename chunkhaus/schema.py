"""Declared schemas and the chunk table's rules.

The chunk table is the only stored entity: file metadata is repeated on every
chunk, and a file exists only as the chunks that carry its ``file_hash``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Width of a stored embedding and the column limits of the chunk table.
EMBEDDING_DIM = 1024
MAX_SOURCE_FILE = 500
MAX_SOURCE_PATH = 1000
MAX_SOURCE_TYPE = 20
MAX_CATEGORY = 100

# Chunking and search defaults.
CHUNK_SIZE = 800
CHUNK_OVERLAP = 320
RESULT_LIMIT = 5
MIN_SIMILARITY = 0.3
VECTOR_WEIGHT = 0.7
RRF_K = 60
RRF_MISSING_RANK = 1000

# File types the ingest accepts, by lower-case extension.
INGEST_EXTENSIONS = ("pdf", "txt", "md", "docx")

# Prefixes put in front of a text before it is embedded.
DOCUMENT_PREFIX = "search_document: "
QUERY_PREFIX = "search_query: "

CHUNK_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("content", T.StringType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("file_hash", T.StringType()),
        T.StructField("chunk_index", T.IntegerType()),
        T.StructField("total_chunks", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_modified_at", T.TimestampNTZType()),
    ]
)
CHUNK_COLUMNS = [f.name for f in CHUNK_SCHEMA.fields]

# The binary listing of an inbox folder, as Spark's binaryFile source gives it.
INBOX_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

WEBHOOK_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

STAGED_SCHEMA = T.StructType(
    [T.StructField("staged_id", T.LongType()), T.StructField("batch_id", T.LongType())]
    + [f for f in CHUNK_SCHEMA.fields if f.name != "id"]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("search_text", T.StringType()),
        T.StructField("query_embedding", T.ArrayType(T.FloatType())),
        T.StructField("filter_category", T.StringType()),
        T.StructField("filter_source_type", T.StringType()),
    ]
)

DELETION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("file_hash", T.StringType()),
    ]
)

PAYLOAD_DELETION_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LEDGER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("file_hash", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("chunks_total", T.IntegerType()),
        T.StructField("chunks_inserted", T.IntegerType()),
        T.StructField("run", T.IntegerType()),
    ]
)

LEDGER_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("chunks_total", T.IntegerType()),
        T.StructField("chunks_inserted", T.IntegerType()),
    ]
)
