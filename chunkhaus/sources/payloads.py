"""Webhook bodies: JSON text plus metadata, parsed into typed columns.

Bodies are parsed once into a VARIANT; each field is taken only when it has the
declared JSON type, so a number never turns into a string and a comma-separated
tag string never turns into an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chunkhaus.schema import MAX_CATEGORY, MAX_SOURCE_FILE, MAX_SOURCE_TYPE

# A character that is not white space (Unicode-aware).
NON_BLANK = r"(?U)\S"


def _typed(path: str, sql_type: str, json_type: str) -> Column:
    return F.expr(
        f"CASE WHEN schema_of_variant(variant_get(_v, '{path}')) = '{json_type}' "
        f"THEN try_variant_get(_v, '{path}', '{sql_type}') END"
    )


def dedup_deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery_id: a replayed delivery repeats the whole row."""
    return raw.dropDuplicates(["delivery_id"])


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Typed content and metadata of each body, with ``valid`` and ``error``.

    ``raw`` has ``delivery_id, received_at, body``; other columns are kept.
    ``valid`` means the body is a JSON object whose content holds a non-blank
    string and whose ``metadata.source_file`` is a string.
    """
    # JSON allows a repeated key; Spark then keeps its last value if this is set.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Inside an array, text that follows the object is an error or a second element, unless it
    # closes the array; as a value of another object, it is an error then too.
    parsed = raw.withColumn("_all", F.expr("try_parse_json(concat('[', body, ']'))"))
    alone = F.expr("variant_get(_all, '$[1]') IS NULL AND try_parse_json(concat('{\"body\":', body, '}')) IS NOT NULL")
    parsed = parsed.withColumn("_v", F.when(alone & F.col("_all").isNotNull(), F.expr("try_parse_json(body)")))
    tags_schema = F.expr("schema_of_variant(variant_get(_v, '$.metadata.tags'))")
    st_schema = F.expr("schema_of_variant(variant_get(_v, '$.metadata.source_type'))")
    is_object = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    out = parsed.select(
        *[c for c in raw.columns],
        is_object.alias("_is_object"),
        _typed("$.content", "string", "STRING").alias("content"),
        _typed("$.metadata.source_file", "string", "STRING").alias("source_file"),
        F.when(st_schema == "STRING", F.expr("try_variant_get(_v, '$.metadata.source_type', 'string')"))
        .when(st_schema.isNull() | (st_schema == "VOID"), F.lit("unknown"))
        .alias("source_type"),
        _typed("$.metadata.category", "string", "STRING").alias("category"),
        F.when(
            tags_schema.isin("ARRAY<STRING>", "ARRAY<VOID>"),
            F.expr("try_variant_get(_v, '$.metadata.tags', 'array<string>')"),
        ).alias("tags"),
    )
    # One null makes an array of tags unusable, like any other element that is no string.
    out = out.withColumn("tags", F.when(F.forall("tags", lambda tag: tag.isNotNull()), F.col("tags")))
    error = (
        F.when(~F.col("_is_object"), F.lit("body is not a JSON object"))
        .when(F.col("content").isNull(), F.lit("content missing or not a string"))
        .when(~F.col("content").rlike(NON_BLANK), F.lit("content is blank"))
        .when(F.col("source_file").isNull(), F.lit("metadata.source_file missing or not a string"))
    )
    return out.withColumn("error", error).withColumn(
        "valid", F.col("error").isNull()
    ).drop("_is_object")


def storable_error(parsed: DataFrame) -> Column:
    """Why a parsed body cannot be stored, or NULL: parse errors and column limits."""
    return F.coalesce(
        F.col("error"),
        F.when(F.length("source_type") > MAX_SOURCE_TYPE, F.lit("source_type longer than 20")),
        F.when(F.length("source_file") > MAX_SOURCE_FILE, F.lit("source_file longer than 500")),
        F.when(F.length("category") > MAX_CATEGORY, F.lit("category longer than 100")),
    )


def quarantine_payloads(raw: DataFrame) -> DataFrame:
    """Deliveries that cannot be stored: ``delivery_id, received_at, body, reason``."""
    parsed = parse_payloads(dedup_deliveries(raw))
    return parsed.select(
        "delivery_id", "received_at", "body", storable_error(parsed).alias("reason")
    ).where(F.col("reason").isNotNull())


# DuckDB statements of the same results over a ``webhook_payloads`` view.
# Unicode white space as Java's (?U)\s sees it, for the blank-content rule.
_NON_BLANK_DUCKDB = r"[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_PARSED = f"""
SELECT delivery_id, received_at, body, obj,
  CASE WHEN json_type(j, '$.content') = 'VARCHAR' THEN json_extract_string(j, '$.content') END AS content,
  CASE WHEN json_type(j, '$.metadata.source_file') = 'VARCHAR'
       THEN json_extract_string(j, '$.metadata.source_file') END AS source_file,
  CASE WHEN NOT obj THEN 'unknown'
       WHEN json_type(j, '$.metadata.source_type') = 'VARCHAR'
       THEN json_extract_string(j, '$.metadata.source_type')
       WHEN coalesce(json_type(j, '$.metadata.source_type'), 'NULL') = 'NULL' THEN 'unknown' END AS source_type,
  CASE WHEN json_type(j, '$.metadata.category') = 'VARCHAR'
       THEN json_extract_string(j, '$.metadata.category') END AS category,
  CASE WHEN json_type(j, '$.metadata.tags') = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(j, '$.metadata.tags[*]'),
                                                  lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true)
       THEN json_extract_string(j, '$.metadata.tags[*]') END AS tags
FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj
      FROM (SELECT DISTINCT ON (delivery_id) delivery_id, received_at, body,
                   CASE WHEN json_valid(body) THEN body END AS j
            FROM webhook_payloads))
"""

_ERROR = f"""CASE WHEN NOT obj THEN 'body is not a JSON object'
     WHEN content IS NULL THEN 'content missing or not a string'
     WHEN NOT regexp_matches(content, '{_NON_BLANK_DUCKDB}') THEN 'content is blank'
     WHEN source_file IS NULL THEN 'metadata.source_file missing or not a string' END"""

PARSED_PAYLOADS_SQL = f"""
SELECT delivery_id, received_at, content, source_file, source_type, category, tags,
       err IS NULL AS valid, err AS error
FROM (SELECT *, {_ERROR} AS err FROM ({_PARSED}))
"""

UNSTORABLE_PAYLOADS_SQL = f"""
SELECT delivery_id, received_at, body, reason FROM (
  SELECT *, coalesce({_ERROR},
    CASE WHEN length(source_type) > 20 THEN 'source_type longer than 20' END,
    CASE WHEN length(source_file) > 500 THEN 'source_file longer than 500' END,
    CASE WHEN length(category) > 100 THEN 'category longer than 100' END) AS reason
  FROM ({_PARSED}))
WHERE reason IS NOT NULL
"""

# The non-blank string content of each distinct delivery, as the chunkers take it.
PAYLOAD_TEXTS_SQL = f"""
SELECT delivery_id, content AS text FROM ({_PARSED})
WHERE content IS NOT NULL AND regexp_matches(content, '{_NON_BLANK_DUCKDB}')
"""
