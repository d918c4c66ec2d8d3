"""Full-text analysis: tokens, German stop words, stems and positions.

Content is lower-cased and cut into maximal runs of Unicode letters and digits
on the JVM (``regexp_extract_all``). Tokens are numbered from 1; stop words are
dropped but keep their numbers; the remaining tokens are stemmed. The per-word
stemmer runs in an Arrow batch function over the token arrays, which is a
narrow step: no shuffle, one output row per (row, lexeme). The ``simple`` analysis
does not stem and needs no Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.functions.stemmer import stem_german
from chunkhaus.session import ensure_importable

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
LANGUAGES = ("german", "simple")

#: Texts whose tokens are Python objects at the same time.
TEXTS_AT_ONCE = 256

_STOP_WORDS: dict[str, frozenset[str]] = {}


def stop_words(spark: SparkSession, language: str = "german") -> frozenset[str]:
    """The Snowball stop list Spark ships for ``language`` (empty for 'simple')."""
    if language == "simple":
        return frozenset()
    if language not in _STOP_WORDS:
        from pyspark.ml.feature import StopWordsRemover

        _STOP_WORDS[language] = frozenset(StopWordsRemover.loadDefaultStopWords(language))
    return _STOP_WORDS[language]


def tokens(text: Column | str) -> Column:
    """Lower-case tokens of a text column, in order (an empty array for NULL)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def _lexemes_of(words: Sequence[str] | None, stop: frozenset[str], stem: bool):
    """(lexeme, positions) pairs of one token list, in first-occurrence order."""
    found: dict[str, list[int]] = {}
    if words is not None and len(words) > 0:
        for pos, tok in enumerate(words, start=1):
            if tok in stop:
                continue
            lex = stem_german(tok) if stem else tok
            if lex:
                found.setdefault(lex, []).append(pos)
    return found


def terms_of_tokens(texts: pa.Array, stop: frozenset[str], stem: bool) -> pa.Array:
    """The (lexeme, positions) pairs of each text's tokens, with few texts as Python objects at once."""
    parts = []
    for start in range(0, max(len(texts), 1), TEXTS_AT_ONCE):
        ends, lexemes, positions = [0], [], []
        for words in texts.slice(start, TEXTS_AT_ONCE).to_pylist():
            found = _lexemes_of(words, stop, stem)
            lexemes += found
            positions += found.values()
            ends.append(len(lexemes))
        pairs = [pa.array(lexemes, pa.string()), pa.array(positions, pa.list_(pa.int32()))]
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(pairs, names=["lexeme", "positions"])))
    return pa.concat_arrays(parts)


def _tokens_with_positions(words: Column) -> Column:
    """array<struct<lexeme, positions>> of an array of tokens: the runs of equal tokens once they are sorted."""
    numbered = F.array_sort(F.transform(words, lambda word, i: F.struct(word.alias("lexeme"), (i + 1).alias("position"))))

    def runs(ranked: Column) -> Column:
        new = F.filter(F.sequence(F.lit(0), F.size(ranked) - 1), lambda i: (i == 0) | (F.get(ranked, i)["lexeme"] != F.get(ranked, i - 1)["lexeme"]))
        return F.transform(F.array(new), lambda starts: F.transform(starts, lambda start, k: run(ranked, start, F.coalesce(F.get(starts, k + 1), F.size(ranked)))))[0]

    def run(ranked: Column, start: Column, end: Column) -> Column:
        return F.struct(F.get(ranked, start)["lexeme"].alias("lexeme"), F.slice(ranked, start + 1, end - start)["position"].alias("positions"))

    return F.transform(F.array(numbered), runs)[0]


_TERMS = T.ArrayType(
    T.StructType([T.StructField("lexeme", T.StringType()), T.StructField("positions", T.ArrayType(T.IntegerType()))])
)


def analyze(
    df: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    language: str = "german",
) -> DataFrame:
    """One row per (key, lexeme) with the ascending token positions of that lexeme.

    ``key_cols`` are carried through unchanged. Rows without lexemes give no rows.
    """
    return analyze_whole(df, key_cols, text_col, language).select(*key_cols, F.inline("terms"))


def analyze_whole(
    df: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    language: str = "german",
) -> DataFrame:
    """One row per text: its keys and ``terms``, an array of (lexeme, positions)."""
    if language not in LANGUAGES:
        raise ValueError(f"unsupported language {language!r}")
    keys = list(key_cols)
    if language == "simple":
        words = df.select(*keys, tokens(text_col).alias("_tokens")).where(F.size("_tokens") > 0)
        return words.select(*keys, _tokens_with_positions(F.col("_tokens")).alias("terms"))
    spark = df.sparkSession
    ensure_importable(spark)
    stop = stop_words(spark, language)
    stem = language == "german"
    src = df.select(*keys, tokens(text_col).alias("_tokens"))
    out_schema = T.StructType([*(src.schema[k] for k in keys), T.StructField("terms", _TERMS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (long.slice(i, TEXTS_AT_ONCE) for long in batches for i in range(0, long.num_rows, TEXTS_AT_ONCE)):
            terms = terms_of_tokens(batch.column(len(keys)), stop, stem)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], terms], names=[*keys, "terms"])

    return src.mapInArrow(run, out_schema)


def distinct_lexemes(
    df: DataFrame, key_cols: Sequence[str], text_col: str, language: str = "german"
) -> DataFrame:
    """One row per (key, lexeme) of a query text, with n_terms per key."""
    spark = df.sparkSession
    ensure_importable(spark)
    stop = stop_words(spark, language)
    stem = language == "german"
    keys = list(key_cols)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def lexeme_set(tok_series):
        import pandas as pd

        return pd.Series(
            [list(_lexemes_of(words, stop, stem)) for words in tok_series]
        )

    with_set = df.select(*keys, lexeme_set(tokens(text_col)).alias("_lex"))
    return with_set.select(
        *keys,
        F.explode("_lex").alias("lexeme"),
        F.size("_lex").alias("n_terms"),
    )


def has_lexeme(text: Column | str, spark: SparkSession, language: str = "german") -> Column:
    """True when the text holds at least one token that is not a stop word."""
    stop = sorted(stop_words(spark, language))
    toks = tokens(text)
    if not stop:
        return F.size(toks) > 0
    stop_arr = F.array(*[F.lit(w) for w in stop])
    return F.exists(toks, lambda t: ~F.array_contains(stop_arr, t))


# DuckDB statement of the 'simple' analysis over a ``chunk_store`` view.
SIMPLE_LEXEMES_SQL = r"""
WITH t AS (SELECT id, regexp_extract_all(lower(content), '[\p{L}\p{N}]+') AS toks FROM chunk_store),
p AS (SELECT id, unnest(toks) AS lexeme, unnest(range(1, len(toks) + 1)) AS pos FROM t)
SELECT id, lexeme, list(pos::INT ORDER BY pos) AS positions FROM p GROUP BY id, lexeme
"""
