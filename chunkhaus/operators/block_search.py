"""Full-text search over score blocks: only blocks that can win are read.

The heads of the blocks give each query the blocks of chunks that may hold all its
lexemes, with a bound of their scores. The most promising ones are scored first. Their
results give a score that all others must reach, and of the rest only blocks whose bound
reaches it are read. Queries meet the heads inside the tasks, which send on each query's
most promising blocks and what is to be read of each block, never all pairs of both.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chunkhaus.functions.matching import match_questions, matched_lexemes
from chunkhaus.functions.scoring import NEAREST_PAIR, SCORE_DECIMALS, score_of_positions
from chunkhaus.operators.fulltext import analyze_query_text, match_lexemes, question_blocks
from chunkhaus.plans import score_blocks
from chunkhaus.schema import RESULT_LIMIT
from chunkhaus.session import checkpoint_root
from chunkhaus.sources.chunk_table import BUCKET_COL, read_chunk_table_with_bucket

HIT_COLUMNS = ["content", "source_file", "source_type", "category", "tags"]
#: Blocks of chunks that are scored first for each query.
FIRST_BLOCKS = 8
#: Heads whose lexemes are Python objects at the same time; each has those of up to 4096 chunks.
HEADS_AT_ONCE = 8
#: Queries with so few lexemes in all have them pushed to the scan.
PUSHED_LEXEMES = 100

_CHUNKS = [BUCKET_COL, "id_range"]


@cache
def _repeated_score(count: int) -> float:
    return score_of_positions([range(count)])


def _bound(most: list[list[int]]) -> float:
    """No chunk scores higher if it has each lexeme at most as often as ``most`` says.

    With several lexemes, every pair of their occurrences adds as much as neighbours do.
    """
    counts = [count for count, in most]
    if len(counts) == 1:
        return _repeated_score(counts[0]) + 10**-SCORE_DECIMALS
    pairs = (sum(counts) ** 2 - sum(n * n for n in counts)) / 2
    return 1 - (1 - NEAREST_PAIR) ** pairs + 10**-SCORE_DECIMALS


def _heads(blocks: DataFrame, query_lexemes: DataFrame) -> DataFrame:
    """One row for each block of chunks: an ``id``, and how often its chunks have the queries' lexemes at most.

    It has the form of an analysed chunk, so queries are compared with it in the same way.
    """
    asked = blocks.join(query_lexemes.select("lexeme").distinct(), "lexeme", "left_semi")
    terms = F.collect_list(F.struct("lexeme", F.array("most").alias("positions"))).alias("terms")
    heads = asked.select("lexeme", *_CHUNKS, "most").groupBy(*_CHUNKS).agg(terms)
    # Kept, so that the ids stay the same.
    return heads.select(F.monotonically_increasing_id().alias("id"), *_CHUNKS, F.lit(None).cast("string").alias("category"), "terms").checkpoint()


def _bounds(heads: DataFrame, query_lexemes: DataFrame, k: int | None) -> DataFrame:
    """(query_id, id, score) of the heads that hold all lexemes of a query; with ``k``, its k best of every task."""
    asked = question_blocks(query_lexemes.drop("filter_category"))
    return reduce(DataFrame.unionByName, (match_questions(heads, part, k, _bound, HEADS_AT_ONCE) for part in asked)).drop("n_terms")


def promising_blocks(blocks: DataFrame, query_lexemes: DataFrame) -> DataFrame:
    """(query_id, bucket, id_range, bound) of the blocks of chunks in which all lexemes of a query occur."""
    heads = _heads(blocks, query_lexemes)
    return _bounds(heads, query_lexemes, None).join(heads, "id").select("query_id", *_CHUNKS, F.col("score").alias("bound"))


def _scores(blocks: DataFrame, query_lexemes: DataFrame, chosen: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score, bucket): each query's k best matches, at least of its chosen blocks."""
    wanted = query_lexemes.select("query_id", "lexeme").join(chosen.select("query_id", *_CHUNKS), "query_id")
    return _scores_in(blocks, query_lexemes, wanted.select("lexeme", *_CHUNKS).distinct(), k)


def _scores_in(blocks: DataFrame, query_lexemes: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score, bucket): each query's k best matches in the wanted blocks.

    A block is read once, however many queries want it, and its entries meet chunk by chunk.
    """
    rows = blocks.join(wanted, ["lexeme", *_CHUNKS], "left_semi")
    entries = rows.select("lexeme", BUCKET_COL, F.inline("entries"))
    terms = entries.groupBy("id", "category", BUCKET_COL).agg(F.collect_list(F.struct("lexeme", "positions")).alias("terms"))
    best = _ranked(match_lexemes(terms, query_lexemes, k).drop("n_terms"), k).drop("position")
    return best.join(entries.select("id", BUCKET_COL).distinct(), "id")


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def search_blocks(spark: SparkSession, blocks_path: str, requests: DataFrame, result_limit: int, language: str = "german") -> DataFrame:
    """(query_id, id, score, bucket, position) of each request's best text matches."""
    checkpoint_root(spark)
    queries = analyze_query_text(requests, language, keys=("query_id", "filter_category"))
    lexemes = [row.lexeme for row in queries.select("lexeme").distinct().limit(PUSHED_LEXEMES + 1).collect()]
    parts = [row.part for row in queries.select(score_blocks.part_of().alias("part")).distinct().collect()]
    blocks = score_blocks.read(spark, blocks_path).where(F.col("part").isin(parts))
    if len(lexemes) <= PUSHED_LEXEMES:
        blocks = blocks.where(F.col("lexeme").isin(lexemes))
    heads = _heads(blocks, queries)
    promising = _ranked(_bounds(heads, queries, FIRST_BLOCKS), FIRST_BLOCKS).checkpoint()
    chosen = promising.select("query_id", "id").join(heads.select("id", *_CHUNKS), "id")
    first = _ranked(_scores(blocks, queries, chosen, result_limit), result_limit).checkpoint()
    # Only blocks below the last of the first ones are left to read; a query with fewer has had all of its blocks.
    most = promising.where(F.col("position") == FIRST_BLOCKS).select("query_id", F.col("score").alias("most"))
    least = first.where(F.col("position") == result_limit).select("query_id", F.col("score").alias("least"))
    unsettled = queries.drop("filter_category").join(most, "query_id").join(least, "query_id", "left").fillna(0.0, ["least"]).where("least <= most")
    later = reduce(DataFrame.unionByName, (matched_lexemes(heads, part, _bound, HEADS_AT_ONCE) for part in question_blocks(unsettled)))
    wanted = later.join(heads.select("id", *_CHUNKS), "id").select("lexeme", *_CHUNKS).distinct()
    rest = _scores_in(blocks, queries, wanted, result_limit)
    # Both may have found a chunk, as another query can have chosen its block.
    return _ranked(first.drop("position").unionByName(rest).dropDuplicates(["query_id", "id"]), result_limit)


def search_stored_fulltext(
    spark: SparkSession, table_path: str, blocks_path: str, requests: DataFrame, result_limit: int = RESULT_LIMIT, language: str = "german"
) -> DataFrame:
    """``search_many_fulltext`` over a stored chunk table and its score blocks; no chunk's text is analysed.

    Hits know their bucket, so Spark reads only the buckets that hold some.
    """
    hits = search_blocks(spark, blocks_path, requests, result_limit, language)
    chunks = read_chunk_table_with_bucket(spark, table_path).select("id", BUCKET_COL, *HIT_COLUMNS)
    # At most ``result_limit`` rows for each request.
    return hits.join(chunks, [BUCKET_COL, "id"]).select("query_id", "position", "id", *HIT_COLUMNS, F.col("score").alias("rank"))
