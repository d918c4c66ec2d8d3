"""Physical plans: filters reach the scan, top-k stays partial, no pairs are formed."""

from chunkhaus import jobs
from chunkhaus.functions.chunking import chunk_sentences
from chunkhaus.operators import search
from chunkhaus.plans import postings_table, store
from chunkhaus.sources.chunk_table import read_chunk_store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metadata_filter_is_pushed_and_columns_pruned(spark, data_root):
    plan = _plan(jobs.run_filter_metadata(spark, f"{data_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(category), IsNotNull(source_type), EqualTo(category,infrastruktur)" in plan
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_search_many_ranks_with_a_partial_group_limit(spark, data_root):
    plan = _plan(jobs.run_search_many_fulltext(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_vector_search_has_no_pair_join(spark, data_root):
    plan = _plan(jobs.run_search_many_hybrid(spark, f"{data_root}/sf0.01"))
    assert "MapInArrow" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_postings_lookup_joins_on_lexeme(spark, data_root, tmp_dir):
    tables = f"{data_root}/sf0.01"
    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, jobs.chunks_of(spark, tables), path)
    postings_table.rebuild(spark, path, f"{tmp_dir}/postings")
    df = search.search_many_fulltext(
        read_chunk_store(spark, path), jobs.requests_of(spark, tables), postings_path=f"{tmp_dir}/postings"
    )
    plan = _plan(df)
    assert "LeftSemi" in plan and "In(lexeme" not in plan


def test_file_deletion_reads_only_its_bucket(spark, data_root, tmp_dir):
    from pyspark.sql import functions as F

    from chunkhaus.sources.chunk_table import BUCKET_COL, read_chunk_table_with_bucket

    path = f"{tmp_dir}/chunks"
    store.create_table_from(spark, jobs.chunks_of(spark, f"{data_root}/sf0.01"), path)
    df = read_chunk_table_with_bucket(spark, path).where(F.col(BUCKET_COL).isin(["ab"]))
    assert "PartitionFilters: [isnotnull(bucket" in _plan(df) or "PartitionFilters: [bucket" in _plan(df)


def test_sentence_offsets_are_computed_once(spark):
    texts = spark.range(9).selectExpr("concat('Text ', id, '.') AS text")
    assert _plan(chunk_sentences(texts)).count("BatchEvalPython") == 1
