"""Tables derived from the chunk table, bucket by bucket.

Every write names its data files anew, so the names of a bucket's files tell its state.
They come from listing the chunk table, and are noted beside the derived table
(``<path>-states``) once its rows are in place. A refresh thus reads only the buckets that
changed since; one that stops midway is done again.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkhaus.session import fresh_folder, path_exists
from chunkhaus.sources.chunk_table import BUCKET_COL, in_order, read_chunk_table_with_bucket, replace_partitions

_STATES = f"{BUCKET_COL} string, files string, run long"


def bucket_states(spark: SparkSession, table_path: str) -> dict[str, str]:
    """A digest of the names of each bucket's data files."""
    files = defaultdict(list)
    for path in read_chunk_table_with_bucket(spark, table_path).inputFiles():
        _, folder, name = path.rsplit("/", 2)
        files[folder.partition("=")[2]].append(name)
    return {bucket: hashlib.sha256("\n".join(sorted(names)).encode()).hexdigest() for bucket, names in files.items()}


def _noted(spark: SparkSession, path: str) -> dict[str, tuple[str | None, int]]:
    """The state of each bucket that the derived table shows, and the run that noted it."""
    folder = f"{path}-states"
    if not path_exists(spark, folder):
        return {}
    newest = spark.read.schema(_STATES).parquet(folder).groupBy(BUCKET_COL).agg(F.max(F.struct("run", "files")).alias("last"))
    return {row[BUCKET_COL]: (row.last.files, row.last.run) for row in newest.collect()}


def _note(spark: SparkSession, path: str, states: dict[str, str], buckets: Iterable[str]) -> None:
    """Note the states of ``buckets``; one without a state is gone."""
    run = 1 + max((run for _, run in _noted(spark, path).values()), default=0)
    rows = [(bucket, states.get(bucket), run) for bucket in buckets]
    if rows:
        spark.createDataFrame(rows, _STATES).coalesce(1).write.mode("append").parquet(f"{path}-states")


def rebuild(spark: SparkSession, table_path: str, path: str, derive: Callable[[DataFrame], DataFrame], order: Sequence[str]) -> None:
    """Write the whole derived table; ``derive`` turns chunks with their bucket into its rows."""
    states, known = bucket_states(spark, table_path), _noted(spark, path)
    _note(spark, path, {}, known)
    rows = derive(read_chunk_table_with_bucket(spark, table_path))
    in_order(rows, *order).write.mode("overwrite").partitionBy(BUCKET_COL).parquet(path)
    _note(spark, path, states, states)


def refresh(
    spark: SparkSession, table_path: str, path: str, derive: Callable[[DataFrame], DataFrame], schema: T.StructType, order: Sequence[str]
) -> list[str]:
    """Derive the rows of all changed buckets anew; returns these buckets."""
    states = bucket_states(spark, table_path)
    known = {bucket: files for bucket, (files, _) in _noted(spark, path).items()}
    changed = sorted(bucket for bucket in states.keys() | known.keys() if states.get(bucket) != known.get(bucket))
    live = [bucket for bucket in changed if bucket in states]
    rows, filled = None, set()
    if live:
        work = fresh_folder(spark, "derived")
        derive(read_chunk_table_with_bucket(spark, table_path).where(F.col(BUCKET_COL).isin(live))).write.parquet(work)
        rows = spark.read.parquet(work)
        filled = {row[BUCKET_COL] for row in rows.select(BUCKET_COL).distinct().collect()}
        rows = in_order(rows, *order)
    # A bucket that never had rows has no folder to empty.
    emptied = [bucket for bucket in changed if bucket not in filled and known.get(bucket)]
    replace_partitions(spark, path, rows, emptied, schema)
    _note(spark, path, states, changed)
    return changed
