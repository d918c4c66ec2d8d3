"""The keys of the chunk table: which texts it holds, found without reading it.

A table at ``path`` has its keys beside it, in ``path-keys``: rows of content hash and
chunk id, dealt to PARTS folders by a hash and with Parquet Bloom filters. An insert reads
only the folders of its own hashes. Removals are rows too, with a negative sign, so no
change ever rewrites keys.

Every change of the table leaves an opening mark before it starts and a closing mark,
named after the highest id so far, when its keys are written. If a run stops in between,
the next insert finds the mark open and writes a new generation of keys from the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkhaus.sources.chunk_table import read_chunk_store

#: Folders that keys are dealt to.
PARTS = 64
#: So many hashes are looked up through the Bloom filters; more only by their folders.
FEW_HASHES = 10

_SCHEMA = "content_hash string, id long, sign int, part int"


def _part():
    return F.pmod(F.xxhash64("content_hash"), F.lit(PARTS)).cast("int").alias("part")


def _names(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def _mark(spark: SparkSession, file: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def _write(rows: DataFrame, folder: str, sign: int) -> None:
    keys = rows.select("content_hash", "id", F.lit(sign).alias("sign"), _part())
    keys = keys.repartitionByRange("part", "content_hash").sortWithinPartitions("part", "content_hash")
    filters = {"parquet.bloom.filter.enabled#content_hash": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
    keys.write.mode("append").partitionBy("part").options(**filters).parquet(folder)


def _generations(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(name) for name in _names(spark, f"{path}-keys"))


def _marks(spark: SparkSession, folder: str) -> tuple[set[str], dict[str, int]]:
    """The changes that were opened, and the highest id of those that were closed."""
    names = [name.split(".") for name in _names(spark, f"{folder}/_changes") if name.count(".") == 1]
    return {change for change, state in names if state == "open"}, {change: int(state) for change, state in names if state != "open"}


def _in_step(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """The newest generation's folder and the highest id, unless a change was left open."""
    numbers = _generations(spark, path)
    if not numbers:
        return None
    folder = f"{path}-keys/{numbers[-1]}"
    opened, closed = _marks(spark, folder)
    return (folder, max(closed.values())) if closed and opened <= closed.keys() else None


def current_keys(spark: SparkSession, path: str) -> tuple[str, int]:
    """The folder of the table's keys and the highest chunk id; writes them anew where they are missing or out of step."""
    found = _in_step(spark, path)
    if found:
        return found
    folder = f"{path}-keys/{max(_generations(spark, path), default=0) + 1}"
    table = read_chunk_store(spark, path)
    _write(table, folder, 1)
    highest = spark.read.schema(_SCHEMA).parquet(folder).agg(F.max("id")).first()[0] or 0
    _mark(spark, f"{folder}/_changes/all.{highest}")
    return folder, highest


def stored_among(spark: SparkSession, path: str, wanted: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """Those ``content_hash`` of ``wanted`` that the table holds, without the chunks ``gone`` (``content_hash``, ``id``)."""
    folder, _ = current_keys(spark, path)
    hashes = wanted.select("content_hash").where(F.col("content_hash").isNotNull()).distinct()
    ends = [F.min("content_hash").alias("least"), F.max("content_hash").alias("most")]
    parts = hashes.groupBy(_part()).agg(F.count("*").alias("n"), *ends).collect()
    keys = spark.read.schema(_SCHEMA).parquet(folder).where(F.col("part").isin([row.part for row in parts]))
    if sum(row.n for row in parts) <= FEW_HASHES and all(row.n <= 2 for row in parts):
        keys = keys.where(F.col("content_hash").isin(sorted({end for row in parts for end in (row.least, row.most)})))
    keys = keys.select("content_hash", "sign")
    if gone is not None:
        keys = keys.unionByName(gone.select("content_hash", F.lit(-1).alias("sign")))
    held = keys.join(hashes, "content_hash", "left_semi").groupBy("content_hash").agg(F.sum("sign").alias("held"))
    return held.where("held > 0").select("content_hash")


class Change:
    """Takes note of what one change adds to the table and removes from it."""

    def __init__(self, spark: SparkSession, keys: tuple[str, int] | None):
        self.spark, self.keys = spark, keys

    def added(self, rows: DataFrame) -> None:
        if self.keys:
            folder, highest = self.keys
            _write(rows, folder, 1)
            self.keys = folder, max(highest, rows.agg(F.max("id")).first()[0] or 0)

    def removed(self, rows: DataFrame) -> None:
        if self.keys:
            _write(rows, self.keys[0], -1)


@contextmanager
def changing(spark: SparkSession, path: str) -> Iterator[Change]:
    """Keep the keys in step with a change of the table; without keys there is nothing to keep."""
    change, name = Change(spark, _in_step(spark, path)), uuid.uuid4().hex
    if change.keys:
        _mark(spark, f"{change.keys[0]}/_changes/{name}.open")
    yield change
    if change.keys:
        folder, highest = change.keys
        _mark(spark, f"{folder}/_changes/{name}.{highest}")
