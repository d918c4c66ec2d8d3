"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from chunkhaus.session import ensure_importable

#: Entries that a task's word memo may hold before it starts afresh.
MEMO_WORDS = 600_000
#: Bytes of text that a function handles at once.
SLICE_BYTES = 4 << 20


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``frame``, cut into slices of bounded text size."""
    ensure_importable(frame.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield function(part)

    return frame.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about SLICE_BYTES each; a longer row stands alone."""
    if not batch.num_rows:
        return
    rows = max(1, int(batch.num_rows * SLICE_BYTES / max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The column's strings, null as empty."""
    return [text or "" for text in batch.column(name).to_pylist()]


def raw_texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The column's strings as UTF-8, null as empty."""
    return [text or b"" for text in batch.column(name).cast(pa.binary()).to_pylist()]
