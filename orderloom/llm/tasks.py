"""Helpers for running Python functions over Arrow batches in size-bounded chunks.

A chunk includes the row that reaches the size limit, so a task holds at most one chunk plus one text of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.llm.corpus import text_or_empty
from orderloom.session import apply_defaults

T = TypeVar("T")
Rows = Iterator[tuple]

# Sized so that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 18
_BATCH_BYTES = 1 << 22
_VALUE_BYTES = 32
# Lower the 64 MB default, because the executor and its Python worker each keep several copies of a batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

_SLICE_CELLS = 1 << 15
_TASKS_PER_SUBTOTAL = 1024


def chunked(
    items: Iterable[T], limit: int = CHUNK_BYTES, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive items into lists, yielding each as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += max(size_fn(item), 1)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def row_bytes(row: tuple) -> int:
    """Estimate the in-memory size of a row in bytes."""
    return sum(
        len(value) for value in row if isinstance(value, (bytes, str))
    ) + _VALUE_BYTES * len(row)


def map_rows(
    df: DataFrame, transform: Callable[[Rows], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition as tuples through ``transform``, which must produce tuples matching ``schema_ddl``."""
    apply_defaults(df.sparkSession, _ARROW_BATCH_CONF)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (part for batch in batches for part in _slice_batch(batch))
        input_rows = (
            row
            for part in slices
            for row in zip(*(column.to_pylist() for column in part.columns))
        )
        for chunk in chunked(transform(input_rows), _BATCH_BYTES, row_bytes):
            yield _to_record_batch(list(zip(*chunk)), schema)

    return df.mapInArrow(map_batches, schema_ddl)


def apply_text_udf(
    func: Callable[[list[bytes]], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column from ``text``. ``func`` takes UTF-8 encoded texts and returns one sequence per field."""
    apply_defaults(SparkSession.active(), _ARROW_BATCH_CONF)
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        chunks = chunked((text.as_py() for text in texts), chunk_bytes)
        table = pa.Table.from_batches(
            [_to_record_batch(func(chunk), schema) for chunk in chunks], schema
        )
        return pa.StructArray.from_arrays(
            [column.combine_chunks() for column in table.columns], fields=list(schema)
        )

    return text_udf(text_or_empty().cast("binary"))


def aggregate_cell_counts(
    documents: DataFrame,
    size: int,
    index_fn: Callable[[list[bytes]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Build a fixed-size histogram of the cell indices that ``index_fn`` produces across all texts.

    Each task builds a partial histogram. These are summed slice by slice in a two-level tree aggregation, so
    the driver collects only the total, and a task sums one slice of a bounded number of histograms at a time.
    """

    def count_partition(rows: Rows) -> Rows:
        counts = np.zeros(size, np.int64)
        for chunk in chunked(text for (text,) in rows):
            for indices in index_fn(chunk):
                np.add.at(counts, indices, 1)
        for start in range(0, size, _SLICE_CELLS):
            if (counts_slice := counts[start : start + _SLICE_CELLS]).any():
                yield start, pack_array(counts_slice)

    def sum_counts(group: pa.Table) -> pa.Table:
        total = sum(
            unpack_array(packed.as_py(), np.int64) for packed in group["counts"]
        )
        return pa.table({"start": group["start"][:1], "counts": [pack_array(total)]})

    schema_ddl = "start bigint, counts binary"
    partials = map_rows(
        documents.select(text_or_empty().cast("binary").alias("text")),
        count_partition,
        schema_ddl,
    )
    partials = partials.withColumn(
        "tasks", F.floor(F.spark_partition_id() / _TASKS_PER_SUBTOTAL)
    )
    subtotals = partials.groupBy("start", "tasks").applyInArrow(sum_counts, schema_ddl)
    totals = np.zeros(size, np.int64)
    for start, counts in (
        subtotals.groupBy("start").applyInArrow(sum_counts, schema_ddl).collect()
    ):
        totals[start : start + _SLICE_CELLS] = unpack_array(counts, np.int64)
    return totals


def pack_array(values: np.ndarray) -> bytes:
    """Serialize an array to zstd-compressed bytes."""
    return pa.Codec("zstd", 1).compress(values.tobytes(), asbytes=True)


def unpack_array(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.input_stream(pa.py_buffer(packed), compression="zstd").read(), dtype
    )


def release_memory() -> None:
    """Release unused memory to the OS. The allocators would otherwise retain much of it for the worker's lifetime."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    step = max(1, batch.num_rows * _BATCH_BYTES // max(batch.nbytes, 1))
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))


def _to_record_batch(columns: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )
