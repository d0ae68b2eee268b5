"""Run Arrow and NumPy functions in Spark tasks. The code is pickled by value, so executors don't need it installed."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_NUM_REDUCE_CHUNKS = 32


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame, step: Callable[..., Iterator[dict]], schema: str, **arguments
) -> DataFrame:
    """Run `step(batches, **arguments)` on each partition. `step` must yield dicts of columns matching `schema`."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches):
        for columns in step(iter(batches), **arguments):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def sum_over_partitions(
    rows: DataFrame,
    step: Callable[..., np.ndarray],
    shape: tuple[int, ...],
    **arguments,
) -> np.ndarray:
    """Sum the arrays of the given `shape` that `step(batches, **arguments)` returns for each partition.

    The arrays are chunked and reduced on the executors, so the driver collects one array regardless of task count.
    """

    def emit_chunks(batches) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is not None:
            chunks = np.array_split(
                step(chain([first_batch], batches), **arguments).astype(float).ravel(),
                _NUM_REDUCE_CHUNKS,
            )
            yield {
                "part": range(_NUM_REDUCE_CHUNKS),
                "values": [chunk.tobytes() for chunk in chunks],
            }

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + sum(
                np.frombuffer(values.as_buffer()) for values in batch["values"]
            )
        yield pa.record_batch({"part": batch["part"][:1], "values": [total.tobytes()]})

    chunks = map_batches(rows, emit_chunks, "part int, values binary")
    chunk_sums = sorted(
        chunks.groupBy("part").applyInArrow(sum_chunks, chunks.schema).collect()
    )
    return (
        np.frombuffer(b"".join(values for _, values in chunk_sums)).reshape(shape)
        if chunk_sums
        else np.zeros(shape)
    )


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items whose sizes sum to about `limit`. Items are never split or dropped."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `limit` bytes in column `by`, to bound a task's working memory."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[by]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
