"""Helpers for applying vectorised functions to DataFrames in Arrow chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from gridledger.llm.arrays import (
    lengths_to_bounds,
    run_bounds,
    segment_sums,
    flatten_lists,
)

# Intermediate arrays are many times larger than the input text; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 * CHUNK_BYTES

Columns = Mapping[str, Any]
ChunkFunction = Callable[[pa.RecordBatch], Iterable[Columns]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already configured.

    Several copies of each batch are held off-heap. At Spark's default size they take up most of a task's memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def map_chunks(
    df: DataFrame, func: ChunkFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes`` of whole rows. It must yield name-to-column mappings."""
    return map_stream(
        df, lambda batches: _apply(func, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: ChunkFunction,
    schema: str,
    chunk_bytes: int = 1,
) -> DataFrame:
    """Apply ``func`` to complete groups, either one at a time or in batches of about ``chunk_bytes``.

    Keys must be non-null integers. The caller is responsible for bounding group size.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_stream(
        grouped,
        lambda batches: _apply(func, _rebatch_by_group(batches, keys, chunk_bytes)),
        schema,
    )


def map_stream(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, casting the name-to-column mappings it yields to ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if len(batch)):
            output = pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            )
            if len(output):
                yield output.cast(arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk. Columns not passed to it stay in the JVM."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            func(*chunk.columns).cast(arrow_type)
            for chunk in iter_chunks([batch], CHUNK_BYTES)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return F.arrow_udf(run, return_type).asNondeterministic()


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``chunk_bytes``."""
    for batch in batches:
        for start, end in pairwise(run_bounds(_row_offsets(batch) // chunk_bytes)):
            yield batch[start:end]


def _apply(func: ChunkFunction, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield from func(batch)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending = []
    for chunk in iter_chunks(batches, max(chunk_bytes, BATCH_BYTES)):
        batch = pa.concat_batches([*pending, chunk])
        group_starts = run_bounds(*[batch[key].to_numpy() for key in keys])[:-1]
        split_points = group_starts[
            run_bounds(_row_offsets(batch)[group_starts] // chunk_bytes)[:-1]
        ]
        for start, end in pairwise(split_points):
            yield batch[start:end]
        pending = [batch[split_points[-1] :]]
    yield from pending


def _row_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate the byte offset of each row in the batch."""
    return lengths_to_bounds(sum(map(_estimate_value_sizes, batch.columns)))[:-1]


def _estimate_value_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_struct(column.type):
        return sum(map(_estimate_value_sizes, column.flatten()))
    if pa.types.is_list(column.type):
        values, bounds = flatten_lists(column)
        return 8 + (
            8 * np.diff(bounds)
            if pa.types.is_primitive(values.type)
            else segment_sums(_estimate_value_sizes(values), bounds)
        )
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
