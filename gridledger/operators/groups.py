"""Apply Python functions to large numbers of small groups."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_PACKING = 1 << 19


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group's rows, sorted by ``order``. Keys must be non-null and group sizes bounded.

    ``applyInArrow`` opens an Arrow stream per group, which costs more than processing a few hundred rows.
    This instead sends whole batches of sorted rows to Python and splits them into groups there.
    """

    def apply_to_groups(
        batch: pa.RecordBatch, offsets: Sequence[int]
    ) -> list[pa.RecordBatch]:
        outputs = [func(batch[start:end]) for start, end in pairwise(offsets)]
        outputs = [output for output in outputs if output is not None]
        return [pa.concat_batches(outputs)] if outputs else []

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for incoming in batches:
            batch = pa.concat_batches([*pending, incoming])
            key_changes = [
                pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
                    zero_copy_only=False
                )
                for key in keys
            ]
            group_starts = [0, *np.flatnonzero(np.any(key_changes, axis=0)) + 1]
            yield from apply_to_groups(batch, group_starts)
            pending = [batch[group_starts[-1] :]]
        for batch in pending:
            yield from apply_to_groups(batch, [0, len(batch)])

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def pack_max_values(
    df: DataFrame, keys: Sequence[str], index_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate before a shuffle: per key, pack ``index_col`` and the maxima at each index into parallel ``lists``.

    Each task packs a bounded number of rows at a time, avoiding the sort and spill of ``collect_list``.
    A key may therefore span several rows, so callers must take the maxima again after unpacking.
    """
    list_cols = [index_col, *value_cols]
    max_rows = ROWS_PER_PACKING

    def pack_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(
            [*keys, index_col], use_threads=False
        )
        maxima = grouped.aggregate([(name, "max") for name in value_cols])
        maxima = maxima.rename_columns({f"{name}_max": name for name in value_cols})
        series = maxima.group_by(keys, use_threads=False).aggregate(
            [(name, "list") for name in list_cols]
        )
        return (
            series.rename_columns({f"{name}_list": name for name in list_cols})
            .select([*keys, *list_cols])
            .to_batches()
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= max_rows:
                yield from pack_batches(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield from pack_batches(buffer)

    schema = df.select(
        *keys, *[F.array(name).alias(name) for name in list_cols]
    ).schema.toNullable()
    return (
        df.select(*keys, *list_cols)
        .mapInArrow(process_partition, schema)
        .select(*keys, F.struct(*list_cols).alias("lists"))
    )
