"""Running totals and lag values that scale to groups of any size.

A plain window sorts an entire group in one task. These operators first range-partition the rows by
the sort order. Each range is processed independently, and only one summary row per group and range
is propagated to later ranges.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.sources.storage import materialize

RANGE_ID = "_slice"


def assign_range_partitions(
    df: DataFrame,
    *order_by: str,
    slices: int | None = None,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add a range partition ID. The result is materialized because sampled boundaries could change on recomputation."""
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    return store(partitioned.withColumn(RANGE_ID, F.spark_partition_id()))


def with_running_totals(
    partitioned: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    The group keys must not be null.
    """
    partition_keys = [*group_keys, RANGE_ID]
    # This window has one row per range. Without group keys, an always-true key avoids a spurious no-partition warning.
    range_window = Window.partitionBy(*group_keys or [F.col(RANGE_ID) >= 0]).orderBy(
        RANGE_ID
    )
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_sums = partitioned.groupBy(*partition_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = range_sums.select(
        *partition_keys,
        *[
            F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0)).alias(name)
            for name in amounts
        ],
        *[F.sum(name).over(all_ranges).alias(f"{name}_total") for name in amounts],
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return partitioned.join(offsets, partition_keys).withColumns(totals)


def with_previous_value(
    partitioned: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group as ``output_col``. Group keys and values must not be null."""
    partition_keys = [*group_keys, RANGE_ID]
    last_per_range = partitioned.groupBy(*partition_keys).agg(
        F.max_by(value_col, F.struct(*order_by)).alias(output_col)
    )
    previous_range_values = last_per_range.withColumn(
        output_col,
        F.lag(output_col).over(Window.partitionBy(*group_keys).orderBy(RANGE_ID)),
    )
    lag_within_range = F.lag(value_col).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return partitioned.join(previous_range_values, partition_keys).withColumn(
        output_col, F.coalesce(lag_within_range, output_col)
    )
