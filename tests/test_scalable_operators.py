"""Tests for the skew-resistant operators against simple reference implementations."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridledger.operators.graphs import connected_components, follow_links
from gridledger.operators.groups import apply_per_group, pack_max_values
from gridledger.operators.keys import salted_join
from gridledger.operators.ordering import (
    RANGE_ID,
    with_running_totals,
    assign_range_partitions,
    with_previous_value,
)
from gridledger.operators.runs import merge_spans
from tests.support import day, create_dataframe, sort_rows, collect_sorted_rows


@pytest.fixture(params=[0, 30, 1000])
def in_task_limit(request, monkeypatch):
    """Set MAX_ROWS_IN_TASK so that all groups, only large groups, or no groups use the join-based implementation."""
    monkeypatch.setattr("gridledger.operators.graphs.MAX_ROWS_IN_TASK", request.param)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = create_dataframe(
        spark,
        "key int, id int",
        [(key, n) for n, key in enumerate([1] * 200 + [2, 3, None])],
    )
    right_df = create_dataframe(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], "id", how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(8_000).withColumn("key", (F.col("id") > 9).cast("int"))
    joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "id")
    partition_sizes = collect_sorted_rows(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) >= 4 and max(partition_sizes) < (4_000,)


def test_groups_spanning_arrow_batches_are_complete_and_sorted(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    sizes = {
        (key, name): size
        for key in range(2)
        for name, size in zip("abcde", [1, 3, 4, 13, 1])
    }
    df = create_dataframe(
        spark,
        "key int, name string, n int",
        [(*key, -n) for key, size in sizes.items() for n in range(size)],
    )

    def collect_group(group: pa.RecordBatch) -> pa.RecordBatch | None:
        return (
            group[:1].set_column(2, "n", pa.array([group["n"].to_pylist()]))
            if len(group) != 3
            else None
        )

    result_df = apply_per_group(
        df,
        ["key", "name"],
        collect_group,
        "key int, name string, n array<bigint>",
        order=["n"],
    )
    assert collect_sorted_rows(result_df) == [
        (*key, list(range(1 - size, 1))) for key, size in sizes.items() if size != 3
    ]


def test_running_totals_and_lag_cross_range_partition_boundaries(spark):
    rng = Random(3)
    rows = [(rng.choice([1] * 8 + [2, 3]), n, rng.randrange(9)) for n in range(300)] + [
        (4, 0, 5)
    ]
    partitioned_df = assign_range_partitions(
        create_dataframe(spark, "key int, n int, amount int", rows),
        "n",
        "key",
        slices=7,
    )
    assert partitioned_df.filter("key = 1").select(RANGE_ID).distinct().count() == 7

    expected_totals, expected_lags = [], []
    for key in range(1, 5):
        _, numbers, amounts = zip(*[row for row in rows if row[0] == key])
        expected_totals += [
            (key, n, cumsum, sum(amounts))
            for n, cumsum in zip(numbers, accumulate(amounts))
        ]
        expected_lags += [
            (key, n, prev_n) for n, prev_n in zip(numbers, [None, *numbers])
        ]
    totals_df = with_running_totals(
        partitioned_df, ["key"], ["n"], {"sum": F.col("amount")}
    )
    assert (
        collect_sorted_rows(totals_df, "key", "n", "sum", "sum_total")
        == expected_totals
    )
    assert (
        collect_sorted_rows(
            with_previous_value(partitioned_df, ["key"], ["n"], "n", "before"),
            "key",
            "n",
            "before",
        )
        == expected_lags
    )


@given(
    st.lists(st.tuples(st.integers(0, 120), st.integers(0, 6)), min_size=15),
    st.integers(1, 3),
)
def test_merge_spans_matches_gaps_and_islands_reference(spark, spans, max_step):
    covered = sorted(
        {start + offset for start, length in spans for offset in range(length + 1)}
    )
    starts = [
        n
        for n, prev_day in zip(covered, [None, *covered])
        if prev_day is None or n - prev_day > max_step
    ]
    ends = [
        n
        for n, next_day in zip(covered, [*covered[1:], None])
        if next_day is None or next_day - n > max_step
    ]
    df = create_dataframe(
        spark,
        "key int, start_date date, end_date date",
        [(1, day(n), day(n + length)) for n, length in spans],
    )
    assert collect_sorted_rows(merge_spans(df, ["key"], max_step=max_step)) == [
        (1, day(a), day(b)) for a, b in zip(starts, ends)
    ]


def test_connected_components_on_path_star_and_random_graphs(spark, in_task_limit):
    rng = Random(4)
    path = rng.sample(range(100), 100)
    edges = (
        [(1, a, b) for a, b in zip(path, path[1:])]
        + [(2, 99, n) for n in range(50)]
        + [(3, 1, 1), (3, 1, 2)] * 2
    )
    edges += [(group, *rng.sample(range(40), 2)) for group in (4, 5) for _ in range(25)]
    edges = [(group, f"n{a}", f"n{b}") for group, a, b in edges]

    members = defaultdict(set)
    for group, a, b in edges:
        merged = members[group, a] | members[group, b] | {a, b}
        members.update({(group, node): merged for node in merged})
    components_df = connected_components(
        create_dataframe(spark, "key int, node string, other string", edges), ["key"]
    )
    assert collect_sorted_rows(components_df) == sorted(
        (*key, min(nodes)) for key, nodes in members.items()
    )


def test_follow_links_stops_at_missing_link_dead_link_or_cycle(spark, in_task_limit):
    cases = {
        1: (list(range(0, 140, 2)), None, "no_link"),
        2: (list(range(32, 0, -1)), 17, "loop"),
        3: ([5], 5, "loop"),
        4: ([1, 9, 2, 8], 777, "dead_link"),
        5: (list(range(63)), 777, "dead_link"),
    }
    nodes = [(6, 1, 2, None), (6, 2, 1, False)]
    expected = []
    for key, (path, last_link, stop_reason) in cases.items():
        nodes += [
            (key, node, link, node == path[0])
            for node, link in zip(path, [*path[1:], last_link])
        ]
        nodes.append((key, 501, path[0], None))
        expected += [
            (key, node, step, stop_reason if node == path[-1] else None)
            for step, node in enumerate(path, 1)
        ]
    visited_df = follow_links(
        create_dataframe(spark, "key int, node int, link int, is_start boolean", nodes),
        ["key"],
    )
    assert collect_sorted_rows(
        visited_df, "key", "node", "step", "ending"
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows_per_packing", [20, 1000])
def test_pack_max_values_preserves_max_per_key_and_day(
    spark, configure, monkeypatch, rows_per_packing
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(
        "gridledger.operators.groups.ROWS_PER_PACKING", rows_per_packing
    )
    choice = Random(3).choice
    rows = [
        (
            choice(["a", "b", None]),
            day(n % 40),
            choice([None, -1.5, 2.0]),
            choice([None, n]),
        )
        for n in range(300)
    ]
    df = create_dataframe(
        spark, "key string, day date, x double, y bigint", rows
    ).coalesce(1)
    packed_df = pack_max_values(df, ["key"], "day", ["x", "y"])
    unpacked_df = packed_df.selectExpr("key", "inline(arrays_zip(lists.*))")
    assert collect_sorted_rows(
        unpacked_df.groupBy("key", "day").max("x", "y")
    ) == collect_sorted_rows(df.groupBy("key", "day").max("x", "y"))
    assert (packed_df.count() == 3) == (rows_per_packing > len(rows))
    assert pack_max_values(df.filter("y < 0"), ["key"], "day", ["x", "y"]).isEmpty()
