"""Compare sketch estimates and similarity search results with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from gridledger.operators.duplicates import find_similar_reports
from gridledger.operators.generation import (
    estimate_running_plant_counts,
    running_plant_sketches,
)
from gridledger.queries import demand, generation, reports
from gridledger.queries import terms_sql as t
from gridledger.sources.tables import read_table
from tests.support import open_database, collect_sorted_rows, table


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def assert_within_rank_error(
    sorted_values: list[float], estimate: float, quantile: float, error: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = error * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_load_duration_percentiles_are_within_rank_error(spark, large_dir):
    sql = f"""WITH {t.CURRENT_AREAS}
        SELECT grid_id, list(demand ORDER BY demand) FROM current_areas WHERE demand > 0 GROUP BY 1"""
    demands = dict(open_database(large_dir).sql(sql).fetchall())
    curves = collect_sorted_rows(demand.approx_load_duration(spark, large_dir))
    assert len(curves) == 9 * len(demands)
    for grid_id, percentile, reading_count, estimate in curves:
        assert reading_count == len(demands[grid_id])
        assert_within_rank_error(
            demands[grid_id], estimate, percentile / 100, error=0.005
        )


def test_unit_cost_benchmarks_are_within_rank_error(spark, large_dir):
    sql = f"""WITH {t.REGISTERED_PLANTS}
        SELECT (fuel, {t.month("report_date")}), list_sort(list(fuel_cost / energy_kwh)) FROM registered_plants
        WHERE energy_kwh > 0 AND fuel_cost >= 0 GROUP BY 1"""
    costs = dict(open_database(large_dir).sql(sql).fetchall())
    benchmarks = collect_sorted_rows(
        generation.approx_unit_cost_benchmarks(spark, large_dir)
    )
    assert {row[:2]: row[2] for row in benchmarks} == {
        key: len(values) for key, values in costs.items()
    }
    for fuel, month, _, *estimates in benchmarks:
        for estimate, quantile in zip(estimates, (0.1, 0.5, 0.9), strict=True):
            assert_within_rank_error(costs[fuel, month], estimate, quantile, error=0.01)


def test_running_plant_estimates_are_within_tolerance_at_every_cube_level(
    spark, large_dir
):
    sql = f"""SELECT grid_id, {t.month("report_date")} AS month, count(DISTINCT (grid_id, power_plant_name))
        FROM plant_history WHERE {t.has_valid_key("power_plant_name")} AND energy_kwh > 0 GROUP BY CUBE (grid_id, month)"""
    exact = {row[:2]: row[2] for row in open_database(large_dir).sql(sql).fetchall()}
    estimated = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            generation.approx_running_plants(spark, large_dir)
        )
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_high_cardinality_estimate_is_invariant_to_duplicates_order_and_partitioning(
    spark,
):
    def estimate_counts(ids_df) -> list[tuple]:
        plant_exprs = [
            "1L AS grid_id",
            "string(id) AS power_plant_name",
            "DATE '2018-01-01' AS report_date",
        ]
        return collect_sorted_rows(
            estimate_running_plant_counts(
                running_plant_sketches(
                    ids_df.selectExpr(*plant_exprs, "1D AS energy_kwh")
                )
            )
        )

    baseline = estimate_counts(spark.range(0, 50_000, 1, 1))
    assert (
        baseline
        == estimate_counts(spark.range(49_999, -1, -1, 1))
        == estimate_counts(spark.range(50_000).union(spark.range(9_000)))
    )
    assert [plant_count for *_, plant_count in baseline] == pytest.approx(
        [50_000] * 4, rel=0.05
    )


def find_all_similar_pairs(cells: list[tuple]) -> set[tuple]:
    numeric_cells = defaultdict(set)
    for file_id, grid_id, *position, kind, value in cells:
        if kind == "number" and value not in (None, "0"):
            numeric_cells[file_id, grid_id].add((*position, value))
    scored_pairs = (
        (
            a[0],
            b[0],
            a[1],
            len(numeric_cells[a] & numeric_cells[b])
            / len(numeric_cells[a] | numeric_cells[b]),
        )
        for a, b in combinations(sorted(numeric_cells), 2)
        if a[1] == b[1]
    )
    return {pair for pair in scored_pairs if pair[3] >= 0.8}


def assert_high_recall(actual: list[tuple], expected: set[tuple]) -> None:
    assert len(set(actual)) == len(actual) >= int(0.95 * len(expected)) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected


def test_near_duplicate_recall_on_sample_data(spark, data_dir):
    expected = find_all_similar_pairs(
        collect_sorted_rows(read_table(spark, data_dir, "sheet_cells"))
    )
    assert_high_recall(
        collect_sorted_rows(reports.near_duplicate_reports(spark, data_dir)), expected
    )


def test_near_duplicate_recall_around_threshold_with_many_copies(spark):
    rng = Random(6)
    cells = [
        (900 + n, 1, "S", 0, 0, *ignored_cell)
        for n, ignored_cell in enumerate([("number", "0"), ("text", "1")] * 2)
    ]
    for file_id in range(120):
        changed_rows = rng.sample(range(45), rng.choice([0, 0, 1, 3, 5, 6]))
        values = [
            f"{row}.{file_id}1" if row in changed_rows else str(row + 1)
            for row in range(45)
        ] + [None, "0"]
        cells += [
            (file_id, 1 + (file_id >= 110), "S", row, 1, "number", value)
            for row, value in enumerate(values)
        ]
    assert_high_recall(
        collect_sorted_rows(find_similar_reports(table(spark, "sheet_cells", cells))),
        find_all_similar_pairs(cells),
    )
