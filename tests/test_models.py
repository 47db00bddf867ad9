"""Tests for model accuracy on holdout data and for holdout leakage into training."""

import math
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.models import demand, fuel_cost, fuel_type
from gridledger.operators.demand import smooth
from gridledger.operators.history import current_areas, current_plants
from gridledger.plans import forecasts
from gridledger.queries import forecasts as queries
from gridledger.queries import terms_sql as t
from gridledger.queries.forecasts import FORECAST_START, HOLD_OUT_START
from gridledger.sources.storage import materialize
from gridledger.sources.tables import read_table, read_tables
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    create_dataframe,
    moment,
    open_database,
    collect_sorted_rows,
    table,
)

_DEMAND_SQL = f"WITH {t.CURRENT_AREAS} SELECT grid_id, area, report_date, demand FROM current_areas WHERE demand > 0"
_FUEL_USE_SQL = f"""WITH {t.REGISTERED_PLANTS}
    SELECT grid_id, fuel, report_date, sum(energy_kwh * units_per_kwh) FROM registered_plants
    JOIN fuel_rates ON fuel_type = fuel WHERE energy_kwh >= 0 AND units_per_kwh > 0 GROUP BY ALL"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, data_root) -> str:
    return str(data_root / request.param)


def load_series(data_dir: str, sql: str) -> dict[tuple, dict]:
    """Run the query and return a date-ordered {date: value} mapping for each series key."""
    series_by_key = defaultdict(dict)
    for *key, report_date, value in sorted(open_database(data_dir).sql(sql).fetchall()):
        series_by_key[tuple(key)][report_date] = value
    return series_by_key


def filter_series_with_min_history(series_by_key: dict, cutoff) -> dict[tuple, dict]:
    history = {
        key: {d: value for d, value in values.items() if d < cutoff}
        for key, values in series_by_key.items()
    }
    return {key: values for key, values in history.items() if len(values) >= 28}


def distort_holdout_measures(history_df, *measures):
    factor = F.when(F.col("report_date") >= HOLD_OUT_START.isoformat(), 3).otherwise(1)
    return history_df.withColumns({name: F.col(name) * factor for name in measures})


def test_smoothing_matches_reference_recurrence(spark, tmp_path):
    write_edge_case_tables(tmp_path, seed=9)
    expected = []
    for key, demands in load_series(tmp_path, _DEMAND_SQL).items():
        level = next(iter(demands.values()))
        factors = defaultdict(lambda: 1.0)
        for report_date, value in demands.items():
            factor = factors[report_date.weekday()]
            forecast = level * factor
            level = 0.8 * level + 0.2 * value / factor
            factors[report_date.weekday()] = 0.9 * factor + 0.1 * value / level
            expected.append((*key, report_date, value, forecast, level))
    assert_same_rows(
        collect_sorted_rows(
            smooth(current_areas(read_table(spark, str(tmp_path), "area_history")))
        ),
        expected,
    )


def test_demand_forecasts_stay_near_recent_demand(spark, sample_dir):
    history = filter_series_with_min_history(
        load_series(sample_dir, _DEMAND_SQL), FORECAST_START
    )
    rows = collect_sorted_rows(queries.demand_forecast(spark, sample_dir))
    assert len(rows) == 7 * len(history) and all(
        row[3] == len(history[row[:2]]) for row in rows
    )
    assert (
        fmean(
            0.7 <= row[4] / median(list(history[row[:2]].values())[-28:]) <= 1.3
            for row in rows
        )
        >= 0.95
    )


def test_saved_demand_model_recovers_known_pattern_despite_outliers_and_gaps(
    spark, tmp_path
):
    def true_demand(offset: int) -> float:
        return (
            500
            * math.exp(0.1 * math.sin(offset / 58.13))
            * (0.8 if offset % 7 == 4 else 1)
        )

    offsets = [offset for offset in range(400) if offset % 11]
    rows = [
        (
            n,
            0,
            1,
            day(n),
            "North",
            true_demand(n) * (10 if n % 57 == 0 else 1),
            None,
            moment(),
        )
        for n in offsets
    ]
    forecasts.forecast_demand(
        table(spark, "area_history", rows + rows[:50]), str(tmp_path), day(400)
    )
    forecast_df = demand.forecast(
        spark.read.parquet(str(tmp_path / "demand_model")), day(400), 14
    )
    assert dict(
        collect_sorted_rows(forecast_df, "forecast_date", "forecast")
    ) == pytest.approx(
        {day(offset): true_demand(offset) for offset in range(400, 414)}, rel=0.01
    )


def test_backtest_beats_weekday_baseline_with_calibrated_prediction_intervals(
    spark, sample_dir
):
    demands = load_series(sample_dir, _DEMAND_SQL)
    expected = [
        (
            *key,
            d,
            value,
            history[
                max(
                    history,
                    key=lambda past_date: (
                        past_date.weekday() == d.weekday(),
                        past_date,
                    ),
                )
            ],
        )
        for key, history in filter_series_with_min_history(
            demands, HOLD_OUT_START
        ).items()
        for d, value in demands[key].items()
        if HOLD_OUT_START <= d < FORECAST_START
    ]
    rows = collect_sorted_rows(queries.demand_forecast_backtest(spark, sample_dir))
    assert_same_rows([row[:5] for row in rows], expected)
    actual, baseline, forecast, low, high = np.array([row[3:] for row in rows]).T
    assert np.all((low <= forecast) & (forecast <= high))
    assert np.median(abs(forecast / actual - 1)) < 0.85 * np.median(
        abs(baseline / actual - 1)
    )
    assert 0.72 <= np.mean((low <= actual) & (actual <= high)) <= 0.88


def test_fuel_need_forecast_is_no_worse_than_mean_baseline(spark, sample_dir):
    fuel_usage = load_series(sample_dir, _FUEL_USE_SQL)
    history = filter_series_with_min_history(fuel_usage, HOLD_OUT_START)
    rows = collect_sorted_rows(queries.fuel_need_forecast(spark, sample_dir))
    assert len(rows) == 14 * len(history)
    expected = [
        (
            *row[:3],
            fuel_usage[row[:2]].get(row[2]),
            fmean(list(history[row[:2]].values())[-28:]),
        )
        for row in rows
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    actual, baseline, forecast = np.array(
        [row[3:] for row in rows if row[3] is not None]
    ).T
    assert abs(forecast - actual).sum() <= abs(baseline - actual).sum()


def test_fuel_cost_error_is_within_tolerance_of_median_rate_baseline(spark, sample_dir):
    sql = f"""WITH {t.CURRENT_PLANTS}, rated AS (
            SELECT *, energy_kwh * median(fuel_cost / energy_kwh)
                FILTER (report_date < '{HOLD_OUT_START}' AND fuel_cost > 0)
                OVER (PARTITION BY grid_id, power_plant_name) AS baseline
            FROM current_plants WHERE energy_kwh > 0)
        SELECT grid_id, power_plant_name, report_date, energy_kwh, fuel_cost, baseline FROM rated
        WHERE baseline IS NOT NULL AND (report_date >= '{HOLD_OUT_START}' OR fuel_cost IS NULL)"""
    rows = collect_sorted_rows(queries.fuel_cost_model(spark, sample_dir))
    assert_same_rows(
        [row[:6] for row in rows], open_database(sample_dir).sql(sql).fetchall()
    )
    cost, baseline, predicted = np.array(
        [row[4:] for row in rows if row[4] and row[4] > 0]
    ).T
    assert np.median(abs(predicted / cost - 1)) <= 1.02 * np.median(
        abs(baseline / cost - 1)
    )


def test_saved_cost_model_predicts_costs_for_new_records(spark, tmp_path):
    rows = [
        (
            n,
            1,
            1,
            day(n),
            "Alpha",
            100.0,
            2000.0 if n == 3 else 200.0,
            *[None] * 4,
            moment(),
        )
        for n in range(9)
    ]
    forecasts.estimate_fuel_costs(
        table(spark, "plant_history", rows), str(tmp_path), day(9)
    )
    schema = "grid_id bigint, power_plant_name string, energy_kwh double"
    input_df = create_dataframe(spark, schema, [(1, "Alpha", 50.0), (2, "Alpha", 1.0)])
    predictions_df = fuel_cost.predict_cost(
        input_df, spark.read.parquet(str(tmp_path / "fuel_cost_model"))
    )
    assert_same_rows(
        collect_sorted_rows(predictions_df), [(1, "Alpha", 50.0, 100.0, 100.0)]
    )


def test_fuel_type_accuracy_on_holdout_plants(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.fuel_type_inference(spark, sample_dir), "role", "fuel", "predicted_fuel"
    )
    assert {predicted for *_, predicted in rows} <= {
        fuel for role, fuel, _ in rows if role == "train"
    }
    assert (
        fmean(fuel == predicted for role, fuel, predicted in rows if role == "test")
        >= 0.9
    )


def test_fuel_type_accuracy_is_robust_to_currency_scale(spark, data_root, tmp_path):
    plants_df, stations_df = read_tables(
        spark, str(data_root / "sf0.1"), "plant_history", "known_stations"
    )
    plants_df = plants_df.withColumn("fuel_cost", F.col("fuel_cost") * 100_000)
    test_df = forecasts.infer_fuel_types(plants_df, stations_df, str(tmp_path)).filter(
        "role = 'test'"
    )
    assert (
        fmean(
            fuel == predicted
            for fuel, predicted in collect_sorted_rows(
                test_df, "fuel", "predicted_fuel"
            )
        )
        >= 0.97
    )


def test_multi_pass_fuel_scoring_gives_identical_predictions(spark, data_dir):
    plants_df, stations_df = read_tables(
        spark, data_dir, "plant_history", "known_stations"
    )
    features_df = materialize(
        fuel_type.build_plant_features(current_plants(plants_df), stations_df)
    )
    model = materialize(fuel_type.fit(features_df))
    assert collect_sorted_rows(
        fuel_type.predict(features_df, model, fuels_per_pass=3)
    ) == collect_sorted_rows(fuel_type.predict(features_df, model))


def test_plant_clusters_explain_most_of_the_variance(spark, sample_dir):
    rows = np.array(
        [
            row[2:]
            for row in collect_sorted_rows(
                queries.plant_operating_groups(spark, sample_dir)
            )
        ]
    )
    points, labels = rows[:, :3], rows[:, 3]
    clusters = [points[labels == label] for label in range(4)]
    assert set(labels) == {0, 1, 2, 3}
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.3 * len(points) * points.var(axis=0).sum()
    )


def test_clustering_separates_four_compact_nearby_clusters(spark, tmp_path):
    profiles = [(load, evening) for load in (0.802, 0.823) for evening in (49.0, 51.0)]
    records = [
        (
            n,
            plant,
            1,
            day(n),
            f"P{plant}",
            load * 51 * 24_000,
            1.0,
            100 - evening,
            evening,
            None,
            None,
            moment(),
        )
        for plant, (load, evening) in enumerate(profiles * 30)
        for n in range(14)
    ]
    clusters_df = forecasts.cluster_plants(
        table(spark, "plant_history", records), str(tmp_path)
    )
    pairs = {
        (int(name[1:]) % 4, cluster)
        for name, cluster in collect_sorted_rows(
            clusters_df, "power_plant_name", "cluster"
        )
    }
    assert len(pairs) == 4 and {cluster for _, cluster in pairs} == {0, 1, 2, 3}


def test_holdout_data_does_not_leak_into_predictions(spark, data_dir, tmp_path):
    plants_df, areas_df = read_tables(spark, data_dir, "plant_history", "area_history")
    stations_df, rates_df = read_tables(spark, data_dir, "known_stations", "fuel_rates")
    is_holdout = F.expr("entry_id % 5 = 0 AND fuel_type <> '0'")

    def collect_model_outputs(
        plant_history_df, area_history_df, registry_df
    ) -> list[list[tuple]]:
        output_dir, start = str(tmp_path), HOLD_OUT_START
        fuel_need_df = forecasts.forecast_fuel_need(
            plant_history_df, area_history_df, stations_df, rates_df, output_dir, start
        )
        return [
            collect_sorted_rows(
                forecasts.backtest_demand(area_history_df, output_dir, start).drop(
                    "actual"
                )
            ),
            collect_sorted_rows(fuel_need_df.drop("actual")),
            collect_sorted_rows(
                forecasts.estimate_fuel_costs(
                    plant_history_df, output_dir, start
                ).filter("report_date < '2018-12-15'")
            ),
            collect_sorted_rows(spark.read.parquet(f"{output_dir}/fuel_cost_model")),
            collect_sorted_rows(
                forecasts.infer_fuel_types(plants_df, registry_df, output_dir).drop(
                    "fuel"
                )
            ),
        ]

    distorted_outputs = collect_model_outputs(
        distort_holdout_measures(plants_df, "energy_kwh", "fuel_cost"),
        distort_holdout_measures(areas_df, "demand"),
        stations_df.withColumn(
            "fuel_type", F.when(is_holdout, "peat").otherwise(F.col("fuel_type"))
        ),
    )
    for actual, expected in zip(
        distorted_outputs, collect_model_outputs(plants_df, areas_df, stations_df)
    ):
        assert_same_rows(actual, expected)


def test_models_return_finite_predictions_on_degenerate_series(spark, tmp_path):
    patterns = {
        "flat": lambda n: (day(n), 5.0),
        "weekly": lambda n: (day(-7 * n), 5.0 + n),
        "ancient": lambda n: (day(-600_000 + n), 1.5**n),
        "two levels": lambda n: (day(n), 1e9 if n % 2 else 1e-9),
        "idle": lambda n: (day(n), 0.0),
    }
    points = [
        (n, idx, name, *pattern(n))
        for idx, (name, pattern) in enumerate(patterns.items())
        for n in range(30)
    ]
    areas_df = table(
        spark,
        "area_history",
        [(n, idx, 1, d, name, v, v, moment()) for n, idx, name, d, v in points],
    )
    records = [(n, idx, idx, d, "P", *[v] * 6, moment()) for n, idx, _, d, v in points]
    plants_df = table(spark, "plant_history", records)
    stations_df = table(
        spark,
        "known_stations",
        [(n, n, "P", None, "Gas", 0.0, None, None) for n in range(5)],
    )
    rates_df = table(spark, "fuel_rates", [("gas", None, 0.5)])
    output_dir = str(tmp_path)

    demands = collect_sorted_rows(
        forecasts.forecast_demand(areas_df, output_dir, day(30)),
        "low",
        "forecast",
        "high",
    )
    assert len(demands) == 28 and all(
        0 < low <= forecast <= high < math.inf for low, forecast, high in demands
    )
    fuel_needs = collect_sorted_rows(
        forecasts.forecast_fuel_need(
            plants_df, areas_df, stations_df, rates_df, output_dir, day(30)
        ),
        "forecast",
    )
    costs = collect_sorted_rows(
        forecasts.estimate_fuel_costs(plants_df, output_dir, day(20)), "predicted_cost"
    )
    assert (
        len(fuel_needs) == 70
        and costs
        and all(0 <= value < math.inf for (value,) in fuel_needs + costs)
    )
    assert (
        collect_sorted_rows(
            forecasts.infer_fuel_types(plants_df, stations_df, output_dir),
            "predicted_fuel",
        )
        == [("gas",)] * 5
    )
    assert (
        collect_sorted_rows(
            forecasts.infer_fuel_types(plants_df, stations_df.limit(0), output_dir),
            "predicted_fuel",
        )
        == [(None,)] * 5
    )
    assert (
        collect_sorted_rows(forecasts.cluster_plants(plants_df, output_dir), "cluster")
        == [(0,)] * 4
    )
