"""Jobs that train, persist and apply models using the history tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import day_literal
from gridledger.models import demand, fuel_cost, fuel_need, fuel_type, operating_groups
from gridledger.operators.history import (
    PLANT_KEY,
    PLANT_DAY_KEY,
    current_areas,
    current_plants,
)
from gridledger.session import run_concurrently
from gridledger.sources.storage import materialize, materialize_all, write_table


def forecast_demand(
    area_history: DataFrame, output: str, start: date, days: int = 7
) -> DataFrame:
    """Train on the days before ``start``; write ``demand_model`` and ``demand_forecast``."""
    model = write_table(
        demand.fit(current_areas(area_history), start), f"{output}/demand_model"
    )
    return write_table(demand.forecast(model, start, days), f"{output}/demand_forecast")


def backtest_demand(
    area_history: DataFrame, output: str, start: date, days: int = 14
) -> DataFrame:
    """Hold out ``days`` days from ``start``; write ``demand_backtest`` and per-grid ``demand_backtest_errors``."""
    results = write_table(
        demand.backtest(current_areas(area_history), start, days),
        f"{output}/demand_backtest",
    )
    write_table(demand.backtest_errors(results), f"{output}/demand_backtest_errors")
    return results


def forecast_fuel_need(
    plant_history: DataFrame,
    area_history: DataFrame,
    known_stations: DataFrame,
    fuel_rates: DataFrame,
    output: str,
    start: date,
    days: int = 14,
) -> DataFrame:
    """Write forecast consumption per grid and fuel to ``fuel_need_forecast``, with actuals where available."""
    consumption, weekly_pattern = materialize_all(
        fuel_need.get_fuel_consumption(
            current_plants(plant_history), known_stations, fuel_rates
        ),
        fuel_need.weekly_demand_pattern(current_areas(area_history), start),
    )
    actuals = consumption.withColumnsRenamed(
        {"report_date": "forecast_date", "fuel_used": "actual"}
    )
    join_keys = [*fuel_need.FUEL_KEY, "forecast_date"]
    forecast = fuel_need.forecast(
        fuel_need.fit(consumption, weekly_pattern, start), start, days
    )
    comparison = forecast.join(actuals, join_keys, "left").select(
        *join_keys, "actual", "baseline", "forecast"
    )
    return write_table(comparison, f"{output}/fuel_need_forecast")


def estimate_fuel_costs(
    plant_history: DataFrame, output: str, start: date
) -> DataFrame:
    """Train ``fuel_cost_model`` on costs before ``start``; predict costs from that date on and missing earlier ones."""
    plants = current_plants(plant_history)
    needs_estimate = (F.col("report_date") >= day_literal(start)) | F.col(
        "fuel_cost"
    ).isNull()
    model, records = run_concurrently(
        plant_history.sparkSession,
        lambda: write_table(fuel_cost.fit(plants, start), f"{output}/fuel_cost_model"),
        lambda: materialize(
            plants.filter("energy_kwh > 0")
            .filter(needs_estimate)
            .select(*PLANT_DAY_KEY, "energy_kwh", "fuel_cost")
        ),
    )
    return fuel_cost.predict_cost(records, model)


def infer_fuel_types(
    plant_history: DataFrame, known_stations: DataFrame, output: str
) -> DataFrame:
    """Fit ``fuel_type_model`` on the training set, and predict the fuel type of every plant."""
    features = materialize(
        fuel_type.build_plant_features(current_plants(plant_history), known_stations)
    )
    model = write_table(fuel_type.fit(features), f"{output}/fuel_type_model")
    return fuel_type.predict(features, model).select(
        *PLANT_KEY, "fuel", "role", "predicted_fuel"
    )


def cluster_plants(
    plant_history: DataFrame, output: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster all plants by their operating features, and write the cluster means to ``operating_group_means``."""
    features = materialize(
        operating_groups.build_operating_features(current_plants(plant_history))
    )
    assignments = operating_groups.assign_clusters(
        features, operating_groups.fit(features, num_clusters)
    )
    write_table(
        operating_groups.cluster_means(assignments), f"{output}/operating_group_means"
    )
    return assignments
