"""Plant-level generation, cost and fuel metrics.

``plants`` and ``areas`` are deduplicated records (``history.current_plants`` and ``current_areas``), one per
name and day. The registry and the fuel rates are joined without a hint: Spark broadcasts them only
if their measured size allows it.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import truncate_to_month, truncate_to_week
from gridledger.operators.history import AREA_DAY_KEY, PLANT_KEY, filter_valid_keys
from gridledger.operators.ordering import with_running_totals, assign_range_partitions
from gridledger.operators.registry import with_registry_entry

KWH_PER_MW_DAY = 24_000


def self_sufficiency(
    areas: DataFrame, plants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the ratio of registered plants' evening peak output to demand, per area and day."""
    local_output = (
        with_registry_entry(plants.filter("evening_peak >= 0"), registry)
        .groupBy(*AREA_DAY_KEY)
        .agg(F.count("*").alias("plants"), F.sum("evening_peak").alias("local_output"))
    )
    joined = (
        areas.filter("demand > 0")
        .select(*AREA_DAY_KEY, "demand")
        .join(local_output, list(AREA_DAY_KEY))
    )
    return joined.withColumn(
        "self_sufficiency", F.col("local_output") / F.col("demand")
    )


def daily_fuel_use(
    plants: DataFrame, registry: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum energy per grid, day and fuel, and derive ``fuel_used`` for fuels that have a rate."""
    daily_energy = (
        with_registry_entry(plants.filter("energy_kwh >= 0"), registry)
        .groupBy("grid_id", "report_date", "fuel")
        .agg(F.sum("energy_kwh").alias("energy_kwh"))
    )
    with_rates = daily_energy.join(
        rates.withColumnRenamed("fuel_type", "fuel"), "fuel", "left"
    )
    return with_rates.withColumn(
        "fuel_used", F.col("energy_kwh") * F.col("units_per_kwh")
    )


def daily_fuel_need(
    plants: DataFrame, areas: DataFrame, registry: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute each grid's daily fuel consumption and the fuel needed to meet all demand with the same mix."""
    day_key = ["grid_id", "report_date"]
    balance = areas.filter("demand > 0 AND supply > 0").groupBy(day_key)
    balance = balance.agg(
        F.sum("demand").alias("demand"), F.sum("supply").alias("supply")
    )
    fuel_needed = (F.col("fuel_used") * F.col("demand") / F.col("supply")).alias(
        "fuel_needed"
    )
    fuel_use = daily_fuel_use(plants, registry, rates).join(balance, day_key, "left")
    return fuel_use.select(
        *day_key, "fuel", "energy_kwh", "unit", "fuel_used", fuel_needed
    )


def monthly_fuel_mix(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum energy and fuel cost per grid, month and fuel. Pre-aggregates by plant and month before the registry join."""
    monthly = _group_by_plant_and_month(plants.filter("energy_kwh > 0")).agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum(F.when(F.col("fuel_cost") >= 0, F.col("fuel_cost"))).alias("fuel_cost"),
    )
    by_fuel = with_registry_entry(monthly, registry).groupBy("grid_id", "month", "fuel")
    by_fuel = by_fuel.agg(
        F.count("*").alias("plants"),
        F.sum("energy_kwh").alias("energy_kwh"),
        F.sum("fuel_cost").alias("fuel_cost"),
    )
    total_energy = F.sum("energy_kwh").over(Window.partitionBy("grid_id", "month"))
    return by_fuel.withColumn("energy_share", F.col("energy_kwh") / total_energy)


def weekly_fuel_cost(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Sum energy and fuel cost per grid, fuel and week. Only positive values are summed."""
    positive_sums = [
        F.sum(F.greatest(name, F.lit(0.0))).alias(name)
        for name in ("energy_kwh", "fuel_cost")
    ]
    weekly = with_registry_entry(plants, registry).groupBy(
        "grid_id", "fuel", truncate_to_week("report_date").alias("week_start")
    )
    return weekly.agg(F.count("*").alias("plant_days"), *positive_sums)


def capacity_factors(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each plant's monthly capacity factor over the days it reported."""
    monthly = _group_by_plant_and_month(plants.filter("energy_kwh >= 0"))
    monthly = monthly.agg(
        F.count("*").alias("days"), F.sum("energy_kwh").alias("energy_kwh")
    )
    capacity = F.col("installed_capacity")
    max_energy_kwh = F.when(capacity > 0, capacity * KWH_PER_MW_DAY * F.col("days"))
    return with_registry_entry(monthly, registry).select(
        *monthly.columns,
        F.col("entry_id").isNotNull().alias("registered"),
        capacity,
        (F.col("energy_kwh") / max_energy_kwh).alias("capacity_factor"),
    )


def merit_order(plants: DataFrame) -> DataFrame:
    """Build each grid's monthly supply curve: plants ranked by ascending unit cost, with cumulative energy share.

    The data may be skewed toward one grid, so the ranking is computed over range partitions.
    """
    curve_key = ["grid_id", "month"]
    order_cols = ["unit_cost", "power_plant_name"]
    monthly = _group_by_plant_and_month(
        plants.filter("energy_kwh > 0 AND fuel_cost >= 0")
    ).agg(
        F.sum("energy_kwh").alias("energy_kwh"),
        (F.sum("fuel_cost") / F.sum("energy_kwh")).alias("unit_cost"),
    )
    increments = {"position": F.lit(1), "supplied": F.col("energy_kwh")}
    ranked = with_running_totals(
        assign_range_partitions(monthly, *curve_key, *order_cols),
        curve_key,
        order_cols,
        increments,
    )
    cumulative_share = (F.col("supplied") / F.col("supplied_total")).alias(
        "cumulative_share"
    )
    return ranked.select(
        *curve_key,
        "power_plant_name",
        "energy_kwh",
        "unit_cost",
        "position",
        cumulative_share,
    )


def peak_forecast_errors(plants: DataFrame) -> DataFrame:
    """Compute the MAE and RMSE of each plant's day-ahead forecasts for its day and evening peaks."""
    plant_window = Window.partitionBy(*PLANT_KEY).orderBy("report_date")
    peaks = [
        F.struct(
            F.lit(peak).alias("peak"),
            F.col(f"forecast_{peak}_peak").alias("forecast"),
            F.lead(f"{peak}_peak").over(plant_window).alias("actual"),
        )
        for peak in ("day", "evening")
    ]
    gap_days = F.datediff(F.lead("report_date").over(plant_window), "report_date")
    paired = plants.select(
        *PLANT_KEY, gap_days.alias("step"), F.array(peaks).alias("peaks")
    ).filter("step = 1")
    error = F.col("forecast") - F.col("actual")
    return (
        paired.select(*PLANT_KEY, F.inline("peaks"))
        .filter("forecast >= 0 AND actual >= 0")
        .groupBy(*PLANT_KEY, "peak")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg("actual").alias("mean_actual"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def find_outage_periods(plants: DataFrame) -> DataFrame:
    """Find each plant's periods of consecutive zero-energy readings, with the operating dates before and after."""
    plant_window = Window.partitionBy(*PLANT_KEY).orderBy("report_date")
    operating_date = F.when(F.col("energy_kwh") > 0, F.col("report_date"))
    readings = plants.filter("energy_kwh >= 0").withColumns(
        {
            "last_run": F.max(operating_date).over(
                plant_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_run": F.lead(operating_date).over(plant_window),
        }
    )
    # All readings in an outage share the same last_run, and only the final one can have a non-null next_run.
    outages = readings.filter("energy_kwh = 0").groupBy(*PLANT_KEY, "last_run")
    return outages.agg(
        F.min("report_date").alias("start_date"),
        F.max("report_date").alias("end_date"),
        F.count("*").alias("idle_readings"),
        F.max("next_run").alias("back_on"),
    ).select(
        *PLANT_KEY, "start_date", "end_date", "idle_readings", "last_run", "back_on"
    )


def unit_cost_benchmarks(
    plants: DataFrame, registry: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate the percentiles of cost per kWh by fuel and month, with a rank error of at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        F.col("fuel_cost") / F.col("energy_kwh"), [0.1, 0.5, 0.9], accuracy
    )
    return (
        with_registry_entry(
            plants.filter("energy_kwh > 0 AND fuel_cost >= 0"), registry
        )
        .groupBy("fuel", truncate_to_month("report_date").alias("month"))
        .agg(
            F.count("*").alias("plant_days"),
            quantiles[0].alias("p10"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p90"),
        )
    )


def running_plant_sketches(
    plant_history: DataFrame, log2_registers: int = 13
) -> DataFrame:
    """Build a HyperLogLog sketch of running plants per grid and month. Duplicate rows do not affect it."""
    plant_id = F.concat_ws(":", *PLANT_KEY)
    return (
        filter_valid_keys(plant_history.filter("energy_kwh > 0"), "power_plant_name")
        .groupBy("grid_id", truncate_to_month("report_date").alias("month"))
        .agg(F.hll_sketch_agg(plant_id, log2_registers).alias("sketch"))
    )


def estimate_running_plant_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct plant counts per grid and month, per grid, per month and overall."""
    merged = sketches.cube("grid_id", "month").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    # An unmerged sketch's estimate depends on insertion order; a self-union makes it order-independent.
    return merged.select(
        "grid_id",
        "month",
        F.hll_sketch_estimate(F.hll_union("sketch", "sketch")).alias("plants"),
    )


def _group_by_plant_and_month(plants: DataFrame) -> GroupedData:
    return plants.groupBy(*PLANT_KEY, truncate_to_month("report_date").alias("month"))
