"""Analyses of demand and supply per area.

Every function takes current rows (``history.current_areas``), which have one row per area and day.
Per-area window partitions are therefore bounded by the date range, regardless of grid size.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridledger.functions.columns import evaluate_once
from gridledger.functions.dates import truncate_to_month
from gridledger.operators.groups import apply_per_group
from gridledger.operators.history import AREA, AREA_DAY_KEY
from gridledger.operators.keys import salted_join
from gridledger.operators.runs import as_spans, merge_spans
from gridledger.sources.storage import materialize_all

LOAD_DURATION_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def daily_balance(areas: DataFrame) -> DataFrame:
    """Sum demand, supply and shortfall per grid and day. One area's surplus does not offset another's shortfall."""
    shortfall = F.greatest(F.col("demand") - F.col("supply"), F.lit(0.0))
    largest_shortfall = F.min(
        F.when(shortfall > 0, F.struct((-shortfall).alias("rank"), "area"))
    )
    return (
        areas.dropna(subset=["demand", "supply"])
        .groupBy("grid_id", "report_date")
        .agg(
            F.count("*").alias("areas"),
            F.sum("demand").alias("demand"),
            F.sum("supply").alias("supply"),
            F.sum(shortfall).alias("shortfall"),
            F.count_if(shortfall > 0).alias("short_areas"),
            largest_shortfall["area"].alias("worst_area"),
        )
    )


def monthly_rollup(areas: DataFrame) -> DataFrame:
    """Aggregate demand and served share per area and month, with area and grid subtotals and a grand total."""
    monthly = (
        areas.filter("demand > 0 AND supply >= 0")
        .groupBy(*AREA, truncate_to_month("report_date").alias("month"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("demand").alias("demand"),
            F.max("demand").alias("max_demand"),
            F.sum(F.least("demand", "supply")).alias("served"),
        )
    )
    # Pre-aggregating by month leaves the rollup about 30x fewer rows to expand.
    level = F.get(F.lit(["month", "area", "grid", "all"]), F.bit_count(F.grouping_id()))
    totals = monthly.rollup(*AREA, "month").agg(
        level.alias("level"),
        F.sum("readings").alias("readings"),
        (F.sum("demand") / F.sum("readings")).alias("mean_demand"),
        F.max("max_demand").alias("max_demand"),
        (F.sum("served") / F.sum("demand")).alias("served_share"),
    )
    return totals.select(
        "level", *AREA, "month", "readings", "mean_demand", "max_demand", "served_share"
    )


def fill_gaps(areas: DataFrame) -> DataFrame:
    """Fill missing daily demand between each area's first and last reading by linear interpolation."""
    area_window = Window.partitionBy(*AREA).orderBy("report_date")
    segments = areas.filter("demand IS NOT NULL").select(
        *AREA_DAY_KEY,
        "demand",
        (F.lead("demand").over(area_window) - F.col("demand")).alias("rise"),
        F.coalesce(
            F.datediff(F.lead("report_date").over(area_window), "report_date"), F.lit(1)
        ).alias("length"),
    )
    offset = F.col("offset")
    interpolated = F.col("demand") + F.col("rise") * offset / F.col("length")
    return segments.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(
        *AREA,
        F.date_add("report_date", offset).alias("report_date"),
        F.when(offset > 0, interpolated).otherwise(F.col("demand")).alias("demand"),
        (offset > 0).alias("filled"),
    )


def add_lag_features(areas: DataFrame) -> DataFrame:
    """Add calendar-day lags and trailing statistics. Only earlier dates are used, to prevent data leakage."""
    return _with_day_number(areas.filter("demand IS NOT NULL")).select(
        *AREA_DAY_KEY,
        "demand",
        (F.weekday("report_date") + 1).alias("weekday"),
        *[
            F.max("demand").over(_day_range_window(-lag, -lag)).alias(f"lag_{lag}")
            for lag in (1, 7, 364)
        ],
        F.avg("demand").over(_day_range_window(-7, -1)).alias("mean_7"),
        F.count("*").over(_day_range_window(-28, -1)).alias("readings_28"),
        F.avg("demand").over(_day_range_window(-28, -1)).alias("mean_28"),
        F.max("demand").over(_day_range_window(-28, -1)).alias("max_28"),
    )


def find_shortage_periods(areas: DataFrame) -> DataFrame:
    """Return the periods of consecutive days on which an area's demand exceeded its supply."""
    shortfall = F.col("demand") - F.col("supply")
    return merge_spans(
        as_spans(areas.filter("demand > supply"), "report_date"),
        AREA,
        F.count("*").cast("int").alias("days"),
        F.avg(shortfall).alias("mean_shortfall"),
        F.max(shortfall).alias("max_shortfall"),
    )


def find_peak_days(areas: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each area's ``top_n`` days by demand per year, with its share of total grid demand on each day."""
    readings = areas.filter("demand > 0").withColumn("year", F.year("report_date"))
    grid_totals = readings.groupBy("grid_id", "report_date").agg(
        F.sum("demand").alias("grid_demand")
    )
    rank = F.row_number().over(
        Window.partitionBy(*AREA, "year").orderBy(F.desc("demand"), "report_date")
    )
    peaks = readings.withColumn("position", rank).filter(F.col("position") <= top_n)
    share = (F.col("demand") / F.col("grid_demand")).alias("grid_share")
    columns = [*AREA, "year", "position", "report_date", "demand", "supply"]
    # Salt the join to avoid skew: all areas of a large grid may peak on the same day.
    peaks, grid_totals = materialize_all(peaks.select(columns), grid_totals)
    return salted_join(peaks, grid_totals, ["grid_id", "report_date"], "area").select(
        *columns, share
    )


def year_over_year(areas: DataFrame) -> DataFrame:
    """Compare each area's monthly median demand with the same month of the previous year."""
    monthly = (
        areas.filter("demand > 0")
        .repartition(*AREA)
        .groupBy(*AREA, truncate_to_month("report_date").alias("month"))
        .agg(F.count("*").alias("readings"), F.median("demand").alias("median_demand"))
    )
    prior_year = (
        Window.partitionBy(*AREA)
        .orderBy(F.year("month") * 12 + F.month("month"))
        .rangeBetween(-12, -12)
    )
    monthly = monthly.withColumn(
        "last_year_median", F.max("median_demand").over(prior_year)
    )
    return monthly.withColumn(
        "growth_factor", F.try_divide("median_demand", "last_year_median")
    )


def decompose(areas: DataFrame) -> DataFrame:
    """Decompose demand multiplicatively into a centred seven-day trend, a weekday factor and a remainder."""
    week_window = _day_range_window(-3, 3)
    trend = F.when(
        F.count("*").over(week_window) == 7, F.avg("demand").over(week_window)
    )
    factor = F.median(F.try_divide("demand", "trend")).over(
        Window.partitionBy(*AREA, F.weekday("report_date"))
    )
    return (
        _with_day_number(areas.filter("demand > 0"))
        .select(*AREA_DAY_KEY, "demand", trend.alias("trend"))
        .withColumn("weekday_factor", factor)
        .withColumn(
            "remainder",
            F.try_divide("demand", F.col("trend") * F.col("weekday_factor")),
        )
    )


def detect_outliers(
    areas: DataFrame, radius: int = 14, min_neighbours: int = 7, factor: float = 2.0
) -> DataFrame:
    """Return readings that differ from the median of the surrounding days by a ratio of more than ``factor``.

    Each series is bucketed into blocks of ``radius`` days, so a reading's neighbours all fall in three blocks.
    The median is skipped where those blocks vary by no more than ``factor``, which is nearly always the case.
    """
    blocks = (
        areas.filter("demand IS NOT NULL")
        .repartition(*AREA)
        .groupBy(*AREA, F.floor(F.unix_date("report_date") / radius).alias("block"))
        .agg(F.collect_list(F.struct("report_date", "demand")).alias("own"))
    )
    adjacent_blocks = F.collect_list("own").over(
        Window.partitionBy(*AREA).orderBy("block").rangeBetween(-1, 1)
    )
    blocks = blocks.withColumn("nearby", F.flatten(adjacent_blocks))
    candidate_blocks = blocks.filter(
        F.array_max("nearby.demand") > F.array_min("nearby.demand") * factor
    )
    neighbours = F.filter(
        "nearby",
        lambda x: F.abs(F.datediff(x["report_date"], "report_date")).between(1, radius),
    )
    readings = candidate_blocks.select(*AREA, "nearby", F.inline("own"))
    candidates = readings.withColumn(
        "around", evaluate_once(F.sort_array(neighbours["demand"]))
    ).select(
        *AREA_DAY_KEY,
        "demand",
        _median_of_sorted("around").alias("local_median"),
        F.size("around").cast("bigint").alias("neighbours"),
    )
    median = F.col("local_median")
    direction = F.when(F.col("demand") > median * factor, "high").when(
        F.col("demand") < median / factor, "low"
    )
    candidates = candidates.filter(
        (F.col("neighbours") >= min_neighbours) & (median > 0)
    )
    return candidates.withColumn("direction", direction).filter("direction IS NOT NULL")


def smooth(
    areas: DataFrame, level_gain: float = 0.2, weekday_gain: float = 0.1
) -> DataFrame:
    """Apply exponential smoothing with weekday seasonality, adding the one-step forecast and the updated level.

    The level and seasonal factors are mutually recursive, which no window aggregate can express, so each
    area's series is processed sequentially within a task.
    """

    def smooth_series(series: pa.RecordBatch) -> pa.RecordBatch:
        demands = series["demand"].to_numpy().tolist()
        level, factors = demands[0], [1.0] * 7
        forecasts, levels = [], []
        for weekday, demand in zip(
            pc.day_of_week(series["report_date"]).to_numpy().tolist(), demands
        ):
            forecasts.append(level * factors[weekday])
            level = (1 - level_gain) * level + level_gain * demand / factors[weekday]
            factors[weekday] = (1 - weekday_gain) * factors[
                weekday
            ] + weekday_gain * demand / level
            levels.append(level)
        return series.append_column("expected", pa.array(forecasts)).append_column(
            "level", pa.array(levels)
        )

    readings = areas.filter("demand > 0").select(*AREA_DAY_KEY, "demand")
    schema = f"{readings.schema.toDDL()}, expected double, level double"
    return apply_per_group(readings, AREA, smooth_series, schema, order=["report_date"])


def load_duration(
    areas: DataFrame,
    percents: Sequence[int] = LOAD_DURATION_PERCENTS,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each grid's load-duration curve using a mergeable sketch with rank error at most ``1 / accuracy``."""
    curve = F.percentile_approx(
        "demand", [percent / 100 for percent in percents], accuracy
    )
    grids = (
        areas.filter("demand > 0")
        .groupBy("grid_id")
        .agg(F.count("*").alias("readings"), curve.alias("curve"))
    )
    points = F.explode(F.map_from_arrays(F.lit(list(percents)), "curve")).alias(
        "percent", "demand"
    )
    return grids.select("grid_id", "readings", points).select(
        "grid_id", "percent", "readings", "demand"
    )


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.unix_date("report_date"))


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-area window from ``start`` to ``end`` calendar days relative to the current row, inclusive."""
    return Window.partitionBy(*AREA).orderBy("day").rangeBetween(start, end)


def _median_of_sorted(sorted_values: str) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
