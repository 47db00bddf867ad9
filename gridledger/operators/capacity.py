"""Compare declared station capacity with demand and with actual plant output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.history import PLANT_KEY, PLANT_DAY_KEY, filter_valid_keys
from gridledger.operators.keys import latest_per_key, salt, union_by_name
from gridledger.operators.registry import daily_sightings, get_dated_station_rows
from gridledger.sources.storage import materialize_all

_ARRIVAL_ORDER = ("modified_at", "file_id")


def compute_reserve_margins(
    area_rows: DataFrame, station_rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Compare available capacity with demand per grid and day, taking both from each folder's latest valid report."""
    demand = (
        filter_valid_keys(area_rows, "area")
        .filter("demand > 0")
        .groupBy("file_id", "grid_id", "report_date")
    )
    demand = demand.agg(F.sum("demand").alias("demand"))
    available_capacity = F.sum(F.greatest("present_capacity", F.lit(0.0))).alias(
        "present_capacity"
    )
    reports = demand.join(
        station_rows.groupBy("file_id").agg(available_capacity), "file_id", "left"
    )
    reports = reports.join(files.select("folder_id", *_ARRIVAL_ORDER), "file_id")
    return (
        latest_per_key(reports, ["folder_id", "report_date"], *_ARRIVAL_ORDER)
        .groupBy("grid_id", "report_date")
        .agg(
            F.count("*").alias("reports"),
            F.sum("demand").alias("demand"),
            F.zeroifnull(F.sum("present_capacity")).alias("present_capacity"),
        )
        .withColumn("cover", F.col("present_capacity") / F.col("demand"))
    )


def find_peaks_over_capacity(
    plant_records: DataFrame, station_rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Return plant records whose peak exceeds the station's latest capacity declared on or before the report date.

    This is an as-of join. Declarations are unioned with the distinct lookup keys and forward-filled per station,
    so the date range bounds each window. A day can have any number of records, so the final join is salted.
    """
    valid_records = filter_valid_keys(plant_records, "power_plant_name").join(
        files, "file_id", "left_semi"
    )
    peak = F.greatest("day_peak", "evening_peak").alias("peak")
    declarations = get_dated_station_rows(station_rows, files).filter(
        "present_capacity IS NOT NULL"
    )
    declarations = daily_sightings(declarations).select(
        "grid_id",
        F.col("power_station").alias("power_plant_name"),
        F.col("file_date").alias("report_date"),
        F.struct("present_capacity", F.col("file_date").alias("declared_on")).alias(
            "declaration"
        ),
    )
    records, declarations = materialize_all(
        valid_records.select("file_id", "col_idx", *PLANT_DAY_KEY, peak), declarations
    )

    join_keys = [*PLANT_DAY_KEY, "salt"]
    salted = records.withColumn("salt", salt(records, "file_id"))
    forward_fill = F.last("declaration", ignorenulls=True).over(
        Window.partitionBy(*PLANT_KEY).orderBy("report_date")
    )
    lookup = union_by_name(
        salted.select(join_keys).distinct(), declarations
    ).withColumn("declaration", forward_fill)
    over_capacity = salted.join(lookup, join_keys).filter(
        "peak > declaration.present_capacity"
    )
    return over_capacity.select(*records.columns, "declaration.*")
