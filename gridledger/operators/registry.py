"""Station registry operators: first occurrences, lookups, change history and capacity totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import date_from_name
from gridledger.functions.text import UNKNOWN_FUEL, fuel_name
from gridledger.layout import CAPACITIES, STATION_ATTRIBUTES
from gridledger.operators.coverage import dated_files
from gridledger.operators.history import PLANT_KEY
from gridledger.operators.keys import first_per_key

STATION_KEY = ("grid_id", "power_station")


def first_seen(station_rows: DataFrame, area_from_below: bool = False) -> DataFrame:
    """Return all rows for each exact station name from the first file that lists it, ordered by file name.

    ``area`` is the label of the subtotal above the station. If subtotals come at the end of their sections,
    set ``area_from_below`` to assign each station its own area instead of the preceding one.
    """
    rows = station_rows.withColumn(
        "area", F.col("area_below" if area_from_below else "area_above")
    )
    return first_per_key(
        rows.drop("area_above", "area_below"),
        STATION_KEY,
        "file_name",
        "file_id",
        keep_ties=True,
    )


def filter_unknown_stations(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the rows with no registry match on grid and exact station name."""
    return rows.join(
        registry.select(*STATION_KEY).distinct(), list(STATION_KEY), "left_anti"
    )


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Keep each station's first entry, which is authoritative, and add a normalized ``fuel`` column."""
    return first_per_key(registry, STATION_KEY, "entry_id").withColumn(
        "fuel", fuel_name("fuel_type")
    )


def with_registry_entry(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join plants to their registry entries. Unmatched plants get nulls, except that ``fuel`` is ``unknown``."""
    entries = deduplicate_registry(registry).withColumnRenamed(
        "power_station", "power_plant_name"
    )
    return plants.join(entries, list(PLANT_KEY), "left").fillna(UNKNOWN_FUEL, ["fuel"])


def sightings(
    station_rows: DataFrame, files: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each station's occurrence counts, first and last seen dates, and whether it is in the registry."""
    file_counts = station_rows.groupBy("file_id", *STATION_KEY).count()
    dated_counts = file_counts.join(
        files.select("file_id", date_from_name("file_name").alias("day")), "file_id"
    )
    station_stats = dated_counts.groupBy(*STATION_KEY).agg(
        F.sum("count").alias("sightings"),
        F.count("*").alias("files"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    )
    known_stations = registry.select(
        *STATION_KEY, F.lit(True).alias("known")
    ).distinct()
    return station_stats.join(known_stations, list(STATION_KEY), "left").fillna(
        False, ["known"]
    )


def get_dated_station_rows(station_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return station rows with ``file_date`` (from the file name) and ``modified_at``, excluding undated files."""
    rows = station_rows.join(
        dated_files(files).select("file_id", "file_date", "modified_at"), "file_id"
    )
    return rows.select(
        *STATION_KEY,
        "file_date",
        *STATION_ATTRIBUTES,
        "modified_at",
        "file_id",
        "row_idx",
    )


def daily_sightings(dated: DataFrame) -> DataFrame:
    """Deduplicate to one row per station and day, keeping its first row in the latest report."""
    return first_per_key(
        dated,
        [*STATION_KEY, "file_date"],
        F.desc("modified_at"),
        F.desc("file_id"),
        "row_idx",
    )


def versions(daily_snapshots: DataFrame) -> DataFrame:
    """Build each station's SCD Type 2 history from daily snapshots, with a new version whenever an attribute changes."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("file_date")
    attributes = F.struct(*STATION_ATTRIBUTES)
    changes = daily_snapshots.withColumn(
        "changed", ~attributes.eqNullSafe(F.lag(attributes).over(station_window))
    ).filter("changed")
    return changes.select(
        *STATION_KEY,
        F.row_number().over(station_window).alias("version"),
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(station_window).alias("valid_to"),
        *STATION_ATTRIBUTES,
    )


def capacity_cube(registry: DataFrame) -> DataFrame:
    """Aggregate each grid's capacity by every combination of area, fuel and producer.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (area = 4, fuel = 2, producer = 1). It distinguishes
    a subtotal from a group whose dimension value is null.
    """
    dimensions = ["area", "fuel", "producer"]
    subsets = [
        [name for bit, name in enumerate(dimensions) if mask >> bit & 1]
        for mask in range(8)
    ]
    groups = deduplicate_registry(registry).groupingSets(
        [["grid_id", *names] for names in subsets], "grid_id", *dimensions
    )
    cube = groups.agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.count("*").alias("stations"),
        *[F.sum(name).alias(name) for name in CAPACITIES],
    )
    return cube.select("grid_id", "rolled_up", *dimensions, "stations", *CAPACITIES)
