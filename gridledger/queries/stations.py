"""Queries on stations and their registry."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import lineage, registry, spellings
from gridledger.operators.extraction import plant_records, station_rows
from gridledger.operators.keys import union_by_name
from gridledger.plans.registry import (
    export_registry,
    extend_registry,
    update_station_versions,
)
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables


def station_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's stations, with area labels from the subtotal rows above and below them."""
    return station_rows(read_table(spark, data_dir, "sheet_cells").drop("grid_id"))


def station_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise when each station name appears in the reports and whether it is registered."""
    cells, files, known_stations = read_tables(
        spark, data_dir, "sheet_cells", "report_files", "known_stations"
    )
    return registry.sightings(station_rows(cells), files, known_stations)


def registry_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unregistered stations to the registry and return the result."""
    tables = read_tables(
        spark, data_dir, "known_stations", "sheet_cells", "report_files"
    )
    return extend_registry(*tables, create_scratch_folder(spark, "registry"))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each station's fuel, producer and capacity."""
    cells, files = read_tables(spark, data_dir, "sheet_cells", "report_files")
    return update_station_versions(
        cells, files, create_scratch_folder(spark, "versions")
    )


def station_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registry to CSV and read it back."""
    return export_registry(
        read_table(spark, data_dir, "known_stations"),
        create_scratch_folder(spark, "export"),
    )


def capacity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each grid's registered capacity by every combination of area, fuel and producer."""
    return registry.capacity_cube(read_table(spark, data_dir, "known_stations"))


def station_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spelling variants of each station name."""
    known_stations, plant_history = read_tables(
        spark, data_dir, "known_stations", "plant_history"
    )
    return spellings.group_spelling_variants(
        spellings.get_station_names(known_stations, plant_history)
    )


def station_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each station name to its predecessors across renames, splits and mergers."""
    station_days, plants, cells = read_tables(
        spark, data_dir, "station_days", "plant_history", "sheet_cells"
    )
    known_stations, files = read_tables(
        spark, data_dir, "known_stations", "report_files"
    )
    renames = {
        "power_station": "name",
        "power_plant_name": "name",
        "area_below": "area",
    }
    observations = union_by_name(
        *[
            df.withColumnsRenamed(renames)
            for df in (station_days, plants, plant_records(cells))
        ]
    )
    attributes = union_by_name(
        *[
            df.withColumnsRenamed(renames)
            for df in (station_days, known_stations, station_rows(cells))
        ]
    )
    return lineage.build_station_lineage(observations, attributes, files)
