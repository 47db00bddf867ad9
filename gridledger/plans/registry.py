"""Jobs that maintain and export the stored station registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.names import has_extension
from gridledger.layout import STANDARD, STATION_FIELDS, ReportLayout
from gridledger.operators import extraction, registry
from gridledger.operators.keys import union_by_name
from gridledger.sources.csv_files import read_csv, write_csv
from gridledger.sources.storage import scratch_tables
from gridledger.sources.versioned import VersionedTable, by_month

_ENTRY_COLUMNS = ("entry_id", "file_id", "row_idx", "grid_id", *STATION_FIELDS, "area")


def extend_registry(
    known_stations: DataFrame,
    cells: DataFrame,
    files: DataFrame,
    output: str,
    area_from_below: bool = False,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Append new stations to ``registry``, and log their source files to ``new_station_log``.

    Missing ``known_stations`` entries are also added and take precedence. The log is synced with the registry on
    every run, so a failure between the two writes loses no data.
    """
    spark = known_stations.sparkSession
    table = VersionedTable(spark, f"{output}/registry")
    log = VersionedTable(spark, f"{output}/new_station_log")
    workbooks = files.filter(has_extension("file_name")).select("file_id", "file_name")
    station_rows = extraction.station_rows(cells, layout.stations).join(
        workbooks, "file_id"
    )
    incoming = registry.first_seen(station_rows, area_from_below)
    stored = table.read() if table.version else known_stations.limit(0)
    seed = known_stations.join(stored, "entry_id", "left_anti")
    # The registry schema is the union of the known and extracted station columns; missing columns are null.
    table.append(
        union_by_name(
            seed,
            registry.filter_unknown_stations(
                incoming, union_by_name(known_stations, stored)
            ),
        )
    )

    log_entries = (
        table.read()
        .filter("file_id IS NOT NULL")
        .select("grid_id", "file_id", "file_name", "power_station")
    )
    log.append(
        registry.filter_unknown_stations(log_entries, log.read())
        if log.version
        else log_entries
    )
    return table.read().select(*_ENTRY_COLUMNS)


def update_station_versions(
    cells: DataFrame, files: DataFrame, output: str, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Merge decoded reports, including late arrivals, into ``station_sightings`` and update ``station_versions``.

    Versions starting before the first changed month already summarize the earlier partitions, so those are not reread.
    """
    spark = cells.sparkSession
    sightings = VersionedTable(
        spark, f"{output}/station_sightings", by_month("file_date")
    )
    versions = VersionedTable(spark, f"{output}/station_versions")
    incoming = registry.get_dated_station_rows(
        extraction.station_rows(cells, layout.stations), files
    )
    with scratch_tables(spark) as scratch:
        sightings.merge(
            scratch.store(incoming) if sightings.version else incoming,
            registry.daily_sightings,
        )

    if not versions.version:
        versions.replace_partitions(
            registry.versions(sightings.read()), str(sightings.version)
        )
    elif changed_months := sightings.partitions(changed_after=int(versions.tag)):
        cutoff = min(changed_months)
        prior_versions = (
            versions.read()
            .filter(F.col("valid_from") < cutoff)
            .withColumnRenamed("valid_from", "file_date")
        )
        recent = sightings.read(
            month for month in sightings.partitions() if month >= cutoff
        )
        versions.replace_partitions(
            registry.versions(union_by_name(prior_versions, recent)),
            str(sightings.version),
        )
    return versions.read()


def export_registry(known_stations: DataFrame, output: str) -> DataFrame:
    """Write the registry to ``known_stations.csv``, and return what that reads back as."""
    path = f"{output}/known_stations.csv"
    write_csv(known_stations, path)
    return read_csv(known_stations.sparkSession, path, known_stations.schema)
