"""Test that stored tables are identical after single-batch, out-of-order, replayed and interrupted loads."""

import pytest
from pyspark.sql import functions as F

from gridledger.operators import keys
from gridledger.operators.extraction import area_rows, plant_records
from gridledger.operators.history import filter_invalid_keys
from gridledger.plans import history, registry
from gridledger.queries import demand_sql, generation_sql, stations_sql
from gridledger.sources.tables import read_tables
from gridledger.sources.versioned import VersionedTable
from tests.awkward_tables import write_edge_case_tables
from tests.reports import build_cell_rows, build_forecast_sheet, report
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_lines,
    day,
    create_dataframe,
    moment,
    open_database,
    collect_sorted_rows,
    table,
)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=8)
    return str(folder)


def split_into_batches_with_replay(cells):
    """Split cells into two out-of-order batches by file ID parity, then replay the first batch."""
    return [cells.filter(F.col("file_id") % 2 == parity) for parity in (0, 1, 0)]


def build_cumulative_snapshots(df, key_col="file_id"):
    """Return cumulative snapshots with roughly one third, two thirds and all of the rows."""
    return [
        df.filter(F.pmod(F.xxhash64(key_col), F.lit(3)) <= max_bucket)
        for max_bucket in range(3)
    ]


def test_area_upsert_is_order_independent(spark, awkward_dir, tmp_path):
    area_history, cells, files = read_tables(
        spark, awkward_dir, "area_history", "sheet_cells", "report_files"
    )
    for snapshot_df, batch_df in zip(
        build_cumulative_snapshots(area_history), split_into_batches_with_replay(cells)
    ):
        merged_df = history.upsert_area_history(
            snapshot_df, batch_df, files, str(tmp_path)
        )
    assert_matches_sql(
        merged_df, open_database(awkward_dir), demand_sql.AREA_HISTORY_UPSERT
    )
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "unkeyed_area_rows")), "report_date", "area"
    )
    assert quarantined_rows and all(
        report_date is None or area in (None, "SubTOTAL")
        for report_date, area in quarantined_rows
    )
    assert (
        len(quarantined_rows)
        == filter_invalid_keys(area_rows(cells), "area").join(files, "file_id").count()
    )


@pytest.mark.parametrize("grid_id", [1, None])
def test_area_upsert_handles_null_keys_and_duplicate_rows(spark, tmp_path, grid_id):
    history_rows = [
        (1, row, grid_id, day(0), area, 9.0, 8.0, moment())
        for row, area in enumerate(["A", "B", "C", None])
    ]
    areas_by_file = {2: [("B", 5, None, 0), ("D", 4, 3, 1)], 3: [("C", 2, 1, 1)]}
    sheets = {
        file_id: report(build_forecast_sheet(areas=areas, day=day(0)))
        for file_id, areas in areas_by_file.items()
    }
    cells = table(
        spark,
        "sheet_cells",
        [cell for item in sheets.items() for cell in build_cell_rows(*item, grid_id)],
    )
    # File 3 has a null arrival time, so the existing history row takes precedence.
    files = table(
        spark,
        "report_files",
        [(2, 1, grid_id, "b", 1, moment()), (3, 1, grid_id, "c", 1, None)] * 2,
    )
    for _ in range(2):
        merged_df = history.upsert_area_history(
            table(spark, "area_history", history_rows * 2), cells, files, str(tmp_path)
        )
        assert collect_sorted_rows(merged_df) == [
            (grid_id, "A", day(0), 9.0, 8.0, 1, "kept"),
            (grid_id, "B", day(0), 5.0, None, 2, "updated"),
            (grid_id, "C", day(0), 9.0, 8.0, 1, "updated"),
            (grid_id, "D", day(0), 4.0, 3.0, 2, "inserted"),
        ]


def test_area_upsert_handles_empty_tables(spark, tmp_path):
    tables = [
        table(spark, name, [])
        for name in ("area_history", "sheet_cells", "report_files")
    ]
    for _ in range(2):
        assert history.upsert_area_history(*tables, str(tmp_path)).isEmpty()


def test_plant_reload_is_order_independent(spark, awkward_dir, tmp_path):
    plant_history, cells, files = read_tables(
        spark, awkward_dir, "plant_history", "sheet_cells", "report_files"
    )
    for snapshot_df, batch_df in zip(
        build_cumulative_snapshots(plant_history), split_into_batches_with_replay(cells)
    ):
        reloaded_df = history.reload_plant_history(
            snapshot_df, batch_df, files, str(tmp_path)
        )
    assert_matches_sql(
        reloaded_df, open_database(awkward_dir), generation_sql.PLANT_HISTORY_RELOAD
    )
    undated_rows = collect_sorted_rows(
        plant_records(cells).filter("report_date IS NULL").join(files, "file_id"),
        "file_id",
        "col_idx",
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "undated_plant_records"))
    assert (
        undated_rows
        and collect_sorted_rows(quarantined_df, "file_id", "col_idx") == undated_rows
    )


def test_stored_registry_includes_entries_added_to_known_stations(
    spark, awkward_dir, tmp_path
):
    known_stations, cells, files = read_tables(
        spark, awkward_dir, "known_stations", "sheet_cells", "report_files"
    )
    registry.extend_registry(
        build_cumulative_snapshots(known_stations, "entry_id")[0],
        cells.limit(0),
        files,
        str(tmp_path),
    )
    registry_df = registry.extend_registry(known_stations, cells, files, str(tmp_path))
    assert_matches_sql(
        registry_df, open_database(awkward_dir), stations_sql.REGISTRY_EXTEND
    )


def test_station_versions_match_full_rebuild_after_late_arriving_reports(
    spark, awkward_dir, tmp_path
):
    cells, files = read_tables(spark, awkward_dir, "sheet_cells", "report_files")
    is_april_file = F.col("file_name").rlike("2018.04")
    for batch_df in split_into_batches_with_replay(cells):
        registry.update_station_versions(
            batch_df, files.filter(~is_april_file), str(tmp_path)
        )
    versions = registry.update_station_versions(
        cells, files.filter(is_april_file), str(tmp_path)
    )
    assert_matches_sql(
        versions, open_database(awkward_dir), stations_sql.STATION_VERSIONS
    )


def test_stations_are_added_and_logged_exactly_once_after_interruption(
    spark, awkward_dir, tmp_path, stop_at
):
    tables = read_tables(
        spark, awkward_dir, "known_stations", "sheet_cells", "report_files"
    )
    with stop_at("new_station_log"):
        registry.extend_registry(*tables, str(tmp_path))
    for _ in range(2):
        registry_df = registry.extend_registry(*tables, str(tmp_path))
    assert_matches_sql(
        registry_df, open_database(awkward_dir), stations_sql.REGISTRY_EXTEND
    )
    log_rows = collect_sorted_rows(
        VersionedTable(spark, str(tmp_path / "new_station_log")).read(),
        "file_id",
        "power_station",
    )
    assert log_rows and log_rows == collect_sorted_rows(
        registry_df.filter("entry_id IS NULL"), "file_id", "power_station"
    )


def test_validation_quarantines_all_replays_and_rerun_overwrites_both_partitions(
    spark, tmp_path
):
    record = (1, 1, 1, day(0), "Alpha", *[1.0] * 6, moment())
    output_dir = tmp_path / "validated_plant_records"
    counts = history.validate_plant_history(
        table(spark, "plant_history", [record] * 25_001), str(tmp_path)
    )
    assert collect_sorted_rows(counts) == [
        (1, "clean", 1, 1),
        (1, "replayed", 25_000, 1),
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(output_dir / "decision=quarantined"))
        )
        == [(*record, "replayed")] * 25_000
    )
    history.validate_plant_history(
        table(spark, "plant_history", [record]), str(tmp_path)
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir))) == [
        (*record, "clean", "clean")
    ]


@pytest.mark.parametrize(
    "hot_rows", [0, 2, 100], ids=["all files hot", "some files hot", "no file hot"]
)
def test_validation_handles_null_keys_and_duplicate_ids(
    spark, tmp_path, monkeypatch, hot_rows
):
    def build_record(file_id, col_idx, name, energy=1.0, grid_id=1, report_date=day(0)):
        return (
            file_id,
            col_idx,
            grid_id,
            report_date,
            name,
            energy,
            *[None] * 5,
            moment(),
        )

    expected = [
        (*build_record(1, 1, "Alpha"), "superseded"),
        (*build_record(1, 1, "Alpha"), "replayed"),
        (*build_record(1, 2, None), "no_name"),
        (*build_record(2, 1, "Alpha", energy=None), "no_measures"),
        (*build_record(2, 1, "Alpha", energy=None), "replayed"),
        (*build_record(3, 1, "Beta"), "clean"),
        (*build_record(3, 1, "Beta", energy=-1.0), "negative"),
        (*build_record(4, 1, "Alpha", grid_id=None), "clean"),
        (*build_record(5, None, "Grand Total"), "total"),
        (*build_record(None, 1, "Gamma"), "superseded"),
        (*build_record(None, 2, None, report_date=None), "no_date"),
        (*build_record(None, 2, None, report_date=None), "replayed"),
    ]
    monkeypatch.setattr(keys, "_HOT_ROWS", hot_rows, raising=False)
    history.validate_plant_history(
        table(spark, "plant_history", [row[:-1] for row in expected]), str(tmp_path)
    )
    validated_df = spark.read.parquet(str(tmp_path / "validated_plant_records"))
    assert_same_rows(collect_sorted_rows(validated_df.drop("decision")), expected)


def test_validation_handles_empty_history(spark, tmp_path):
    assert history.validate_plant_history(
        table(spark, "plant_history", []), str(tmp_path)
    ).isEmpty()


def test_append_batches_preserves_batch_schemas_and_unions_by_name(spark, tmp_path):
    batches = {
        "one": create_dataframe(spark, "a int, b int", [(1, 2)] * 2),
        "two": create_dataframe(spark, "c int, a int", [(3, 4)]),
    }
    appended_df = history.append_batches(batches, str(tmp_path))
    assert collect_sorted_rows(appended_df, "batch", "a", "b", "c") == [
        ("one", 1, 2, None)
    ] * 2 + [("two", 4, None, 3)]
    assert spark.read.parquet(str(tmp_path / "batch=two")).columns == ["c", "a"]


def test_empty_registry_exports_header_only_csv(spark, tmp_path):
    empty_df = table(spark, "known_stations", [])
    assert registry.export_registry(empty_df, str(tmp_path)).isEmpty()
    assert read_csv_lines(tmp_path / "known_stations.csv") == (
        {",".join(empty_df.columns)},
        [],
    )
