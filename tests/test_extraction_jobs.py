"""End-to-end tests of the workbook-to-CSV jobs. All reports, including the corrupt ones, are synthetic."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pytest

from gridledger.layout import STANDARD, AreaLayout
from gridledger.plans import datasets, extraction, refresh
from gridledger.queries import terms_sql as t
from gridledger.queries import workbooks as queries
from gridledger.sources.archive import list_archive
from tests import reports
from tests.awkward_tables import generate_edge_case_report
from tests.reports import (
    REPORT_DAY,
    build_forecast_sheet,
    build_generation_sheet,
    report,
    drop_cells,
)
from tests.support import (
    assert_matches_sql,
    read_csv_lines,
    create_dataframe,
    moment,
    open_database,
    collect_sorted_rows,
    write_table_part,
    table,
)

GENERATION_HEADER = "date,power_plant_name,energy_produced(kWH),fuel_cost,day_peak,evening_peak,forecast_day_peak,forecast_evening_peak"
REGISTRY_HEADER = (
    "Power Station Name,Fuel Type,Producer,Installed Capacity,Present Capacity,Area"
)


def as_bytes(content) -> bytes:
    return content if isinstance(content, bytes) else reports.workbook(content)


def create_workbook_table(spark, contents: dict):
    rows = [
        (file_id, 1, 1, name, moment(file_id), as_bytes(content))
        for file_id, (name, content) in enumerate(contents.items())
    ]
    return table(spark, "workbooks", rows)


def create_archive_folder(parent: Path, contents: dict) -> str:
    folder = parent / "archive"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(as_bytes(content))
    return str(folder)


def read_skip_reasons(spark, path: Path) -> dict[str, str]:
    return dict(
        collect_sorted_rows(spark.read.parquet(str(path)), "file_name", "reason")
    )


def test_area_block_variations(spark, tmp_path):
    base = build_forecast_sheet(
        areas=[(f"Area {n}", 10, 9, 1) for n in range(9)] + [("Total", 90, 81, 9)]
    )
    sheets = {
        "plain.xlsm": base,
        "repeated caption.xlsm": base
        | {(20, 9): "AREA WISE DEMAND", (35, 0): "area wise demand"},
        "load shed only.xlsm": drop_cells(base, lambda r, c: r == 24 and c < 12),
        "name only.xlsm": drop_cells(base, lambda r, c: r == 24 and c > 9),
        "twelve columns.xlsm": drop_cells(base, lambda r, c: c > 11),
        "undated.xlsm": drop_cells(base, lambda r, c: (r, c) == (40, 1)),
        "text date.xlsm": base | {(40, 3): "05/03/2021"},
        "eleven columns.xlsm": drop_cells(base, lambda r, c: c > 10),
        "bad date.xlsm": base
        | {(40, 3): "soon", (41, 1): "(yesterday)", (41, 3): REPORT_DAY},
        "blank date.xlsm": drop_cells(base, lambda r, c: (r, c) == (40, 3)),
        "no caption.xlsm": drop_cells(base, lambda r, c: r == 20),
        "empty sheet.xlsm": {},
        "ignored.xls": base,
        "ignored.XLSM": base,
    }
    workbooks = create_workbook_table(
        spark, {name: {"Forecast": sheet} for name, sheet in sheets.items()}
    )
    area_df = extraction.extract_area_demand(spark, workbooks, str(tmp_path))
    expected_dates = [REPORT_DAY] * 5 + [None, date(2021, 5, 3)]
    assert collect_sorted_rows(
        area_df.groupBy("file_id", "report_date").count()
    ) == list(zip(range(7), expected_dates, [9, 9, 8, 9, 9, 9, 9]))
    assert read_skip_reasons(spark, tmp_path / "area_demand_supply_skipped") == {
        "eleven columns.xlsm": "sheet_too_small",
        "bad date.xlsm": "bad_report_date",
        "blank date.xlsm": "bad_report_date",
        "no caption.xlsm": "anchor_missing",
        "empty sheet.xlsm": "anchor_missing",
    }


def test_area_csv_is_overwritten_and_keeps_header_when_empty(spark, tmp_path):
    areas = [('Metro, "Inner" ', 16099700, 12.5), ("East", "-", 7)]
    folder = create_archive_folder(
        tmp_path, {"a+b 100%.xlsm": report(build_forecast_sheet(areas=areas))}
    )
    csv_path = tmp_path / "area_demand_supply.csv"
    header = {"Area,Demand,Supply,Date"}
    extraction.extract_area_demand(spark, folder, str(tmp_path))
    assert read_csv_lines(csv_path) == (
        header,
        ['"Metro, ""Inner"" ",16099700,12.5,2021-03-04', "East,,7,2021-03-04"],
    )
    extraction.extract_area_demand(spark, folder, str(tmp_path), typed=False)
    assert read_csv_lines(csv_path)[1][1] == "East,-,7,2021-03-04"
    extraction.extract_area_demand(
        spark, create_workbook_table(spark, {"cut.xlsm": b"PK"}), str(tmp_path)
    )
    assert read_csv_lines(csv_path) == (header, [])


def test_area_extraction_supports_custom_layout(spark, tmp_path):
    area_layout = AreaLayout(
        "Plan",
        "Load by zone",
        offset=1,
        height=1,
        first_column=0,
        date_marker="As of",
        date_column=1,
    )
    sheet = {(0, 0): "As of", (0, 1): REPORT_DAY, (2, 0): "Load by zone"}
    sheet |= {(3, 0): "Bay", (3, 1): 5, (3, 2): 4, (4, 0): "x"}
    workbooks = create_workbook_table(spark, {"a.xlsm": {"Plan": sheet}})
    area_df = extraction.extract_area_demand(
        spark, workbooks, str(tmp_path), layout=replace(STANDARD, areas=area_layout)
    )
    assert collect_sorted_rows(area_df) == [(0, 3, 1, "Bay", 5.0, 4.0, REPORT_DAY)]


def test_generation_keeps_blank_and_total_columns_and_logs_bad_files(spark, tmp_path):
    sheet = build_generation_sheet(
        [("A", 1, 2, 3, 4, 5, "-"), (), ("Total", 1, 2, 3, 4, 5, 6)]
    ) | {(9, 5): "note"}
    contents = {
        "2019-01-01.xls": report(generation=sheet),
        "2018-12-31.xlsm": b"too early to matter",
        "2019-01-02.xlsx": report(),
        "report.xlsm": reports.LEGACY_WORKBOOK,
        "2019-01-03.xlsm": report(generation=drop_cells(sheet, lambda r, c: r == 35)),
        "2019-01-04.xlsm": {"Forecast": build_forecast_sheet()},
        "2019-01-05.xlsm": b"",
        "2019-01-06.xls": reports.LEGACY_WORKBOOK,
    }
    extraction.extract_plant_generation(
        spark, create_workbook_table(spark, contents), str(tmp_path)
    )
    expected_lines = ["2021-03-04,,,,,,,"] * 3 + [
        "2021-03-04,A,1,2,3,4,5,",
        "2021-03-04,Total,1,2,3,4,5,6",
    ]
    assert read_csv_lines(tmp_path / "plant_generation.csv") == (
        {GENERATION_HEADER},
        expected_lines,
    )
    assert read_skip_reasons(spark, tmp_path / "plant_generation_skipped") == {
        "report.xlsm": "bad_name_date",
        "2019-01-03.xlsm": "sheet_too_small",
        "2019-01-04.xlsm": "sheet_missing",
        "2019-01-05.xlsm": "unreadable",
        "2019-01-06.xls": "unsupported_format",
    }


def test_latest_generation_reads_given_file_or_latest_in_folder(spark, tmp_path):
    folder = create_archive_folder(
        tmp_path, {"any name.bin": report(), "other.xlsm": b"damaged"}
    )
    extraction.extract_latest_generation(spark, f"{folder}/any name.bin", str(tmp_path))
    assert read_csv_lines(tmp_path / "latest_generation.csv") == (
        {GENERATION_HEADER},
        ["2021-03-04,Alpha,1,2,3,4,5,6"],
    )
    workbooks = create_workbook_table(
        spark, {"older.xlsm": report(), "newer.txt": b"damaged"}
    )
    assert extraction.extract_latest_generation(
        spark, workbooks, str(tmp_path)
    ).isEmpty()
    assert read_skip_reasons(spark, tmp_path / "latest_generation_skipped") == {
        "newer.txt": "unreadable"
    }


@pytest.mark.parametrize(
    ("from_below", "areas"),
    [
        (False, [None, "North", "North", "South"]),
        (True, ["North", "South", "South", None]),
    ],
)
def test_registry_keeps_all_rows_for_station_from_its_first_file(
    spark, tmp_path, from_below, areas
):
    first_file_labels = [
        "Alpha",
        "North Area Total",
        "Beta",
        None,
        "TotalPower 2",
        "Beta",
        "South area total",
        "Remarks",
    ]
    contents = {
        "2021-01-02.xlsm": report(
            build_forecast_sheet(
                [("Alpha", "Coal", "New", 1, 1), ("Alpha ", "Gas", "State", 5, "-")]
            )
        ),
        "2021-01-01.xls": report(
            build_forecast_sheet(
                [(name, "Gas", "State", 5, 4) for name in first_file_labels]
            )
        ),
        "2020-01-01.xlsm": b"damaged",
        "2020-01-02.xlsm": {"Forecast": {(6, 0): "Narrow", (6, 3): 1}},
    }
    registry = extraction.build_station_registry(
        spark, create_workbook_table(spark, contents), str(tmp_path), from_below
    )
    expected = [("Alpha ", None), *zip(["Alpha", "Beta", "Beta", "Remarks"], areas)]
    assert [
        (row[3], row[-1]) for row in collect_sorted_rows(registry.stations)
    ] == expected
    assert read_csv_lines(tmp_path / "station_registry.csv")[0] == {REGISTRY_HEADER}
    expected_log = [
        f"2021-01-01.xls,{name}" for name in ("Alpha", "Beta", "Beta", "Remarks")
    ] + ["2021-01-02.xlsm,Alpha "]
    assert read_csv_lines(tmp_path / "new_stations.csv") == (
        {"File,Power Station Name"},
        expected_log,
    )
    expected_reasons = {
        "2020-01-01.xlsm": "unreadable",
        "2020-01-02.xlsm": "sheet_too_small",
    }
    assert (
        read_skip_reasons(spark, tmp_path / "station_registry_skipped")
        == expected_reasons
    )


def test_refresh_resumes_after_interruption_without_reprocessing_or_partial_output(
    spark, tmp_path, monkeypatch
):
    contents = {
        "Daily Report 05-03-2021.xlsm": report(),
        "2021-03-08.xls": report(),
        "2021-03-08 (1).xls": report(),
    }
    folder = create_archive_folder(tmp_path, contents | {"2021-03-09.xlsm": b"damaged"})
    output_dir = tmp_path / "out"
    original_write_csv = datasets.write_csv

    def write_then_interrupt(df, path, headers):
        original_write_csv(df, path, headers)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(datasets, "write_csv", write_then_interrupt)
        refresh.refresh_archive(spark, folder, str(output_dir))
    assert not list(output_dir.glob("*.csv"))
    part_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.glob("[!_]*/**/part-*")
    }

    summary = refresh.refresh_archive(spark, folder, str(output_dir))
    assert collect_sorted_rows(summary.drop("folder_id")) == [(3, 2, 1, 2, 1, folder)]
    assert part_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in part_mtimes.items()
    )
    assert read_csv_lines(output_dir / "new_stations.csv")[1] == [
        "2021-03-05.xlsm,Alpha"
    ]
    assert len(list(output_dir.glob("*.csv"))) == 4
    skipped_df = spark.read.parquet(str(output_dir / "skipped_files"))
    assert collect_sorted_rows(skipped_df, "job") == [
        ("area",),
        ("generation",),
        ("registry",),
    ]
    assert not (output_dir / "_superseded").exists()
    assert (
        spark.read.parquet(str(output_dir / "cells"))
        .select("file_id")
        .distinct()
        .count()
        == 3
    )


def test_incremental_refresh_applies_all_changes_and_matches_full_refresh(
    spark, tmp_path
):
    def build_station_report(station: str) -> dict:
        return report(
            build_forecast_sheet([(station, "Gas", "State", 1, 1)], [(station, 2, 1)])
        )

    station_by_file = {
        "2021-03-01.xlsm": "Gone",
        "2021-03-02.xlsm": "Old",
        "2021-03-03.xlsm": "Same",
        "final.xlsm": "Final",
    }
    folder = Path(
        create_archive_folder(
            tmp_path,
            {
                name: build_station_report(station)
                for name, station in station_by_file.items()
            },
        )
    )
    output_dir = tmp_path / "out"
    full_refresh_dir = tmp_path / "fresh"
    refresh.refresh_archive(spark, str(folder), str(output_dir))

    (folder / "2021-03-01.xlsm").unlink()
    (folder / "2021-03-02.xlsm").write_bytes(as_bytes(build_station_report("Changed")))
    (folder / "2021-03-06.xlsm").write_bytes(as_bytes(build_station_report("Added")))
    (folder / "2021-03-07.xlsm").touch()
    overrides = create_dataframe(
        spark,
        "override_id int, file_name string, target string",
        [(1, "final.xlsm", "2021-03-04.xlsm")],
    )
    changes = refresh.catch_up_archive(
        spark, str(folder), str(output_dir), overrides=overrides
    )
    assert collect_sorted_rows(changes.drop("folder_id")) == [
        ("area", 3, 1, 1),
        ("generation", 2, 2, 1),
        ("missing_days", 0, 1, 0),
        ("names", 2, 3, 2),
        ("registry", 3, 1, 1),
    ]
    assert (
        spark.read.parquet(str(output_dir / "cells" / "batch=1"))
        .select("file_id")
        .distinct()
        .count()
        == 3
    )

    refresh.refresh_archive(
        spark, str(folder), str(full_refresh_dir), overrides=overrides
    )
    assert (
        "2021-03-02.xlsm,Changed" in read_csv_lines(output_dir / "new_stations.csv")[1]
    )
    assert all(
        read_csv_lines(output_dir / csv_path.name) == read_csv_lines(csv_path)
        for csv_path in full_refresh_dir.glob("*.csv")
    )
    assert read_skip_reasons(spark, output_dir / "skipped_files") == {
        "2021-03-07.xlsm": "unreadable"
    }

    later_cutoff_summary = refresh.refresh_archive(
        spark, str(folder), str(output_dir), date(2021, 3, 4), overrides
    )
    assert (
        collect_sorted_rows(later_cutoff_summary, "plant_records") == [(2,)]
        and not (output_dir / "cells" / "batch=2").exists()
    )


def test_change_counts_deduplicate_rows_and_match_null_keys(spark, tmp_path):
    def create_file_listing(*files):
        rows = [
            (file_id, folder_id, 1, name, 1, moment())
            for file_id, folder_id, name in files
        ]
        return table(spark, "report_files", rows)

    unchanged_files = [
        (1, None, "2021-03-01.xlsm"),
        (2, None, "2021-03-05.xlsm"),
        (3, 7, None),
        (None, 7, "notes.txt"),
    ] * 2
    workbooks = table(spark, "workbooks", [])
    output_dir = str(tmp_path)
    refresh.refresh_archive(
        spark,
        workbooks,
        output_dir,
        files=create_file_listing(*unchanged_files, (4, 8, "gone.txt")),
    )
    changes = refresh.catch_up_archive(
        spark,
        workbooks,
        output_dir,
        files=create_file_listing(*unchanged_files, (5, None, "2021-03-03.xlsm")),
    )
    assert collect_sorted_rows(changes) == [
        (None, "missing_days", 2, 0, 1),
        (None, "names", 2, 1, 0),
        (7, "names", 2, 0, 0),
        (8, "names", 0, 0, 1),
    ]


def test_refresh_detects_changed_content_in_workbook_table(spark, tmp_path):
    for content, expected_count in ((b"damaged", 0), (report(), 1)):
        summary = refresh.refresh_archive(
            spark, create_workbook_table(spark, {"a.xlsm": content}), str(tmp_path)
        )
        assert collect_sorted_rows(summary, "area_rows") == [(expected_count,)]


def test_latest_generation_opens_only_latest_file_in_folder(spark, tmp_path):
    folder = create_archive_folder(
        tmp_path, {"newer.xlsm": report(), "older.xlsm": report()}
    )
    os.utime(f"{folder}/older.xlsm", (0, 0))
    file_listing = list_archive(spark, folder)
    Path(folder, "older.xlsm").unlink()
    assert (
        extraction.extract_latest_generation(spark, file_listing, str(tmp_path)).count()
        == 1
    )


_FIRST_SEEN_SQL = f"""
    FROM station_rows JOIN workbooks USING (file_id, grid_id) WHERE {t.is_workbook("file_name")}
    QUALIFY rank() OVER (PARTITION BY grid_id, power_station ORDER BY file_name, file_id) = 1"""
_RECENT_WORKBOOK_FILTER = f"{t.is_workbook('file_name')} AND {t.prefix_date('file_name')} >= DATE '2019-01-01'"
EXPECTED_SQL_FROM_CELLS = {
    "workbook_cells": "SELECT * EXCLUDE (grid_id) FROM sheet_cells WHERE sheet IN ('Forecast', 'YesterdayGen')",
    "area_demand_supply": """
        SELECT file_id, row_idx, grid_id, area, demand, supply, report_date
        FROM area_rows JOIN workbooks USING (file_id, grid_id) WHERE file_name LIKE '%.xlsm'""",
    "plant_generation": f"""
        SELECT file_id, col_idx, grid_id, {t.prefix_date("file_name")} AS file_date, report_date, power_plant_name,
            {t.PLANT_MEASURES}
        FROM plant_records JOIN workbooks USING (file_id, grid_id) WHERE {_RECENT_WORKBOOK_FILTER}""",
    "plant_generation_single": f"""
        SELECT folder_id, col_idx, file_id, report_date, power_plant_name, {t.PLANT_MEASURES} FROM plant_records
        JOIN (SELECT folder_id, arg_max(file_id, (modified_at, file_id)) AS file_id FROM workbooks GROUP BY 1)
            USING (file_id)""",
    "plant_registry": f"""
        SELECT file_id, row_idx, grid_id, power_station, {t.STATION_ATTRIBUTES}, area_above AS area {_FIRST_SEEN_SQL}""",
    "new_station_log": f"SELECT grid_id, file_id, file_name, power_station {_FIRST_SEEN_SQL}",
    "skipped_files": f"""
        SELECT job, file_id, file_name, CASE
            WHEN job = 'generation' THEN CASE
                WHEN {t.prefix_date("file_name")} IS NULL THEN 'bad_name_date' WHEN NOT ({_RECENT_WORKBOOK_FILTER}) THEN NULL
                WHEN generation_height IS NULL THEN 'sheet_missing'
                WHEN generation_height < 36 THEN 'sheet_too_small' END
            WHEN forecast_width IS NULL THEN 'sheet_missing'
            WHEN job = 'registry' THEN CASE WHEN forecast_width < 5 THEN 'sheet_too_small' END
            WHEN anchor_row IS NULL THEN 'anchor_missing' WHEN forecast_width < 12 THEN 'sheet_too_small'
            WHEN date_row IS NOT NULL AND area_date IS NULL THEN 'bad_report_date' END AS reason
        FROM (SELECT *, unnest(['area', 'generation', 'registry']) AS job FROM workbooks JOIN outlines USING (file_id))
        WHERE reason IS NOT NULL AND (file_name LIKE '%.xlsm' OR job <> 'area' AND file_name LIKE '%.xls')""",
    "archive_refresh": f"""
        , {t.NAME_CATALOG}, kept AS (
            SELECT file_id, folder_id, tidy_name AS file_name, {t.name_date("tidy_name")} AS day
            FROM name_catalog WHERE status <> 'copy')
        SELECT folder_id,
            (SELECT count(*) FROM kept k WHERE k.folder_id = f.folder_id) AS kept_files,
            (SELECT coalesce(max(day) - min(day) + 1 - count(DISTINCT day), 0) FROM kept k
                WHERE k.folder_id = f.folder_id) AS missing_days,
            (SELECT count(*) FROM area_rows JOIN kept k USING (file_id)
                WHERE k.folder_id = f.folder_id AND file_name LIKE '%.xlsm') AS area_rows,
            (SELECT count(*) FROM plant_records JOIN kept k USING (file_id)
                WHERE k.folder_id = f.folder_id AND {_RECENT_WORKBOOK_FILTER}) AS plant_records,
            (SELECT count(DISTINCT power_station) FROM station_rows JOIN kept k USING (file_id)
                WHERE k.folder_id = f.folder_id AND {t.is_workbook("file_name")}) AS stations
        FROM report_folders f""",
}


@pytest.fixture(scope="module")
def twin_dir(tmp_path_factory) -> str:
    """Write the same edge-case reports as workbook bytes for Spark and as cell rows for DuckDB."""
    folder = tmp_path_factory.mktemp("twins")
    rng = Random(11)
    workbooks, cells = [], []
    for key in range(80):
        stems = [
            f"2019-01-{key % 33:02d} {key}",
            f"2018-12-31 {key}",
            f"R{key} {key % 20 + 1:02d}-01-2019",
        ]
        name = rng.choice(stems) + rng.choice(
            [".xlsm"] * 4 + [".xls", ".xlsx", " (1).xlsm"]
        )
        sheets = generate_edge_case_report(rng)
        workbooks.append(
            (
                key,
                key % 8,
                key % 2,
                name,
                moment(rng.randrange(3)),
                reports.workbook(sheets),
            )
        )
        cells += reports.build_cell_rows(key, sheets, key % 2)
    write_table_part(folder, "workbooks", workbooks)
    write_table_part(folder, "sheet_cells", cells)
    file_rows = [(*row[:4], 1, row[4]) for row in workbooks[3:]]
    write_table_part(folder, "report_files", [*file_rows, (99, 1, 1, "x", 0, moment())])
    write_table_part(
        folder, "name_overrides", [(1, 5, workbooks[5][3], "2019-02-02.xlsm")]
    )
    write_table_part(
        folder,
        "report_folders",
        [(key, key % 2, f"/{key}", None, None) for key in range(1, 10)],
    )
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED_SQL_FROM_CELLS)
def test_workbook_queries_match_reference_sql_over_cells(spark, twin_dir, name):
    result = getattr(queries, name)(spark, twin_dir).drop("detail")
    assert_matches_sql(
        result,
        open_database(twin_dir),
        f"WITH {t.EXTRACTS} {EXPECTED_SQL_FROM_CELLS[name]}",
    )
