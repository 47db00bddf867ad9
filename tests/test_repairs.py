"""Tests for layout recovery, spelling groups, station lineage and monthly reconciliation on synthetic data."""

from datetime import date
from random import Random

import pytest

from gridledger.operators import extraction, lineage, recovery, spellings
from gridledger.queries import reports as report_queries
from gridledger.queries import stations as station_queries
from gridledger.queries import terms_sql as t
from gridledger.queries.stations_sql import STATION_NAME_GROUPS
from gridledger.queries.workbooks import monthly_report_extract
from tests.reports import (
    REPORT_DAY,
    build_cell_rows,
    build_forecast_sheet,
    build_generation_sheet,
    report,
    workbook,
)
from tests.support import (
    assert_matches_sql,
    day,
    create_dataframe,
    moment,
    open_database,
    collect_sorted_rows,
    write_table_part,
    table,
)

OBSERVATION_SCHEMA = """
    file_id bigint, grid_id bigint, name string, report_date date, area string, installed_capacity double,
    energy_kwh double"""


@pytest.fixture(params=["in a task", "by joins"])
def either_way(request, monkeypatch):
    """Run a test with the default in-task graph size limit, then with the join-based implementation forced."""
    if request.param == "by joins":
        monkeypatch.setattr("gridledger.operators.graphs.MAX_ROWS_IN_TASK", 0)


def shift_cells(sheet, down=0, right=0, from_row=0):
    return {
        ((r + down, c + right) if r >= from_row else (r, c)): value
        for (r, c), value in sheet.items()
    }


def test_recovers_original_values_from_shifted_layouts(spark):
    forecast = build_forecast_sheet(areas=[("North", 50, 45, 5), ("South", 20, 20, 0)])
    generation = build_generation_sheet(
        [("Alpha", 1, 2, 3, 4, 5, 6), ("Beta", 7, 8, 9, 10, 11, 12)]
    )
    shifted_cases = {
        10: ("plant", "sheet_renamed", {"Forecast": forecast, "Output": generation}),
        11: (
            "plant",
            "figures_moved",
            report(forecast, shift_cells(generation, down=1, from_row=30)),
        ),
        12: (
            "plant",
            "sheet_too_small",
            report(forecast, shift_cells(generation, down=-4, from_row=30)),
        ),
        13: (
            "plant",
            "figures_moved",
            report(forecast, shift_cells(generation, down=2, right=3)),
        ),
        14: (
            "area",
            "anchor_missing",
            report(forecast | {(20, 9): "Load by zone", (2, 2): "Zone"}, generation),
        ),
        15: (
            "area",
            "bad_report_date",
            report(shift_cells(forecast, right=2), generation),
        ),
        16: (
            "area",
            "figures_moved",
            report(shift_cells(forecast, down=2, from_row=22), generation),
        ),
        17: (
            "area",
            "date_moved",
            report(forecast | {(40, 1): "ACTUAL, yesterday"}, generation),
        ),
    }
    valid_reports = {file_id: report(forecast, generation) for file_id in range(6)}
    all_reports = valid_reports | {
        file_id: sheets for file_id, (*_, sheets) in shifted_cases.items()
    }
    cells_df = table(
        spark,
        "sheet_cells",
        [
            row
            for key, sheets in all_reports.items()
            for row in build_cell_rows(key, sheets)
        ],
    )
    files_df = table(
        spark,
        "report_files",
        [(key, 1, 1, f"{key}.xlsm", 1, moment()) for key in all_reports],
    )

    areas = collect_sorted_rows(
        extraction.area_rows(cells_df.filter("file_id = 0")),
        "area",
        "demand",
        "supply",
        "load_shed",
    )
    expected_values = {
        "area": [(*row, *[None] * 6) for row in areas],
        "plant": [
            (name, *[None] * 3, *map(float, range(n, n + 6)))
            for name, n in (("Alpha", 1), ("Beta", 7))
        ],
    }
    recovered_df = recovery.recover_records(cells_df, files_df).drop(
        "position", "grid_id", "folder_id", "sheet"
    )
    assert set(collect_sorted_rows(recovered_df)) == {
        (dataset, file_id, cause, REPORT_DAY, True, *row)
        for file_id, (dataset, cause, _) in shifted_cases.items()
        for row in expected_values[dataset]
    }


def test_recovery_covers_exactly_the_malformed_sample_generation_sheets(
    spark, data_dir
):
    sql = f"""SELECT file_id FROM sheet_cells WHERE {t.contains_phrase("sheet", "yesterdaygen")}
        GROUP BY file_id, sheet HAVING sheet <> 'YesterdayGen' OR max(row_idx) <> 35"""
    recovered_df = report_queries.shifted_layout_recovery(spark, data_dir).filter(
        "dataset = 'plant'"
    )
    assert set(collect_sorted_rows(recovered_df, "file_id")) == set(
        open_database(data_dir).sql(sql).fetchall()
    )


def test_spelling_groups_match_all_pairs_comparison(spark, tmp_path, either_way):
    rng = Random(12)
    names = ["abcdefgh", "ab1cdefg2", "\N{GRINNING FACE}" * 8]
    for _ in range(250):
        name = rng.choice(names)
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "B", "É", "é", "1", " "])
                + name[pos + rng.randrange(2) :]
            )
        names.append(name)
    write_table_part(
        tmp_path,
        "known_stations",
        [(n, 1 + (n % 9 == 0), name, *[None] * 5) for n, name in enumerate(names)],
    )
    write_table_part(tmp_path, "plant_history", [])
    groups_df = station_queries.station_name_groups(spark, str(tmp_path))
    assert_matches_sql(groups_df, open_database(tmp_path), STATION_NAME_GROUPS)


def test_long_names_are_compared_without_truncation(spark):
    names = ["x" * 100_000 + suffix for suffix in ("a", "b", "cc")] + ["y" * 200_000]
    groups_df = spellings.group_spelling_variants(
        create_dataframe(
            spark, "grid_id bigint, name string", [(1, name) for name in names]
        )
    )
    assert [
        size for _, size in collect_sorted_rows(groups_df, "name", "group_size")
    ] == [2, 2, 1, 1]


def test_lineage_detects_renames_splits_and_merges_without_false_positives(
    spark, either_way
):
    # Name -> (area, capacity, daily energy, first day, last day). There is no report on day 10.
    stations = {
        "Alder Works": ("North", 100, 800, 0, 9),
        "Riverside": ("North", 100, 790, 14, 24),
        "Upper Weir": ("North", 60, 480, 25, 49),
        "Lower Lock": ("North", 40, 320, 27, 49),
        "Unrelated": ("North", 25, 100, 25, 49),
        "Birch No.1": ("South", 30, 200, 0, 19),
        "Birch No.2": ("South", 20, 150, 0, 17),
        "United": ("South", 50, 350, 20, 49),
        "Cedar Barge": ("South", 75, 900, 0, 19),
        "Dockside": ("South", 75, 910, 20, 49),
        "Closed Mill": ("East", 90, 100, 0, 9),
        "Same Size": ("East", 90, 900, 11, 49),
        "Steady Station": ("West", 10, 50, 0, 29),
        "steady  Statoon": ("West", 10, 50, 30, 49),
        "Dam": ("West", 7, 30, 0, 34),
        "Dan": ("West", 7, 30, 35, 49),
    }
    rows = [
        (n, 1, name, day(n), area, capacity, energy)
        for name, (area, capacity, energy, first_day, last_day) in stations.items()
        for n in range(first_day, last_day + 1)
        if n != 10
    ]
    date_outlier_row = (5, 1, "Alder Works", day(120), None, None, None)
    schema = """file_id bigint, grid_id bigint, name string, report_date date, area string, installed_capacity double,
        energy_kwh double"""
    observations_df = create_dataframe(spark, schema, [*rows, date_outlier_row])
    files_df = table(
        spark, "report_files", [(n, 1, 1, f"{n}.xlsm", 1, moment()) for n in range(50)]
    )
    lineage_df = lineage.build_station_lineage(
        observations_df, observations_df, files_df
    )
    assert collect_sorted_rows(
        lineage_df.filter("relation IS NOT NULL"),
        "name",
        "predecessor",
        "relation",
        "changed_on",
    ) == [
        ("Dan", "Dam", "respelled", day(35)),
        ("Dockside", "Cedar Barge", "renamed", day(20)),
        ("Lower Lock", "Riverside", "split", day(27)),
        ("Riverside", "Alder Works", "renamed", day(14)),
        ("United", "Birch No.1", "merged", day(20)),
        ("United", "Birch No.2", "merged", day(20)),
        ("Upper Weir", "Riverside", "split", day(25)),
        ("steady  Statoon", "Steady Station", "respelled", None),
    ]
    lineage_keys = (
        ["Alder Works"] * 4 + ["Unrelated"] + ["Birch No.1"] * 3 + ["Cedar Barge"] * 2
    )
    lineage_keys += ["Closed Mill", "Same Size"] + ["Steady Station"] * 2 + ["Dam"] * 2
    assert dict(collect_sorted_rows(lineage_df, "name", "lineage")) == dict(
        zip(stations, lineage_keys)
    )


def test_station_is_assigned_to_most_frequent_listed_folder_with_lowest_id_tiebreak(
    spark,
):
    # Name -> (capacity, first day, folder ID of each day's report). Files in folder 9 are not in report_files.
    stations = {
        "Mostly Second": (10, 0, "1999922"),
        "Heir": (10, 7, "222"),
        "Evenly Shared": (200, 1, "222111"),
        "Follower": (200, 7, "111"),
        "Bystander": (200, 7, "222"),
        "Never Listed": (3000, 0, "9999999"),
        "Stranger": (3000, 7, "999"),
    }
    rows = [
        (100 * int(folder) + n, 1, name, day(n), f"Area {capacity}", capacity, capacity)
        for name, (capacity, first_day, folders) in stations.items()
        for n, folder in enumerate(folders, first_day)
    ]
    observations_df = create_dataframe(
        spark, OBSERVATION_SCHEMA, rows + rows[:1] * 5
    ).repartition(4)
    file_rows = [
        (100 * folder + n, folder, 1, f"{n}.xlsm", 1, moment())
        for folder in (1, 2)
        for n in range(10)
    ]
    lineage_df = lineage.build_station_lineage(
        observations_df, observations_df, table(spark, "report_files", file_rows)
    )
    expected = dict.fromkeys(stations) | {
        "Heir": "Mostly Second",
        "Follower": "Evenly Shared",
    }
    assert collect_sorted_rows(lineage_df, "name", "predecessor") == sorted(
        expected.items()
    )


def test_successor_must_start_between_next_reporting_day_and_max_gap(spark):
    cases = list(
        enumerate(
            (last_day, gap) for last_day in (32, 33, 34, 35) for gap in (0, 1, 35, 36)
        )
    )
    rows = [
        (n, grid_id, name, day(n), area, capacity, capacity)
        for grid_id, (last_day, gap) in cases
        for name, area, capacity, days in [
            ("Weir Works", "North", 10, range(last_day + 1)),
            ("Weir Barge", "North", 10, range(last_day + gap, 80)),
            ("Always", "South", 500, range(80)),
        ]
        for n in days
    ]
    observations_df = create_dataframe(spark, OBSERVATION_SCHEMA, rows)
    files_df = table(
        spark, "report_files", [(n, 1, 1, f"{n}.xlsm", 1, moment()) for n in range(80)]
    )
    renamed_df = lineage.build_station_lineage(
        observations_df, observations_df, files_df
    ).filter("predecessor IS NOT NULL")
    expected = [
        (grid_id, "Weir Barge", "Weir Works")
        for grid_id, (_, gap) in cases
        if gap in (1, 35)
    ]
    assert collect_sorted_rows(renamed_df, "grid_id", "name", "predecessor") == expected


def test_sample_lineage_covers_all_names_and_does_not_misclassify_late_respellings(
    spark, data_dir
):
    lineage_df = station_queries.station_lineage(spark, data_dir)
    rows = collect_sorted_rows(lineage_df, "grid_id", "name", "predecessor")
    sql = f"""WITH {t.EXTRACTS} SELECT grid_id, power_plant_name
        FROM (FROM plant_history UNION ALL BY NAME FROM plant_records) WHERE {t.has_valid_key("power_plant_name")}
        UNION SELECT grid_id, power_station FROM station_days WHERE {t.has_valid_key("power_station")}"""
    assert len(set(rows)) == len(rows)
    assert {row[:2] for row in rows} == set(open_database(data_dir).sql(sql).fetchall())
    events = collect_sorted_rows(
        lineage_df.filter("relation <> 'respelled'"), "changed_on", "relation"
    )
    assert {relation for _, relation in events} == {
        "renamed",
        "split",
        "merged",
    } and events[-1][0] < date(2018, 10, 1)


def test_monthly_totals_are_reconciled_with_line_items_and_daily_sums(spark, tmp_path):
    def build_summary_sheet(month, *lines) -> dict:
        sheet = {
            (row, col): value
            for row, line in enumerate(lines, 4)
            for col, value in enumerate(line)
        }
        return sheet | ({(1, 1): month} if month else {})

    contents = {
        "first issue": {
            "Areas": build_summary_sheet(day(0), ("North", 1, 1), ("Total", 1, 1))
        },
        "reissue": {
            "Areas": build_summary_sheet(
                "01/15/2018",
                ("North", 200, 124),
                ("Teetotal", 110, 124),
                (" TOTAL", 310, 2480),
            ),
            "Plants": build_summary_sheet(
                day(0), ("Alpha", 62, "-"), ("Remarks", "none")
            ),
        },
        "Summary Feb 2018": {
            "Areas": build_summary_sheet(
                None, ("North", 290, 100), ("Total", 290, 100), ("Total", 0, 0)
            )
        },
    }
    workbooks = [
        (n, 1, 1, name, moment(n), workbook(sheets))
        for n, (name, sheets) in enumerate(contents.items())
    ]
    write_table_part(
        tmp_path,
        "monthly_workbooks",
        [*workbooks, (9, 1, 1, "Summary Mar 2018", moment(), b"")],
    )
    days = [*range(52), 59]
    write_table_part(
        tmp_path,
        "area_history",
        [(n, 0, 1, day(n), "North", 10.0, 8.0, moment()) for n in days * 2],
    )
    write_table_part(
        tmp_path,
        "plant_history",
        [(0, 1, 1, day(0), "Alpha", 2.0, -1.0, *[None] * 4, moment())],
    )
    write_table_part(
        tmp_path, "report_files", [(n, 1, 1, str(n), 1, moment()) for n in days]
    )
    totals_df = monthly_report_extract(spark, str(tmp_path))
    assert collect_sorted_rows(
        totals_df,
        "month",
        "measure",
        "stated_total",
        "listed_sum",
        "daily_sum",
        "total_check",
        "finding",
    ) == [
        (day(0), "demand", 310.0, 310.0, 310.0, "adds_up", "agrees"),
        (day(0), "energy_kwh", None, 62.0, 2.0, "absent", "too_few_days"),
        (day(0), "fuel_cost", None, None, None, "absent", "no_monthly_figure"),
        (day(0), "supply", 2480.0, 248.0, 248.0, "wrong", "differs"),
        (day(31), "demand", 290.0, 290.0, 210.0, "adds_up", "agrees"),
        (day(31), "supply", 100.0, 100.0, 168.0, "adds_up", "differs"),
        (day(59), "demand", None, None, 10.0, None, "no_monthly_figure"),
        (day(59), "supply", None, None, 8.0, None, "no_monthly_figure"),
    ]
