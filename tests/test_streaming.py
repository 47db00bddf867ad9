"""Tests that incremental jobs give the same result regardless of arrival order, batch boundaries and restarts."""

import os
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from gridledger.queries import streams
from gridledger.sources.archive import stream_archive
from gridledger.sources.tables import read_table, stream_table
from gridledger.sources.versioned import VersionedTable
from gridledger.streaming import archive, history, workbooks
from tests import reports
from tests.reports import REPORT_DAY, build_forecast_sheet, report
from tests.support import (
    assert_same_rows,
    day,
    moment,
    collect_sorted_rows,
    write_table_part,
)

# An old modification time, as on a file restored from a backup.
OLD_TIMESTAMP = 1_000_000_000

# Query name -> (job, streaming inputs, static inputs, table whose commit triggers the injected failure).
JOBS = {
    "stream_area_upsert": (
        workbooks.maintain_area_demand,
        ["workbooks"],
        [],
        "area_demand",
    ),
    "stream_station_registry": (
        workbooks.maintain_station_registry,
        ["workbooks"],
        [],
        "station_registry",
    ),
    "stream_coverage": (archive.maintain_coverage, ["report_files"], [], "held_spans"),
    "stream_download_queue": (
        archive.maintain_download_queue,
        ["listing_pages"],
        ["report_files"],
        "download_queue",
    ),
    "stream_weekly_fuel_cost": (
        history.maintain_weekly_fuel_cost,
        ["plant_history"],
        ["known_stations"],
        "current_plant_days",
    ),
    "stream_shortage_alerts": (
        history.maintain_shortage_episodes,
        ["area_history"],
        [],
        "alert_spans",
    ),
    "stream_supply_vs_output": (
        history.maintain_report_matches,
        ["area_history", "plant_history"],
        [],
        "report_rows",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_restart_match_single_run(
    spark, data_dir, tmp_path, stop_at, name
):
    job, streaming_tables, static_tables, interrupted_table = JOBS[name]

    def write_batch(part: int) -> None:
        for table in streaming_tables:
            rows = pq.read_table(f"{data_dir}/{table}.parquet")
            write_table_part(
                tmp_path,
                table,
                rows.take(Random(5).sample(range(len(rows)), len(rows))[part::3]),
                part,
            )

    def run_job():
        inputs = [
            stream_table(spark, str(tmp_path), table, files_per_batch=1)
            for table in streaming_tables
        ]
        inputs += [read_table(spark, data_dir, table) for table in static_tables]
        return job(*inputs, str(tmp_path / "checkpoint"), str(tmp_path / "output"))

    write_batch(0)
    run_job()
    write_batch(1)
    with stop_at(interrupted_table, after_commit=True):
        run_job()
    write_batch(2)
    for path in tmp_path.glob("*.parquet/part-2.parquet"):
        os.utime(path, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    # Ignore url and page_id: which occurrence of a file name is queued depends on arrival order.
    resumed_df, single_run_df = (
        df.drop("url", "page_id")
        for df in (run_job(), getattr(streams, name)(spark, data_dir))
    )
    assert_same_rows(
        collect_sorted_rows(resumed_df), collect_sorted_rows(single_run_df)
    )


def test_batched_ingest_with_restart_matches_single_run(
    spark, data_dir, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{data_dir}/workbooks.parquet")

    def write_and_ingest(*parts: int):
        for part in parts:
            write_table_part(
                tmp_path, "workbooks", rows.take(list(range(part, len(rows), 4))), part
            )
        stream_df = stream_table(spark, str(tmp_path), "workbooks", files_per_batch=1)
        return workbooks.ingest_cells(
            stream_df, str(tmp_path / "checkpoint"), str(tmp_path / "output")
        )

    def simulate_failure(_):
        raise InterruptedError

    write_and_ingest(0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workbooks, "rejects_of", simulate_failure)
        write_and_ingest(1, 2)
    # Simulate a failure after the last batch was written but before it was recorded in the checkpoint commit log.
    for name in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "cells" / "commits" / name).unlink()
    assert collect_sorted_rows(write_and_ingest(3)) == collect_sorted_rows(
        streams.incremental_ingest(spark, data_dir)
    )
    rejects = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "output" / "rejects"))
    )
    assert len(set(rejects)) == len(rejects) > 0


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends rows to a table as a new part file and runs a job incrementally."""

    def append_and_run(job, table, rows, *static_dfs):
        write_table_part(
            tmp_path, table, rows, part=len(list(tmp_path.glob("*.parquet/*")))
        )
        stream_df = stream_table(spark, str(tmp_path), table)
        return collect_sorted_rows(
            job(
                stream_df,
                *static_dfs,
                str(tmp_path / "checkpoint"),
                str(tmp_path / "output"),
            )
        )

    return append_and_run


def build_workbook_row(file_id, name, minutes, content):
    return (
        file_id,
        1,
        1,
        name,
        moment(minutes),
        content if isinstance(content, bytes) else reports.workbook(content),
    )


def test_ingest_counts_stored_cells_and_never_rereads_files(feed, tmp_path):
    contents = [
        {"Forecast": {(0, 0): "N/A"}},
        {"Forecast": {}, "YesterdayGen": {}},
        b"",
        reports.LEGACY_WORKBOOK,
    ]
    feed(
        workbooks.ingest_cells,
        "workbooks",
        [
            build_workbook_row(n, "any", 0, content)
            for n, content in enumerate(contents)
        ],
    )
    (tmp_path / "workbooks.parquet" / "part-0.parquet").write_bytes(
        b"spoiled for the test once it has been read"
    )
    assert feed(
        workbooks.ingest_cells,
        "workbooks",
        [build_workbook_row(4, "late", -9, report())],
    ) == [
        (0, "sheet_missing", 1, 0),
        (1, "ok", 0, 0),
        (2, "unreadable", 0, 0),
        (3, "unsupported_format", 0, 0),
        (4, "ok", 16, 15),
    ]


def test_archive_folder_is_ingested_incrementally(spark, tmp_path):
    folder = tmp_path / "reports"
    (folder / "older").mkdir(parents=True)
    (folder / "older" / "nested.xlsm").write_bytes(reports.workbook(report()))

    def run_ingest():
        stream_df = stream_archive(spark, str(folder))
        return collect_sorted_rows(
            workbooks.ingest_cells(
                stream_df, str(tmp_path / "checkpoint"), str(tmp_path)
            ).drop("file_id")
        )

    assert run_ingest() == []
    (folder / "a 100%.xlsm").write_bytes(reports.workbook(report()))
    assert run_ingest() == [("ok", 16, 15)]
    (folder / "b+c é.xls").write_bytes(reports.LEGACY_WORKBOOK)
    assert run_ingest() == [("ok", 16, 15), ("unsupported_format", 0, 0)]
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "rejects")), "file_name")
    ) == {("b+c é.xls",)}


def test_upsert_of_older_report_inserts_missing_keys_without_overwriting(
    spark, feed, tmp_path
):
    newer = report(build_forecast_sheet(areas=[("North", 2, None)]))
    older = report(
        build_forecast_sheet(areas=[("North", 1, 1), ("South", 1, 1), ("Total", 2, 2)])
    )
    upsert = partial(feed, workbooks.maintain_area_demand, "workbooks")
    upsert(
        [
            build_workbook_row(1, "b.xlsm", 5, newer),
            build_workbook_row(2, "cut.xlsm", 9, b"PK"),
        ]
    )
    rows = upsert(
        [
            build_workbook_row(3, "a.xlsm", 0, older),
            build_workbook_row(4, "c.xls", 9, older),
        ]
    )
    assert rows == [
        (1, "North", REPORT_DAY, 2.0, None, 1),
        (1, "South", REPORT_DAY, 1.0, 1.0, 3),
    ]
    skipped_df = VersionedTable(
        spark, str(tmp_path / "output" / "area_demand_skipped")
    ).read()
    assert collect_sorted_rows(skipped_df, "file_name", "reason") == [
        ("cut.xlsm", "unreadable")
    ]


def test_registry_prefers_late_arriving_file_whose_name_sorts_first(feed):
    later = report(build_forecast_sheet([("Alpha", "Gas", "State", 2, 2)] * 2))
    earlier = report(
        build_forecast_sheet(
            [("Alpha", None, "State", 1, 1), ("Alpha", "Coal", "State", 0, 0)]
        )
    )
    feed(
        workbooks.maintain_station_registry,
        "workbooks",
        [build_workbook_row(1, "2021-01-02.xlsm", 0, later)],
    )
    registry = feed(
        workbooks.maintain_station_registry,
        "workbooks",
        [build_workbook_row(2, "2021-01-01.xls", 1, earlier)],
    )
    assert registry == [(1, "Alpha", None, "State", 1.0, 1.0, 2, "2021-01-01.xls", 2)]


def test_small_batch_rewrites_one_partition_and_cleans_up_scratch_folders(
    spark, feed, tmp_path
):
    def build_batch(keys):
        return [
            (
                key,
                key % 40,
                key % 40,
                f"{key}.xlsm",
                moment(),
                reports.workbook(report()),
            )
            for key in keys
        ]

    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(scratch_root.iterdir())
    feed(workbooks.maintain_station_registry, "workbooks", build_batch(range(40)))
    assert (
        len(feed(workbooks.maintain_station_registry, "workbooks", build_batch([47])))
        == 40
    )
    registry = VersionedTable(spark, str(tmp_path / "output" / "station_registry"))
    assert (
        len(registry.partitions()) > 35
        and len(registry.partitions(changed_after=1)) == 1
    )
    assert set(scratch_root.iterdir()) == initial_paths


def test_late_arriving_alert_merges_two_episodes(feed):
    def build_area_row(offset, supply):
        return offset, 0, 1, day(offset), "North", 100.0, supply, moment()

    episodes = feed(
        history.maintain_shortage_episodes,
        "area_history",
        [build_area_row(0, 80.0), build_area_row(4, 70.0), build_area_row(5, 90.0)],
    )
    assert episodes == [
        (1, "North", day(0), day(0), 1, 20.0),
        (1, "North", day(4), day(4), 1, 30.0),
    ]
    merged_episodes = feed(
        history.maintain_shortage_episodes,
        "area_history",
        [build_area_row(2, 85.0), build_area_row(0, 80.0)],
    )
    assert merged_episodes == [(1, "North", day(0), day(4), 3, 30.0)]


def test_queued_download_is_never_overwritten(spark, data_dir, feed):
    def build_page_row(page_id, href):
        return (
            page_id,
            -1,
            "daily",
            page_id,
            "https://reports.example/",
            moment(),
            f'<a href="{href}">',
        )

    files_df = read_table(spark, data_dir, "report_files")
    initial_queue = feed(
        archive.maintain_download_queue,
        "listing_pages",
        [build_page_row(9, "download/a.xls")],
        files_df,
    )
    assert initial_queue == [(-1, "a.xls", "https://reports.example/download/a.xls", 9)]
    assert (
        feed(
            archive.maintain_download_queue,
            "listing_pages",
            [build_page_row(1, "download/new/a.xls")],
            files_df,
        )
        == initial_queue
    )
