"""Test the archive listing, naming, coverage and download jobs against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq

from gridledger.operators.catalog import name_catalog
from gridledger.plans import archive, extraction
from gridledger.queries import listings, listings_sql
from gridledger.sources.archive import open_archive
from tests import reports
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    assert_matches_sql,
    moment,
    open_database,
    collect_sorted_rows,
    table,
)


def listing(spark, *file_names):
    return table(
        spark,
        "report_files",
        [(file_id, 1, 1, name, 1, moment()) for file_id, name in enumerate(file_names)],
    )


def read_column_in_file_order(dataset_dir, column):
    return [
        value
        for path in sorted(dataset_dir.glob("part-*"))
        for value in pq.read_table(path)[column].to_pylist()
    ]


def test_listing_is_non_recursive_and_preserves_file_names(spark, tmp_path):
    expected_names = [
        "2019-01-01.xlsm",
        "2018-12-31.xls",
        "résumé 100% + a%20b #1?.XLSM",
        "[x] {y}.xls",
    ]
    for name in [
        *expected_names,
        ".hidden",
        "_index.csv",
        "_a=b",
        "sub/2019-01-02.xlsm",
        "year=2019/2019-01-03.xlsm",
    ]:
        path = tmp_path / "zones" / "north+1 %" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"abc")
    (tmp_path / "zones" / "north+1 %" / "empty.xlsm").touch()
    folders = table(
        spark, "report_folders", [(7, 3, f"{tmp_path}/zones/north+1 %/", None, None)]
    )

    catalog = archive.catalog_files(
        spark, f"{tmp_path}/zones/*", str(tmp_path), folders
    )
    expected_flags = [
        (True, True, True),
        (False, True, False),
        (False, False, False),
        (False, True, False),
    ]
    columns = [
        "file_name",
        "folder_id",
        "grid_id",
        "size_bytes",
        "for_area",
        "for_registry",
        "for_generation",
    ]
    assert collect_sorted_rows(catalog, *columns) == sorted(
        (name, 7, 3, 3, *flags) for name, flags in zip(expected_names, expected_flags)
    )
    assert catalog.filter("path IS NULL OR modified_at IS NULL").isEmpty()


def test_file_name_filter_avoids_opening_other_files(spark, tmp_path):
    for name in ("a b.xlsm", "gone.pdf"):
        (tmp_path / name).write_bytes(b"abc")
    files = open_archive(spark, str(tmp_path))
    (tmp_path / "gone.pdf").unlink()
    assert collect_sorted_rows(files.filter("file_name = 'a b.xlsm'"), "content") == [
        (b"abc",)
    ]


def test_name_catalog_applies_first_matching_rule(spark):
    cases = {
        "2021-13-45.xlsm": ("2021-13-45.xlsm", "canonical"),
        "2021-03-04.xlsm": ("2021-03-04.xlsm", "canonical"),
        "04-03-2021.xlsm": ("2021-03-04.xlsm", "collision"),
        "04-03-2021.XLS": ("2021-03-04.XLS", "renamed"),
        "Report 05-03-2021.xlsm": ("2021-03-05.xlsm", "renamed"),
        "Report 05.3.21.xlsm": ("2021-03-05.xlsm", "collision"),
        "Report 29-02-2021.xlsm": ("2020-02-29.xlsm", "renamed"),
        "Report 08-03-2021 (1).xlsm": (None, "copy"),
        "Report 09-03-2021 (1).xlsm": ("2021-04-09.xlsm", "override"),
        "lost.xlsm": ("notes.txt", "collision"),
        "notes.txt": (None, "unparsed"),
    }
    entries = [
        ("2021-03-04.xlsm", "x"),
        ("lost.xlsm", "notes.txt"),
        ("Report 09-03-2021 (1).xlsm", "overruled"),
    ]
    entries.append(("Report 09-03-2021 (1).xlsm", "2021-04-09.xlsm"))
    overrides = table(
        spark,
        "name_overrides",
        [(entry_id, 1, *entry) for entry_id, entry in enumerate(entries)],
    )
    catalog = name_catalog(listing(spark, *cases), overrides)
    assert {
        name: tuple(rest)
        for name, *rest in collect_sorted_rows(catalog, "file_name", "target", "status")
    } == cases
    strict_catalog = name_catalog(listing(spark, "Report 29-02-2021.xlsm"), strict=True)
    assert collect_sorted_rows(strict_catalog, "target", "status") == [
        (None, "unparsed")
    ]


def test_coverage_reports_sorted_missing_dates_and_names_with_invalid_dates(
    spark, tmp_path
):
    file_names = [
        "2020_03_03",
        "2020-02-27.xlsm",
        "2020-02-27.xls",
        "x_2020.03.01.pdf",
        "2020-02-30.xlsm",
        "notes",
    ]
    report = archive.report_coverage(spark, listing(spark, *file_names), str(tmp_path))
    missing_dates = [date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 2)]
    assert report.collect() == [
        (1, date(2020, 2, 27), date(2020, 3, 3), day) for day in missing_dates
    ]
    assert (
        read_column_in_file_order(tmp_path / "coverage", "missing_date")
        == missing_dates
    )
    assert read_column_in_file_order(tmp_path / "impossible_names", "file_name") == [
        "2020-02-30.xlsm"
    ]


def test_sorted_reports_are_written_in_position_order(spark, data_dir, tmp_path):
    count = archive.sort_archive(
        spark, f"{data_dir}/report_files.parquet", str(tmp_path)
    ).count()
    assert read_column_in_file_order(tmp_path / "sorted_reports", "position") == list(
        range(1, count + 1)
    )


def test_only_daily_manifest_skips_downloaded_and_duplicate_names(spark, tmp_path):
    hrefs = [
        "/download/a.xls",
        "/download/b.xls?v=1#top",
        "/download/old/b.xls",
        "/Download/c.xls",
    ]
    hrefs.append("d%20e.xls?download")
    html = "<a>" + "".join(f'<a href="{href}">' for href in hrefs)
    url = "https://reports.example/list"
    page_rows = [
        (n, 1, feed, 1, url, moment(), html)
        for n, feed in enumerate(["daily", "monthly"])
    ]
    pages = table(spark, "listing_pages", page_rows)

    daily_manifest = archive.plan_daily_downloads(
        spark, pages, listing(spark, "a.xls"), str(tmp_path)
    )
    assert collect_sorted_rows(daily_manifest, "pos", "file_name") == [
        (1, "b.xls"),
        (3, "d%20e.xls"),
    ]
    all_downloaded = listing(spark, "a.xls", "b.xls", "d%20e.xls")
    assert archive.plan_daily_downloads(
        spark, pages, all_downloaded, str(tmp_path)
    ).isEmpty()
    assert archive.plan_monthly_downloads(pages, str(tmp_path)).count() == 4


def create_listing_page(spark, folder_id, *hrefs):
    html = "".join(f'<a href="/download/{href}">' for href in hrefs)
    return table(
        spark,
        "listing_pages",
        [(1, folder_id, "daily", 1, "https://reports.example/", moment(), html)],
    )


def test_empty_file_counts_as_downloaded_and_is_logged_as_unreadable(spark, tmp_path):
    reports_dir = tmp_path / "reports"
    output_dir = str(tmp_path)
    reports_dir.mkdir()
    for name in ("2020-01-01.xlsm", "2020-01-03.xlsm"):
        (reports_dir / name).touch()
    [(folder_id, missing_date)] = collect_sorted_rows(
        archive.report_coverage(spark, str(reports_dir), output_dir),
        "folder_id",
        "missing_date",
    )
    assert missing_date == date(2020, 1, 2)
    pages = create_listing_page(spark, folder_id, "2020-01-01.xlsm", "2020-01-02.xlsm")
    assert collect_sorted_rows(
        archive.plan_daily_downloads(spark, pages, str(reports_dir), output_dir), "pos"
    ) == [(1,)]
    extraction.extract_area_demand(spark, str(reports_dir), output_dir)
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output_dir}/area_demand_supply_skipped"), "reason"
        )
        == [("unreadable",)] * 2
    )


def test_audit_reports_failed_downloads_with_hidden_gaps_and_urls(spark, tmp_path):
    # All file contents, including the corrupt ones, are synthetic test data.
    valid_workbook = reports.workbook({"Cover": {}})
    base_url = "https://reports.example/download/"
    cases = {
        ".part": (b"", "empty", False, None),
        "2020-01-01 (1).xlsm": (valid_workbook, "intact", False, None),
        "2020-01-01.xlsm": (
            valid_workbook[:99],
            "unreadable",
            False,
            f"{base_url}2020-01-01.xlsm",
        ),
        "2020-01-02.xls": (b"<html>Not found</html>", "unreadable", True, None),
        "2020-01-02.xlsm": (b"", "empty", True, f"{base_url}new/2020-01-02.xlsm"),
        "2020-01-03.xls": (reports.LEGACY_WORKBOOK, "unsupported_format", False, None),
    }
    (reports_dir := tmp_path / "reports").mkdir()
    for name, (content, *_) in cases.items():
        (reports_dir / name).write_bytes(content)
    pages = create_listing_page(
        spark,
        7,
        "new/2020-01-02.xlsm",
        "2020-01-02.xlsm",
        "2020-01-01.xlsm",
        "2020-01-03.xls",
    )
    folders = table(spark, "report_folders", [(7, 1, str(reports_dir), None, None)])
    audit = archive.audit_downloads(
        spark, str(reports_dir), pages, str(tmp_path), folders
    )
    actual = collect_sorted_rows(
        audit, "file_name", "size_bytes", "status", "hides_gap", "url"
    )
    assert actual == [
        (name, len(content), *rest) for name, (content, *rest) in cases.items()
    ]
    assert spark.read.parquet(str(tmp_path / "failed_downloads")).count() == 4
    assert sorted(path.name for path in reports_dir.iterdir()) == list(cases)


def test_listing_crawl_matches_reference_sql_above_task_row_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridledger.operators.graphs.MAX_ROWS_IN_TASK", 0)
    write_edge_case_tables(tmp_path, seed=7)
    result = listings.listing_crawl(spark, str(tmp_path))
    assert_matches_sql(result, open_database(tmp_path), listings_sql.LISTING_CRAWL)
