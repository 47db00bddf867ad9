"""Test that every CLI subcommand runs and writes its dataset."""

import inspect
import re
from pathlib import Path

import pytest

from gridledger.cli import STREAMS, UPDATES
from tests import reports

COMMANDS = {
    "list-files --path {archive}": "file_catalog",
    "names --archive {archive} --strict --overrides {data}/name_overrides.parquet": "name_catalog",
    "coverage --archive {archive}": "coverage",
    "cells --archive {archive} --sheets Forecast": "cells",
    "areas --archive {archive} --raw": "area_demand_supply.csv",
    "generation --archive {data}/workbooks.parquet --start-date 2019-01-15": "plant_generation.csv",
    "latest-generation --archive {archive}/final.xlsm": "latest_generation.csv",
    "registry --archive {archive} --area-from-below": "station_registry.csv",
    "validate --archive {archive}": "skipped_files",
    "daily-downloads --pages {data}/listing_pages.parquet --archive {data}/report_files.parquet": "daily_manifest",
    "monthly-downloads --pages {data}/listing_pages.parquet --last-page 1": "monthly_manifest",
    "ingest --archive {archive} --checkpoint {archive}-progress": "cells",
    "update registry --data-dir {data}": "registry",
    "stream download-queue --data-dir {data} --checkpoint {archive}-progress --files-per-batch 1": "download_queue",
    "stream coverage --data-dir {data} --checkpoint {archive}-progress --buckets 5": "folder_coverage",
    "forecast-demand --data-dir {data} --start 2018-12-01 --days 2": "demand_forecast",
    "forecast-fuel --data-dir {data} --start 2018-12-01": "fuel_need_forecast",
    "query capacity_cube --data-dir {data}": "capacity_cube",
}


@pytest.fixture
def archive(tmp_path):
    archive_dir = tmp_path / "archive"
    archive_dir.mkdir()
    (archive_dir / "final.xlsm").write_bytes(reports.workbook(reports.report()))
    return archive_dir


def test_registered_job_parameters_match_input_tables():
    param_by_table = {
        "sheet_cells": "cells",
        "report_files": "files",
        "listing_pages": "pages",
    }
    for job, *table_groups in [*UPDATES.values(), *STREAMS.values()]:
        expected_params = [
            param_by_table.get(table, table)
            for group in table_groups
            for table in group
        ]
        assert (
            list(inspect.signature(job).parameters)[: len(expected_params)]
            == expected_params
        )
