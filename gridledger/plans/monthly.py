"""Job that extracts the monthly reports and reconciles them with the daily reports."""

from pyspark.sql import DataFrame

from gridledger.layout import MONTHLY, MonthlyLayout
from gridledger.operators import monthly
from gridledger.operators.history import current_areas, current_plants
from gridledger.session import run_concurrently
from gridledger.sources.storage import scratch_tables, write_table
from gridledger.sources.workbooks import select_cells, decode_workbooks, rejects_of


def reconcile_monthly_reports(
    monthly_workbooks: DataFrame,
    area_history: DataFrame,
    plant_history: DataFrame,
    files: DataFrame,
    output: str,
    layout: MonthlyLayout = MONTHLY,
) -> DataFrame:
    """Write ``monthly_lines`` and the reconciled ``monthly_totals``; log unreadable sheets to ``monthly_rejects``."""
    with scratch_tables(files.sparkSession) as scratch:
        decoded = scratch.store(
            decode_workbooks(monthly_workbooks, [sheet for sheet, _ in layout.measures])
        )
        lines, _ = run_concurrently(
            files.sparkSession,
            lambda: write_table(
                monthly.monthly_lines(select_cells(decoded), layout),
                f"{output}/monthly_lines",
            ),
            lambda: write_table(rejects_of(decoded), f"{output}/monthly_rejects"),
        )
    totals = monthly.reconcile_months(
        lines, current_areas(area_history), current_plants(plant_history), files
    )
    return write_table(totals, f"{output}/monthly_totals")
