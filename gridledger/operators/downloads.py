"""Detect failed downloads that left a file behind and would otherwise count as archived reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import date_from_name
from gridledger.operators.keys import first_per_key
from gridledger.operators.listings import DAILY, current_pages, explode_download_links
from gridledger.sources.workbooks import UNREADABLE, validate_workbooks

EMPTY, INTACT = "empty", "intact"
FAILED_STATUSES = (EMPTY, UNREADABLE)


def audit_files(files: DataFrame, pages: DataFrame) -> DataFrame:
    """Validate each file and return its ``status``, a ``hides_gap`` flag and, if it failed, the ``url`` to retry.

    ``hides_gap`` is true if every file for that folder and date failed. Legacy workbooks are not decoded,
    but do not count as failures.
    """
    keys = ["folder_id", "file_name"]
    status = F.when(F.col("size_bytes") == 0, EMPTY).otherwise(
        F.coalesce("fault", F.lit(INTACT))
    )
    validated = validate_workbooks(files.select(*keys, "size_bytes", "content"))
    validated = validated.withColumns(
        {"status": status, "file_date": date_from_name("file_name")}
    )
    links = first_per_key(
        explode_download_links(current_pages(pages, DAILY)), keys, "page_no", "pos"
    ).select(*keys, "url")
    has_failed = F.col("status").isin(*FAILED_STATUSES)
    is_dated = F.col("file_date").isNotNull()
    # Partition undated files by name to avoid skew on the null date.
    day_window = Window.partitionBy(
        "folder_id", "file_date", F.when(~is_dated, F.col("file_name"))
    )
    return validated.join(links, keys, "left").select(
        *keys,
        "size_bytes",
        "status",
        "file_date",
        (is_dated & F.bool_and(has_failed).over(day_window)).alias("hides_gap"),
        F.when(has_failed, F.col("url")).alias("url"),
    )
