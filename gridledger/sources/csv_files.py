"""Read and write CSV datasets in the RFC 4180 dialect that spreadsheets and pandas expect.

A dataset is a folder of UTF-8 part files, each with a header row. An empty dataset contains only the header.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark's defaults escape quotes with a backslash, drop NUL characters within quotes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LARGEST_EXACT_INTEGER = 2.0**53


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write or overwrite a CSV dataset. ``headers`` selects the columns and maps each to its header name."""
    dtypes = dict(rows.dtypes)
    column_headers = headers or {name: name for name in dtypes}
    output_cols = [
        (
            _format_plain_number(rows[name]) if dtypes[name] == "double" else rows[name]
        ).alias(header)
        for name, header in column_headers.items()
    ]
    rows.select(output_cols).write.mode("overwrite").options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV dataset with LF or CRLF line endings, failing if a header or value does not match the schema.

    In files with CRLF line endings, a quoted CRLF is read as LF. ``write_csv`` uses LF line endings.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def _format_plain_number(value: Column) -> Column:
    """Format whole numbers as plain integers to match the reports: ``16099700`` rather than ``1.60997E7``."""
    is_integer = (F.abs(value) < _LARGEST_EXACT_INTEGER) & (value == F.rint(value))
    return F.when(is_integer, value.try_cast("bigint").cast("string")).otherwise(
        value.cast("string")
    )
