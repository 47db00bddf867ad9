"""Parse and normalize report file names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.columns import ColumnOrName
from gridledger.functions.text import SPACE

WORKBOOK_EXTENSIONS = (".xls", ".xlsm")

_CANONICAL = r"^\d{4}-\d{2}-\d{2}\.\w+\z"
_COPY_NUMBER = r"\(\d+\)\z"
_REPORT_TITLE = rf"(?i)daily{SPACE}*_*{SPACE}*report{SPACE}*[-_]*{SPACE}*"


def extension(name: ColumnOrName) -> Column:
    """Return the file extension including the dot, or an empty string. Leading dots are ignored."""
    return F.regexp_extract(name, r"(?s)^\.*+.*(\.[^.]*)\z", 1)


def stem(name: ColumnOrName) -> Column:
    """Return the file name without its extension."""
    return F.left(name, F.length(name) - F.length(extension(name)))


def has_extension(
    name: ColumnOrName, extensions: Sequence[str] = WORKBOOK_EXTENSIONS
) -> Column:
    """Check whether the name ends in one of the extensions (case-sensitive)."""
    return F.rlike(name, F.lit(rf"(?:{'|'.join(map(re.escape, extensions))})\z"))


def is_canonical_name(name: ColumnOrName) -> Column:
    """Check whether the name matches ``yyyy-MM-dd.ext``. The date itself is not validated."""
    return F.rlike(name, F.lit(_CANONICAL))


def is_copy_name(name: ColumnOrName) -> Column:
    """Check whether the name has a browser's duplicate-download suffix, as in ``report (1).xlsm``."""
    return F.contains(name, F.lit(")")) & stem(name).rlike(_COPY_NUMBER)


def original_name(copy_name: ColumnOrName) -> Column:
    """Strip the copy number to recover the original file name."""
    return F.concat(
        F.regexp_replace(stem(copy_name), " *" + _COPY_NUMBER, ""), extension(copy_name)
    )


def normalize_report_name(name: ColumnOrName) -> Column:
    """Replace every variant of "daily report" in the name with ``Daily_Report_``."""
    return F.regexp_replace(name, _REPORT_TITLE, "Daily_Report_")


def canonical_file_name(report_date: Column, name: ColumnOrName) -> Column:
    """Build a ``yyyy-MM-dd`` file name with the original extension, or null if the date is null."""
    return F.concat(report_date.cast("string"), extension(name))
