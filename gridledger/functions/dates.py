"""Parse dates from file names and cells. Dates outside the years 1 to 9999 parse as null."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.columns import ColumnOrName
from gridledger.functions.text import first_match, stripped

# Year, month and day anywhere in a file name.
NAME_DATE_PATTERN = r"\d{4}[-._]\d{2}[-._]\d{2}"

# Manually entered day-first formats: dd-m-yy, dd-m-yyyy, ddm-yyyy and dd-myyyy.
DAY_FIRST_PATTERNS = (
    r"(\d{2})[-._](\d{1,2})[-._](\d{2})",
    r"(\d{2})[-._](\d{1,2})[-._](\d{4})",
    r"(\d{2})(\d{1,2})[-._](\d{4})",
    r"(\d{2})[-._](\d{1,2})(\d{4})",
)

# Supported date formats in cells.
_ISO_CELL = r"^(\d{4}-\d{2}-\d{2})(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_NUMERIC_CELL = r"^(\d{1,2})([-./])(\d{1,2})\2(\d{4})\z"
_MONTH_NAME_CELL = r"^\d{1,2}-[A-Za-z]{3}-(?!0000)\d{4}\z"

# Supported month formats in monthly report file names.
_MONTH_NAME = r"(?i)(?<![a-z])(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*[-._, ]*((?!0000)\d{4})(?!\d)"
_MONTH_NUMBER = r"(?<!\d)(\d{4})[-._](\d{2})(?!\d)"


def date_from_name(name: ColumnOrName) -> Column:
    """Parse the first year-month-day match in a file name. If it is invalid, later matches are not tried."""
    return _parse_iso_date(
        F.translate(first_match(name, NAME_DATE_PATTERN), "._", "--")
    )


def date_from_prefix(name: ColumnOrName) -> Column:
    """Parse the first ten characters of a file name as ``yyyy-MM-dd``."""
    return _parse_iso_date(first_match(name, r"^\d{4}-\d{2}-\d{2}"))


def date_from_messy_name(name: ColumnOrName, strict: bool = False) -> Column:
    """Parse a day-first date from a manually entered file name, using the last pattern that yields a valid date.

    A pattern may match inside a longer run of digits, so ``29-02-2021`` parses as 2020-02-29.
    ``strict`` rejects matches that are adjacent to another digit.
    """
    patterns = [
        rf"(?<!\d){pattern}(?!\d)" if strict else pattern
        for pattern in DAY_FIRST_PATTERNS
    ]
    short_year_date, *full_year_dates = [
        _reformat_match(name, pattern, "$3-$2-$1") for pattern in patterns
    ]
    candidates = [_expand_two_digit_year(short_year_date), *full_year_dates]
    return F.coalesce(
        *[_parse_iso_date(candidate) for candidate in reversed(candidates)]
    )


def cell_date(value: ColumnOrName) -> Column:
    """Parse a cell as a date, trying ISO (time optional), month-first, day-first and ``5-Mar-2021`` in order."""
    text = stripped(value)
    return F.coalesce(
        _parse_iso_date(first_match(text, _ISO_CELL, 1)),
        _parse_iso_date(_reformat_match(text, _NUMERIC_CELL, "$4-$1-$3")),
        _parse_iso_date(_reformat_match(text, _NUMERIC_CELL, "$4-$3-$1")),
        F.try_to_date(first_match(text, _MONTH_NAME_CELL), "d-MMM-yyyy"),
    )


def month_from_name(name: ColumnOrName) -> Column:
    """Return the first day of the month in a name such as ``Summary March 2021`` or ``summary_2021-03``."""
    return F.coalesce(
        F.try_to_date(_reformat_match(name, _MONTH_NAME, "1-$1-$2"), "d-MMM-yyyy"),
        _parse_iso_date(_reformat_match(name, _MONTH_NUMBER, "$1-$2-1")),
    )


def day_literal(day: date) -> Column:
    """Build a date literal, passed to Spark as a string to avoid time zone shifts."""
    return F.lit(day.isoformat()).cast("date")


def truncate_to_month(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def truncate_to_week(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def date_spine(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive."""
    return F.explode(F.sequence(start, end))


def date_spine_from(start: date, num_days: int) -> Column:
    """Generate one row per day for ``num_days`` days, beginning at ``start``."""
    if num_days < 1:
        raise ValueError(f"the number of days must be at least 1, not {num_days}")
    return date_spine(day_literal(start), day_literal(start + timedelta(num_days - 1)))


def _reformat_match(text: ColumnOrName, pattern: str, template: str) -> Column:
    return F.regexp_replace(first_match(text, pattern), pattern, template)


def _expand_two_digit_year(date_str: Column) -> Column:
    """Expand two-digit years, mapping 69-99 to the 1900s and 00-68 to the 2000s."""
    return F.regexp_replace(
        F.regexp_replace(date_str, r"^(69|[7-9]\d)-", "19$1-"), r"^(\d\d)-", "20$1-"
    )


def _parse_iso_date(date_str: Column) -> Column:
    """Parse ``yyyy-M-d``. Spark accepts year 0, so it is replaced with an invalid value to make the cast yield null."""
    return F.replace(date_str, F.lit("0000-"), F.lit("?")).try_cast("date")
