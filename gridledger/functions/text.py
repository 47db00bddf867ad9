"""Parse labels and numbers from cell text.

Whitespace handling is Unicode-aware. Digits and case folding are ASCII-only, so results are locale-independent.
"""

import math
import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.columns import ColumnOrName

# The characters with Unicode's White_Space property, as a list and as a pattern.
_SPACE_CODES = (
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACE_CODES))
SPACE = r"\p{IsWhite_Space}"

UNKNOWN_FUEL = "unknown"

_NUMERAL = rf"^{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"


def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_for_matching(text: ColumnOrName) -> Column:
    """Lowercase the text and remove all whitespace for comparison."""
    return ascii_lower(F.translate(text, WHITE_SPACE, ""))


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match. Unlike ``regexp_extract``, return null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def contains_ignore_case(text: ColumnOrName, *phrases: str) -> Column:
    """Check whether the text contains any phrase, ignoring case. The length check skips the regex for most cells."""
    return (F.octet_length(text) >= min(map(len, phrases))) & F.rlike(
        text, F.lit(_case_insensitive_pattern(*phrases))
    )


def is_total(name: ColumnOrName) -> Column:
    """Check whether a row or column label marks a reported total rather than an area, plant or station."""
    return contains_ignore_case(name, "total")


def clean_area_label(label: ColumnOrName, marker: str) -> Column:
    """The area that a subtotal row names: ``North Area Total`` gives ``North``."""
    return stripped(F.regexp_replace(label, _case_insensitive_pattern(marker), ""))


def number(value: ColumnOrName) -> Column:
    """Parse a finite decimal number as a double. Values such as ``-``, ``1,250``, ``40 MW`` or ``NaN`` yield null."""
    parsed = first_match(value, _NUMERAL, 1).cast("double")
    # Modulo infinity keeps every finite value and turns an overflow into NaN, without parsing twice.
    return F.nanvl(parsed % math.inf, F.lit(None))


def fuel_name(fuel_type: ColumnOrName) -> Column:
    """Trim and lowercase a fuel type, mapping null, empty and ``0`` values to ``unknown``."""
    fuel = ascii_lower(stripped(fuel_type))
    return F.when(~fuel.isin("", "0"), fuel).otherwise(UNKNOWN_FUEL)


def _case_insensitive_pattern(*phrases: str) -> str:
    return "(?i)" + "|".join(map(re.escape, phrases))
