"""General-purpose helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row, however many filters reference it. Use only as a top-level column.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping the
    expression in a generator that yields exactly one row blocks the pushdown without changing the value.
    """
    return F.explode(F.array(expr))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a small literal mapping, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
