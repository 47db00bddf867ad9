"""Decode OOXML workbooks into a long-format table of cells, in parallel and without a shuffle.

In addition to its cells, each requested sheet of each file gets one *status row* with null
coordinates. Its ``kind`` is ``ok``, ``sheet_missing``, ``unreadable`` or ``unsupported_format``, and
its ``value`` holds the error detail. Bad files are therefore reported as data and never fail a task.
"""

from collections.abc import Container, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gridledger.functions.columns import evaluate_once
from gridledger.layout import REPORT_SHEETS
from gridledger.session import register_pickle_by_value
from gridledger.sources.ooxml import (
    EPOCH_1900,
    EPOCH_1904,
    LEGACY_SIGNATURE,
    read_sheets,
)

register_pickle_by_value(__name__)

CELL_COLUMNS = ("sheet", "row_idx", "col_idx", "kind", "value")
OK = "ok"
SHEET_MISSING = "sheet_missing"
UNREADABLE = "unreadable"
UNSUPPORTED_FORMAT = "unsupported_format"

# Strings treated as null; matches the default NA values in pandas.
NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_STORED_CELLS_SCHEMA = pa.schema(
    {
        "sheet": "string",
        "row_idx": "int32",
        "col_idx": "int32",
        "stored_type": "string",
        "text": "string",
    }
)
_BATCH_BYTES = 1 << 20
# Limit on the cell data buffered while a file is validated. Cells beyond it are read again in a second pass.
_MAX_BUFFERED_BYTES = 16 << 20
_SECONDS_PER_DAY = 86_400
# Day offsets from 1899-12-30 to the 1904 epoch, the start of year 1 and the end of year 9999.
_EPOCH_1904_DAY = 1_462
_FIRST_DAY = -693_593
_END_DAY = 2_958_466


def decode_workbooks(
    workbooks_df: DataFrame, sheets: Sequence[str] = REPORT_SHEETS
) -> DataFrame:
    """Decode each ``content`` into cells and status rows for the given sheets. Other columns are passed through.

    The format is detected from the content, not the file name. Legacy binary workbooks are not decoded.
    """
    return _decode(workbooks_df, sheets, with_cells=True)


def validate_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``fault`` column: ``unreadable``, ``unsupported_format``, or null for a valid file."""
    statuses_df = select_sheet_statuses(
        _decode(workbooks_df, REPORT_SHEETS, with_cells=False)
    )
    fault = F.when(
        F.col("status").isin(UNREADABLE, UNSUPPORTED_FORMAT), F.col("status")
    ).alias("fault")
    return statuses_df.where(F.col("sheet") == REPORT_SHEETS[0]).select(
        *workbooks_df.drop("content").columns, fault
    )


def select_cells(decoded_df: DataFrame) -> DataFrame:
    """Return the decoded cells, excluding status rows."""
    return decoded_df.where("row_idx IS NOT NULL")


def select_sheet_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file and requested sheet, with its ``status`` and ``detail``."""
    statuses_df = decoded_df.where("row_idx IS NULL").drop("row_idx", "col_idx")
    return statuses_df.withColumnsRenamed({"kind": "status", "value": "detail"})


def rejects_of(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file and requested sheet that could not be read, with its ``reason`` and ``detail``."""
    return (
        select_sheet_statuses(decoded_df)
        .where(F.col("status") != OK)
        .withColumnRenamed("status", "reason")
    )


def _decode(
    workbooks_df: DataFrame, sheets: Sequence[str], with_cells: bool
) -> DataFrame:
    unique_sheets = tuple(dict.fromkeys(sheets))
    schema = StructType(
        workbooks_df.drop("content").schema.fields
        + from_arrow_schema(_STORED_CELLS_SCHEMA).fields
    )
    return _parse_cell_values(
        workbooks_df.mapInArrow(
            lambda batches: decode_batches(batches, unique_sheets, with_cells), schema
        )
    )


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheets: Sequence[str], with_cells: bool
) -> Iterator[pa.RecordBatch]:
    """Decode workbooks on an executor, yielding small batches because a workbook decompresses to many times its size."""

    def build_output_batch(
        passthrough: pa.RecordBatch, buffer: list[tuple[int, pa.RecordBatch]]
    ) -> pa.RecordBatch:
        file_indices, cell_batches = zip(*buffer)
        columns = (
            passthrough.take(
                np.repeat(file_indices, list(map(len, cell_batches)))
            ).columns
            + pa.concat_batches(cell_batches).columns
        )
        return pa.record_batch(
            columns, names=passthrough.column_names + _STORED_CELLS_SCHEMA.names
        )

    for batch in batches:
        passthrough = batch.drop_columns("content")
        buffer, buffered_bytes = [], 0
        for file_idx, content in enumerate(batch["content"]):
            statuses, cells = _read_file(content.as_py() or b"", sheets)
            for cell_batch in chain([statuses], cells if with_cells else []):
                buffer.append((file_idx, cell_batch))
                buffered_bytes += cell_batch.nbytes
                if buffered_bytes >= _BATCH_BYTES:
                    yield build_output_batch(passthrough, buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield build_output_batch(passthrough, buffer)


def _read_file(
    content: bytes, sheets: Sequence[str]
) -> tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]:
    """Return a file's status rows and cell batches. The whole file is parsed first, so a corrupt file yields no cells."""
    if content.startswith(LEGACY_SIGNATURE):
        return _build_status_rows(
            sheets, (), UNSUPPORTED_FORMAT, "legacy binary workbook"
        ), iter(())
    found_sheets, buffer, total_bytes = set(), [], 0
    try:
        for name, batch in _iter_cell_batches(content, sheets):
            found_sheets.add(name)
            total_bytes += batch.nbytes
            if total_bytes <= _MAX_BUFFERED_BYTES:
                buffer.append(batch)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise many unrelated exception types from the zip, zlib and XML layers.
        return _build_status_rows(sheets, (), UNREADABLE, ascii(error)), iter(())
    remaining = (
        islice(_iter_cell_batches(content, sheets), len(buffer), None)
        if total_bytes > _MAX_BUFFERED_BYTES
        else ()
    )
    statuses = _build_status_rows(
        sheets, found_sheets, SHEET_MISSING, "no sheet has exactly this name"
    )
    return statuses, chain(buffer, (batch for _, batch in remaining))


def _iter_cell_batches(
    content: bytes, sheets: Sequence[str]
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for name, cells in read_sheets(content, sheets):
        yield name, pa.record_batch(
            [pa.repeat(name, len(cells.rows)), *cells], _STORED_CELLS_SCHEMA
        )


def _build_status_rows(
    sheets: Sequence[str], found_sheets: Container[str], error_status: str, detail: str
) -> pa.RecordBatch:
    """Build one status row per sheet, using ``error_status`` for sheets that were not found."""
    rows = [
        (
            name,
            None,
            None,
            *((OK, None) if name in found_sheets else (error_status, detail)),
        )
        for name in sheets
    ]
    return pa.record_batch(list(map(list, zip(*rows))), _STORED_CELLS_SCHEMA)


def _parse_cell_values(raw_df: DataFrame) -> DataFrame:
    """Derive ``kind`` and ``value`` from each cell's raw type and text. Status rows pass through."""
    stored_type, text, timestamp, kind = map(
        F.col, ["stored_type", "text", "moment", "kind"]
    )
    cell_kind = (
        F.when(stored_type == "n", "number")
        .when(F.isnull("row_idx"), stored_type)
        .when(timestamp.isNotNull(), "date")
        .when(stored_type == "b", "bool")
        .when(stored_type.isin("e", "d", EPOCH_1900, EPOCH_1904), "error")
        .otherwise("text")
    )
    cell_value = (
        F.when(
            kind == "number",
            F.when(text.endswith(".0"), F.substring_index(text, ".", 1)).otherwise(
                text
            ),
        )
        .when(kind == "date", timestamp.cast("string"))
        .when(kind == "bool", F.when(text.isin("1", "true"), "True").otherwise("False"))
        .when((kind != "error") & ~text.isin(*NULL_TOKENS), text)
    )
    return (
        raw_df.withColumn("moment", _parse_cell_timestamp(stored_type, text))
        .withColumn("kind", cell_kind)
        .withColumn("value", evaluate_once(cell_value))
        .drop("stored_type", "text", "moment")
    )


def _parse_cell_timestamp(stored_type: Column, text: Column) -> Column:
    """Parse a date cell as a timestamp with second precision; return null for other cells and out-of-range dates."""
    serial = text.try_cast("double")
    # The 1900 date system includes the nonexistent 29 February 1900, so earlier serials are off by one.
    days = F.when(stored_type == EPOCH_1904, serial + _EPOCH_1904_DAY).when(
        stored_type == EPOCH_1900, serial + ((serial >= 1) & (serial < 60)).cast("int")
    )
    seconds = F.floor(days * _SECONDS_PER_DAY + 0.5)
    is_in_range = seconds.between(
        _FIRST_DAY * _SECONDS_PER_DAY, _END_DAY * _SECONDS_PER_DAY - 1
    )
    serial_timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1899-12-30").cast("timestamp_ntz")
    )
    iso_timestamp = F.substring_index(text, ".", 1).try_cast("timestamp_ntz")
    return F.when(is_in_range, serial_timestamp).when(stored_type == "d", iso_timestamp)
