"""Builders for synthetic daily reports, as cell rows or serialized workbooks."""

import io
import zipfile
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from xml.sax.saxutils import escape, quoteattr

Sheet = dict[tuple[int, int], object]

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
LEGACY_WORKBOOK = bytes.fromhex("D0CF11E0A1B11AE1") + bytes(64)
REPORT_DAY = date(2021, 3, 4)

_DATE_STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs>'


def build_forecast_sheet(
    stations: Sequence[Sequence] = (("Alpha", "Gas", "State", 100, 90),),
    areas: Sequence[Sequence] = (("North", 50, 45, 5),),
    day: object = REPORT_DAY,
) -> Sheet:
    """Build a sheet with stations from row 6, the caption in row 20, areas from row 23 and the date in row 40."""
    sheet = {(20, 9): "Area wise Demand", (40, 1): "Actual (Yesterday)", (40, 3): day}
    sheet |= _build_cell_block(
        [("Zone", "Needed", "Served", "Shed"), *areas], 22, 9
    ) | _build_cell_block(stations, 6, 0)
    return _drop_blank_cells(sheet)


def build_generation_sheet(
    plants: Sequence[Sequence] = (("Alpha", 1, 2, 3, 4, 5, 6),),
    day: object = REPORT_DAY,
) -> Sheet:
    """Build a sheet with the date in A2 and one plant (a name and six measures) per column, starting at B."""
    labels = (
        "Plant",
        "Energy",
        "Fuel bill",
        "Day high",
        "Evening high",
        "Next day high",
        "Next evening high",
    )
    row_indices = (2, 30, 31, 32, 33, 34, 35)
    sheet = {
        (row, column): value
        for column, plant in enumerate([labels, *plants])
        for row, value in zip(row_indices, plant)
    }
    return _drop_blank_cells(sheet | {(1, 0): day})


def report(
    forecast: Sheet | None = None, generation: Sheet | None = None
) -> dict[str, Sheet]:
    return {
        "Forecast": forecast or build_forecast_sheet(),
        "YesterdayGen": generation or build_generation_sheet(),
    }


def drop_cells(sheet: Sheet, should_drop: Callable[[int, int], bool]) -> Sheet:
    """Return a copy of the sheet without the cells for which ``should_drop(row, column)`` is true."""
    return {
        position: value
        for position, value in sheet.items()
        if not should_drop(*position)
    }


def build_cell_rows(
    file_id: int, sheets: Mapping[str, Sheet], grid_id: int = 1
) -> list[tuple]:
    """Convert a report to ``sheet_cells`` rows."""

    def serialize_cell(value: object) -> tuple[str, str]:
        if isinstance(value, date):
            return "date", f"{value} 00:00:00"
        return "text" if isinstance(value, str) else "number", str(value)

    return [
        (file_id, grid_id, name, row, column, *serialize_cell(value))
        for name, sheet in sheets.items()
        for (row, column), value in sheet.items()
    ]


def workbook(sheets: Mapping[str, Sheet]) -> bytes:
    """Serialize a report as an OOXML workbook."""
    return build_workbook_from_xml(
        {name: _build_sheet_data_xml(sheet) for name, sheet in sheets.items()}
    )


def build_workbook_from_xml(
    sheet_data: Mapping[str, str],
    strings: str = "",
    styles: str = _DATE_STYLES,
    properties: str = "",
) -> bytes:
    """Build a workbook from raw XML fragments. Worksheet parts are numbered in reverse sheet order."""
    sheet_names_by_part = dict(enumerate(reversed(list(sheet_data))))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for n, name in reversed(sheet_names_by_part.items())
    )
    relationships = [
        (f"s{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_names_by_part
    ]
    relationships += [
        ("t", "sharedStrings", "/xl/strings.xml"),
        ("f", "styles", "styles.xml"),
    ]
    workbook_xml = f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    return zip_parts(
        {
            "_rels/.rels": _build_relationships_xml(
                [("b", "officeDocument", "xl/workbook.xml")]
            ),
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
            "xl/strings.xml": f"<sst {MAIN_XMLNS}>{strings}</sst>",
            "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{styles}</styleSheet>",
        }
        | {
            f"xl/worksheets/sheet{n}.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{sheet_data[name]}</sheetData></worksheet>"
            for n, name in sheet_names_by_part.items()
        }
    )


def zip_parts(parts: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def _drop_blank_cells(sheet: Sheet) -> Sheet:
    return {position: value for position, value in sheet.items() if value is not None}


def _build_cell_block(
    rows: Sequence[Sequence], start_row: int, start_column: int
) -> Sheet:
    return {
        (r, c): value
        for r, row in enumerate(rows, start_row)
        for c, value in enumerate(row, start_column)
    }


def _build_relationships_xml(relationships: Sequence[tuple[str, str, str]]) -> str:
    elements = [
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    ]
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _build_sheet_data_xml(sheet: Sheet) -> str:
    cells_by_row = {}
    for (row, column), value in sorted(sheet.items()):
        if isinstance(value, str):
            body = f't="inlineStr"><is><t>{escape(value)}</t></is>'
        elif isinstance(value, date):
            body = f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
        else:
            body = f"><v>{value}</v>"
        cells_by_row.setdefault(row + 1, []).append(
            f'<c r="{chr(ord("A") + column)}{row + 1}" {body}</c>'
        )
    return "".join(
        f'<row r="{row_number}">{"".join(cells)}</row>'
        for row_number, cells in cells_by_row.items()
    )
