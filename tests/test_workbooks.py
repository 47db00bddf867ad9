"""Tests for workbook decoding. All hand-written workbook contents, including the corrupt ones, are synthetic."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from html import unescape

import pyarrow as pa
import pyarrow.parquet as pq

from gridledger.queries.workbooks import workbook_cells
from gridledger.sources.workbooks import (
    NULL_TOKENS,
    select_cells,
    decode_workbooks,
    select_sheet_statuses,
    decode_batches,
)
from tests import reports
from tests.support import create_dataframe, sort_rows, collect_sorted_rows


def decode(spark, *contents, sheets=("Forecast",)):
    return decode_workbooks(
        create_dataframe(
            spark, "file_id int, content binary", enumerate(contents)
        ).coalesce(1),
        sheets,
    )


def decode_kinds_and_values(spark, cells: list[str], **parts) -> list[tuple]:
    """Decode one row and return (kind, value) for each cell, or None for a blank cell."""
    content = reports.build_workbook_from_xml(
        {"Forecast": f"<row>{''.join(cells)}</row>"}, **parts
    )
    cells_by_column = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            select_cells(decode(spark, content)), "col_idx", "kind", "value"
        )
    }
    return [cells_by_column.get(col_idx) for col_idx in range(len(cells))]


def test_decodes_all_cell_encodings(spark):
    shared_strings = '<si><t xml:space="preserve"> a &amp; b </t></si><si><r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r>'
    shared_strings += "<rPh><t>hint</t></rPh></si><si><t/></si>"
    cases = {
        '<c t="s"><v>0</v></c>': ("text", " a & b "),
        '<c t="s"><v>1</v></c>': ("text", "rich"),
        '<c t="s"><v>2</v></c>': None,
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line 1.0</t></r></is></c>': (
            "text",
            "inline 1.0",
        ),
        '<c t="inlineStr"><is><t> </t></is></c>': ("text", " "),
        '<c t="str"><f>A1</f><v>result</v></c>': ("text", "result"),
        '<c t="str"><f>""</f><v></v></c>': None,
        "<c><f>1+1</f><v>2.0</v></c>": ("number", "2"),
        "<c><f>1+1</f></c>": None,
        '<c t="n"><v>10.50</v></c>': ("number", "10.50"),
        "<c><v>1.0E+20</v></c>": ("number", "1.0E+20"),
        '<c t="b"><v>1</v></c>': ("bool", "True"),
        '<c t="b"><v>0</v></c>': ("bool", "False"),
        '<c t="e"><v>#DIV/0!</v></c>': ("error", None),
        '<c t="d"><v>2021-03-05T06:30:00</v></c>': ("date", "2021-03-05 06:30:00"),
        '<c s="1"/>': None,
        '<c s="1" t="str"><v>44260</v></c>': ("text", "44260"),
    }
    assert decode_kinds_and_values(spark, list(cases), strings=shared_strings) == list(
        cases.values()
    )


def test_null_tokens_decode_to_text_cells_with_null_values(spark):
    texts = [token.replace("<", "&lt;") for token in NULL_TOKENS] + ["N/A ", "none"]
    decoded = decode_kinds_and_values(
        spark, [f'<c t="str"><v>{text}</v></c>' for text in texts]
    )
    assert decoded == [("text", None)] * len(NULL_TOKENS) + [
        ("text", "N/A "),
        ("text", "none"),
    ]


def test_only_date_formatted_numbers_decode_as_dates(spark):
    is_date_by_format = {
        r"dd\-mmm": True,
        "[$-409]H:MM": True,
        "0&quot; days&quot;": False,
        "[Red]0": False,
        r"0\d": False,
    }
    is_date_by_format |= {"General": False, "0.0E+00": False}
    formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode="{code}"/>'
        for format_id, code in enumerate(is_date_by_format, 164)
    )
    format_ids = [*range(164, 164 + len(is_date_by_format)), 22, 3]
    styles = f"<numFmts>{formats}</numFmts><cellStyleXfs><xf numFmtId='14'/></cellStyleXfs><cellXfs>"
    styles += (
        "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
        + "</cellXfs>"
    )
    decoded = decode_kinds_and_values(
        spark,
        [
            f'<c s="{style_idx}"><v>44260</v></c>'
            for style_idx in range(len(format_ids))
        ],
        styles=styles,
    )
    assert [kind == "date" for kind, _ in decoded] == [
        *is_date_by_format.values(),
        True,
        False,
    ]


def test_decodes_serial_dates_with_1900_and_1904_epochs(spark):
    expected_by_serial = {
        "44260": "2021-03-05 00:00:00",
        "44260.2708333": "2021-03-05 06:30:00",
        "44260.999999": "2021-03-06 00:00:00",
        "43408.02083333": "2018-11-04 00:30:00",
        "1": "1900-01-01 00:00:00",
        "61": "1900-03-01 00:00:00",
        "1e300": None,
    }
    cells = [f'<c s="1"><v>{serial}</v></c>' for serial in expected_by_serial]
    assert [value for _, value in decode_kinds_and_values(spark, cells)] == list(
        expected_by_serial.values()
    )
    decoded_1904 = decode_kinds_and_values(
        spark, cells[:1], properties='<workbookPr date1904="true"/>'
    )
    assert decoded_1904 == [("date", "2025-03-06 00:00:00")]


def test_handles_sparse_and_omitted_cell_references(spark):
    sheet_xml = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row/><row><c><v>3</v></c></row>'
    cells_df = select_cells(
        decode(
            spark, reports.build_workbook_from_xml({"Cover": "", "Forecast": sheet_xml})
        )
    )
    assert collect_sorted_rows(cells_df, "row_idx", "col_idx", "value") == [
        (2, 27, "1"),
        (2, 28, "2"),
        (4, 0, "3"),
    ]


def test_invalid_files_emit_status_rows_without_affecting_other_files(spark):
    valid_workbook = reports.workbook({"Forecast": {(0, 0): "sound"}})
    cases = [
        (b"", "unreadable"),
        (valid_workbook[: len(valid_workbook) // 2], "unreadable"),
        (valid_workbook.replace(b"sound", b"wrong"), "unreadable"),
        (b"<html>Not found</html>", "unreadable"),
        (reports.zip_parts({"readme.txt": "no workbook"}), "unreadable"),
        (
            reports.build_workbook_from_xml(
                {"Forecast": "<row><c><v>1</v></c></row>", "Other": "<row>"}
            ),
            "unreadable",
        ),
        (
            reports.build_workbook_from_xml(
                {"Forecast": '<row><c t="s"><v>9</v></c></row>'}
            ),
            "unreadable",
        ),
        (
            reports.build_workbook_from_xml(
                {"Forecast": '<row r="99999999999"><c><v>1</v></c></row>'}
            ),
            "unreadable",
        ),
        (reports.LEGACY_WORKBOOK, "unsupported_format"),
        (reports.workbook({"forecast": {(0, 0): "x"}}), "sheet_missing"),
        (reports.workbook({"Forecast": {}}), "ok"),
        (valid_workbook, "ok"),
    ]
    decoded_df = decode(spark, *[content for content, _ in cases])
    assert collect_sorted_rows(
        select_sheet_statuses(decoded_df), "file_id", "status"
    ) == list(enumerate(status for _, status in cases))
    assert collect_sorted_rows(select_cells(decoded_df), "file_id", "value") == [
        (len(cases) - 1, "sound")
    ]


def test_ignores_large_unused_zip_entry(spark):
    buffer = io.BytesIO(reports.workbook({"Forecast": {(0, 0): "sound"}}))
    with zipfile.ZipFile(buffer, "a", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        with package.open("xl/media/picture.bmp", "w") as picture:
            for _ in range(65):
                picture.write(bytes(1 << 24))
    assert collect_sorted_rows(decode(spark, buffer.getvalue()), "kind", "value") == [
        ("ok", None),
        ("text", "sound"),
    ]


def test_large_sheet_is_batched_and_emits_no_cells_if_malformed():
    rows_xml = '<row><c t="s"><v>0</v></c></row>' * 60_000
    shared_strings = f"<si><t>{'x' * 1000}</t></si>"
    contents = [
        reports.build_workbook_from_xml({"Forecast": sheet_xml}, shared_strings)
        for sheet_xml in (rows_xml, f"{rows_xml}<row>")
    ]
    batches = list(
        decode_batches(
            iter([pa.record_batch({"file_id": [0, 1], "content": contents})]),
            ["Forecast"],
            True,
        )
    )
    assert len(batches) > 10 and max(batch.nbytes for batch in batches) < 6 << 20
    assert collect_sorted_rows(
        pa.Table.from_batches(batches), "file_id", "row_idx", "stored_type"
    ) == [
        (0, None, "ok"),
        *[(0, row_idx, "s") for row_idx in range(60_000)],
        (1, None, "unreadable"),
    ]


def test_large_sheets_and_long_strings_are_not_truncated(spark):
    large_workbook = reports.workbook(
        {
            "Forecast": {(row_idx, 0): row_idx for row_idx in range(15_000)}
            | {(0, 1): "é" * 100_000}
        }
    )
    cells = collect_sorted_rows(
        select_cells(decode(spark, large_workbook, large_workbook, large_workbook)),
        "file_id",
        "value",
    )
    assert cells == sorted(
        (file_id, str(value))
        for file_id in range(3)
        for value in [*range(15_000), "é" * 100_000]
    )


def parse_cells_with_regex(content: bytes):
    """Parse cells as a naive reference implementation, supporting only the sample workbooks' markup and three date styles."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        parts = {
            name.removeprefix("xl/"): package.read(name).decode()
            for name in package.namelist()
        }
    workbook_xml = parts.get("workbook.xml", "")
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("sharedStrings.xml", ""), re.DOTALL
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )
    for sheet, relationship_id in re.findall(
        r'name="(Forecast|YesterdayGen)"[^>]*r:id="(\w+)"', workbook_xml
    ):
        sheet_path = re.search(
            rf'Id="{relationship_id}"[^>]*(worksheets/\w+\.xml)',
            parts["_rels/workbook.xml.rels"],
        )[1]
        for col_letters, row_number, attributes, body in re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^/>]*)>(.*?)</c>', parts[sheet_path]
        ):
            body = shared_strings[int(body[3:-4])] if 't="s"' in attributes else body
            kind = "text"
            value = unescape(re.sub("<f>.*?</f>|<[^>]*>", "", body))
            if 't="e"' in attributes:
                kind, value = "error", None
            elif 't="b"' in attributes:
                kind, value = "bool", str(value == "1")
            elif re.fullmatch(' s="[123]"', attributes):
                kind = "date"
                value = str(epoch + timedelta(seconds=round(float(value) * 86_400)))
            elif "t=" not in attributes:
                kind, value = "number", value.removesuffix(".0")
            col_idx = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(col_letters))
                )
                - 1
            )
            if value != "":
                yield sheet, int(row_number) - 1, col_idx, kind, (
                    None if value in NULL_TOKENS else value
                )


def test_sample_workbooks_match_reference_parser(spark, data_dir):
    contents = collect_sorted_rows(
        pq.read_table(f"{data_dir}/workbooks.parquet"), "file_id", "content"
    )
    zip_workbooks = [
        (file_id, content)
        for file_id, content in contents
        if zipfile.is_zipfile(io.BytesIO(content))
    ]
    expected = [
        (file_id, *cell)
        for file_id, content in zip_workbooks
        for cell in parse_cells_with_regex(content)
    ]
    assert collect_sorted_rows(workbook_cells(spark, data_dir)) == sort_rows(expected)
