"""Unzip OOXML workbooks and extract their raw cells, the only decoding step that requires Python.

This runs on executors. The raw values are interpreted by column expressions in ``workbooks``.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from functools import cache
from string import ascii_uppercase
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

from gridledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

EPOCH_1900, EPOCH_1904 = "1900", "1904"
LEGACY_SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

# Built-in number format ids for dates and times (ECMA-376 part 1, section 18.8.30).
_BUILT_IN_DATE_FORMATS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTERS = re.compile("[dmyhs]", re.IGNORECASE)
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 1 << 18
_PIECE_CELLS, _PIECE_CHARACTERS = 20_000, 1 << 22


class StoredCells(NamedTuple):
    """A batch of raw cells from one sheet, stored as parallel lists.

    Each type is an OOXML cell type (``n``, ``b``, ``e``, ``d`` or a string type), or the workbook's
    epoch for a date-formatted number.
    """

    rows: list[int]
    columns: list[int]
    types: list[str]
    texts: list[str]


def read_sheets(
    content: bytes, sheet_names: Sequence[str]
) -> Iterator[tuple[str, StoredCells]]:
    """Yield the non-blank cells of each requested sheet that exists, in one or more batches of bounded size.

    Raises if the workbook is corrupt, possibly after yielding some batches.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook_part = _read_relationships(package, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(package.read(workbook_part))
        if not workbook.tag.endswith("workbook"):
            raise ValueError("a document, but no workbook")
        parts = _read_relationships(package, workbook_part)
        shared_strings = _read_shared_strings(package, parts.get("sharedStrings"))
        epoch = (
            EPOCH_1904
            if any(element.get("date1904") in ("1", "true") for element in workbook)
            else EPOCH_1900
        )
        epoch_by_style = dict.fromkeys(
            _find_date_styles(_read_optional_part(package, parts.get("styles"))), epoch
        )

        remaining_sheets = set(sheet_names)
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            relationship_id = next(
                value for key, value in sheet.items() if key.endswith("}id")
            )
            with package.open(parts[relationship_id]) as xml:
                if (name := sheet.get("name")) in remaining_sheets:
                    remaining_sheets.remove(name)
                    yield from (
                        (name, batch)
                        for batch in _iter_stored_cells(
                            xml, shared_strings, epoch_by_style
                        )
                    )
                else:
                    # Parse unrequested sheets too, so a file's validity does not depend on which sheets a job reads.
                    expat.ParserCreate().ParseFile(xml)


def _read_shared_strings(package: zipfile.ZipFile, part: str | None) -> list[str]:
    if part not in package.namelist():
        return []
    with package.open(part) as xml:
        return [_join_text_runs(item) for item in _iter_children(xml, "*")]


def _read_optional_part(
    package: zipfile.ZipFile, part: str | None
) -> ElementTree.Element:
    return ElementTree.fromstring(
        package.read(part) if part in package.namelist() else "<absent/>"
    )


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship id and relationship type."""
    folder, name = posixpath.split(part)
    targets = {}
    for relationship in _read_optional_part(
        package, posixpath.join(folder, "_rels", f"{name}.rels")
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.get("Target"))
        ).lstrip("/")
        targets[relationship.get("Id")] = targets[
            posixpath.basename(relationship.get("Type", ""))
        ] = target
    return targets


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate plain text (``t``) and rich-text runs (``r``), ignoring phonetic hints."""
    text = ""
    for child in item:
        tag = child.tag.rpartition("}")[2]
        if tag == "t":
            text += child.text or ""
        elif tag == "r":
            text += _join_text_runs(child)
    return text


def _find_date_styles(styles: ElementTree.Element) -> list[str]:
    """Return the indexes of the cell styles that format numbers as dates."""
    is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_tokens = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            _DATE_LETTERS.search(format_tokens)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return [
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    ]


def _iter_stored_cells(
    xml: BinaryIO, shared_strings: list[str], epoch_by_style: dict[str, str]
) -> Iterator[StoredCells]:
    """Yield a sheet's non-blank cells in batches. A row or cell without an address takes the next index."""
    rows, columns, types, texts = [], [], [], []
    get_column_index = cache(_column_index)
    row_idx, char_count = -1, 0
    for row in _iter_children(xml, "*/{*}sheetData"):
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        row_idx = int(row.get("r", row_idx + 2)) - 1
        col_idx = -1
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            col_idx = (
                get_column_index(address.rstrip("0123456789"))
                if address
                else col_idx + 1
            )
            stored_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            if stored_type == "n":
                stored_type = epoch_by_style.get(cell.get("s", "0"), "n")
            elif stored_type == "s" and text:
                text = shared_strings[int(text)]
            elif stored_type == "inlineStr":
                text = "".join(map(_join_text_runs, cell.findall(f"{namespace}is")))
            if text:
                rows.append(row_idx)
                columns.append(col_idx)
                types.append(stored_type)
                texts.append(text)
                char_count += len(text)
                if len(rows) == _PIECE_CELLS or char_count > _PIECE_CHARACTERS:
                    yield StoredCells(rows, columns, types, texts)
                    rows = []
                    columns = []
                    types = []
                    texts = []
                    char_count = 0
    yield StoredCells(rows, columns, types, texts)


def _iter_children(xml: BinaryIO, parent_path: str) -> Iterator[ElementTree.Element]:
    """Parse XML in chunks, yielding and releasing completed child elements, at a third of the cost of ``iterparse``."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    while chunk := xml.read(_CHUNK_BYTES):
        for parent in document.iterfind(parent_path):
            yield from parent[:-1]
            del parent[:-1]
        parser.feed(chunk)
    parser.close()
    for parent in document.iterfind(parent_path):
        yield from parent


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: ``A`` is 0 and ``AA`` is 26."""
    column = 0
    for letter in letters:
        column = column * 26 + ascii_uppercase.index(letter) + 1
    if not 0 < column <= _MAX_COLUMNS:
        raise ValueError(f"no sheet has a column {letters!r}")
    return column - 1
