"""Parser for the cell values of a single .xlsx worksheet. Runs on executors, one workbook at a time."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from loadbay.sources.shipping import register_module_by_value

register_module_by_value(__name__)

# A cell's type ('text', 'number', 'date' or 'boolean') and its value as a string.
Cell = tuple[str, str]

# Ids of Excel's built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def column_index(letters: str) -> int:
    """Convert a column reference such as 'AB' to a 0-based index."""
    index = 0
    for letter in letters.strip().upper():
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _read_xml_part(archive: ZipFile, name: str) -> Element:
    return (
        ElementTree.fromstring(archive.read(name))
        if name in archive.namelist()
        else Element("absent")
    )


def _find_sheet_path(
    archive: ZipFile, workbook: Element, name_or_index: str | int
) -> str:
    for index, sheet in enumerate(workbook.iterfind("{*}sheets/{*}sheet")):
        if name_or_index in (index, sheet.get("name")):
            rel_id = next(
                value for name, value in sheet.items() if name.endswith("}id")
            )
            targets = {
                rel.get("Id"): rel.get("Target")
                for rel in _read_xml_part(archive, "xl/_rels/workbook.xml.rels")
            }
            return posixpath.normpath(posixpath.join("/xl", targets[rel_id])).lstrip(
                "/"
            )
    raise LookupError(f"it has no sheet {name_or_index!r}")


def _parse_string_item(item: Element) -> str:
    """Return the text of a string item, concatenating its rich text runs and decoding escapes such as _x000D_."""
    text = "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _find_date_styles(styles: Element) -> set[str]:
    date_formats = {str(format_id) for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dmyhs]",
            re.sub(
                r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode").lower()
            ),
        ):
            date_formats.add(custom_format.get("numFmtId"))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_formats
    }


def _parse_cell(
    element: Element, shared_strings: list[str], date_styles: set[str], epoch: datetime
) -> Cell:
    cell_type = element.get("t", "n")
    value = element.findtext("{*}v")
    if cell_type == "inlineStr":
        return "text", "".join(map(_parse_string_item, element.iterfind("{*}is")))
    if not value or cell_type == "e":
        return "text", ""
    if cell_type == "s":
        return "text", shared_strings[int(value)]
    if cell_type == "b":
        return "boolean", "true" if value in ("1", "true") else "false"
    if (
        cell_type == "n"
        and element.get("s", "0") in date_styles
        and 0 <= float(value) < (datetime.max - epoch).days
    ):
        return "date", str(
            epoch + timedelta(milliseconds=round(float(value) * 86_400_000))
        )
    return {"n": "number", "d": "date"}.get(cell_type, "text"), value


def iter_sheet_rows(
    content: bytes, sheet: str | int
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and non-empty cells, keyed by column index. `sheet` is a sheet name or index."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        shared_strings = [
            _parse_string_item(item)
            for item in _read_xml_part(archive, "xl/sharedStrings.xml")
        ]
        date_styles = _find_date_styles(_read_xml_part(archive, "xl/styles.xml"))
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        row_number = 0
        for _, row in ElementTree.iterparse(
            archive.open(_find_sheet_path(archive, workbook, sheet))
        ):
            if row.tag.endswith("}row"):
                row_number, col_index, cells = int(row.get("r", row_number + 1)), -1, {}
                for element in row.iterfind("{*}c"):
                    address = element.get("r")
                    col_index = (
                        column_index(address.rstrip("0123456789"))
                        if address
                        else col_index + 1
                    )
                    cells[col_index] = _parse_cell(
                        element, shared_strings, date_styles, epoch
                    )
                yield row_number, {
                    col_index: cell for col_index, cell in cells.items() if cell[1]
                }
                row.clear()
