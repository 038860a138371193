"""A minimal XLSX (ECMA-376) reader and writer for a single sheet of plain cells."""

import math
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal
from string import ascii_uppercase
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape

MAX_DATA_ROWS = 1_048_575

# IDs of the built-in date and time formats, and the parts of a custom format that are not format codes.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# Epochs of the two date systems. The 1900 system counts a nonexistent 29 February 1900, which shifts earlier dates.
_ORIGIN_1900 = datetime(1899, 12, 30)
_ORIGIN_1904 = datetime(1904, 1, 1)
_PHANTOM_DAY = 60

# Characters that are invalid in XML are escaped as _xHHHH_, as is a literal underscore that would start an escape.
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_NEEDS_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# All package parts of a single-sheet workbook except the sheet. Style 1 formats dates and style 2 datetimes.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">
        <Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Default Extension="xml" ContentType="application/xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/></Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">
        <Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
        <fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
        <fills count="2"><fill><patternFill patternType="none"/></fill>
        <fill><patternFill patternType="gray125"/></fill></fills>
        <borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
        <cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>
        <xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}


def _serialize_cell_value(value: object) -> str:
    match value:
        case bool():
            return f' t="b"><v>{value:d}</v>'
        case int() | Decimal() | float() if math.isfinite(value):
            return f"><v>{value}</v>"
        case date():
            timestamp = (
                value
                if isinstance(value, datetime)
                else datetime.combine(value, time())
            )
            naive_timestamp = (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
            days = (naive_timestamp - _ORIGIN_1900) / timedelta(days=1)
            days -= days < _PHANTOM_DAY + 1
            return (
                f' s="2"><v>{days}</v>'
                if isinstance(value, datetime)
                else f' s="1"><v>{days:.0f}</v>'
            )
        case _:
            text = _NEEDS_ESCAPE_PATTERN.sub(
                lambda m: f"_x{ord(m[0]):04X}_", str(value)
            )
            content = escape(text, {"\r": "&#13;"})
            return f' t="inlineStr"><is><t xml:space="preserve">{content}</t></is>'


def _column_letters(position: int) -> str:
    return (
        _column_letters(position // 26 - 1) if position >= 26 else ""
    ) + ascii_uppercase[position % 26]


def _column_position(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ascii_uppercase.index(letter) + 1
    return number - 1


def write_sheet(
    file: BinaryIO, header: Sequence[str], rows: Iterable[Sequence], zip64: bool = False
) -> None:
    """Write a header and rows to a single-sheet workbook. Strings are never interpreted as formulas.

    Sheets larger than 2 GiB require ``zip64``, which older spreadsheet applications cannot open.
    """
    letters = [_column_letters(position) for position in range(len(header))]

    def serialize_row(row_number: int, row: Sequence) -> bytes:
        non_empty = (
            (letter, value)
            for letter, value in zip(letters, row, strict=True)
            if value not in (None, "")
        )
        cells = "".join(
            f'<c r="{letter}{row_number}"{_serialize_cell_value(value)}</c>'
            for letter, value in non_empty
        )
        return f'<row r="{row_number}">{cells}</row>'.encode()

    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in _FIXED_PARTS.items():
            package.writestr(name, text)
        with package.open("xl/worksheets/sheet1.xml", "w", force_zip64=zip64) as sheet:
            sheet.write(
                f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
                + serialize_row(1, header)
            )
            sheet.writelines(
                serialize_row(row_number, row) for row_number, row in enumerate(rows, 2)
            )
            sheet.write(b"</sheetData></worksheet>")


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and the last segment of the type URI."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _text(item: ElementTree.Element, namespace: str) -> str:
    runs = [item, *item.findall(f"{namespace}r")]
    text = "".join(run.findtext(f"{namespace}t", "") for run in runs)
    if "_x" not in text:
        return text
    unescaped = _ESCAPE_SEQUENCE_PATTERN.sub(lambda m: chr(int(m[1], 16)), text)
    return unescaped.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    date_formats = _DATE_FORMAT_IDS | {
        int(custom_format.attrib["numFmtId"])
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[dmyhs]", _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"])
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_formats
    }


def _serial_to_datetime(serial: str, uses_1904: bool) -> datetime | str:
    """Convert an Excel serial date to a datetime, or return it unchanged if it is out of range."""
    days = float(serial) + (not uses_1904 and float(serial) < _PHANTOM_DAY)
    try:
        return (_ORIGIN_1904 if uses_1904 else _ORIGIN_1900) + timedelta(
            milliseconds=round(days * 86_400_000)
        )
    except OverflowError:
        return serial


def read_first_sheet(file: BinaryIO) -> Iterator[tuple[int, dict[int, str | datetime]]]:
    """Yield each row's number and non-empty cells by column position. Dates are datetimes; other values are strings."""
    with zipfile.ZipFile(file) as package:
        main_part = _read_relationships(package, "")["officeDocument"]
        workbook = ElementTree.fromstring(package.read(main_part))
        parts = _read_relationships(package, main_part)
        namespace = workbook.tag.removesuffix("workbook")

        def read_optional_part(rel_type: str) -> ElementTree.Element:
            return ElementTree.fromstring(
                package.read(parts[rel_type]) if rel_type in parts else "<none/>"
            )

        shared_strings = [
            _text(item, namespace) for item in read_optional_part("sharedStrings")
        ]
        date_styles = _find_date_styles(read_optional_part("styles"))
        uses_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )

        def parse_cell(cell: ElementTree.Element) -> str | datetime | None:
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                return "".join(
                    _text(item, namespace) for item in cell.findall(f"{namespace}is")
                )
            if raw_value and cell_type == "s":
                return shared_strings[int(raw_value)]
            if raw_value and cell_type == "d":
                return datetime.fromisoformat(raw_value)
            if raw_value and cell_type == "n" and cell.get("s", "0") in date_styles:
                return _serial_to_datetime(raw_value, uses_1904)
            return (
                ("false", "true")[int(raw_value)]
                if raw_value and cell_type == "b"
                else raw_value
            )

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        row_number = 0
        with package.open(parts[rel_id]) as sheet:
            for _, row in ElementTree.iterparse(sheet):
                if row.tag != f"{namespace}row":
                    continue
                row_number, position, cells = int(row.get("r", row_number + 1)), -1, {}
                for cell in row:
                    position = (
                        _column_position(cell.attrib["r"])
                        if "r" in cell.attrib
                        else position + 1
                    )
                    if value := parse_cell(cell):
                        cells[position] = value
                row.clear()
                yield row_number, cells
