"""Serializers and reference parsers for order lines in each supported input file format."""

import csv
import io
import json
import re
import zipfile
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

FIELD_NAMES = ("OrderID", "ProductID", "UnitPrice", "Quantity", "Discount")

# Each field's smallest increment and the exclusive upper bound on its absolute value.
FIELD_RANGES = (
    (1, 2**63),
    (1, 2**63),
    (Decimal("0.01"), 10**10),
    (1, 2**31),
    (Decimal("0.01"), 100),
)

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def as_delimited(records, separator=","):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows([FIELD_NAMES, *records])
    return buffer.getvalue().encode()


def as_json(records):
    return json.dumps(
        [dict(zip(FIELD_NAMES, record, strict=True)) for record in records]
    ).encode()


def as_xml(records):
    items = (
        "".join(
            f"<{tag}>{escape(text)}</{tag}>"
            for tag, text in zip(FIELD_NAMES, record, strict=True)
            if text
        )
        for record in records
    )
    return f"<SalesExport>{''.join(f'<SalesItem>{item}</SalesItem>' for item in items)}</SalesExport>".encode()


def workbook(sheet_rows, shared_strings=""):
    """Build an XLSX file with the given row elements in its first sheet, which is not ``sheet1.xml``."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>'
        '<sheet name="Lines" sheetId="2" r:id="b"/><sheet name="Draft" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": '<worksheet><sheetData><row r="2"><c><v>0</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}"><sheetData>{sheet_rows}</sheetData></worksheet>',
    }
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return content.getvalue()


def as_workbook(records):
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    rows = (
        "".join(cell_template.format(escape(text or "")) for text in record)
        for record in [FIELD_NAMES, *records]
    )
    return workbook("".join(f"<row>{row}</row>" for row in rows))


def reference_read_records(ending, content):
    """Return ``(position, fields)`` for each record in a file, or None if the file cannot be parsed."""
    try:
        return list(_READERS[ending](content))
    except (ValueError, ExpatError, zipfile.BadZipFile):
        return None


def reference_parse_fields(fields):
    """Yield each field's numeric value, None if it is blank, or False if it is invalid for the field's type."""
    for text, (step, bound) in zip(fields, FIELD_RANGES, strict=True):
        text = (text or "").strip(" ")
        if (
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", text)
            and abs(Decimal(text)) < bound
            and not Decimal(text) % step
        ):
            yield int(Decimal(text)) if step == 1 else float(text)
        else:
            yield False if text else None


def _read_delimited(content, separator):
    lines = [line for line in content.decode("utf-8-sig").splitlines()[1:] if line]
    for position, fields in enumerate(
        next(csv.reader([line], delimiter=separator)) for line in lines
    ):
        if len(fields) <= 5:
            yield position, [text or None for text in fields] + [None] * (
                5 - len(fields)
            )


def _read_json(content):
    records = json.loads(content, parse_int=str, parse_float=str)
    return enumerate(
        [record.get(field_name) for field_name in FIELD_NAMES] for record in records
    )


def _text(parent, tag):
    return "".join(
        node.data
        for element in parent.getElementsByTagName(tag)
        for node in element.childNodes
    )


def _read_xml(content):
    items = minidom.parseString(content).getElementsByTagName("SalesItem")
    return enumerate(
        [_text(item, field_name).strip() or None for field_name in FIELD_NAMES]
        for item in items
    )


def _read_workbook(content):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        _text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    for row in read_elements(
        targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        row_number, cells = row.getAttribute("r"), {}
        for cell in row.getElementsByTagName("c"):
            text = _text(cell, "v") or _text(cell, "t")
            cells[cell.getAttribute("r")] = (
                shared_strings[int(text)] if cell.getAttribute("t") == "s" else text
            )
        fields = [cells.get(column_letter + row_number) for column_letter in "ABCDE"]
        if row_number != "1" and any(fields):
            yield int(row_number), fields


_READERS = {
    "csv": lambda content: _read_delimited(content, ","),
    "txt": lambda content: _read_delimited(content, "\t"),
    "json": _read_json,
    "xml": _read_xml,
    "xlsx": _read_workbook,
}
