"""Helpers for building and writing the feed files that offices deliver."""

import io
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def deliver(root, files):
    """Write ``files``, a dict of relative path to bytes, under ``root`` and return ``root`` as a string."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        target = Path(root, path)
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return str(root)


def list_relative_paths(root):
    """Return the relative paths of all files under ``root``."""
    return {
        str(path.relative_to(root)) for path in Path(root).rglob("*") if path.is_file()
    }


def build_transaction_file(
    records, ending="\n", header="id;time;amount;card;type;result;terminal"
):
    """Build a semicolon-delimited transaction file. Each record is a tuple of values or a raw line written verbatim."""

    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if ";" in text or '"' in text else text
        )

    lines = [
        record if isinstance(record, str) else ";".join(map(format_field, record))
        for record in records
    ]
    return "".join(line + ending for line in [header, *lines]).encode()


def build_workbook(records, string_mode="shared", counts_from_1904=False):
    """Build a workbook with a header and ``records``. Strings are ``shared``, ``inline`` or rich-text ``runs``."""
    shared_strings = []

    def build_cell(address, value):
        if value is None:
            return ""
        if isinstance(value, datetime):
            value = (
                value
                - (datetime(1904, 1, 1) if counts_from_1904 else datetime(1899, 12, 30))
            ) / timedelta(days=1)
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if string_mode == "shared":
            shared_strings.append(_build_text_element(value))
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        runs = f"<r>{_build_text_element(value[:2])}</r><r><rPr><b/></rPr>{_build_text_element(value[2:])}</r>"
        return f'<c r="{address}" t="inlineStr"><is>{runs if string_mode == "runs" else _build_text_element(value)}</is></c>'

    rows_xml = "".join(
        f'<row r="{row_number}">'
        + "".join(
            build_cell(f"{c}{row_number}", value) for c, value in zip("ABCDEF", record)
        )
        + "</row>"
        for row_number, record in enumerate([("any", "header"), *records], start=1)
    )
    return build_workbook_from_xml(rows_xml, shared_strings, counts_from_1904)


def build_workbook_from_xml(rows_xml, shared=(), counts_from_1904=False):
    """Build a workbook from raw row XML. The first tab is stored as sheet2; sheet1 holds dummy data readers must skip."""

    def build_relationships_xml(*relationships):
        elements = (
            f'<Relationship Id="r{n}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'

    def build_sheet_xml(content):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(counts_from_1904)}"/><sheets>'
            '<sheet name="data" sheetId="2" r:id="r1"/><sheet name="notes" sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row r="2"><c r="A2"><v>1</v></c><c r="B2"><v>2</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _build_text_element(value):
    return f'<t xml:space="preserve">{escape(value)}</t>'
