"""Extract raw cell text from ``.xlsx`` archives inside a Spark task.

Spark has no spreadsheet reader, so extraction runs in Python and type conversion is left to Spark. This module
imports nothing from the package because it is pickled by value and sent to the executors with the task.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa

SHEET_ROW_SCHEMA = "path string, batch_dt date, cells array<string>, first_kind string, is_1904 boolean, error string"

# Cell types (the ``t`` attribute) that need special handling.
NUMBER, ISO_DATE, SHARED_STRING = "n", "d", "s"

_ESCAPE_PATTERN = re.compile("(?:_x[0-9A-Fa-f]{4}_)+")

# Exceptions that the ZIP and XML readers raise for truncated, corrupt or non-XLSX files.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
_WORKBOOK_ERRORS = (*_ARCHIVE_ERRORS, ElementTree.ParseError, LookupError, ValueError)


def decode_workbooks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``path``, ``batch_dt`` and ``content`` into rows matching ``SHEET_ROW_SCHEMA``.

    Each file's output starts with a status row with null ``cells`` and an ``error`` that is empty on success. An
    unreadable file yields no other rows. Only one workbook is decoded in memory at a time, and the format limits
    a sheet to about a million rows.
    """
    for batch in batches:
        for path, batch_dt, content in zip(*batch.columns):
            try:
                (rows, is_1904), error = read_first_sheet(content.as_py(), width), ""
            except _WORKBOOK_ERRORS as exc:
                rows, is_1904, error = [], False, f"{type(exc).__name__}: {exc}"
            cells, first_cell_types = zip((None, NUMBER), *rows)
            yield pa.record_batch(
                {
                    "path": pa.repeat(path, len(cells)),
                    "batch_dt": pa.repeat(batch_dt, len(cells)),
                    "cells": pa.array(cells, pa.list_(pa.string())),
                    "first_kind": pa.array(first_cell_types),
                    "is_1904": pa.repeat(is_1904, len(cells)),
                    "error": pa.repeat(error, len(cells)),
                }
            )


def read_first_sheet(
    content: bytes, width: int
) -> tuple[list[tuple[list[str | None], str]], bool]:
    """Return the first sheet's non-blank rows after row 1, and whether the workbook uses the 1904 date system.

    Each row is a tuple of the text of its first ``width`` cells and the type of its first cell.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        rels = _read_relationships(archive, workbook_part)
        sheet_attrs = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/*")[0].items()
        }
        is_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        strings_part = rels.get("sharedStrings", "xl/sharedStrings.xml")
        shared = (
            [
                _parse_string_item(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part in archive.namelist()
            else []
        )
        return (
            list(
                _parse_rows(
                    _iter_elements(archive, rels[sheet_attrs["id"]], "row"),
                    shared,
                    width,
                )
            ),
            is_1904,
        )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of ``part``'s relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    rels_part = posixpath.join(folder, "_rels", f"{name}.rels")
    for rel in (
        ElementTree.fromstring(archive.read(rels_part))
        if rels_part in archive.namelist()
        else ()
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[rel.attrib["Type"].rpartition("/")[2]] = target
    return rels


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element) -> str:
    """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
    runs = [item, *(child for child in item if child.tag.endswith("}r"))]
    return "".join(
        _unescape(child.text or "")
        for run in runs
        for child in run
        if child.tag.endswith("}t")
    )


def _parse_rows(
    rows: Iterator[ElementTree.Element], shared: list[str], width: int
) -> Iterator[tuple[list, str]]:
    """Parse non-blank data rows. A row or cell without an ``r`` reference directly follows the previous one."""
    row_number = 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        cells = [None] * width
        first_cell_type = NUMBER
        col_index = -1
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            col_index = (
                col_index + 1
                if not letters
                else ord(letters) - ord("A") if len(letters) == 1 else width
            )
            if col_index < width:
                cells[col_index] = _get_cell_text(cell, shared) or None
            if col_index == 0:
                first_cell_type = cell.get("t", NUMBER)
        if row_number > 1 and any(cells):
            yield cells, first_cell_type


def _get_cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _parse_string_item(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared[int(child.text)]
                if cell.get("t") == SHARED_STRING
                else _unescape(child.text)
            )
    return None


def _unescape(text: str) -> str:
    """Decode the ``_xHHHH_`` UTF-16 escapes used for characters that are invalid in XML."""
    return _ESCAPE_PATTERN.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )
