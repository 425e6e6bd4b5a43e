"""Brute-force, single-machine reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, time, timedelta
from decimal import Decimal
from typing import NamedTuple
from xml.dom import minidom

import pyarrow.parquet as pq

OPEN_END_TIMESTAMP = datetime(2999, 12, 31, 23, 59, 59)


class ParsedFile(NamedTuple):
    path: str
    feed: str
    batch_dt: object
    readable: bool
    records: list
    rejected: list


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_feed_files(data_dir):
    files = (
        parse_feed_file(row["path"], row["content"])
        for row in table(data_dir, "landing_files")
    )
    return [file for file in files if file]


def records(files, feed):
    """Return the feed's records, each with its batch date and source path appended."""
    return [
        (*record, file.batch_dt, file.path)
        for file in files
        if file.feed == feed
        for record in file.records
    ]


def parse_feed_file(path, content):
    file_name = path.split("/")[-1]
    date_suffix, dot, _ = file_name.split("_")[-1].partition(".")
    batch_ts = (
        _parse_timestamp(date_suffix, "%d%m%Y") if dot and "_" in file_name else None
    )
    batch_dt = batch_ts and batch_ts.date()
    if file_name.endswith(".txt"):
        return ParsedFile(
            path, "transactions", batch_dt, True, *_parse_text_file(content)
        )
    for prefix, feed, width in (
        ("terminals_", "terminals", 4),
        ("passport_blacklist_", "blacklist", 2),
    ):
        if file_name.startswith(prefix):
            readable = zipfile.is_zipfile(io.BytesIO(content))
            return ParsedFile(
                path,
                feed,
                batch_dt,
                readable,
                _parse_workbook(content, feed, width) if readable else [],
                [],
            )
    return None


def merge_snapshots(history, snapshots, null_safe=False):
    """Merge snapshot rows ``(key, type, city, address, date)`` into SCD Type 2 history, one date at a time."""
    history = [list(version) for version in history]

    def has_changed(new, old):
        return any(
            a != b and (null_safe or None not in (a, b)) for a, b in zip(new, old)
        )

    for snapshot_dt in sorted({row[4] for row in snapshots}):
        effective_from = datetime.combine(snapshot_dt, time.min)
        rows = [
            row for row in snapshots if row[4] == snapshot_dt and row[0] is not None
        ]
        snapshot_by_key = {
            row[0]: row[1:4]
            for row in sorted(
                rows, key=lambda row: [(v is not None, v) for v in row[1:4]]
            )
        }
        current_versions = [
            version
            for version in history
            if version[6] == OPEN_END_TIMESTAMP and version[1] is not None
        ]
        new_keys = set(snapshot_by_key) - {version[1] for version in current_versions}
        changed_keys = {
            v[1]
            for v in current_versions
            if v[1] in snapshot_by_key and has_changed(snapshot_by_key[v[1]], v[2:5])
        }
        for version in current_versions:
            if version[1] in changed_keys or version[1] not in snapshot_by_key:
                version[6] = effective_from - timedelta(seconds=1)
                version[7] = version[7] if version[1] in snapshot_by_key else 1
        max_id = max((version[0] for version in history), default=0)
        for version_id, key in enumerate(
            sorted(new_keys) + sorted(changed_keys), start=max_id + 1
        ):
            history.append(
                [
                    version_id,
                    key,
                    *snapshot_by_key[key],
                    effective_from,
                    OPEN_END_TIMESTAMP,
                    0,
                ]
            )
    return [tuple(version) for version in history]


def compute_rule_hits(data_dir, transactions, blacklist, as_of):
    """Return fraud events by rule and passport, from transaction and blacklist records and the extract's dimensions."""
    account_by_card = {
        card["card_num"]: card["account_num"] for card in table(data_dir, "bank_cards")
    }
    accounts = {
        account["account_num"]: account for account in table(data_dir, "bank_accounts")
    }
    clients = {
        client["client_id"]: client for client in table(data_dir, "bank_clients")
    }
    blacklisted_passports = {entry[1] for entry in blacklist}
    hits = defaultdict(list)
    for _, event_ts, _, card, *_ in transactions:
        account = accounts.get(account_by_card.get(card))
        client = account and clients.get(account["client"])
        if not client or event_ts is None or client["passport_num"] is None:
            continue
        passport = client["passport_num"]
        expiry = client["passport_valid_to"]
        name_parts = [client["last_name"], client["first_name"], client["patronymic"]]
        event = (
            event_ts,
            passport,
            None if None in name_parts else " ".join(name_parts),
            client["phone"],
        )
        if account["valid_to"] and account["valid_to"] < as_of:
            hits["account", passport].append(event)
        if expiry and (expiry < as_of or passport in blacklisted_passports):
            hits["passport", passport].append(event)
    return hits


def fraud_report(data_dir, transactions, blacklist, as_of):
    """Return the earliest events for each rule and passport, including ties."""
    report = []
    for (rule, _), events in compute_rule_hits(
        data_dir, transactions, blacklist, as_of
    ).items():
        earliest_ts = min(event[0] for event in events)
        report += [
            (*e, rule, datetime.combine(as_of, time(23, 59, 59)))
            for e in events
            if e[0] == earliest_ts
        ]
    return report


def build_daily_reports(data_dir, files):
    """Build the fraud report for each batch date from the files dated on or before it."""
    dated_files = [file for file in files if file.batch_dt]
    reports = []
    for batch_dt in {file.batch_dt for file in dated_files}:
        files_to_date = [file for file in dated_files if file.batch_dt <= batch_dt]
        reports += fraud_report(
            data_dir,
            records(files_to_date, "transactions"),
            records(files_to_date, "blacklist"),
            batch_dt,
        )
    return reports


def compute_roc_auc(labeled_scores):
    """Compute ROC AUC from ``(score, is_fraud)`` pairs. Tied scores count as half."""
    positives, negatives = (
        [score for score, label in labeled_scores if label == target_label]
        for target_label in (1, 0)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def _parse_timestamp(text, *formats):
    for fmt in formats:
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt) == text:
            return parsed
    return None


def _parse_text_file(content):
    valid_records, rejected_lines = [], []
    for line in filter(None, re.split("\r?\n", content.decode())[1:]):
        fields = [field or None for field in next(csv.reader([line], delimiter=";"))]
        if len(fields) > 7:
            rejected_lines.append(line)
            continue
        trans_id, raw_timestamp, amount, *rest = fields + [None] * (7 - len(fields))
        is_valid_amount = re.fullmatch("-?[0-9]{1,8}([.,][0-9]{1,2})?", amount or "")
        amount = Decimal(amount.replace(",", ".")) if is_valid_amount else None
        valid_records.append(
            (
                trans_id,
                _parse_timestamp(raw_timestamp, "%Y-%m-%d %H:%M:%S"),
                amount,
                *rest,
            )
        )
    return valid_records, rejected_lines


def _parse_workbook(content, feed, width):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = "xl/" + targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    is_1904 = any(
        element.getAttribute("date1904") in ("1", "true")
        for element in find_elements("xl/workbook.xml", "workbookPr")
    )
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)
    rows = defaultdict(lambda: [None] * width)
    for cell in find_elements(sheet_path, "c"):
        column_index = ord(cell.getAttribute("r")[0]) - ord("A")
        row_number = int(cell.getAttribute("r")[1:])
        cell_type = cell.getAttribute("t")
        value = (
            shared_strings[int(get_text(cell, "v"))]
            if cell_type == "s"
            else get_text(cell, "t") or get_text(cell, "v")
        )
        if row_number > 1 and column_index < width and value:
            if feed == "blacklist" and column_index == 0 and cell_type:
                value = _parse_timestamp(value, "%Y-%m-%d %H:%M:%S", "%Y-%m-%d")
            elif feed == "blacklist" and column_index == 0:
                value = epoch + timedelta(seconds=round(float(value) * 86400))
            rows[row_number][column_index] = value
    return [tuple(row) for row in rows.values()]
