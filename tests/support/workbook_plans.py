"""Expected rows for the plans that read workbooks, which SQL cannot open. Each builder is named after its plan."""

from collections import Counter
from hashlib import sha256

from cardwarden.schemas import FEEDS
from tests.support import brute_force
from tests.support.brute_force import read_feed_files, records
from tests.support.frames import day


def read_dated_files(extract):
    return [file for file in read_feed_files(extract) if file.batch_dt]


def load_terminal_workbooks(extract):
    return records(read_feed_files(extract), "terminals")


def load_blacklist_workbooks(extract):
    return records(read_feed_files(extract), "blacklist")


def load_landing_folder(extract):
    return [
        (f.path, f.feed, f.batch_dt, f.readable, len(f.records), len(f.rejected))
        for f in read_feed_files(extract)
    ]


def stage_latest_batch(extract):
    dated_files = read_dated_files(extract)
    latest_batch_dt = max(file.batch_dt for file in dated_files)
    for feed in FEEDS:
        keys = [
            row[feed == "blacklist"]
            for row in records(dated_files, feed)
            if row[-2] == latest_batch_dt
        ]
        yield feed, latest_batch_dt, len(keys), len(set(keys) - {None})


def daily_warehouse_run(extract):
    return brute_force.build_daily_reports(extract, read_feed_files(extract))


def daily_run_quarantine(extract):
    dated_files = read_dated_files(extract)
    quarantine_counts = Counter(
        (file.feed, "undated_file", None)
        for file in read_feed_files(extract)
        if not file.batch_dt
    )
    quarantine_counts.update(
        (file.feed, "unreadable_workbook", file.batch_dt)
        for file in dated_files
        if not file.readable
    )
    quarantine_counts.update(
        (file.feed, "too_many_fields", file.batch_dt)
        for file in dated_files
        for _ in file.rejected
    )
    for (key, batch_dt), row_count in Counter(
        (row[0], row[4]) for row in records(dated_files, "terminals")
    ).items():
        quarantine_counts[
            "terminals", "surplus_row" if key else "null_key", batch_dt
        ] += row_count - bool(key)
    return [(*group, count) for group, count in quarantine_counts.items() if count]


def stream_blacklist_workbooks(extract):
    return records(read_dated_files(extract), "blacklist")


def stream_terminal_workbooks(extract):
    history = brute_force.merge_snapshots(
        [], records(read_dated_files(extract), "terminals")
    )
    return [(*version[:6], str(version[6]), version[7]) for version in history]


def stream_landing_to_report(extract):
    feed_records = (
        records(read_dated_files(extract), feed)
        for feed in ("transactions", "blacklist")
    )
    return brute_force.fraud_report(extract, *feed_records, day("2024-03-02"))


def read_input_rows(extract, table_name):
    return [tuple(row.values()) for row in brute_force.table(extract, table_name)]


def facts(extract, files):
    """Return both fact tables by feed after importing the extract and loading ``files``. Rows end with the batch date."""
    tables = {"transactions": "card_transactions", "blacklist": "passport_blacklist"}
    return {
        feed: read_input_rows(extract, name)
        + [row[:-1] for row in records(files, feed)]
        for feed, name in tables.items()
    }


def total(transactions):
    amounts = [row[2] for row in transactions if row[2] is not None]
    return sum(amounts) if amounts else None


def daily_run_with_late_files(extract):
    arrival_dates = {
        path: arrival_ts.date()
        for path, arrival_ts, _ in read_input_rows(extract, "landing_files")
    }
    dated_files = read_dated_files(extract)
    initial_facts = facts(
        extract,
        [
            file
            for file in dated_files
            if (arrival_dates[file.path] - file.batch_dt).days < 2
        ],
    )
    for feed, rows in facts(extract, dated_files).items():
        for batch_dt in {row[-1] for row in rows}:
            batch_rows = [row for row in rows if row[-1] == batch_dt]
            keys, amount = (
                ({row[1] for row in batch_rows}, None)
                if feed == "blacklist"
                else ({r[0] for r in batch_rows}, total(batch_rows))
            )
            yield feed, batch_dt, sum(
                row[-1] == batch_dt for row in initial_facts[feed]
            ), len(batch_rows), len(keys - {None}), amount


def terminal_history_after_daily_run(extract):
    history = read_input_rows(extract, "terminal_history")
    latest_effective_dt = max(version[5] for version in history).date()
    new_snapshots = [
        row
        for row in records(read_dated_files(extract), "terminals")
        if row[4] > latest_effective_dt
    ]
    return [
        (*version[:6], str(version[6])[:19], version[7])
        for version in brute_force.merge_snapshots(history, new_snapshots)
    ]


def screen_shared_warehouse(extract):
    hits = brute_force.compute_rule_hits(
        extract, *facts(extract, read_dated_files(extract)).values(), day("2024-03-02")
    )
    return [
        (*group_key, len(events), min(e[0] for e in events), max(e[0] for e in events))
        for group_key, events in hits.items()
    ]


def archive_loaded_files(extract):
    for path, _, content in read_input_rows(extract, "landing_files"):
        file = brute_force.parse_feed_file(path, content)
        digest = sha256(content).hexdigest()
        if file and file.batch_dt and file.readable:
            yield path, "archived", f"archive/{path}.backup", digest, len(
                file.records
            ) * (file.feed != "terminals")
        else:
            yield path, "quarantined" if file else "ignored", None, digest, 0


def withdraw_loaded_files(extract):
    original_paths = {}
    for path, _, content in sorted(
        read_input_rows(extract, "landing_files"), key=lambda file: (file[1], file[0])
    ):
        original_paths.setdefault((path.split("/")[-1], content), path)
    rows = records(read_dated_files(extract), "transactions")
    for batch_dt in {row[-2] for row in rows}:
        removed_rows = [
            row
            for row in rows
            if row[-2] == batch_dt and row[-1] not in original_paths.values()
        ]
        remaining_rows = [
            row
            for row in rows
            if row[-2] == batch_dt and row[-1] in original_paths.values()
        ]
        yield batch_dt, len(removed_rows), total(removed_rows), len(
            remaining_rows
        ), total(remaining_rows)


EXPECTED_ROWS = {
    function.__name__: function
    for function in (
        screen_shared_warehouse,
        daily_run_with_late_files,
        archive_loaded_files,
        withdraw_loaded_files,
        terminal_history_after_daily_run,
        daily_warehouse_run,
        daily_run_quarantine,
        stream_landing_to_report,
        stream_terminal_workbooks,
        stream_blacklist_workbooks,
        stage_latest_batch,
        load_landing_folder,
        load_terminal_workbooks,
        load_blacklist_workbooks,
    )
}
