"""Example-based and property-based tests for the SCD Type 2 operators, plus job recovery and rerun tests."""

from datetime import datetime, time

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cardwarden.jobs import terminal_history as jobs
from cardwarden.jobs.terminal_history import (
    TERMINAL_TRACKING,
    TERMINAL_TRACKING_NULL_SAFE,
)
from cardwarden.operators import scd2
from cardwarden.operators.shaping import create_empty_df
from cardwarden.operators.snapshots import (
    find_changed_rows,
    find_deleted_rows,
    find_new_rows,
    deduplicate_snapshots,
)
from cardwarden.reports.audits import audit_history
from cardwarden.schemas import TERMINAL, TERMINAL_HISTORY, TERMINAL_SNAPSHOTS
from tests.support.brute_force import OPEN_END_TIMESTAMP, merge_snapshots
from tests.support.faults import Stopped, fail_before
from tests.support.frames import at, to_multiset, day, create_df, values

SNAPSHOT_DATES = [day("2021-03-01"), day("2021-03-02"), day("2021-03-04")]
ABSENT = object()
ADDRESSES_BY_TERMINAL = {
    "steady": ["a", "a", "a"],
    "moves": ["b", "b2", "b2"],
    "returns": ["c", ABSENT, "c"],
    "unknown": [None, "d", "d"],
    "opens": [ABSENT, "e", "e"],
    "via_null": ["f", None, "g"],
}
SNAPSHOTS = [
    (terminal_id, "POS", "city", address, snapshot_date)
    for terminal_id, addresses in ADDRESSES_BY_TERMINAL.items()
    for snapshot_date, address in zip(SNAPSHOT_DATES, addresses)
    if address is not ABSENT
]
EXPECTED_HISTORY = [
    (1, "moves", "b", at("2021-03-01"), at("2021-03-01 23:59:59"), 0),
    (2, "returns", "c", at("2021-03-01"), at("2021-03-01 23:59:59"), 1),
    (3, "steady", "a", at("2021-03-01"), OPEN_END_TIMESTAMP, 0),
    (4, "unknown", None, at("2021-03-01"), OPEN_END_TIMESTAMP, 0),
    (5, "via_null", "f", at("2021-03-01"), at("2021-03-03 23:59:59"), 0),
    (6, "opens", "e", at("2021-03-02"), OPEN_END_TIMESTAMP, 0),
    (7, "moves", "b2", at("2021-03-02"), OPEN_END_TIMESTAMP, 0),
    (8, "returns", "c", at("2021-03-04"), OPEN_END_TIMESTAMP, 0),
    (9, "via_null", "g", at("2021-03-04"), OPEN_END_TIMESTAMP, 0),
]


@pytest.fixture
def snapshots(spark):
    return create_df(spark, TERMINAL_SNAPSHOTS, SNAPSHOTS)


def read_stored_history(warehouse):
    return to_multiset(
        warehouse.terminal_history.read().drop("terminal_type", "terminal_city")
    )


def test_daily_merges_build_history_and_skip_repeated_or_missing_dates(
    warehouse, snapshots
):
    for snapshot_date in [
        *SNAPSHOT_DATES,
        SNAPSHOT_DATES[-1],
        SNAPSHOT_DATES[0],
        day("2021-03-05"),
    ]:
        jobs.merge_snapshot(warehouse, snapshots, snapshot_date)
    assert read_stored_history(warehouse) == to_multiset(EXPECTED_HISTORY)
    assert audit_history(warehouse.terminal_history.read(), "terminal_id").isEmpty()


def test_merge_pending_snapshots_resumes_after_failure(warehouse, snapshots):
    with fail_before(
        "cardwarden.storage.files.write_text",
        lambda _, path, *args: path.endswith(str(SNAPSHOT_DATES[2])),
    ):
        with pytest.raises(Stopped):
            jobs.merge_pending_snapshots(warehouse, snapshots, per_pass=2)
    assert jobs.get_last_merged_date(warehouse) == SNAPSHOT_DATES[1]
    assert to_multiset(warehouse.terminal_history.read()) == to_multiset(
        merge_snapshots([], [row for row in SNAPSHOTS if row[4] < SNAPSHOT_DATES[2]])
    )
    jobs.merge_pending_snapshots(warehouse, snapshots, per_pass=2)
    assert read_stored_history(warehouse) == to_multiset(EXPECTED_HISTORY)


def test_rebuild_is_atomic_and_empty_input_clears_history(warehouse, snapshots):
    jobs.rebuild_history(warehouse, snapshots, per_pass=2)
    with fail_before(
        f"{jobs.__name__}._merged",
        lambda _, df, dates, merge: SNAPSHOT_DATES[2] in dates,
    ), pytest.raises(Stopped):
        jobs.rebuild_history(
            warehouse, snapshots, TERMINAL_TRACKING_NULL_SAFE, per_pass=2
        )
    assert read_stored_history(warehouse) == to_multiset(EXPECTED_HISTORY)
    jobs.rebuild_history(warehouse, snapshots.where("false"))
    assert not read_stored_history(warehouse)


def test_partial_snapshot_merges_without_deletes_and_quarantines_rejected_rows(
    spark, warehouse, snapshots
):
    jobs.merge_snapshot(warehouse, snapshots, SNAPSHOT_DATES[0])
    rows = [
        (terminal_id, "POS", "city", "new", SNAPSHOT_DATES[1])
        for terminal_id in ("moves", "moves", None)
    ]
    jobs.merge_snapshot(
        warehouse,
        create_df(spark, TERMINAL_SNAPSHOTS, rows),
        SNAPSHOT_DATES[1],
        is_partial=True,
    )
    open_versions_df = scd2.get_open_versions(warehouse.terminal_history.read())
    assert values(open_versions_df, "terminal_address") == [None, "a", "c", "f", "new"]
    assert values(warehouse.quarantine.read(), "reason") == ["null_key", "surplus_row"]


def test_rollback_allows_reprocessing_later_snapshots(warehouse, snapshots):
    jobs.rebuild_history(warehouse, snapshots)
    jobs.roll_back_history(warehouse, at("2021-03-01 23:59:59"))
    assert read_stored_history(warehouse) == to_multiset(
        (*version[:4], OPEN_END_TIMESTAMP, 0) for version in EXPECTED_HISTORY[:5]
    )
    jobs.merge_pending_snapshots(warehouse, snapshots)
    assert read_stored_history(warehouse) == to_multiset(EXPECTED_HISTORY)


def test_null_safe_history_reconstructs_every_snapshot(warehouse, snapshots):
    jobs.rebuild_history(warehouse, snapshots, TERMINAL_TRACKING_NULL_SAFE)
    for snapshot_date in SNAPSHOT_DATES:
        as_of_df = scd2.get_versions_as_of(
            warehouse.terminal_history.read(), datetime.combine(snapshot_date, time.min)
        )
        assert to_multiset(as_of_df, *TERMINAL.names) == to_multiset(
            row[:4] for row in SNAPSHOTS if row[4] == snapshot_date
        )


def test_rows_with_null_or_duplicate_keys_are_quarantined(spark, warehouse):
    rows = [
        ("T", "POS", "c", address, SNAPSHOT_DATES[0])
        for address in ("z", "z", "z", "a", None)
    ]
    rows += [(None, None, None, None, SNAPSHOT_DATES[0])] * 2
    jobs.rebuild_history(warehouse, create_df(spark, TERMINAL_SNAPSHOTS, rows))
    assert values(warehouse.terminal_history.read(), "terminal_address") == ["z"]
    address_expr = "get_json_object(record, '$.terminal_address')"
    quarantine_df = warehouse.quarantine.read().selectExpr(
        "reason", address_expr, "row_count"
    )
    expected_duplicates = [
        ("surplus_row", "z", 2),
        ("surplus_row", "a", 1),
        ("surplus_row", None, 1),
    ]
    assert to_multiset(quarantine_df) == to_multiset(
        [*expected_duplicates, ("null_key", None, 2)]
    )


def test_individual_scd2_steps_match_full_merge(spark, snapshots):
    history_df = create_df(
        spark,
        TERMINAL_HISTORY,
        merge_snapshots([], [row for row in SNAPSHOTS if row[4] == SNAPSHOT_DATES[0]]),
    )
    snapshot_df = snapshots.where(snapshots.snapshot_dt == SNAPSHOT_DATES[1]).drop(
        "snapshot_dt"
    )
    effective_ts = at("2021-03-02 06:30:00")
    current_df = scd2.get_open_versions(history_df)
    deleted_df = find_deleted_rows(snapshot_df, current_df, "terminal_id")
    stepwise_df = scd2.close_deleted(
        history_df, deleted_df, TERMINAL_TRACKING, effective_ts
    )
    stepwise_df = scd2.insert_new(
        stepwise_df,
        find_new_rows(snapshot_df, current_df, "terminal_id"),
        TERMINAL_TRACKING,
        effective_ts,
    )
    stepwise_df = scd2.supersede_changed(
        stepwise_df,
        find_changed_rows(snapshot_df, current_df, TERMINAL_TRACKING),
        TERMINAL_TRACKING,
        effective_ts,
    )
    assert to_multiset(stepwise_df) == to_multiset(
        scd2.scd2_merge(history_df, snapshot_df, TERMINAL_TRACKING, effective_ts)
    )
    deleted_versions_df = scd2.get_versions_for_keys(
        stepwise_df, deleted_df, "terminal_id"
    )
    assert to_multiset(
        deleted_versions_df, "terminal_id", "effective_to", "deleted_flg"
    ) == to_multiset([("returns", at("2021-03-02 06:29:59"), 1)])


def test_empty_snapshot_closes_all_open_versions(spark):
    history_df = create_df(spark, TERMINAL_HISTORY, merge_snapshots([], SNAPSHOTS))
    assert scd2.get_open_versions(
        scd2.scd2_merge(
            history_df,
            create_empty_df(spark, TERMINAL),
            TERMINAL_TRACKING,
            at("2021-04-01"),
        )
    ).isEmpty()


terminals = st.tuples(
    st.sampled_from(["A", "B", "C", "D", None]),
    *[st.sampled_from(["x", "x", "y", None])] * 3,
)


@hypothesis_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(terminals, min_size=3, max_size=8),
    st.lists(
        st.tuples(terminals, st.dates(day("2021-03-01"), day("2021-03-06"))),
        min_size=15,
        max_size=30,
    ),
    st.booleans(),
)
def test_replay_matches_sequential_daily_merges(
    spark, open_rows, dated_rows, null_safe
):
    history_rows = [
        (version_id, *row, at("2021-01-01"), OPEN_END_TIMESTAMP, 0)
        for version_id, row in enumerate(open_rows)
    ]
    snapshot_rows = [(*row, snapshot_date) for row, snapshot_date in dated_rows]
    tracking = TERMINAL_TRACKING_NULL_SAFE if null_safe else TERMINAL_TRACKING
    deduplicated_df = deduplicate_snapshots(
        create_df(spark, TERMINAL_SNAPSHOTS, snapshot_rows), tracking
    )
    replayed_df = scd2.scd2_replay(
        create_df(spark, TERMINAL_HISTORY, history_rows),
        deduplicated_df,
        tracking,
        sorted({row[4] for row in snapshot_rows}),
    )
    assert to_multiset(replayed_df) == to_multiset(
        merge_snapshots(history_rows, snapshot_rows, null_safe)
    )
