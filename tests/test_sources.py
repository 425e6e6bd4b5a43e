"""Tests for reading landing files. The malformed lines and corrupt workbooks are synthetic."""

from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from cardwarden.functions.filenames import feed_glob
from cardwarden.schemas import DELIVERED_FILES, FEEDS
from cardwarden.sources.delimited import (
    read_transactions,
    find_transaction_file_violations,
)
from cardwarden.sources.feed import get_valid_records, get_rejected_records
from cardwarden.sources.landing import Landing
from cardwarden.sources.replay import unpack_files
from cardwarden.sources.workbooks import read_blacklist, read_terminals
from cardwarden.sources.xlsx import decode_workbooks
from tests.support.files import (
    deliver,
    build_workbook_from_xml,
    build_transaction_file,
    build_workbook,
)
from tests.support.frames import at, to_multiset, day, create_df, values

EXPECTED_ROUTES = {
    "transactions_29022024.txt": ("transactions", day("2024-02-29")),
    "a b/c+d/100%/x=1/anything_01032024.old.txt": ("transactions", day("2024-03-01")),
    "terminals_01032024.txt": ("transactions", day("2024-03-01")),
    "transactions_29022023.txt": ("transactions", None),
    "transactions_1032024.txt": ("transactions", None),
    "transactions_010320245.txt": ("transactions", None),
    "transactions_01030000.txt": ("transactions", None),
    "transactions_01032024_copy.txt": ("transactions", None),
    "01032024.txt": ("transactions", None),
    "Отдел/terminals_north_01032024.xlsx": ("terminals", day("2024-03-01")),
    "terminals_01032024": ("terminals", None),
    "terminals_txt": ("terminals", None),
    "passport_blacklist_01032024.txt.backup": ("blacklist", day("2024-03-01")),
    "TRANSACTIONS_01032024.TXT": (None, None),
    "terminals_01032024.xlsx/readme": (None, None),
}


def create_landing(spark, tmp_path, files, **options):
    return Landing.open(spark, deliver(tmp_path / "drop folder", files), **options)


def collect_records_and_rejects(parsed_df):
    return get_valid_records(parsed_df), get_rejected_records(parsed_df, "any feed")


def test_feed_and_batch_date_are_derived_from_filename(spark, tmp_path):
    files = {path: b"x" * size for size, path in enumerate(EXPECTED_ROUTES)}
    manifest_df = create_landing(spark, tmp_path, files).files
    expected = [
        (path, *route, len(files[path])) for path, route in EXPECTED_ROUTES.items()
    ]
    assert to_multiset(
        manifest_df, "path", "feed", "batch_dt", "size_bytes"
    ) == to_multiset(expected)


def test_batch_date_format_is_configurable(spark, tmp_path):
    landing = create_landing(
        spark, tmp_path, {"t_2024-03-01.txt": b""}, date_format="yyyy-MM-dd"
    )
    assert values(landing.files, "batch_dt") == [day("2024-03-01")]


@pytest.mark.parametrize("feed", FEEDS)
def test_feed_glob_matches_exactly_the_feeds_files(spark, tmp_path, feed):
    root = deliver(tmp_path, dict.fromkeys(EXPECTED_ROUTES, b"x"))
    matched_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=feed_glob([feed])
    )
    expected = [
        f"file:{root}/{path}"
        for path, route in EXPECTED_ROUTES.items()
        if route[0] == feed
    ]
    assert values(matched_df, "path") == sorted(expected)


def test_fields_are_parsed_by_position_and_text_is_preserved(spark, tmp_path):
    expected_by_line = {
        "007;2024-03-10 02:30:00;1046,40; 12 ;a;b;c": (
            "007",
            at("2024-03-10 02:30:00"),
            Decimal("1046.40"),
            " 12 ",
        ),
        '"1;2";"2024-01-01 00:00:00";"-0.5";"say ""hi"""': (
            "1;2",
            at("2024-01-01"),
            Decimal("-0.50"),
            'say "hi"',
        ),
        'in"side;;"";back\\slash': ('in"side', None, None, "back\\slash"),
        "#hash;2024-02-30 00:00:00;123456789;a\rb": ("#hash", None, None, "a\rb"),
        "x;2024-1-1 00:00:00;1.234": ("x", None, None, None),
        "x;2024-01-01T00:00:00; 1": ("x", None, None, None),
        "x;2024-01-01 24:00:00;+1": ("x", None, None, None),
        "x;2024-01-01;١٢": ("x", None, None, None),
        " ": (" ", None, None, None),
        ";;;;;;": (None, None, None, None),
    }
    content = b"\xef\xbb\xbf" + build_transaction_file(
        [*expected_by_line, "", "1;2;3;4;5;6;7;"], ending="\r\n"
    )
    valid_df, rejected_df = collect_records_and_rejects(
        read_transactions(create_landing(spark, tmp_path, {"t_01032024.txt": content}))
    )
    assert to_multiset(
        valid_df, "trans_id", "trans_date", "amt", "card_num"
    ) == to_multiset(expected_by_line.values())
    assert to_multiset(rejected_df, "path", "reason", "record") == to_multiset(
        [("t_01032024.txt", "too_many_fields", "1;2;3;4;5;6;7;")]
    )


def test_blank_first_line_is_treated_as_header(spark, tmp_path):
    valid_df, _ = collect_records_and_rejects(
        read_transactions(
            create_landing(spark, tmp_path, {"t.txt": b"\nfirst\nlast without ending"})
        )
    )
    assert values(valid_df, "trans_id") == ["first", "last without ending"]


def test_splitting_large_files_across_partitions_preserves_lines(spark, tmp_path):
    def build_line(line_no):
        return (
            ""
            if line_no % 50 == 0
            else f"{line_no};2024-03-01 10:00:00;{'bad' if line_no % 97 == 0 else 1};карта;;;"
        )

    lines = [build_line(line_no) for line_no in range(2, 3000)]
    files = {
        "a.txt": build_transaction_file(lines, "\r\n"),
        "b.txt": build_transaction_file(lines),
        "small.txt": build_transaction_file(lines[:100]),
    }
    files["long line.txt"] = build_transaction_file(
        ["x" * 100_000, "y" * 9_999, "z"], header="h" * 9_999
    )
    unsplit_landing = create_landing(spark, tmp_path, files)
    split_landing = create_landing(spark, tmp_path, files, block_bytes=10_000)
    assert (
        split_landing.lines()
        .where("path = 'a.txt'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert to_multiset(read_transactions(split_landing)) == to_multiset(
        read_transactions(unsplit_landing)
    )
    violations_df = find_transaction_file_violations(split_landing).where(
        "path = 'a.txt'"
    )
    assert values(violations_df, "line_no") == list(range(97, 3000, 97))


def test_reads_files_that_spark_treats_as_hidden(spark, tmp_path):
    paths = [".in/t.txt", "_south/t.txt", "_t.txt", "sent 10:30/t:1.txt"]
    valid_df, _ = collect_records_and_rejects(
        read_transactions(
            create_landing(
                spark, tmp_path, dict.fromkeys(paths, build_transaction_file([("1",)]))
            )
        )
    )
    assert values(valid_df, "path") == paths


def test_decodes_escaped_characters_and_iso_date_cells(spark, tmp_path):
    iso_cell = '<c t="d"><v>2024-03-01T23:59:59.750</v></c>'
    shared_strings = ["<t>a_x000D_b_x005F_x000D__xD83C__xDFE6_</t>"]
    content = build_workbook_from_xml(
        f'<row/><row>{iso_cell}{iso_cell}</row><row><c/><c t="s"><v>0</v></c></row>',
        shared_strings,
    )
    valid_df, _ = collect_records_and_rejects(
        read_blacklist(
            create_landing(spark, tmp_path, {"passport_blacklist_.xlsx": content})
        )
    )
    expected = [(at("2024-03-02"), "2024-03-01T23:59:59.750"), (None, "a\rb_x000D_🏦")]
    assert to_multiset(valid_df, "entry_dt", "passport_num") == to_multiset(expected)


@pytest.mark.parametrize("strings", ["shared", "inline", "runs"])
def test_terminal_rows_round_trip_through_workbook(spark, tmp_path, strings):
    rows = [
        ("T1", "POS", " Город ", "a & <b>"),
        ("T1", "POS", " Город ", "a & <b>"),
        (None, None, "gap", None),
    ]
    content = build_workbook(
        [*rows, (None,) * 4, (None, None, None, None, "beyond"), (42, "", None, "x")],
        strings,
    )
    valid_df, rejected_df = collect_records_and_rejects(
        read_terminals(
            create_landing(spark, tmp_path, {"terminals_01032024.xlsx": content})
        )
    )
    assert to_multiset(valid_df.drop("batch_dt", "path")) == to_multiset(
        [*rows, ("42", None, None, "x")]
    )
    assert rejected_df.isEmpty()


def test_handles_missing_cell_references_formulas_and_phonetic_hints(spark, tmp_path):
    content = build_workbook_from_xml(
        '<row><c t="str"><v>header</v></c></row>'
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>formula</v></c><c r="AA2"><v>9</v></c></row>',
        shared=["<t>name</t><rPh><t>hint</t></rPh>"],
    )
    valid_df, _ = collect_records_and_rejects(
        read_terminals(
            create_landing(spark, tmp_path, {"terminals_01032024.xlsx": content})
        )
    )
    assert to_multiset(valid_df.drop("batch_dt", "path")) == to_multiset(
        [("name", None, "formula", None)]
    )


def test_parses_blacklist_entry_timestamps(spark, tmp_path):
    expected_by_cell = {
        45352.5: at("2024-03-01 12:00:00"),
        45352.999999: at("2024-03-02"),
        1: at("1900-01-01"),
        61: at("1900-03-01"),
        -1: None,
        1e30: None,
        "45352": None,
        "2024-03-01": at("2024-03-01"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30:00"),
        "2024-03-01 10:00": None,
        "2023-02-29": None,
    }
    files = {
        "passport_blacklist_1900.xlsx": build_workbook(
            [(cell, repr(cell)) for cell in expected_by_cell]
        ),
        "passport_blacklist_1904.xlsx": build_workbook(
            [(0.25, 1234567890)], counts_from_1904=True
        ),
    }
    valid_df, _ = collect_records_and_rejects(
        read_blacklist(create_landing(spark, tmp_path, files))
    )
    expected = [(ts, repr(cell)) for cell, ts in expected_by_cell.items()] + [
        (at("1904-01-01 06:00:00"), "1234567890")
    ]
    assert to_multiset(valid_df, "entry_dt", "passport_num") == to_multiset(expected)


def test_corrupt_workbooks_are_rejected_without_failing_the_read(spark, tmp_path):
    valid_workbook = build_workbook([("T1", "POS", "city", "street")])
    sheet_offset = valid_workbook.index(b"xl/worksheets/sheet2.xml") + 60
    corrupt_workbooks = {
        "terminals_cut.xlsx": valid_workbook[:-40],
        "terminals_headless.xlsx": valid_workbook[300:],
        "terminals_empty.xlsx": b"",
        "terminals_text.xlsx": b"not a workbook",
        "terminals_flipped.xlsx": valid_workbook[:sheet_offset]
        + b"\xff" * 8
        + valid_workbook[sheet_offset + 8 :],
        "terminals_unclosed.xlsx": build_workbook_from_xml(
            '<row r="2"><c r="A2"><v>1</v></c></row><row r="3">'
        ),
        "terminals_lost_string.xlsx": build_workbook_from_xml(
            '<row r="2"><c r="A2" t="s"><v>7</v></c></row>'
        ),
    }
    landing = create_landing(
        spark, tmp_path, {"terminals_whole.xlsx": valid_workbook, **corrupt_workbooks}
    )
    valid_df, rejected_df = collect_records_and_rejects(read_terminals(landing))
    assert values(valid_df, "path") == ["terminals_whole.xlsx"]
    assert to_multiset(rejected_df, "path", "reason") == to_multiset(
        (path, "unreadable_workbook") for path in corrupt_workbooks
    )


def test_single_byte_corruption_never_crashes_decoder_or_alters_values():
    record = ["T1", "POS", "city", "street"]
    valid_workbook = build_workbook([record])
    corrupt_workbooks = [
        valid_workbook[:n] + bytes([byte]) + valid_workbook[n + 1 :]
        for n in range(len(valid_workbook))
        for byte in (0, 12, 14, 255)
    ]
    input_batch = pa.record_batch(
        {
            "path": ["p"] * len(corrupt_workbooks),
            "batch_dt": [None] * len(corrupt_workbooks),
            "content": corrupt_workbooks,
        }
    )
    for decoded_batch in decode_workbooks([input_batch], width=4):
        assert decoded_batch["cells"].to_pylist()[1:] == (
            [] if decoded_batch["error"][0].as_py() else [record]
        )


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_df(
        spark, DELIVERED_FILES, [("../outside.txt", at("2024-03-01"), b"x")]
    )
    with pytest.raises(PythonException, match="leads out of the drop folder"):
        unpack_files(files_df, str(tmp_path / "landing"))
    assert not (tmp_path / "outside.txt").exists()
