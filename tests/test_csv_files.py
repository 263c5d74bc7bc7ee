"""Tests for CSV scans on synthetic files, using Python's ``csv`` reader as the reference."""

import csv
import io
import random

import pytest

from cardledger.functions.cells import NA_TOKENS
from cardledger.operators.records import from_cells
from cardledger.sources.csv_files import (
    LARGE_FILE_BYTES,
    check_order_column,
    read_export,
    scan_files,
    scan_file_contents,
    write_export,
)
from tests.support import make_df, sort_rows, get_physical_plan, collect_rows, settings

COLUMNS = ("id", "zip")
CELLS = (
    "7",
    " 7 ",
    "",
    "NA",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "\r\n\r\n",
    "é😀",
    "\\",
    "#",
)


def random_file(seed: int) -> str:
    rng, buffer = random.Random(seed), io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(rng.sample(["id", "zip", "note", "ZIP", "id"], 4))
    writer.writerows(rng.choices(CELLS, k=rng.randint(0, 5)) for _ in range(60))
    return "\ufeff" * (seed % 2) + buffer.getvalue()


FILES = [
    "",
    "id,zip",
    "\n\r\nzip\n\n1",
    "id,zip\n,\n",
    "﻿zip,id\r\n" + "".join(f'"{number}, north",{number}\r\n' for number in range(90)),
    # Quotes that do not start a cell are literal characters and must not start a multiline record.
    'id,zip\n1,5" disk\n2,"a\nb"\n3",x\n4,"\n"\n5"x,"\n\n",\n6,y"\n7,z\n',
    *map(random_file, range(4)),
]


def expected_records() -> list[tuple]:
    expected = []
    for file_no, text in enumerate(FILES):
        lines = io.StringIO(text.removeprefix("\ufeff"), newline="")
        header, *records = [record for record in csv.reader(lines) if record] or [[]]
        for record_no, record in enumerate(records, 1):
            cells_by_column = dict(reversed(list(zip(header, record, strict=False))))
            cells = (
                (
                    None
                    if cells_by_column.get(name) in NA_TOKENS
                    else cells_by_column.get(name)
                )
                for name in COLUMNS
            )
            expected.append((file_no, record_no, *cells, len(record) > len(header)))
    return sort_rows(expected)


def test_scan_file_contents_uses_per_file_headers(spark):
    scanned_df = scan_file_contents(
        make_df(spark, "file int, content string", enumerate(FILES)), COLUMNS
    )
    assert (
        collect_rows(scanned_df, "file", "record_no", *COLUMNS, "extra_cells")
        == expected_records()
    )


@pytest.mark.parametrize(
    "large_file_bytes", [LARGE_FILE_BYTES, 0], ids=["small", "large"]
)
def test_scan_files_uses_per_file_headers(spark, tmp_path, large_file_bytes):
    input_dir = tmp_path / "with space [and] {marks}"
    input_dir.mkdir()
    for file_no, text in enumerate(FILES):
        (input_dir / str(file_no)).write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        scanned_df = scan_files(spark, [str(input_dir)], COLUMNS, large_file_bytes)
        result_df = scanned_df.selectExpr(
            "int(right(path, 1))", "record_no", *COLUMNS, "extra_cells"
        )
        assert collect_rows(result_df) == expected_records()


def test_record_numbers_restart_for_each_file_in_a_partition(spark, tmp_path):
    for file_no in range(12):
        (tmp_path / str(file_no)).write_bytes(
            b'\r\nid,zip\r\n""\n\r\n"\r"\n \ntrue\n1,2,true\n7,8'
        )
    actual = collect_rows(
        scan_files(spark, [str(tmp_path)], COLUMNS), "record_no", "id", "extra_cells"
    )
    ids = [None, "\r", " ", "true", "1", "7"]
    assert actual == [
        (n, cell, cell == "1") for n, cell in enumerate(ids, 1) for _ in range(12)
    ]


def test_large_file_with_one_record_per_line_is_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n" + "".join(f'"{n}"\n' for n in range(1, 300)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        scanned_df = scan_files(spark, [str(tmp_path)], COLUMNS, large_file_bytes=0)
    assert collect_rows(scanned_df, "record_no", "id") == [
        (n, str(n)) for n in range(1, 300)
    ]
    assert "partitioning" not in get_physical_plan(scanned_df)


@pytest.mark.parametrize(
    "large_file_bytes", [LARGE_FILE_BYTES, 0], ids=["small", "large"]
)
def test_text_after_unclosed_quote_is_rejected_as_one_record(
    spark, tmp_path, large_file_bytes
):
    (tmp_path / "a").write_text('id,note\n1,fine\n2,"open\n3,x\n4,y\n')
    (tmp_path / "b").write_text('id,note\n5,"open\n6,"quoted"\n7,fine\n')
    records_df = from_cells(
        scan_files(spark, [str(tmp_path)], large_file_bytes=large_file_bytes)
    )
    assert collect_rows(records_df, "record.id", "line", "reject_reason") == [
        (1, "1,fine", None),
        (2, '2,"open\n3,x\n4,y', "broken_quotes"),
        (5, '5,"open\n6,"quoted"', "broken_quotes"),
        (7, "7,fine", None),
    ]


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    lines = ["1,2", "", '"a,b",""', "3", "4,5,", "6,7,8,9", '5" disk,x', ","] * 20
    for name, line_ending in (("a", "\n"), ("b", "\r\n")):
        (tmp_path / name).write_bytes(
            line_ending.join(['\ufeff"id",zip', *lines]).encode()
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        whole_file_df, split_df = (
            scan_files(spark, [str(tmp_path)], COLUMNS, threshold)
            for threshold in (10**6, 0)
        )
        assert (
            whole_file_df.rdd.getNumPartitions() == 2 < split_df.rdd.getNumPartitions()
        )
        assert collect_rows(whole_file_df) == collect_rows(split_df)


def test_export_rows_are_numbered_by_file_name_and_position(spark, tmp_path):
    export_dir = tmp_path / "export [1]"
    export_dir.mkdir()
    (export_dir / "b.csv").write_text("zip,id\n9,3\n")
    (export_dir / "a.csv").write_text("id\n2\n1\n")
    numbered_rows = collect_rows(read_export(spark, str(export_dir)), "row_no", "id")
    assert [txn_id for _, txn_id in numbered_rows] == ["2", "1", "3"]


def test_export_round_trip_preserves_values(spark, tmp_path):
    path = str(tmp_path / "export")
    write_export(make_df(spark, "row_no bigint, zip string", enumerate(CELLS)), path)
    expected = [
        (n, None if cell in NA_TOKENS else cell) for n, cell in enumerate(CELLS)
    ]
    assert collect_rows(read_export(spark, path, "row_no"), "row_no", "zip") == expected


def test_rejects_order_column_with_duplicate_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,id\n1,1\n2,2\n2,2\n")
    with pytest.raises(ValueError, match="n is 2 in several records"):
        check_order_column(spark, str(tmp_path), "n")
