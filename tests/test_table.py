"""Tests for the chunked table's storage layout, reads and maintenance."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardledger.operators.feeds import BATCH_FEED, EXPORT_FEED, MESSAGE_FEED
from cardledger.plans import maintenance, reads, repair
from cardledger.plans.recovery import check_integrity
from cardledger.schema import FIELDS_WITH_TIMESTAMP, TABLE_COLUMNS
from cardledger.sources import store as store_module
from cardledger.sources import table as table_module
from cardledger.sources.store import Change
from cardledger.sources.table import (
    TransactionTable,
    add_rows,
    parts_by_chunk,
    stored_count,
)
from tests.support import (
    to_datetime,
    batch_rows,
    make_df,
    collect_ids,
    messages,
    make_payload,
    get_physical_plan,
    collect_rows,
    txn,
)

HISTORY = [
    txn(1, "2024-01-03 23:59:59", zip="2134.0", amount=None),
    txn(2, "2024-01-04 00:00:00", client_id="z", merchant_city=""),
    txn(3, "2024-01-10 23:59:59", client_id="a", use_chip=None),
    txn(4, "2024-03-10 02:30:00", client_id=None, merchant_id="nan"),
]
FIXED_TIMESTAMP = to_datetime("2025-01-01 08:00")


@pytest.fixture
def filled(spark, tmp_path) -> TransactionTable:
    history_df = make_df(spark, "stored_txns", HISTORY)
    return TransactionTable.create(spark, str(tmp_path / "filled"), history_df)


def batch(spark, *rows):
    return make_df(spark, "batch_rows", batch_rows(rows))


def get_scanned_chunks(df) -> set[str]:
    return {
        Path(file).parent.name.removeprefix("chunk_start=") for file in df.inputFiles()
    }


def test_create_preserves_history_and_adds_calendar_and_chunk_columns(filled):
    df = filled.sql("SELECT * FROM transactions WHERE id > :least", least=0)
    assert df.columns == [*TABLE_COLUMNS, "chunk_start"]
    assert collect_rows(df, *FIELDS_WITH_TIMESTAMP) == [
        tuple(map(r.get, FIELDS_WITH_TIMESTAMP)) for r in HISTORY
    ]
    assert collect_rows(
        df, "id", "hour_of_day", "day_of_week", "month", "chunk_start"
    ) == [
        (1, 23, 4, 1, date(2023, 12, 28)),
        (2, 0, 5, 1, date(2024, 1, 4)),
        (3, 23, 4, 1, date(2024, 1, 4)),
        (4, 2, 1, 3, date(2024, 3, 7)),
    ]
    (file,) = Path(filled.folder.root).glob("rows/*/chunk_start=2024-01-04/*.parquet")
    assert pq.ParquetFile(file).read()["client_id"].to_pylist() == ["a", "z"]


@pytest.mark.parametrize("fault", [txn(1), txn(None), txn(5, None)])
def test_key_violation_in_history_aborts_table_creation(spark, tmp_path, fault):
    with pytest.raises(ValueError, match="unique ids"):
        TransactionTable.create(
            spark, str(tmp_path), make_df(spark, "stored_txns", [txn(1), fault])
        )
    with pytest.raises(FileNotFoundError):
        TransactionTable.open(spark, str(tmp_path))


def test_create_does_not_overwrite_existing_table(spark, table):
    with pytest.raises(FileExistsError):
        TransactionTable.create(spark, table.folder.root)
    assert collect_ids(table.read()) == collect_ids(table.latest(3)) == []


def test_reads_prune_unneeded_chunks(filled):
    week_df = filled.time_range(to_datetime("2024-01-04"), to_datetime("2024-01-11"))
    assert (collect_ids(week_df), get_scanned_chunks(week_df)) == (
        [2, 3],
        {"2024-01-04"},
    )
    assert collect_ids(
        filled.time_range(to_datetime("2024-01-01"), to_datetime("2024-01-10 23:59:59"))
    ) == [1, 2]
    assert (
        collect_ids(
            filled.time_range(to_datetime("2024-02-01"), to_datetime("2024-01-01"))
        )
        == []
    )
    assert get_scanned_chunks(filled.latest(1)) == {"2024-03-07"}
    assert collect_rows(filled.latest(3), "recency_rank", "id") == [
        (1, 4),
        (2, 3),
        (3, 2),
    ]


def test_single_day_sql_query_scans_one_chunk(spark, filled):
    query = "SELECT id FROM {}_between('2024-01-04', '2024-01-05')"
    filled.publish("one_day")
    results = [
        filled.sql(query.format("transactions")),
        spark.sql(query.format("one_day")),
    ]
    assert all("Join" not in get_physical_plan(result) for result in results)
    # Corrupt the files in all other chunks so that any query that scans them fails.
    for file in Path(filled.folder.root).glob("rows/*/*/*.parquet"):
        if file.parent.name != "chunk_start=2024-01-04":
            file.write_bytes(bytes(file.stat().st_size))
    assert [[row.id for row in result.collect()] for result in results] == [[2], [2]]


def test_published_table_changes_are_visible_to_another_session(spark, table):
    table.publish("by_name")
    other_session = spark.newSession()
    assert other_session.table("by_name").dtypes == table.read().dtypes
    for txn_id in (1, 2):
        table.load(
            batch(spark, {"id": txn_id}, {"id": -txn_id, "date": "2020-02-29"}),
            BATCH_FEED,
        )
    assert collect_ids(other_session.table("by_name")) == [-2, -1, 1, 2]
    TransactionTable.open(spark, table.folder.root).compact()
    assert collect_rows(other_session.table("by_name")) == collect_rows(table.read())


def test_compaction_range_partitions_files_by_client_id(spark, table):
    for start in range(3):
        rows = (
            {"id": n, "client_id": f"c{n * 7 % 500:03d}"}
            for n in range(start, 3_000, 3)
        )
        table.load(batch(spark, *rows), BATCH_FEED)
    file_sizes = [
        file.stat().st_size
        for file in Path(table.folder.root).glob("rows/*/*/*.parquet")
    ]
    assert table.compact(target_bytes=int(2.5 * max(file_sizes))) == 1
    by_file = (
        table.read()
        .selectExpr("input_file_name() AS file", "client_id")
        .groupBy("file")
    )
    file_stats = collect_rows(
        by_file.agg(F.min("client_id"), F.max("client_id"), F.count("*")).drop("file")
    )
    assert len(file_stats) == 2 and all(
        prev[1] <= curr[0] for prev, curr in pairwise(file_stats)
    )
    assert all(1_100 < count < 1_900 for *_, count in file_stats)


def test_entry_points_read_table_in_place(spark, filled):
    root = filled.folder.root
    assert collect_ids(reads.client_lookup(spark, root, "a")) == [3]
    in_range_df = reads.time_range_scan(spark, root)
    assert collect_ids(in_range_df) == [4]
    assert all(root in file for file in in_range_df.inputFiles())


def test_single_client_chunk_is_split_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(table_module, "SMALL_BATCH_ROWS", 100)
    history_df = make_df(spark, "stored_txns", map(txn, range(600)))
    TransactionTable.create(spark, str(tmp_path), history_df)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.glob("rows/*/*/*.parquet")
    ]
    assert sum(row_counts) == 600
    assert max(row_counts) < 200


def test_load_inserts_only_new_ids_and_rerun_inserts_none(spark, filled):
    raw_values = [
        ("001", "2025-05-05"),
        ("5", "5.5.2025"),
        ("5", "2025-06-06"),
        ("6", "soon"),
    ]
    rows = [
        {"row_no": n, "id": txn_id, "date": raw_date}
        for n, (txn_id, raw_date) in enumerate(raw_values)
    ]
    export_df = make_df(spark, "export_rows", rows)
    feed = EXPORT_FEED.reading(date_formats=["d.M.yyyy"])
    assert filled.load(export_df, feed, FIXED_TIMESTAMP).rows_written == 1
    assert collect_rows(
        filled.quarantine(EXPORT_FEED), "id", "date", "reject_reason"
    ) == [
        ("001", "2025-05-05", "duplicate_id"),
        ("5", "2025-06-06", "duplicate_id"),
        ("6", "soon", "bad_date"),
    ]
    assert filled.load(export_df, feed).rows_written == 0
    inserted_rows = collect_rows(
        filled.written_since(1), "id", "date", "processing_timestamp"
    )
    assert inserted_rows == [(5, to_datetime("2025-05-05"), FIXED_TIMESTAMP)]
    assert stored_count(filled.snapshot()) == filled.read().count() == 5


def test_boundary_ids_and_dates_are_stored_once(spark, table):
    rows = [
        {"id": -(2**63), "date": "0001-01-01"},
        {"id": 2**63 - 1, "date": "9999-12-31 23:59"},
    ]
    assert [
        table.load(batch(spark, *rows), BATCH_FEED).rows_written for _ in range(2)
    ] == [2, 0]
    assert collect_rows(table.read(), "id", "date") == [
        (row["id"], to_datetime(row["date"])) for row in rows
    ]
    assert collect_ids(
        table.time_range(to_datetime("0001-01-01"), to_datetime("2000-01-01"))
    ) == [-(2**63)]


def test_upsert_moves_corrected_row_to_another_chunk(spark, filled, at_both_sizes):
    corrections_df = batch(
        spark,
        {"id": 1, "amount": 1.0},
        {"id": 1, "date": "2024-06-01 07:00", "zip": None},
        {"id": 1, "merchant_state": "Italy"},
        {"id": 3, "date": "2024-01-10 23:59:59", "client_id": "a", "use_chip": None},
        {"id": 9},
    )
    unaffected_parts = parts_by_chunk(filled.snapshot())["2024-03-07"]
    for _ in range(2):
        maintenance.upsert_corrections(filled, corrections_df, BATCH_FEED)
    snapshot = filled.snapshot()
    assert collect_ids(filled.read()) == [1, 2, 3, 4, 9]
    moved_rows = collect_rows(
        filled.read().filter("id = 1"), "zip", "hour_of_day", "month", "chunk_start"
    )
    assert moved_rows == [(None, 7, 6, date(2024, 5, 30))]
    assert collect_rows(snapshot.read(maintenance.CORRECTIONS_DATASET)) == [
        (1, "updated"),
        (9, "inserted"),
    ]
    assert filled.quarantine(maintenance.make_corrections_feed(BATCH_FEED)).count() == 2
    assert parts_by_chunk(snapshot)["2024-03-07"] == unaffected_parts
    assert stored_count(snapshot) == 5


def test_redrive_recovers_messages_rejected_only_for_state_length(spark, filled):
    payloads = [
        make_payload(5, merchant_state="Italy", amount=5),
        make_payload(5, merchant_state="Spain"),
        make_payload(6, merchant_state="Italy", amount=1e9),
        make_payload(1, merchant_state="Italy"),
    ]
    filled.load(make_df(spark, "topic_messages", messages(payloads)), MESSAGE_FEED)
    assert maintenance.redrive_long_states(filled, BATCH_FEED) == 0
    assert maintenance.redrive_long_states(filled, MESSAGE_FEED) == 1
    assert maintenance.redrive_long_states(filled, MESSAGE_FEED) == 0
    assert collect_rows(filled.written_since(1), "id", "amount", "merchant_state") == [
        (5, 5, None)
    ]
    assert collect_rows(filled.quarantine(MESSAGE_FEED), "offset_no") == [
        (1,),
        (2,),
        (3,),
    ]
    recovered_df = filled.snapshot().read(maintenance.RECOVERED_DATASET)
    assert collect_rows(recovered_df, "id", "refused_state") == [(5, "Italy")]


def test_zip_repair_preserves_other_columns(filled):
    rows_before = collect_rows(filled.read().drop("zip"))
    assert [maintenance.repair_zips(filled) for _ in range(2)] == [1, 0]
    assert collect_rows(filled.read().drop("zip")) == rows_before
    assert collect_rows(filled.written_since(1), "id", "zip") == [(1, "02134")]


def test_archived_rows_are_removed_and_cannot_be_reinserted(spark, filled):
    cutoff = to_datetime("2024-01-10 23:59:59")
    assert [maintenance.archive_chunks(filled, cutoff) for _ in range(2)] == [1, 0]
    filled.load(batch(spark, {"id": 1}), BATCH_FEED)
    maintenance.upsert_corrections(filled, batch(spark, {"id": 1}), BATCH_FEED)
    assert collect_ids(filled.read()) == [2, 3, 4]
    assert collect_ids(filled.snapshot().read(maintenance.ARCHIVE_DATASET)) == [1]


def test_interrupted_compaction_causes_no_data_loss(spark, filled, monkeypatch):
    def fail_commit(_write_txn):
        raise ConnectionError

    filled.load(batch(spark, {"id": 5}), BATCH_FEED)
    rows_before = collect_rows(filled.read())
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Change, "commit", fail_commit)
        filled.compact()
    assert collect_rows(filled.read()) == rows_before
    assert [filled.compact() for _ in range(2)] == [1, 0]
    assert collect_rows(filled.read()) == rows_before


def test_compaction_merges_late_arriving_rows_into_one_file_per_chunk(
    spark, data_folder
):
    late_rows = [
        txn(n, amount=-1.5, processing_timestamp=to_datetime(f"2024-0{n}-01"))
        for n in range(5, 9)
    ]
    chunk_stats_df = maintenance.chunk_compaction(
        spark, data_folder(stored_txns=HISTORY + late_rows)
    )
    assert collect_rows(chunk_stats_df) == [
        (date(2023, 12, 28), 1, 1, 1, Decimal(0), 1, 1),
        (date(2024, 1, 4), 6, 2, 8, Decimal(14), 3, 1),
        (date(2024, 3, 7), 1, 4, 4, Decimal(10), 1, 1),
    ]


def test_repair_rewrites_only_invalid_chunks_and_is_idempotent(spark, table):
    def make_stored_row(txn_id: int | None, **overrides) -> dict:
        derived_fields = {
            "chunk_start": date(2024, 1, 4),
            "hour_of_day": 12,
            "day_of_week": 5,
            "month": 1,
        }
        return txn(txn_id) | derived_fields | overrides

    rows = [
        make_stored_row(
            1, amount=Decimal(1), processing_timestamp=to_datetime("2024-02-01")
        ),
        make_stored_row(1, amount=Decimal(2), chunk_start=date(2024, 1, 1)),
        make_stored_row(1, amount=Decimal(3)),
        make_stored_row(2, merchant_state="Italy"),
        make_stored_row(2, merchant_state="NY  ", zip="nan", month=0),
        make_stored_row(3, processing_timestamp=None),
        make_stored_row(None),
        make_stored_row(
            4, date=to_datetime("2024-01-11 12:00"), chunk_start=date(2024, 1, 11)
        ),
    ]
    numbered_rows = (row | {"row_no": row_no} for row_no, row in enumerate(rows))
    repair.write_unvalidated_rows(table, make_df(spark, "chunk_rows", numbered_rows))
    valid_parts = parts_by_chunk(table.snapshot())["2024-01-11"]
    assert repair.repair_table(table).rows_written == 3
    assert repair.repair_table(table) is None
    assert collect_rows(
        table.read(), "id", "amount", "merchant_state", "zip", "month"
    ) == [
        (1, 2, "IA", "50010", 1),
        (2, 10, "NY", None, 1),
        (4, 10, "IA", "50010", 1),
    ]
    assert collect_rows(
        table.quarantine(repair.TABLE_ROWS_FEED), "row_no", "reject_reason"
    ) == [
        (0, "duplicate_id"),
        (2, "duplicate_id"),
        (3, "too_long_merchant_state"),
        (5, "null_processing_timestamp"),
        (6, "null_id"),
    ]
    assert parts_by_chunk(table.snapshot())["2024-01-11"] == valid_parts
    assert [row[2:] for row in collect_rows(check_integrity(table))] == [
        (0, 0, 0, 0, 0)
    ] * 2


def test_integrity_check_detects_rows_that_bypassed_validation(spark, filled):
    write_txn = filled.begin()
    add_rows(
        write_txn,
        make_df(spark, "stored_txns", [txn(4), txn(7, merchant_state="Italy")]),
        2,
    )
    write_txn.commit()
    metric_columns = ("txn_count", "repeated_id", "unindexed_id", "overlong_text")
    assert collect_rows(check_integrity(filled), "chunk_start", *metric_columns) == [
        (date(2023, 12, 28), 1, 0, 0, 0),
        (date(2024, 1, 4), 4, 1, 1, 1),
        (date(2024, 3, 7), 1, 1, 0, 0),
    ]
