"""Tests for the feed and table audits, using hand-computed expected results."""

import math
from datetime import date, timedelta

from cardledger.plans import audits
from tests.support import NOON, to_datetime, batch_rows, collect_rows, txn


def export(*rows: dict) -> list[dict]:
    return [row | {"row_no": row_no} for row_no, row in enumerate(rows)]


def test_reconciliation_compares_first_valid_row_after_normalization(
    spark, data_folder
):
    defaults = {"date": NOON, "client_id": "c1", "card_id": "k1", "merchant_id": "m1"}
    id_amount_pairs = [
        ("1", "x"),
        ("1", "$1.005"),
        ("1", "$7"),
        ("2", "NA"),
        ("3", "$3"),
    ]
    rows = export(
        *(
            defaults | {"id": txn_id, "amount": amount}
            for txn_id, amount in id_amount_pairs
        )
    )
    stored_txns = [txn(1, amount=1.01), txn(2, client_id=None), txn(9)]
    data_dir = data_folder(export_rows=rows, stored_txns=stored_txns)
    result_df = audits.export_table_reconciliation(spark, data_dir)
    assert collect_rows(result_df, "id", "status", "differing") == [
        (1, "same", None),
        (2, "different", "client_id,amount"),
        (3, "absent", None),
    ]


def test_id_gaps_include_dates_of_adjacent_transactions(spark, data_folder):
    stored_txns = [txn(-2), txn(-1, "2024-05-01"), txn(1, "2024-02-01"), txn(2**40)]
    assert collect_rows(
        audits.id_gap_ranges(spark, data_folder(stored_txns=stored_txns))
    ) == [
        (0, 0, 1, to_datetime("2024-05-01"), to_datetime("2024-02-01")),
        (2, 2**40 - 1, 2**40 - 2, to_datetime("2024-02-01"), to_datetime(NOON)),
    ]


def test_duplicate_id_report_distinguishes_redeliveries_from_conflicts(
    spark, data_folder
):
    redelivered_row = {"id": 1, "amount": math.nan, "zip": None}
    first_batch = [redelivered_row, {"id": 2, "zip": "nan"}, {"id": None}, {"id": 4}]
    second_batch = [
        redelivered_row,
        {"id": 2, "zip": None},
        {"id": 2, "date": None},
        {"id": None},
        {"id": 3},
    ]
    data_dir = data_folder(
        batch_rows=batch_rows(first_batch, second_batch),
        stored_txns=[txn(3, "2020-01-01")],
    )
    assert collect_rows(audits.repeated_id_report(spark, data_dir)) == [
        (1, 2, 1, 0, 1, False, False),
        (2, 3, 3, 0, 1, False, False),
        (3, 1, 1, 1, 1, True, True),
    ]


def test_column_profile_counts_exact_values_and_code_points(spark, data_folder):
    cells = ["b", "b", "B", "B", "😀😀😀", " NA", "NA", "", None]
    data_dir = data_folder(export_rows=export(*({"zip": cell} for cell in cells)))
    profile = {
        name: stats
        for name, *stats in collect_rows(audits.export_column_profile(spark, data_dir))
    }
    assert profile.pop("zip") == [3, 6, 4, 3, "B", 2]
    assert list(profile.values()) == [[9, 0, 0, None, None, 0]] * 9


def test_chip_flag_audit_detects_missing_values_before_normalization(
    spark, data_folder
):
    cells = [None, "NA", " NA", "Chip ", "chip", "0.0", "FALSE"]
    data_dir = data_folder(export_rows=export(*({"use_chip": cell} for cell in cells)))
    assert collect_rows(audits.chip_flag_audit(spark, data_dir)) == [
        (None, 2, True, None),
        ("0.0", 1, False, False),
        ("chip", 2, True, True),
        ("false", 1, False, False),
        ("na", 1, True, False),
    ]


def test_missing_offsets_are_counted_per_partition(spark, data_folder):
    messages = [
        (0, 5, to_datetime("2024-02-01"), b"ab"),
        (0, 6, to_datetime(NOON), None),
        (0, 8, to_datetime(NOON), b"c"),
    ]
    messages += [(0, 1_000, to_datetime(NOON), b""), (1, 7, to_datetime(NOON), None)]
    assert collect_rows(
        audits.topic_offset_audit(spark, data_folder(topic_messages=messages))
    ) == [
        (0, 5, 1_001, 4, 992, 2, 3, to_datetime("2024-02-01")),
        (1, 7, 8, 1, 0, 0, 0, to_datetime(NOON)),
    ]


def test_lag_quantiles_use_nearest_rank(spark, data_folder):
    first_ingest_ts = to_datetime(NOON)
    second_ingest_ts = to_datetime("2024-01-04 12:00:01.1")
    lags = range(-1, 18)
    stored_txns = [
        txn(
            n,
            first_ingest_ts - timedelta(seconds=n),
            processing_timestamp=first_ingest_ts,
        )
        for n in lags
    ]
    stored_txns.append(
        txn(99, "2024-01-04 11:59:00.9", processing_timestamp=second_ingest_ts)
    )
    result_df = audits.ingest_lag_daily(spark, data_folder(stored_txns=stored_txns))
    assert collect_rows(result_df) == [(date(2024, 1, 4), 20, 2, 19, 8, 17, 61, 61, 1)]


def test_late_arrival_cutoff_is_start_of_next_month(spark, data_folder):
    stored_txns = [
        txn(
            1,
            merchant_id=None,
            processing_timestamp=to_datetime("2024-01-31 23:59:59.999999"),
        ),
        txn(
            2,
            merchant_id=None,
            processing_timestamp=to_datetime("2024-02-01"),
            amount=-4,
        ),
        txn(3),
    ]
    result_df = audits.month_close_restatement(
        spark, data_folder(stored_txns=stored_txns)
    )
    assert collect_rows(result_df) == [
        (None, date(2024, 1, 1), 1, 10, 2, 6, to_datetime("2024-02-01"))
    ]
