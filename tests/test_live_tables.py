"""Tests for live tables and alerts with late-arriving rows and boundary values."""

from datetime import date
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardledger.sources.datasets import INPUT_SCHEMAS
from cardledger.streaming import cards, monitors, rollups, sessions
from cardledger.streaming.replay import Replay
from cardledger.streaming.sink import ZERO_INTERVAL_SETTINGS, StreamSettings
from tests.support import to_datetime, batch_rows, make_df, collect_rows, txn


def make_batch_replay(spark, *batches: list[dict]) -> Replay:
    rows = [
        row | {"batch": batch_no}
        for batch_no, batch in enumerate(batches)
        for row in batch
    ]
    txns_df = make_df(
        spark, f"{INPUT_SCHEMAS['stored_txns']}, batch int", rows
    ).coalesce(1)
    return Replay.of_rows(txns_df, F.col("batch"))


def test_late_rows_merge_sessions_and_extend_session_start(spark):
    replay = make_batch_replay(
        spark,
        [
            txn(1, "2024-01-01 23:40"),
            txn(2, "2024-01-02 00:40"),
            txn(3, "2024-01-02 01:10:01"),
        ],
        [txn(4, "2024-01-02 00:10", amount=None), txn(5, client_id=None)],
        [txn(6, "2024-01-01 23:10"), txn(7, "2024-01-01 23:40")],
    )
    assert collect_rows(
        sessions.read_sessions(replay.run(sessions.start_sessions))
    ) == [
        ("c1", to_datetime("2024-01-01 23:10"), to_datetime("2024-01-02 00:40"), 5, 40),
        (
            "c1",
            to_datetime("2024-01-02 01:10:01"),
            to_datetime("2024-01-02 01:10:01"),
            1,
            10,
        ),
    ]


def test_late_rows_trigger_and_update_burst_alert_across_midnight(spark):
    replay = make_batch_replay(
        spark,
        [
            txn(1, "2024-01-02 00:00"),
            txn(2, "2024-01-02 00:04:59"),
            txn(3, "2024-01-02 00:05"),
        ],
        [txn(4, "2024-01-01 23:55"), txn(5, "2024-01-01 23:59", amount=None)],
        [txn(6, "2024-01-01 23:56"), txn(7, "2024-01-01 23:56", card_id=None)],
    )
    alerts_df = cards.BURST_ALERTS.read(replay.run(cards.start_burst_alerts).snapshot())
    assert collect_rows(alerts_df) == [("k1", to_datetime("2024-01-01 23:55"), 5, 40)]


def test_refunds_match_purchases_once_regardless_of_arrival_order(spark):
    make_refund = partial(txn, amount=-10)
    replay = make_batch_replay(
        spark,
        [
            make_refund(1, "2024-01-08"),
            make_refund(2, "2024-01-08 00:00:01"),
            make_refund(3, "2023-12-31"),
        ],
        [
            txn(4, "2024-01-01"),
            make_refund(5, "2024-01-01"),
            make_refund(6, "2024-01-02", card_id=None),
        ],
        [make_refund(7, "2024-01-02"), txn(8, "2024-01-02", amount=-9.99)],
    )
    pairs_df = (
        replay.run(cards.start_refund_pairs).snapshot().read(cards.REFUND_PAIRS_DATASET)
    )
    actual = collect_rows(pairs_df, "purchase_id", "refund_id", "gap_seconds")
    assert actual == [(4, 1, 7 * 86400), (4, 5, 0), (4, 7, 86400)]


def test_card_status_recovers_from_crash_and_keeps_latest_txn_after_late_rows(
    spark, store
):
    replay = make_batch_replay(
        spark,
        [txn(1, "2024-02-01"), txn(2, "2024-02-01", merchant_id=None, amount=None)],
        [txn(3, "2024-01-01", amount=-4)],
    )
    crash_settings = StreamSettings(
        "0 seconds", after_commit=Mock(side_effect=ConnectionError)
    )
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        replay.feed(cards.start_card_status(replay.stream(), store, crash_settings))
    replay.feed(cards.start_card_status(replay.stream(), store, ZERO_INTERVAL_SETTINGS))
    status = collect_rows(cards.CARD_STATUS.read(store.snapshot()))
    assert status == [
        (
            "k1",
            3,
            6,
            to_datetime("2024-01-01"),
            2,
            to_datetime("2024-02-01"),
            None,
            None,
        )
    ]


def test_daily_rollup_updates_past_days_and_deduplicates_ids(spark, data_folder):
    stored = [txn(1, merchant_id=None), txn(2, "2024-01-05", amount=None)]
    late_row = {"id": 3, "merchant_id": "nan", "amount": -2.0}
    folder = data_folder(
        stored_txns=stored, batch_rows=batch_rows([late_row, {"id": 1}], [late_row])
    )
    assert collect_rows(rollups.daily_rollup_refresh(spark, folder)) == [
        (None, date(2024, 1, 4), 2, 8, -2, 10),
        ("m1", date(2024, 1, 5), 1, 0, None, None),
    ]


def test_lateness_is_measured_from_max_event_time_of_earlier_batches(
    spark, data_folder
):
    max_event_time = "2024-01-11 00:30"
    event_times = (
        "2024-01-10 23:30",
        "2024-01-10 23:29:59",
        "2024-01-01",
        "2024-03-01",
    )
    rows = batch_rows(
        [{"date": None}],
        [{"date": max_event_time}],
        [{"date": ts} for ts in event_times],
    )
    assert collect_rows(
        monitors.stream_late_row_report(spark, data_folder(batch_rows=rows))
    ) == [
        (0, 0, None, 0, 0, 0, 0),
        (1, 1, None, 0, 0, 0, 0),
        (2, 4, to_datetime(max_event_time), 2, 1, 1, 2),
    ]
