"""Tests for ingestion from a topic or landing folder. Malformed messages are synthetic."""

import logging
import os
from dataclasses import replace
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from cardledger.operators.feeds import MESSAGE_FEED
from cardledger.sources import table as table_module
from cardledger.sources.csv_files import watch_folder
from cardledger.sources.folder import Folder
from cardledger.sources.topic import FolderTopic, from_kafka, open_topic
from cardledger.streaming import ingest, service, sink
from cardledger.streaming.batches import recover_failed_batches
from cardledger.streaming.landing import (
    csv_folder_stream_ingest,
    reconcile_files,
    start_folder_ingest,
)
from cardledger.streaming.sink import (
    DRAIN_SETTINGS,
    FAILED_BATCHES_DATASET,
    ZERO_INTERVAL_SETTINGS,
)
from tests.support import (
    to_datetime,
    make_df,
    collect_ids,
    messages,
    make_payload,
    collect_rows,
    publish_payloads,
    txn,
)

SENT_PAYLOADS = [
    make_payload(1, merchant_state="Italy"),
    make_payload(1, amount=1.005, zip="nan"),
    b'{"id": 2',
    None,
    make_payload(1, "2024-06-01 00:00:00"),
    make_payload(3, "1999-12-31 23:00:00", amount=None),
]


def drain(topic, table, **overrides) -> None:
    ingest.start_ingest(
        topic.subscribe(), table, replace(DRAIN_SETTINGS, **overrides)
    ).awaitTermination()


@pytest.fixture
def broken_disk(monkeypatch):
    """Make id index writes fail until ``undo`` is called. Row writes still succeed."""
    monkeypatch.setattr(table_module, "add_ids", Mock(side_effect=OSError("disk full")))
    return monkeypatch


def test_stores_first_valid_message_per_id_regardless_of_lateness(spark, data_folder):
    (start_time,) = spark.sql("SELECT localtimestamp()").first()
    stored_df = ingest.topic_to_table_ingest(
        spark, data_folder(topic_messages=messages(SENT_PAYLOADS))
    )
    result_df = stored_df.selectExpr(
        "id", "string(amount)", "zip", "hour_of_day", "day_of_week", "month"
    )
    assert collect_rows(result_df) == [
        (1, "1.01", None, 12, 5, 1),
        (3, None, "50010", 23, 6, 12),
    ]
    assert all(
        ts >= start_time for (ts,) in collect_rows(stored_df, "processing_timestamp")
    )


@pytest.mark.parametrize("stop_after", [0, 2])
def test_crash_recovery_preserves_message_outcomes(spark, data_folder, stop_after):
    folder = data_folder(topic_messages=messages(SENT_PAYLOADS))
    outcomes_df = ingest.ingest_restart_recovery(spark, folder, stop_after)
    expected = [
        (n, "stored" if n in (1, 5) else "quarantined")
        for n in range(len(SENT_PAYLOADS))
    ]
    assert collect_rows(outcomes_df, "offset_no", "outcome") == expected


def test_restart_resumes_from_checkpoint_and_replay_is_idempotent(
    spark, topic, table, tmp_path
):
    publish_payloads(spark, topic, make_payload(1), b"\xff")
    drain(topic, table)
    publish_payloads(spark, topic, make_payload(2))
    drain(topic, table, tidy_every=2)
    assert len(table.read().inputFiles()) == 1
    rejected = collect_rows(ingest.read_dead_letters(table), "value", "reject_reason")
    assert rejected == [(b"\xff", "corrupt_json")]

    drain(topic, table, checkpoint=str(tmp_path / "fresh"))
    assert collect_ids(table.read()) == [1, 2]
    log_df = table.log("batch_no int, rows_in int, rows_written int")
    assert [entry[1:] for entry in collect_rows(log_df)] == [
        (0, 2, 1),
        (1, 1, 1),
        (0, 3, 0),
    ]


def test_deduplication_uses_arrival_order_not_file_mtime(spark, topic, table, tmp_path):
    for age_hours, message in enumerate(
        messages([make_payload(1, amount=1), make_payload(1, amount=2)])
    ):
        folder = tmp_path / "topic" / str(age_hours)
        make_df(spark, "topic_messages", [message]).write.parquet(str(folder))
        for file in folder.iterdir():
            os.utime(file, (0, file.stat().st_mtime - 3_600 * age_hours))
    drain(topic, table)
    assert collect_rows(table.read(), "id", "amount") == [(1, 1)]


def test_partially_written_batch_is_not_visible_until_retried(
    spark, topic, table, broken_disk
):
    publish_payloads(spark, topic, make_payload(1), None)
    with pytest.raises(StreamingQueryException, match="disk full"):
        drain(topic, table)
    assert table.read().count() == ingest.read_dead_letters(table).count() == 0
    broken_disk.undo()
    (restart_time,) = spark.sql("SELECT localtimestamp()").first()
    drain(topic, table)
    assert table.read().count() == ingest.read_dead_letters(table).count() == 1
    assert table.read().first().processing_timestamp < restart_time


def test_compaction_does_not_block_ingestion(spark, topic, table, monkeypatch):
    original_prepare = sink.prepare_tidying
    prepared = Event()
    resume = Event()

    def prepare_and_wait(store):
        change = original_prepare(store)
        prepared.set()
        resume.wait(120)
        return change

    monkeypatch.setattr(sink, "prepare_tidying", prepare_and_wait)
    query = ingest.start_ingest(
        topic.subscribe(), table, replace(ZERO_INTERVAL_SETTINGS, tidy_every=2)
    )
    file_counts = []
    try:
        for txn_id, after_batch in enumerate(
            [Mock(), lambda: prepared.wait(120), resume.set, Mock()]
        ):
            publish_payloads(spark, topic, make_payload(txn_id))
            query.processAllAvailable()
            file_counts.append(len(table.read().inputFiles()))
            after_batch()
    finally:
        query.stop()
    assert (file_counts, collect_ids(table.read())) == ([1, 2, 3, 3], [0, 1, 2, 3])


def test_failed_batch_can_be_quarantined_and_recovered(
    spark, topic, table, broken_disk, tmp_path
):
    publish_payloads(spark, topic, make_payload(1), make_payload(2), None)
    drain(topic, table, on_error="quarantine", checkpoint=str(tmp_path / "abandoned"))
    drain(topic, table, on_error="quarantine")
    broken_disk.undo()
    publish_payloads(spark, topic, make_payload(2))
    drain(topic, table, on_error="quarantine")
    assert collect_ids(table.read()) == [2]
    assert (
        collect_rows(table.snapshot().read(FAILED_BATCHES_DATASET), "error")
        == [("disk full",)] * 6
    )

    assert recover_failed_batches(table, MESSAGE_FEED).rows_in == 3
    assert recover_failed_batches(table, MESSAGE_FEED) is None
    assert collect_ids(table.read()) == [1, 2]
    assert collect_rows(ingest.read_dead_letters(table), "reject_reason") == [
        ("duplicate_id",),
        ("null_id",),
    ]


def test_service_logs_every_batch_and_stops_all_queries(spark, data_folder, caplog):
    with caplog.at_level(logging.INFO, "cardledger"):
        log_df = service.stream_supervision(
            spark, data_folder(topic_messages=messages(SENT_PAYLOADS))
        )
    count_cols = ("rows_in", "rows_invalid", "rows_duplicate", "rows_written")
    assert collect_rows(log_df, "batch_no", *count_cols) == [
        (0, 3, 2, 0, 1),
        (1, 3, 1, 1, 1),
    ]
    assert "batch 1 took" in caplog.text
    assert not spark.streams.active


def test_service_logs_failure_and_stops_session(
    spark, topic, table, broken_disk, caplog
):
    def start_query():
        return ingest.start_ingest(topic.subscribe(), table)

    publish_payloads(spark, topic, make_payload(1))
    session = Mock()
    with pytest.raises(StreamingQueryException, match="disk full"):
        service.supervise_stream(session, start_query, stop_session=True)
    session.stop.assert_called_once()
    assert "the stream failed" in caplog.text
    assert not spark.streams.active


def test_sql_during_ingestion_reads_only_committed_batches(spark, data_folder):
    payloads = [
        make_payload(1),
        make_payload(2),
        None,
        make_payload(2),
        make_payload(9),
        make_payload(3),
    ]
    folder = data_folder(
        stored_txns=[txn(9, client_id=None)], topic_messages=messages(payloads)
    )
    statement = "SELECT sort_array(collect_list(id)) AS ids FROM transactions"
    result_df = service.ad_hoc_sql(spark, folder, statement)
    assert collect_rows(result_df) == [(1, [9]), (2, [1, 2, 9]), (3, [1, 2, 3, 9])]


def test_load_export_rejects_non_empty_topic(spark, topic, tmp_path):
    publish_payloads(spark, topic, make_payload(1))
    paths = (str(tmp_path / name) for name in ("export.csv", "topic", "new"))
    with pytest.raises(FileExistsError):
        ingest.load_export_through_topic(spark, *paths)
    assert topic.read().count() == 1
    assert not (tmp_path / "new").exists()


def test_each_landing_file_is_loaded_once_using_its_own_header(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    file_batches = [
        {
            "a 100%.csv": "id,date,amount\n1,1/2/2024,$2\n2,x,$1\n3,1/2/2024,1,1\n",
            "b.csv": "id\n",
        },
        {"c [2].csv": "date,id\r\n2024-01-01,1\r\n2024-01-01,\r\n2024-01-01,4\r\n"},
        {
            "d empty.csv": "",
            "_hidden.csv": "id,date\n5,2024-01-01\n",
            "e.csv": 'id\n"6\n7\n',
        },
    ]
    for files in file_batches:
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        start_folder_ingest(
            watch_folder(spark, str(landing_dir)), table, DRAIN_SETTINGS
        ).awaitTermination()
    assert collect_ids(table.read()) == [1, 4]
    report = collect_rows(reconcile_files(table, str(landing_dir)))
    assert {
        path.removeprefix(f"file:{landing_dir}/"): tuple(rest) for path, *rest in report
    } == {
        "_hidden.csv": (0, 0, 0, 0, 0, 0, True),
        "a%20100%25.csv": (3, 2, 0, 0, 1, 2, False),
        "b.csv": (0, 0, 0, 0, 0, 0, False),
        "c%20%5B2%5D.csv": (3, 0, 1, 1, 1, 0, False),
        "d%20empty.csv": (0, 0, 0, 0, 0, 0, False),
        "e.csv": (1, 1, 0, 0, 0, 0, False),
    }


def test_jvm_call_count_does_not_scale_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send_command = client.send_command

    def count_and_send(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return send_command(command, *args, **kwargs)

    def count_jvm_calls(num_files: int) -> int:
        landing_dir = tmp_path / f"landing-{num_files}"
        landing_dir.mkdir()
        for n in range(num_files):
            (landing_dir / f"{n}.csv").write_text(f"id,date\n{n},2024-01-01\n")
        table = table_module.TransactionTable.create(
            spark, str(tmp_path / f"table-{num_files}")
        )
        calls.clear()
        start_folder_ingest(
            watch_folder(spark, str(landing_dir)), table, DRAIN_SETTINGS
        ).awaitTermination()
        assert (
            collect_rows(reconcile_files(table, str(landing_dir)), "stored_count")
            == [(1,)] * num_files
        )
        return sum(calls)

    monkeypatch.setattr(client, "send_command", count_and_send)
    baseline_calls = count_jvm_calls(2)
    assert count_jvm_calls(400) < baseline_calls + 200


@pytest.mark.parametrize("mounted", [True, False])
def test_small_large_and_empty_files_are_replayed(
    spark, data_folder, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(Folder, "mounted_path", lambda _: None)
    large_csv = "date,id\r\n" + "".join(f"2024-01-01,{n}\r\n" for n in range(3_000))
    contents = ['id,date,amount,note\n1,1/2/2024,$2,"é\n,"', large_csv, "", "id\nx"]
    files = [
        (n, "a.csv", to_datetime(f"2025-01-0{n + 1} 00:00:00"), c)
        for n, c in enumerate(contents)
    ]
    assert collect_rows(
        csv_folder_stream_ingest(spark, data_folder(export_files=files))
    ) == [
        (0, 1, 0, 0, 0, 1, 2),
        (1, 3_000, 0, 0, 1, 2_999, 0),
        (2, 0, 0, 0, 0, 0, 0),
        (3, 1, 1, 0, 0, 0, 0),
    ]


def test_open_topic_resolves_kafka_urls_and_folder_paths(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic(spark, "kafka://a.test:9092")
    kafka_topic = open_topic(spark, "kafka://a.test:9092,b.test:9092/txns")
    servers = {"kafka.bootstrap.servers": "a.test:9092,b.test:9092"}
    assert kafka_topic.write_options() == servers | {
        "topic": "txns",
        "kafka.acks": "all",
    }
    assert kafka_topic.read_options() == servers | {
        "subscribe": "txns",
        "startingOffsets": "earliest",
        "minPartitions": "4",
    }


def test_from_kafka_returns_messages_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT 3 AS partition, 8L AS offset, TIMESTAMP '2024-03-10 02:30:00.250Z' AS timestamp,"
        " X'7B7D' AS value"
    )
    assert collect_rows(from_kafka(kafka_df)) == [
        (3, 8, to_datetime("2024-03-10 02:30:00.250"), b"{}")
    ]
