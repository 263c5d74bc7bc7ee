"""Tests for writing micro-batches of typed records atomically or to a SQL database."""

import math
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from cardledger.operators.enrich import with_calendar
from cardledger.schema import TABLE_COLUMNS
from cardledger.sources.sql_table import JDBC_CONF_PREFIX, SqlTable
from cardledger.streaming import batches, monitors
from cardledger.streaming.replay import replay_batches, prepare_replay_and_table
from cardledger.streaming.sink import DRAIN_SETTINGS
from tests.support import (
    to_datetime,
    batch_rows,
    make_df,
    collect_ids,
    collect_rows,
    settings,
    txn,
)

# Stub JDBC driver that delegates connections to the embedded Derby database.
STUB_DRIVER_SOURCE = """
import java.sql.*;
import java.util.Properties;

public class StubDriver implements Driver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public Connection connect(String url, Properties properties) throws SQLException {
        String inner = "jdbc:derby:memory:stub;create=true";
        return acceptsURL(url) ? DriverManager.getConnection(inner) : null;
    }
    public DriverPropertyInfo[] getPropertyInfo(String url, Properties given) { return null; }
    public int getMajorVersion() { return 1; }
    public int getMinorVersion() { return 0; }
    public boolean jdbcCompliant() { return false; }
    public java.util.logging.Logger getParentLogger() { return null; }
}
"""
STUB_DRIVER_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from cardledger.session import build_session
from cardledger.sources.sql_table import SqlTable

spark = build_session("local[1]", {"spark.jars": "stub.jar"})
target = SqlTable(spark, "jdbc:stub:bank", options={"driver": "StubDriver"})
target.create()
print("found", target.ids().count(), target.read().count())
"""


@pytest.fixture
def uneven_batches(data_folder) -> str:
    rows = batch_rows(
        [{"id": 1, "amount": math.nan, "merchant_state": "nan"}, {"id": 2}],
        [
            {"id": 3},
            {"id": 4, "date": None},
            {"id": 4},
            {"id": 9},
            {"id": 1},
            {"id": None},
        ],
        [{"id": 3, "amount": 3.0, "merchant_state": "NY  "}],
    )
    return data_folder(stored_txns=[txn(9)], batch_rows=rows)


@pytest.fixture
def database_table(spark) -> SqlTable:
    table = SqlTable.from_settings(spark)
    table.create()
    return table


def test_constraint_violation_fails_batch_without_reserving_its_ids(
    spark, uneven_batches
):
    assert collect_rows(batches.failed_batch_isolation(spark, uneven_batches)) == [
        (0, "written", 2, 0, 3),
        (1, "failed", 6, 5, 3),
        (2, "written", 1, 0, 4),
    ]


def test_queued_batches_are_validated_independently_across_restart(
    spark, uneven_batches
):
    replay, table = prepare_replay_and_table(replay_batches, spark, uneven_batches)
    while replay.release():
        pass
    failing_settings = replace(
        DRAIN_SETTINGS, after_commit=Mock(side_effect=ConnectionError)
    )
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        batches.start_whole_batches(
            replay.stream(), table, failing_settings
        ).awaitTermination()
    batches.start_whole_batches(
        replay.stream(), table, DRAIN_SETTINGS
    ).awaitTermination()
    log_df = table.log("batch_no int, batch_id int, status string").drop("version")
    assert collect_rows(log_df) == [
        (0, 0, "written"),
        (0, 1, "failed"),
        (0, 2, "written"),
    ]
    assert collect_ids(table.read()) == [1, 2, 3, 9]


def test_lateness_log_has_one_entry_per_queued_batch(spark, uneven_batches, store):
    replay = replay_batches(spark, uneven_batches)
    while replay.release():
        pass
    monitors.start_lateness_log(
        replay.stream(), store, DRAIN_SETTINGS
    ).awaitTermination()
    assert collect_rows(store.log("batch_id int, dated_rows int")) == [
        (1, 0, 2),
        (2, 1, 5),
        (3, 2, 1),
    ]


def test_salvage_recovers_only_valid_rows_with_unused_ids(spark, uneven_batches):
    assert collect_ids(batches.failed_batch_salvage(spark, uneven_batches)) == [4]


def test_jdbc_round_trip_preserves_values(spark, database_table):
    null_fields = dict.fromkeys(("client_id", "amount", "use_chip", "merchant_state"))
    stored_txns = [
        txn(
            -(2**62), "2024-03-10 02:30:00", merchant_state="😀😀", amount=-99999999.99
        ),
        txn(1, "2024-11-03 01:30:00.000123", merchant_city="", zip=" o'Hare "),
        txn(2**62, "1500-01-01", **null_fields),
    ]
    txns_df = with_calendar(make_df(spark, "stored_txns", stored_txns))
    database_table.append(txns_df)
    assert collect_rows(database_table.read()) == collect_rows(txns_df, *TABLE_COLUMNS)


def test_retry_after_partial_append_inserts_only_missing_rows(spark, database_table):
    for ids in ([1, 2], [1, 2, 3, 4]):
        database_table.append(
            with_calendar(make_df(spark, "stored_txns", map(txn, ids))).coalesce(1)
        )
    assert collect_ids(database_table.read()) == [1, 2, 3, 4]


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_loads_jdbc_driver_from_spark_jars(tmp_path):
    (tmp_path / "StubDriver.java").write_text(STUB_DRIVER_SOURCE)
    for command in (
        ["javac", "StubDriver.java"],
        ["jar", "cf", "stub.jar", "StubDriver.class"],
        [sys.executable, "-c", STUB_DRIVER_SCRIPT, Path(__file__).resolve().parents[1]],
    ):
        process = subprocess.run(
            command, cwd=tmp_path, capture_output=True, text=True, timeout=300
        )
        assert process.returncode == 0, process.stderr
    assert "found 0 0" in process.stdout


def test_builds_jdbc_options_and_ddl_from_spark_conf(spark):
    # The host and credentials are dummy values.
    jdbc_conf = {
        "url": "jdbc:postgresql://db.test/bank",
        "table": "a.txns",
        "password": "made-up",
    }
    with settings(
        spark, {JDBC_CONF_PREFIX + name: value for name, value in jdbc_conf.items()}
    ):
        table = SqlTable.from_settings(spark)
    assert (
        table.options.items()
        >= {"password": "made-up", "stringtype": "unspecified"}.items()
    )
    table_ddl, *index_ddls = table.definition()
    for clause in (
        '"date" TIMESTAMP NOT NULL',
        '"merchant_state" VARCHAR(2)',
        'PRIMARY KEY ("id")',
    ):
        assert clause in table_ddl
    assert index_ddls == [
        'CREATE INDEX txns_by_client_id ON a.txns ("client_id" ASC)',
        'CREATE INDEX txns_by_merchant_id ON a.txns ("merchant_id" ASC)',
        'CREATE INDEX txns_by_date ON a.txns ("date" DESC)',
    ]
