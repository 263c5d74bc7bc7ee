"""Tests for the CLI, run against the shared test SparkSession."""

import pytest

from cardledger import catalog, cli
from cardledger.sources.sql_table import EMBEDDED_JDBC_URL, JDBC_CONF_PREFIX, SqlTable
from cardledger.sources.table import TransactionTable
from tests.support import to_datetime, collect_ids, collect_rows, settings

EXPORT_CSV = """id,date,client_id,amount,use_chip,merchant_state,zip
1,2024-01-07 10:00,7,$14.57,Chip,MA,2134.0
2,8.1.2024,7,$-3,Swipe,Italy,
3,never,8,$1,Chip,MA,
"""
FORMAT_ARGS = ("--date-format", "d.M.yyyy", "--true-value", "Chip")


@pytest.fixture
def command(spark):
    def run(*argv) -> None:
        args = cli.parse_arguments([str(arg) for arg in argv])
        args.action(spark, args)

    return run


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT_CSV)
    return path


def test_table_lifecycle_from_initial_load_to_archive(
    spark, command, export, tmp_path, capsys
):
    table_dir = tmp_path / "table"
    updates_csv = tmp_path / "later.csv"
    command("load", export, tmp_path / "topic", table_dir, *FORMAT_ARGS)
    command("redrive", table_dir, "messages")
    updates_csv.write_text("id,date,amount\n4,2024-03-01,$4\n")
    command("backfill", updates_csv, table_dir)
    updates_csv.write_text("id,date,amount\n4,2024-03-02,$5\n")
    command("correct", updates_csv, table_dir)
    command("repair-zips", table_dir)
    command("compact", table_dir)
    table = TransactionTable.open(spark, str(table_dir))
    assert collect_rows(
        table.read(), "id", "date", "use_chip", "merchant_state", "zip"
    ) == [
        (1, to_datetime("2024-01-07 10:00"), True, "MA", "02134"),
        (2, to_datetime("2024-01-08"), False, None, None),
        (4, to_datetime("2024-03-02"), True, None, None),
    ]
    rejected_df = spark.read.parquet(str(table_dir / "unreadable"))
    assert collect_rows(rejected_df, "line", "reject_reason") == [
        ("3,never,8,$1,Chip,MA,", "bad_date")
    ]

    command(
        "run", "latest_transactions", table_dir, "n=2", "--output", tmp_path / "newest"
    )
    assert collect_ids(spark.read.parquet(str(tmp_path / "newest"))) == [2, 4]
    command("archive", table_dir, "2024-02-01")
    command("sql", table_dir, "SELECT 'left: ' || sum(amount) FROM transactions")
    command("check", table_dir)
    stdout = capsys.readouterr().out
    assert "left: 5.00" in stdout
    assert "repeated_id" in stdout


def test_ingests_same_topic_into_table_and_database(spark, command, export, tmp_path):
    table_dir = tmp_path / "table"
    topic = tmp_path / "topic"
    command("create", table_dir)
    command("publish", export, topic, tmp_path / "unreadable", "--order-column", "id")
    command("ingest", topic, table_dir, "--drain")
    assert collect_ids(TransactionTable.open(spark, str(table_dir)).read()) == [1]

    with pytest.raises(SystemExit, match="jdbc.url"):
        command("ingest-sql", topic, tmp_path / "store")
    jdbc_conf = {
        f"{JDBC_CONF_PREFIX}url": EMBEDDED_JDBC_URL,
        f"{JDBC_CONF_PREFIX}table": "from_topic",
    }
    with settings(spark, jdbc_conf):
        command("ingest-sql", topic, tmp_path / "store", "--create", "--drain")
        assert collect_ids(SqlTable.from_settings(spark).read()) == [1]


def test_live_job_consumes_rows_forwarded_by_ingest(spark, command, export, tmp_path):
    table_dir, topic, forward_topic, store_dir = (
        tmp_path / name for name in ("table", "topic", "new", "store")
    )
    command("create", table_dir)
    command("publish", export, topic, tmp_path / "unreadable", *FORMAT_ARGS)
    command("ingest", topic, table_dir, "--drain", "--forward", forward_topic)
    with pytest.raises(SystemExit, match="no results yet"):
        command("show", "sessions", store_dir)

    command("live", "sessions", forward_topic, store_dir, "--drain")
    command("show", "sessions", store_dir, "--output", tmp_path / "sessions")
    sessions_df = spark.read.parquet(str(tmp_path / "sessions"))
    assert collect_rows(sessions_df, "client_id", "first_date") == [
        ("7", to_datetime("2024-01-07 10:00"))
    ]


def test_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["client_lookup"] == "Fetch all stored transactions of one client."
    )
    assert "load_history" not in descriptions


def test_infers_parameter_types_from_defaults():
    job = catalog.discover_jobs()["time_range_scan"]
    assert catalog.parse_parameters(job, {"end": "2024-05-01"}) == {
        "end": to_datetime("2024-05-01")
    }
    with pytest.raises(ValueError, match="it takes start, end"):
        catalog.parse_parameters(job, {"until": "2024-05-01"})
