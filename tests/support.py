"""Helpers for building test inputs and comparing results. All transactions are synthetic."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardledger.sources.datasets import INPUT_SCHEMAS
from cardledger.sources.topic import FolderTopic

NOON = "2024-01-04 12:00:00"

_TXN_DEFAULTS = {
    "client_id": "c1",
    "card_id": "k1",
    "amount": 10.0,
    "use_chip": True,
    "merchant_id": "m1",
    "merchant_city": "Ames",
    "merchant_state": "IA",
    "zip": "50010",
}


def to_datetime(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def txn(txn_id: int | None, date: str | datetime | None = NOON, **fields) -> dict:
    """Build a ``stored_txns`` row, with ``fields`` overriding the defaults."""
    row = {
        "id": txn_id,
        "date": to_datetime(date),
        **_TXN_DEFAULTS,
        "processing_timestamp": to_datetime(date),
        **fields,
    }
    return row | {
        "amount": None if row["amount"] is None else Decimal(f"{row['amount']:.2f}")
    }


def batch_rows(*batches: Iterable[dict]) -> list[dict]:
    """Build rows for the ``batch_rows`` table from per-row overrides of the defaults."""
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return [
        {
            **_TXN_DEFAULTS,
            **row,
            "date": to_datetime(row.get("date", NOON)),
            "row_no": row_no,
        }
        for row_no, row in enumerate(rows)
    ]


def make_payload(txn_id: object, date: object = NOON, **fields) -> bytes:
    """Serialize a transaction as the JSON payload a producer would send."""
    return json.dumps({"id": txn_id, "date": date, **_TXN_DEFAULTS, **fields}).encode()


def messages(payloads: Iterable[bytes | None]) -> list[tuple]:
    """Build ``topic_messages`` rows one second apart, alternating between two partitions."""
    return [
        (n % 2, n, to_datetime(NOON).replace(second=n), value)
        for n, value in enumerate(payloads)
    ]


def publish_payloads(
    spark: SparkSession, topic: FolderTopic, *payloads: bytes | None
) -> None:
    topic.publish(
        make_df(spark, "offset_no bigint, value binary", enumerate(payloads)).coalesce(
            1
        )
    )


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        r if isinstance(r, dict) else dict(zip(spark_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    data_type="string",
) -> dict:
    """Apply a column function to each value and return a mapping from input to result."""
    values = list(values)
    input_df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    results = input_df.select("place", column_fn(F.col("value"))).collect()
    return {values[index]: result for index, result in results}


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with nulls first, using float values only as tiebreakers."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is not None, type(value).__name__, value) for value in floats_last
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def collect_ids(df: DataFrame) -> list[int]:
    return [txn_id for (txn_id,) in collect_rows(df, "id")]


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that rows are equal, ignoring row order and floating-point rounding error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or repr(actual) == repr(
            expected
        )
    return actual == expected


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str | Path, statement: str) -> None:
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan once ``df`` has been collected."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
