"""JDBC access to the transactions table in a SQL database."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from cardledger.functions.clock import wall_clock
from cardledger.schema import PROCESSING_TS_COL, TABLE_SCHEMA, MAX_TEXT_LENGTHS

JDBC_CONF_PREFIX = "spark.cardledger.jdbc."
EMBEDDED_JDBC_URL = "jdbc:derby:memory:cardledger;create=true"
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "5000", "fetchsize": "5000"}
APPEND_ATTEMPTS = 3

_SQL_TYPES = {"int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}
_INDEXES = {"client_id": "ASC", "merchant_id": "ASC", "date": "DESC"}

_log = logging.getLogger(__name__)


class SqlTable:
    """A table with the 14 stored columns, in PostgreSQL, Derby or a compatible database.

    ``options`` are Spark's JDBC options, such as ``driver``, ``user``, ``password`` and
    ``numPartitions``, which limits concurrent connections. Timestamps are transferred as strings
    to avoid time zone conversion.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "transactions",
        options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self.options = DEFAULT_OPTIONS | dict(options or {})
        self._spark = spark
        self._url = url
        self._is_derby = url.startswith("jdbc:derby:")
        if url.startswith("jdbc:postgresql:"):
            # Without this, PostgreSQL rejects strings for a TIMESTAMP column.
            self.options.setdefault("stringtype", "unspecified")

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "SqlTable":
        """Return the table configured by ``spark.cardledger.jdbc.url`` and ``.table``.

        The table name defaults to a new unique one. Other settings under that prefix, such as
        ``.user``, become JDBC options. The URL defaults to an in-memory Derby database, which is
        visible only to this process and therefore requires local mode.
        """
        options = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(JDBC_CONF_PREFIX)
        }
        name = options.pop("table", f"transactions_{uuid.uuid4().hex[:16]}")
        url = options.pop("url", EMBEDDED_JDBC_URL)
        if url == EMBEDDED_JDBC_URL:
            if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
                raise RuntimeError(
                    f"set {JDBC_CONF_PREFIX}url to a database that executors reach"
                )
            discard_log_property = (
                "derby.stream.error.method",
                "java.io.OutputStream.nullOutputStream",
            )
            spark._jvm.java.lang.System.setProperty(*discard_log_property)
        return cls(spark, url, name, options)

    def sibling(self, name: str) -> "SqlTable":
        """Return the named table in the same database."""
        return SqlTable(self._spark, self._url, name, self.options)

    def definition(self) -> list[str]:
        """Return the DDL for the table, with its primary key, NOT NULL constraints and indexes."""
        columns = ", ".join(
            f'"{field.name}" {self._sql_type(field)}{"" if field.nullable else " NOT NULL"}'
            for field in TABLE_SCHEMA
        )
        prefix = self.name.rpartition(".")[2]
        indexes = [
            f'CREATE INDEX {prefix}_by_{column} ON {self.name} ("{column}" {order})'
            for column, order in _INDEXES.items()
            if not (self._is_derby and column in MAX_TEXT_LENGTHS)
        ]
        return [f'CREATE TABLE {self.name} ({columns}, PRIMARY KEY ("id"))', *indexes]

    def create(self) -> None:
        """Execute the DDL from ``definition``. If the table exists, raise and leave it unchanged."""
        with self._statement() as statement:
            for sql in self.definition():
                statement.execute(sql)

    def append(self, df: DataFrame) -> None:
        """Insert each row at most once. The input must have unique ids.

        Tasks commit independently, so retrying one that was lost just after its commit violates
        the primary key. The append is then retried with only the rows missing from the table.
        """
        serialized_df = pending_df = df.select(
            *(
                F.col(f.name).cast("string") if _is_timestamp_ntz(f) else f.name
                for f in TABLE_SCHEMA
            )
        )
        for attempts_left in reversed(range(APPEND_ATTEMPTS)):
            try:
                pending_df.write.jdbc(self._url, self.name, "append", self.options)
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
                _log.warning(
                    "the append to %s failed; sending what is missing", self.name
                )
                pending_df = serialized_df.join(self.ids(), "id", "left_anti")

    def ids(self, excluded_timestamps: Sequence[datetime] = ()) -> DataFrame:
        """Return the stored ids, excluding batches with the given processing timestamps.

        Filters on the ids are pushed down to the primary key.
        """
        if excluded_timestamps:
            is_excluded = F.col(PROCESSING_TS_COL).isin(
                *map(wall_clock, excluded_timestamps)
            )
            return self.read().filter(~is_excluded).select("id")
        return self._read_in_parallel(self.name).select("id")

    def totals(self) -> tuple[int, Decimal]:
        """Return the row count and total amount, aggregated in the database."""
        amount_sum_sql = 'SUM(CAST("amount" AS DECIMAL(20,2)))'
        with self._statement() as statement:
            result_set = statement.executeQuery(
                f"SELECT COUNT(*), {amount_sum_sql} FROM {self.name}"
            )
            result_set.next()
            return result_set.getLong(1), Decimal(result_set.getString(2) or 0)

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all rows, or those processed at or after ``since``, in parallel by id range."""
        where = (
            f""" WHERE "{PROCESSING_TS_COL}" >= CAST('{since}' AS TIMESTAMP)"""
            if since
            else ""
        )
        select_list = ", ".join(
            (
                f'CAST("{f.name}" AS VARCHAR(32)) AS "{f.name}"'
                if _is_timestamp_ntz(f)
                else f'"{f.name}"'
            )
            for f in TABLE_SCHEMA
        )
        df = self._read_in_parallel(
            f"(SELECT {select_list} FROM {self.name}{where}) stored"
        )
        return df.select(
            *(
                F.col(f.name).cast(f.dataType).alias(f.name, metadata={})
                for f in TABLE_SCHEMA
            )
        )

    def _read_in_parallel(self, source: str) -> DataFrame:
        partition_options = {"partitionColumn": "id"}
        with self._statement() as statement:
            for option, aggregate in (("lowerBound", "MIN"), ("upperBound", "MAX")):
                result_set = statement.executeQuery(
                    f'SELECT {aggregate}("id") FROM {source}'
                )
                result_set.next()
                partition_options[option] = str(result_set.getLong(1))
        return self._spark.read.jdbc(
            self._url, source, properties=self.options | partition_options
        )

    def _sql_type(self, field: StructField) -> str:
        if field.name not in MAX_TEXT_LENGTHS:
            spark_type = field.dataType.simpleString()
            return _SQL_TYPES.get(spark_type, spark_type.upper())
        if self._is_derby:
            # Derby accepts Spark's null strings only in a CLOB, which it cannot index. Lengths are
            # in UTF-16 code units, and a code point can take two.
            return f"CLOB({2 * MAX_TEXT_LENGTHS[field.name]})"
        return f"VARCHAR({MAX_TEXT_LENGTHS[field.name]})"

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a statement via Spark's connection factory, which finds drivers in session jars."""
        jvm = self._spark._jvm
        sql = jvm.org.apache.spark.sql
        options = jvm.PythonUtils.toScalaMap(self.options)
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self._url, self.name, options
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self._url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection.createStatement()
        finally:
            connection.close()


def _is_timestamp_ntz(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampNTZType)
