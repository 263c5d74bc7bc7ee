"""Run the ingest as a long-lived service, and query the table with SQL while it runs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.operators.admission import REPORT_SCHEMA
from cardledger.session import new_scratch_path
from cardledger.sources.datasets import create_empty_table
from cardledger.streaming.ingest import start_ingest
from cardledger.streaming.replay import replay_topic, prepare_replay_and_table
from cardledger.streaming.sink import SERVICE_SETTINGS, ZERO_INTERVAL_SETTINGS

MONTHLY_VOLUME_SQL = """
SELECT year(date) AS year, month, count(*) AS txn_count, sum(amount) AS total_amount
FROM transactions
GROUP BY ALL
"""

_log = logging.getLogger(__name__)


def supervise_stream(
    spark: SparkSession,
    start_query: Callable[[], StreamingQuery],
    keep_running: Callable[[int], bool] = lambda completed_batches: True,
    stop_session: bool = False,
    poll_seconds: float = 0.25,
) -> None:
    """Run a streaming query, log each batch's duration and size, and always stop it on exit.

    ``keep_running`` is called on each poll with the number of completed batches. Failures,
    including startup failures, are logged and re-raised. With ``stop_session`` the Spark session
    is also stopped, so the launching process sees the service exit and can restart it.
    """
    query = None
    completed_batches = 0
    last_batch_id = -1
    try:
        query = start_query()
        is_active = True
        while is_active:
            is_active = not query.awaitTermination(poll_seconds)
            for progress in _progress_after(query, last_batch_id):
                completed_batches, last_batch_id = (
                    completed_batches + 1,
                    progress.batchId,
                )
                _log.info(
                    "batch %d took %d ms for %d messages",
                    progress.batchId,
                    progress.durationMs["triggerExecution"],
                    progress.numInputRows,
                )
            is_active = is_active and keep_running(completed_batches)
    except Exception:
        _log.exception("the stream failed after %d batches", completed_batches)
        raise
    finally:
        try:
            if query is not None:
                query.stop()
        finally:
            if stop_session:
                spark.stop()


def _progress_after(query: StreamingQuery, batch_id: int) -> list:
    """Return progress reports after ``batch_id``, excluding those emitted by idle triggers."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= batch_id:
        return []
    return [
        p
        for p in query.recentProgress
        if p.batchId > batch_id and "addBatch" in p.durationMs
    ]


def stream_supervision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervise the ingest on its 5-second trigger, and return its log with one row per batch.

    Half of ``topic_messages`` forms the initial backlog; the rest arrives while the service runs.
    """
    replay, table = replay_topic(spark, data_dir, slices=2), create_empty_table(spark)
    released_slices = int(replay.release())

    def advance_replay(completed_batches: int) -> bool:
        nonlocal released_slices
        if completed_batches == released_slices:
            released_slices += replay.release()
        return completed_batches < released_slices

    supervise_stream(
        spark,
        lambda: start_ingest(replay.stream(), table, SERVICE_SETTINGS),
        advance_replay,
    )
    return table.log(f"batch_no bigint, status string, {REPORT_SCHEMA}").drop("version")


def ad_hoc_sql(
    spark: SparkSession, data_dir: str, statement: str = MONTHLY_VOLUME_SQL
) -> DataFrame:
    """Run a SQL statement repeatedly against ``transactions`` while the ingest appends to it.

    Each run overlaps the next batch's write but reads exactly one committed snapshot. The results
    of all runs are returned, each tagged with its ``table_version``.
    """
    replay, table = prepare_replay_and_table(replay_topic, spark, data_dir, slices=2)
    results_path = new_scratch_path(spark, "answers")
    query = start_ingest(replay.stream(), table, ZERO_INTERVAL_SETTINGS)
    try:
        has_new_data = True
        while has_new_data:
            version = (
                F.lit(table.snapshot().version).cast("bigint").alias("table_version")
            )
            result = table.sql(statement).select(version, "*")
            has_new_data = replay.release()
            result.write.parquet(results_path, mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema(result.schema).parquet(results_path)
