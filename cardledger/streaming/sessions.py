"""Sessionize transactions per client, handling arbitrarily late data.

``session_window`` needs a watermark to emit sessions, and drops rows that arrive behind it. Here
the session table itself serves as the state. Stored sessions are split at midnight, so a batch
reads only the affected days for each client and upserts the changes. The segments are merged on
read.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.clock import MINUTE, epoch_day, floor_time, interval_seconds
from cardledger.functions.money import cast_to_total, total
from cardledger.operators.reach import ADDRESS, ADDRESS_LAYOUT, AddressLookup, address
from cardledger.session import cached
from cardledger.sources.store import Change, Store
from cardledger.sources.upserts import TOMBSTONE_COL, UpsertTable
from cardledger.streaming.replay import replay_history
from cardledger.streaming.sink import SERVICE_SETTINGS, StreamSettings, start_stream

SESSION_GAP_SECONDS = 30 * MINUTE

SESSIONS = UpsertTable(
    "sessions",
    f"{ADDRESS} bigint, client_id string, first_date timestamp_ntz, last_date timestamp_ntz,"
    " txn_count bigint, total_amount decimal(20,2)",
    keys=["client_id", "first_date"],
    layout=ADDRESS_LAYOUT,
)


def start_sessions(
    txns: DataFrame,
    store: Store,
    settings: StreamSettings = SERVICE_SETTINGS,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain each client's sessions; inactivity longer than ``gap_seconds`` starts a new one."""

    def write_batch(write_txn: Change, batch: DataFrame) -> None:
        write_txn.state["gap_seconds"] = gap_seconds
        # A client's rows in one gap-sized time bucket always share a session. Pre-aggregating them
        # limits skew: even the busiest client contributes at most one segment per bucket.
        with cached(
            batch.groupBy(ADDRESS, "client_id", "span").agg(*_session_aggregates())
        ) as buckets:
            existing = SESSIONS.current(
                AddressLookup.of(buckets).within(SESSIONS.revisions(write_txn))
            )
            segments = existing.unionByName(buckets, allowMissingColumns=True)
            SESSIONS.upsert(write_txn, _merge_sessions(segments, gap_seconds))

    date = F.col("date")
    rows = txns.filter(F.isnotnull("client_id")).select(
        address(epoch_day(date), "client_id").alias(ADDRESS),
        "client_id",
        floor_time(date, gap_seconds).alias("span"),
        date.alias("first_date"),
        date.alias("last_date"),
        F.lit(1).alias("txn_count"),
        F.col("amount").alias("total_amount"),
    )
    return start_stream(rows, store, write_batch, SESSIONS.name, settings)


def read_sessions(store: Store) -> DataFrame:
    """Return all sessions, including those still open.

    Only segments near midnight may need merging across days, and each client has at most two of
    those per day.
    """
    snapshot = store.snapshot()
    gap_seconds = snapshot.state.get("gap_seconds", SESSION_GAP_SECONDS)
    segments = SESSIONS.read(snapshot).drop(ADDRESS)
    gap = interval_seconds(gap_seconds)
    is_within_day = epoch_day(F.col("first_date") - gap) == epoch_day(
        F.col("last_date") + gap
    )
    ordered_window = Window.partitionBy("client_id").orderBy("first_date")
    merged = (
        _with_session_no(segments.filter(~is_within_day), ordered_window, gap_seconds)
        .groupBy("client_id", "session_no")
        .agg(*_session_aggregates())
    )
    return segments.filter(is_within_day).unionByName(merged.drop("session_no"))


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("txn_count").alias("txn_count"),
        total("total_amount").alias("total_amount"),
    ]


def _with_session_no(
    segments: DataFrame, ordered_window: WindowSpec, gap_seconds: int
) -> DataFrame:
    prev_max_end = F.max("last_date").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~(
        F.col("first_date") - prev_max_end <= interval_seconds(gap_seconds)
    ).eqNullSafe(True)
    flagged = segments.withColumn("opens", is_session_start)
    return flagged.withColumn("session_no", F.count_if("opens").over(ordered_window))


def _merge_sessions(segments: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each day's stored sessions with new time buckets and return the rows to upsert.

    Sessions containing a new bucket are written. Stored sessions that were merged into one with an
    earlier start are tombstoned.
    """
    ordered_window = Window.partitionBy(ADDRESS, "client_id").orderBy(
        "first_date", "span"
    )
    session_window = Window.partitionBy(ADDRESS, "client_id", "session_no")
    is_superseded = F.isnull("span") & (
        F.col("first_date") > F.min("first_date").over(session_window)
    )
    merged = _with_session_no(segments, ordered_window, gap_seconds).select(
        ADDRESS,
        "client_id",
        "first_date",
        F.max("last_date").over(session_window).alias("last_date"),
        F.sum("txn_count").over(session_window).alias("txn_count"),
        cast_to_total(F.sum("total_amount").over(session_window)).alias("total_amount"),
        (F.col("opens") & (F.count("span").over(session_window) > 0)).alias("written"),
        is_superseded.alias(TOMBSTONE_COL),
    )
    return merged.filter(F.col("written") | F.col(TOMBSTONE_COL)).drop("written")


def stream_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each client's transactions into shopping sessions as they stream in."""
    replay = replay_history(spark, data_dir, "client_id", "date", "amount")
    return read_sessions(replay.run(start_sessions))
