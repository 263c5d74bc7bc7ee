"""Streaming summary tables that deduplicate by id and update past periods when late rows arrive."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.clock import HOUR, epoch_day, floor_time
from cardledger.functions.money import total
from cardledger.operators.admission import compute_id_footprint
from cardledger.operators.feeds import BATCH_FEED, MESSAGE_FEED, Feed
from cardledger.operators.keyed import first_per_key
from cardledger.operators.reach import ADDRESS, ADDRESS_LAYOUT, AddressLookup, address
from cardledger.session import cached, run_concurrently, new_scratch_path
from cardledger.sources.datasets import load_history
from cardledger.sources.store import Change, Store
from cardledger.sources.table import add_ids, read_id_index
from cardledger.sources.upserts import UpsertTable
from cardledger.streaming.replay import replay_batches, replay_topic
from cardledger.streaming.sink import SERVICE_SETTINGS, StreamSettings, start_stream

_MEASURES_DDL = (
    "txn_count bigint, total_amount decimal(20,2), min_amount decimal(10,2),"
    " max_amount decimal(10,2)"
)


@dataclass(frozen=True)
class Rollup:
    """Transaction count and total, min and max amount, grouped by ``dimension`` and time period."""

    dimension: str
    period: str
    period_type: str
    period_of: Callable[[Column], Column]

    def seed(self, store: Store, history: DataFrame) -> None:
        """Initialize the summary in a new store from ``history``, marking its ids as seen."""
        write_txn = store.begin()
        row_count = history.count()
        run_concurrently(
            store.spark,
            partial(
                self._table.upsert,
                write_txn,
                self._merge(self._facts(history)),
                row_count,
            ),
            partial(add_ids, write_txn, history, row_count),
        )
        write_txn.commit()

    def start(
        self,
        feed: Feed,
        rows: DataFrame,
        store: Store,
        settings: StreamSettings = SERVICE_SETTINGS,
    ) -> StreamingQuery:
        """Merge each batch's valid records with unseen ids into the affected summary rows.

        Seen ids are persisted in the store and committed together with the summary. As streaming
        state they could never be evicted, because a duplicate can arrive arbitrarily late.
        """

        def write_batch(write_txn: Change, batch: DataFrame) -> dict:
            with cached(batch):
                seen_ids = read_id_index(write_txn).among(
                    batch, compute_id_footprint(batch)
                )
                deduplicated = first_per_key(batch, ["id"], feed.position).drop(
                    *feed.position
                )
                with cached(deduplicated.join(seen_ids, "id", "left_anti")) as facts:
                    return {"rows_counted": self._fold_in(write_txn, facts)}

        stream = self._facts(feed.storable(rows), "id", *feed.position)
        return start_stream(stream, store, write_batch, self._table.name, settings)

    def read(self, store: Store) -> DataFrame:
        """Return the current summary."""
        return self._table.read(store.snapshot()).drop(ADDRESS)

    @property
    def _table(self) -> UpsertTable:
        name = f"totals_by_{self.dimension}"
        keys = [ADDRESS, self.period, self.dimension]
        schema = f"{ADDRESS} bigint, {self.period} {self.period_type}, {self.dimension} string"
        return UpsertTable(name, f"{schema}, {_MEASURES_DDL}", keys, ADDRESS_LAYOUT)

    def _fold_in(self, write_txn: Change, facts: DataFrame) -> int:
        table = self._table
        lookup = AddressLookup.of(facts)
        if lookup.rows:
            existing = table.current(lookup.within(table.revisions(write_txn)))
            updated = self._merge(existing.unionByName(facts, allowMissingColumns=True))
            run_concurrently(
                write_txn.store.spark,
                partial(table.upsert, write_txn, updated),
                partial(add_ids, write_txn, facts, lookup.rows),
            )
        return lookup.rows

    def _facts(self, txns: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Convert each transaction to a single-row partial aggregate flagged ``is_new``."""
        return txns.select(
            *passthrough_cols,
            address(epoch_day(F.col("date")), self.dimension).alias(ADDRESS),
            self.period_of(F.col("date")).alias(self.period),
            self.dimension,
            F.lit(True).alias("is_new"),
            F.lit(1).alias("txn_count"),
            *(
                F.col("amount").alias(f"{measure}_amount")
                for measure in ("total", "min", "max")
            ),
        )

    def _merge(self, partial_aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates by key, keeping only keys that have new data."""
        merged = partial_aggregates.groupBy(*self._table.keys).agg(
            F.bool_or("is_new").alias("is_new"),
            F.sum("txn_count").alias("txn_count"),
            total("total_amount").alias("total_amount"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
        )
        return merged.filter("is_new").drop("is_new")


MERCHANT_DAYS = Rollup("merchant_id", "day", "date", lambda ts: ts.cast("date"))
STATE_HOURS = Rollup(
    "merchant_state", "hour_start", "timestamp_ntz", lambda ts: floor_time(ts, HOUR)
)


def start_merchant_days(
    rows: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Incrementally update ``MERCHANT_DAYS`` from micro-batches of typed records."""
    return MERCHANT_DAYS.start(BATCH_FEED, rows, store, settings)


def start_state_hours(
    messages: DataFrame, store: Store, settings: StreamSettings = SERVICE_SETTINGS
) -> StreamingQuery:
    """Incrementally update ``STATE_HOURS`` directly from a topic."""
    return STATE_HOURS.start(MESSAGE_FEED, messages, store, settings)


def daily_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored transactions by merchant and day, then merge in ``batch_rows``."""
    store = Store(spark, new_scratch_path(spark, "merchant-days"))
    replay, _ = run_concurrently(
        spark,
        partial(replay_batches, spark, data_dir),
        partial(MERCHANT_DAYS.seed, store, load_history(spark, data_dir)),
    )
    return MERCHANT_DAYS.read(replay.run(start_merchant_days, store)).select(
        "merchant_id", "day", "txn_count", "total_amount", "min_amount", "max_amount"
    )


def stream_hourly_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals per merchant state from ``topic_messages``, restarting mid-stream."""
    hourly_totals = STATE_HOURS.read(
        replay_topic(spark, data_dir).run(start_state_hours, restart=True)
    )
    return hourly_totals.select(
        "hour_start", "merchant_state", "txn_count", "total_amount"
    )
