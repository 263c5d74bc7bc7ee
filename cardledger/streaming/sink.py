"""Shared sink for all streaming jobs that commits each micro-batch exactly once."""

import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.session import cached
from cardledger.sources.compaction import prepare_tidying
from cardledger.sources.folder import Folder
from cardledger.sources.store import Batch, Change, Store
from cardledger.sources.upserts import UpsertTable

FAILED_BATCHES_DATASET = "failed_batches"
# Added to quarantined rows: micro-batch number, version of the quarantine commit, error message.
FAILURE_COLUMNS = ("batch_no", "failed_in", "error")

# For state too large for the heap: keep it on executor disks and checkpoint only the changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}

BatchHandler = Callable[[DataFrame, Batch], None]
BatchWriter = Callable[[Change, DataFrame], Mapping[str, Any] | None]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job.

    ``trigger``
        Interval between micro-batches. None processes the available data and then stops.
    ``checkpoint``
        Checkpoint location. Defaults to a directory inside the target store.
    ``on_error``
        ``"fail"`` stops the stream, so that a restart retries the batch. ``"quarantine"``
        saves the entire batch with its error and continues.
    ``tidy_every``
        Number of batches between small-file compactions, which run in the background.
    ``after_commit``
        Called with each batch's number and log entry, before its progress is checkpointed.
    """

    trigger: str | None = "5 seconds"
    checkpoint: str | None = None
    on_error: Literal["fail", "quarantine"] = "fail"
    tidy_every: int = 64
    after_commit: Callable[[int, Mapping[str, Any]], None] | None = None


SERVICE_SETTINGS = StreamSettings()
DRAIN_SETTINGS = StreamSettings(trigger=None)
ZERO_INTERVAL_SETTINGS = StreamSettings(trigger="0 seconds")


class BatchRejectedError(Exception):
    """Raised by a writer to reject a batch, which is quarantined regardless of ``on_error``."""

    def __init__(self, message: str, entry: Mapping[str, Any]):
        super().__init__(message)
        self.entry = entry


def foreach_batch_sink(
    store: Store,
    write: BatchWriter,
    settings: StreamSettings,
    split_by: str | None = None,
) -> BatchHandler:
    """Build a handler that commits the output of ``write`` with the log entry it returns.

    After a backlog, a micro-batch can contain several producer batches. If ``split_by`` names
    their batch number column, each is written, committed and logged separately, in ascending order.
    """

    def process_sub_batches(rows: DataFrame, batch: Batch) -> None:
        with cached(rows):
            batch_ids = rows.agg(F.collect_set(F.struct(split_by)).alias("numbers"))
            (batch_ids,) = batch_ids.select(F.sort_array("numbers")).first()
            for part, (batch_id,) in enumerate(batch_ids):
                part_df = (
                    rows.filter(F.col(split_by).eqNullSafe(batch_id))
                    if batch_ids[1:]
                    else rows
                )
                process_batch(
                    part_df, batch._replace(part=part), **{split_by: batch_id}
                )

    def process_batch(rows: DataFrame, batch: Batch, **log_fields: object) -> None:
        txn = store.begin()
        if txn.has_applied(batch):
            # Upstream stateful operators only advance if the replayed batch is consumed.
            rows.write.format("noop").mode("append").save()
            return
        try:
            entry = {"status": "written", **(write(txn, rows) or {})}
        except Exception as error:
            rejected = isinstance(error, BatchRejectedError)
            if not rejected and settings.on_error == "fail":
                raise
            _log.warning("batch %d failed and is set aside: %s", batch.number, error)
            txn = store.begin()
            entry = _quarantine_batch(txn, rows, batch, error) | dict(
                error.entry if rejected else {}
            )
        txn.commit(batch, {"batch_no": batch.number, **log_fields, **entry})
        _log.info(
            "batch %d: %s",
            batch.number,
            ", ".join(f"{k}={v}" for k, v in entry.items()),
        )
        if settings.after_commit:
            settings.after_commit(batch.number, entry)

    return process_sub_batches if split_by else process_batch


def _quarantine_batch(
    txn: Change, rows: DataFrame, batch: Batch, error: Exception
) -> dict[str, Any]:
    metadata = (
        F.expr(f"{batch.number}L"),
        F.expr(f"{txn.version + 1}L"),
        F.lit(str(error)),
    )
    failed_df = rows.withColumns(dict(zip(FAILURE_COLUMNS, metadata, strict=True)))
    metrics = Observation()
    txn.append(
        FAILED_BATCHES_DATASET,
        failed_df.observe(metrics, F.count("*").alias("rows_in")),
    )
    return {"status": "failed", "error": str(error), **metrics.get}


def start_stream(
    stream_df: DataFrame,
    store: Store,
    write: BatchWriter,
    name: str,
    settings: StreamSettings,
    output_mode: str = "append",
    split_by: str | None = None,
) -> StreamingQuery:
    """Start or resume the job ``name``, which writes each micro-batch to ``store`` exactly once."""
    checkpoint = settings.checkpoint or store.folder.path(f"checkpoints/{name}")
    writer_id = _writer_id(Folder(store.spark, checkpoint))
    handler = foreach_batch_sink(store, write, settings, split_by)
    compactor = _BackgroundCompactor(store)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        handler(rows, Batch(writer_id, batch_id))
        if (batch_id + 1) % settings.tidy_every == 0:
            compactor.begin()
        # An availableNow run must wait, as there may be no later batch to commit the compaction.
        compactor.publish(wait=not settings.trigger)

    trigger = (
        {"processingTime": settings.trigger}
        if settings.trigger
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.queryName(f"{name}-{writer_id}")
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start(outputMode=output_mode, checkpointLocation=checkpoint)
    )


def start_append_stream(
    rows: DataFrame, store: Store, dataset: str, settings: StreamSettings
) -> StreamingQuery:
    """Append every row of a stream to ``dataset`` exactly once."""

    def append_batch(txn: Change, batch: DataFrame) -> None:
        txn.append(dataset, batch)

    return start_stream(rows, store, append_batch, dataset, settings)


def start_upsert_stream(
    agg_df: DataFrame, store: Store, table: UpsertTable, settings: StreamSettings
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting each batch's changed rows."""
    return start_stream(
        agg_df, store, table.upsert, table.name, settings, output_mode="update"
    )


class _BackgroundCompactor:
    """Compacts small files in a background thread. Only the streaming thread commits."""

    def __init__(self, store: Store):
        self._store = store
        self._thread = ThreadPoolExecutor(1)
        self._merge: Future[Change | None] | None = None

    def begin(self) -> None:
        self._merge = self._merge or self._thread.submit(prepare_tidying, self._store)

    def publish(self, wait: bool) -> None:
        if self._merge and (wait or self._merge.done()):
            future, self._merge = self._merge, None
            if error := future.exception():
                _log.warning(
                    "small files stay until the next attempt to merge them: %s", error
                )
            elif txn := future.result():
                txn.commit_on_top()


def _writer_id(checkpoint: Folder) -> str:
    """Get or create the writer ID, stored in the checkpoint so it resets with the batch numbers."""
    if not checkpoint.exists("writer/id"):
        checkpoint.create_file("writer/id", uuid.uuid4().hex.encode())
    return checkpoint.read_text("writer/id")
