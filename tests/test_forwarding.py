"""Tests for exactly-once forwarding of stored transactions to the live jobs."""

from unittest.mock import Mock

import pytest

from cardledger.operators.feeds import BATCH_FEED
from cardledger.plans.maintenance import upsert_corrections
from cardledger.sources.folder import Folder
from cardledger.streaming.live import forward_inserts
from tests.support import batch_rows, make_df, collect_rows


def batch(spark, *rows):
    return make_df(spark, "batch_rows", batch_rows(rows)).coalesce(1)


def forwarded(spark, path) -> list[tuple]:
    return collect_rows(
        spark.read.parquet(path, recursiveFileLookup=True), "id", "amount"
    )


def test_rewritten_rows_are_not_forwarded_again(spark, table, tmp_path):
    path = str(tmp_path / "forwarded")
    table.load(batch(spark, {"id": 1}, {"id": 2}), BATCH_FEED)
    forward_inserts(table, path)
    table.load(batch(spark, {"id": 2}, {"id": 3}), BATCH_FEED)
    upsert_corrections(
        table, batch(spark, {"id": 1, "amount": 1.0}, {"id": 4}), BATCH_FEED
    )
    table.compact()
    for _ in range(2):
        forward_inserts(table, path)
    assert forwarded(spark, path) == [(1, 10), (2, 10), (3, 10), (4, 10)]


def test_retry_after_failure_forwards_rows_exactly_once(
    spark, table, tmp_path, monkeypatch
):
    path = str(tmp_path / "forwarded")
    table.load(batch(spark, {"id": 1}), BATCH_FEED)
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Folder, "move", Mock(side_effect=ConnectionError))
        forward_inserts(table, path)
    forward_inserts(table, path)
    assert forwarded(spark, path) == [(1, 10)]
