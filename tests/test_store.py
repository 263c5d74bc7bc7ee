"""Tests for the store's atomic multi-dataset commits, upserts and compaction."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from cardledger.sources import compaction
from cardledger.sources.compaction import (
    prepare_tidying,
    compact_store,
    find_unreferenced_folders,
)
from cardledger.sources.folder import Folder
from cardledger.sources.store import Batch, ConcurrentWriteError, Store
from cardledger.sources.upserts import UpsertTable
from tests.support import make_df, collect_ids, collect_rows


def append(store: Store, *ids: int) -> None:
    transaction = store.begin()
    transaction.append(
        "numbers", make_df(store.spark, "id bigint", [(n,) for n in ids]).coalesce(1)
    )
    transaction.commit()


def test_writes_are_invisible_until_commit(spark, store):
    append(store, 1)
    old_snapshot = store.snapshot()
    transaction = store.begin()
    transaction.append("numbers", spark.range(2, 3))
    transaction.append("others", spark.range(1))
    assert collect_ids(store.snapshot().read("numbers")) == [1]
    assert collect_ids(store.snapshot().read("others", "id bigint")) == []
    assert len(find_unreferenced_folders(store)) == 1

    transaction.commit()
    assert collect_ids(store.snapshot().read("numbers")) == [1, 2]
    assert collect_ids(store.snapshot().read("others")) == [0]
    assert collect_ids(old_snapshot.read("numbers")) == [1]
    assert find_unreferenced_folders(store) == []


def test_conflicting_commit_fails_without_changing_data(spark, store):
    stale_transaction = store.begin()
    stale_transaction.append("numbers", spark.range(5))
    append(Store(spark, store.folder.root), 9)
    with pytest.raises(ConcurrentWriteError):
        stale_transaction.commit()
    assert collect_ids(store.snapshot().read("numbers")) == [9]


def test_exactly_one_concurrent_writer_commits_each_version(spark, store, monkeypatch):
    num_writers, original_exists = 4, Folder.exists
    barrier = Barrier(num_writers, timeout=60)

    def exists_with_barrier(folder: Folder, name: str) -> bool:
        path_exists = original_exists(folder, name)
        if name.removeprefix("commits/").isdigit():
            barrier.wait()
        return path_exists

    monkeypatch.setattr(Folder, "exists", exists_with_barrier)
    expected_log = []
    with ThreadPoolExecutor(num_writers) as pool:
        for version in range(1, 41):
            transactions = [store.begin() for _ in range(num_writers)]
            futures = [
                pool.submit(t.commit, entry={"writer": n})
                for n, t in enumerate(transactions)
            ]
            error_types = [type(future.exception()) for future in futures]
            assert error_types.count(ConcurrentWriteError) == num_writers - 1
            expected_log.append((version, error_types.index(type(None))))
    assert collect_rows(store.log("writer int")) == expected_log


def test_compaction_rebases_onto_later_commits_unless_stale(store):
    append(store, 1)
    append(store, 2)
    first_compaction = prepare_tidying(store)
    second_compaction = prepare_tidying(store)
    append(store, 3)
    first_compaction.commit_on_top()
    second_compaction.commit_on_top()
    assert len(store.snapshot().parts("numbers")) == 2
    assert collect_ids(store.snapshot().read("numbers")) == [1, 2, 3]


def test_reopened_store_loads_latest_version_and_applied_batches(spark, store):
    for batch_id in range(11):
        store.begin().commit(Batch("one", batch_id), {"number": batch_id})
    reopened = Store(spark, store.folder.root)
    snapshot = reopened.snapshot()
    assert snapshot.version == 11
    assert snapshot.has_applied(Batch("one", 10))
    assert not snapshot.has_applied(Batch("one", 11))
    assert not snapshot.has_applied(Batch("another", 0))
    assert collect_rows(reopened.log("number int")) == [(n + 1, n) for n in range(11)]


def test_compaction_preserves_upsert_results(spark, store):
    totals = UpsertTable("totals", "key string, total int", keys=["key"])
    initial_rows = [("a", 1, False), ("b", 1, False), (None, 1, False)]
    for updates in (initial_rows, [("b", 0, True), (None, 2, False)]):
        transaction = store.begin()
        totals.upsert(
            transaction,
            make_df(spark, "key string, total int, removed boolean", updates),
        )
        transaction.commit()
    assert collect_rows(totals.read(store.snapshot())) == [(None, 2), ("a", 1)]

    compact_store(store)
    assert collect_rows(totals.read(store.snapshot())) == [(None, 2), ("a", 1)]
    assert len(store.snapshot().parts("totals")) == 1
    assert totals.revisions(store.snapshot()).count() == 3


def test_compaction_skips_full_parts_until_max_parts_is_exceeded(store, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_PARTS", 4)
    for row_id in range(4):
        append(store, row_id)
    compact_store(store, target_bytes=100)
    assert store.snapshot().version == 4

    append(store, 4)
    compact_store(store, target_bytes=100)
    assert len(store.snapshot().parts("numbers")) == 3
    assert collect_ids(store.snapshot().read("numbers")) == [0, 1, 2, 3, 4]
