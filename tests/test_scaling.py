"""Scalability tests: predicate pushdown, shuffle avoidance, skew and shared checkpoints."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from cardledger.operators.keyed import broadcast_if_small, null_safe_join
from cardledger.plans import (
    audits,
    clients,
    dashboards,
    merchants,
    reads,
    risk,
    validation,
)
from cardledger.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint_df,
    repartition_small_scan,
    get_checkpoint_dir,
    apply_tuning_defaults,
)
from tests.support import get_physical_plan, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def small(sample_data) -> str:
    return str(sample_data / "sf0.001")


def test_lookups_push_down_filters_without_shuffling(spark, small):
    lookups = {
        reads.client_lookup: "client_id,7",
        reads.merchant_lookup: "merchant_id,42",
    }
    for job, condition in lookups.items():
        plan = get_physical_plan(job(spark, small))
        assert f"EqualTo({condition})" in plan
        assert "Exchange" not in plan


def test_latest_row_queries_apply_limit_before_shuffle(spark, small):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reads.latest_transactions(spark, small)
    )
    assert "row_number(), 5, Partial" in get_physical_plan(
        reads.latest_per_client(spark, small)
    )


def test_report_prunes_unused_columns(spark, small):
    plan = get_physical_plan(clients.client_cohort_retention(spark, small))
    assert "ReadSchema: struct<date:timestamp_ntz,client_id:string>" in plan


def test_filter_does_not_reparse_json_messages(spark, small):
    valid_df = validation.message_decode(spark, small).filter("NOT corrupt AND id > 0")
    with settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        assert get_physical_plan(valid_df).count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        audits.id_gap_ranges,
        audits.topic_offset_audit,
        audits.ingest_lag_daily,
        dashboards.location_rollup,
        merchants.merchant_summary,
        merchants.merchant_rolling_week,
        reads.bulk_read_requests,
        risk.card_velocity,
        risk.refund_matching,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, small, as_if_large, job
):
    plan = get_physical_plan(job(spark, small))
    for forbidden in ("Cartesian", "NestedLoop", "SinglePartition", "Python"):
        assert forbidden not in plan
    # collect_* aggregates are only used for the few boundaries that split one slice of a hot key.
    assert set(re.findall(r"collect_\w+\((\w+)", plan)) <= {"_cut"}


def test_null_safe_join_splits_skewed_partition(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "md5(string(id)) AS a"
    )
    counts_df = skewed_df.groupBy("key").count()
    skew_conf = NO_AUTO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100kB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100kB",
    }
    with settings(spark, skew_conf):
        joined_df = null_safe_join(skewed_df, counts_df, ["key"], "left").agg(
            F.max("a"), F.max("count")
        )
        assert joined_df.collect()[0][1] == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcasts_only_when_row_count_is_small(spark):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        for count, expected in ((10, True), (10**9, False)):
            joined_df = spark.range(9).join(
                broadcast_if_small(spark.range(5), count), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == expected


def test_repartitions_only_scans_with_few_partitions(spark):
    assert "Exchange" in get_physical_plan(
        repartition_small_scan(spark.range(9, numPartitions=1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(spark.range(9, numPartitions=4), "id")
    )


def test_checkpoint_writes_to_shared_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint_df(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_spark)


def test_tuning_defaults_preserve_user_config(spark):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    with settings(spark, {conf_key: 9}):
        apply_tuning_defaults(spark)
        assert spark.conf.get(conf_key) == "9"
