"""Tests that compare job output with the reference DuckDB SQL."""

import pyarrow.parquet as pq
import pytest

from cardledger.plans import (
    audits,
    dashboards,
    maintenance,
    maintenance_sql,
    merchants,
    networks,
    reads,
    recovery,
    risk,
    validation,
)
from cardledger.streaming import (
    cards,
    ingest,
    rollups,
    sessions,
)
from tests.support import assert_matches_sql, run_sql

# Jobs that take a different code path on large inputs, or whose results key skew could affect.
SKEW_SENSITIVE_JOBS = [
    validation.export_quarantine,
    ingest.dead_letter_messages,
    reads.bulk_read_requests,
    maintenance.correction_upsert,
    audits.id_gap_ranges,
    audits.repeated_id_report,
    audits.ingest_lag_daily,
    recovery.gap_recovery_plan,
    dashboards.hourly_volume_series,
    merchants.merchant_rolling_week,
    merchants.merchant_summary,
    risk.double_charges,
    risk.refund_matching,
    risk.card_velocity,
    risk.card_state_hops,
    risk.client_amount_outliers,
    networks.linked_client_groups,
    networks.fraud_link_distance,
    rollups.stream_hourly_state_totals,
    cards.stream_card_burst_alerts,
    cards.stream_history_alerts,
    cards.stream_refund_pairs,
    sessions.stream_client_sessions,
]

# Give a third of the rows one hot key, few distinct amounts and tied timestamps around a DST change.
SKEWED_TABLES = {
    "stored_txns": """
        SELECT * REPLACE (
            if(id % 3 = 0, '7', client_id) AS client_id,
            if(id % 3 = 0 OR id % 97 = 0, 'busy', card_id) AS card_id,
            if(id % 6 < 2, '42', merchant_id) AS merchant_id,
            if(id % 3 = 0, (id % 11 - 3) * 2.5, amount)::DECIMAL(10,2) AS amount,
            if(id % 3 = 0, TIMESTAMP '2024-03-09' + to_minutes(id * id % 4001), date) AS date)
        FROM stored_txns""",
    "batch_rows": "SELECT * REPLACE (if(row_no % 3 = 0, 77, id) AS id) FROM batch_rows",
    "export_rows": "SELECT * REPLACE (if(row_no % 3 = 0, '077', id) AS id) FROM export_rows",
    "topic_messages": """
        SELECT * REPLACE (if(
            offset_no % 3 = 0,
            encode('{"id": 77, "date": "2024-03-10 02:30:00", "amount": ' || offset_no % 99 || '}'),
            value) AS value)
        FROM topic_messages""",
    "fraud_labels": "FROM fraud_labels",
    "read_requests": """
        SELECT * REPLACE (
            if(request_id % 3 = 0, if(key_kind = 'client', '7', '42'), key_value) AS key_value)
        FROM read_requests""",
}


@pytest.fixture(scope="module")
def skewed(sample_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("skewed")
    for table_name, query in SKEWED_TABLES.items():
        pq.write_table(
            run_sql(sample_data / "sf0.001", query), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def test_compaction_preserves_contents_of_every_sample_chunk(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    compacted_df = maintenance.chunk_compaction(spark, data_dir).filter(
        "files_after = 1"
    )
    stats_df = compacted_df.drop("files_before", "files_after")
    assert_matches_sql(stats_df, data_dir, maintenance_sql.CHUNK_STATS)
