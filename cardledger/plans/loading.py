"""Batch loads: create the table, publish an export to a topic, backfill from an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.clock import format_timestamp
from cardledger.functions.messages import encode_record
from cardledger.operators.feeds import EXPORT_FEED, Feed
from cardledger.operators.records import flatten_struct, from_messages
from cardledger.schema import REJECT_REASON_COL, RECORD_COL
from cardledger.session import cached, new_scratch_path
from cardledger.sources.csv_files import read_export, write_export
from cardledger.sources.datasets import filled_table, load_export
from cardledger.sources.topic import FolderTopic, Topic


def publish_export(
    export: DataFrame, topic: Topic, quarantine_path: str, feed: Feed = EXPORT_FEED
) -> None:
    """Publish each valid export row as a JSON message, and quarantine the rejected rows.

    Blocks until both writes complete. The export is parsed once, with no shuffle.
    """
    is_valid = F.isnull(REJECT_REASON_COL)
    parsed = feed.to_records(export).select(
        F.col("row_no").alias("offset_no"),
        F.when(is_valid, encode_record(F.col(RECORD_COL))).alias("value"),
        F.when(~is_valid, F.struct(*export.columns, REJECT_REASON_COL)).alias(
            "refused"
        ),
    )
    with cached(parsed):
        rejected = parsed.filter(F.isnull("value")).select("refused.*")
        rejected.write.parquet(quarantine_path, mode="append")
        topic.publish(parsed.filter(F.isnotnull("value")))


def export_as_csv(spark: SparkSession, data_dir: str) -> str:
    """Write ``export_rows`` in the CSV format that the jobs read, and return the output path."""
    path = new_scratch_path(spark, "export")
    write_export(load_export(spark, data_dir), path)
    return path


def csv_to_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV export to a new topic, and return the records a consumer reads from it."""
    run_dir = new_scratch_path(spark, "publish")
    topic = FolderTopic(spark, f"{run_dir}/topic")
    export = read_export(spark, export_as_csv(spark, data_dir), "row_no")
    publish_export(export, topic, f"{run_dir}/unreadable")
    published = flatten_struct(from_messages(topic.read()))
    return published.withColumn("date", format_timestamp(F.col("date")))


def chunked_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table from the stored history, and read it back by its SQL name."""
    filled_table(spark, data_dir).register("transactions")
    return spark.table("transactions")


def export_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the populated table from the export, and return the newly inserted rows."""
    table = filled_table(spark, data_dir)
    start_version = table.snapshot().version
    table.load(load_export(spark, data_dir), EXPORT_FEED)
    return table.written_since(start_version).drop("processing_timestamp")
