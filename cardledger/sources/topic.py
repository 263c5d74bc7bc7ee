"""Topics of keyless messages, backed by Kafka or by a folder that emulates it.

Both expose the same four columns, so every job runs on either.

Each micro-batch reads all available messages. Spark's rate limits split the input by file age or
proportionally across partitions, not in arrival order, which would change which duplicate of an id
is stored.
"""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.clock import wall_clock
from cardledger.session import parallelism
from cardledger.sources.folder import Folder

MESSAGE_SCHEMA = (
    "partition_no bigint, offset_no bigint, appended_at timestamp_ntz, value binary"
)

_KAFKA_SCHEME = "kafka://"


class FolderTopic:
    """A topic backed by a folder of Parquet files. Each publish atomically adds one partition."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._folder.make()

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``value``. ``offset_no`` defines the message order and must be unique."""
        partition_no = len(self._folder.names())
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        messages.select(
            F.lit(partition_no).cast("bigint").alias("partition_no"),
            F.col("offset_no").cast("bigint"),
            wall_clock(datetime.now(UTC).replace(tzinfo=None)).alias("appended_at"),
            "value",
        ).write.parquet(self._folder.path(staging_dir))
        self._folder.move(staging_dir, f"{partition_no:08d}")

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        reader = self._spark.read.schema(MESSAGE_SCHEMA)
        return reader.parquet(self._folder.root, recursiveFileLookup=True)

    def subscribe(self) -> DataFrame:
        """Stream the backlog, then new messages."""
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA)
        return reader.parquet(self._folder.root, recursiveFileLookup=True)


class KafkaTopic:
    """A topic backed by Kafka. The session needs the ``spark-sql-kafka-0-10`` package."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._name = name
        self._connection = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def write_options(self) -> dict[str, str]:
        """Return the producer options. By default, writes wait for all in-sync replicas."""
        return {"kafka.acks": "all", **self._connection, "topic": self._name}

    def read_options(self) -> dict[str, str]:
        """Return the consumer options. Large partitions are split across several tasks."""
        defaults = {
            "startingOffsets": "earliest",
            "minPartitions": str(parallelism(self._spark)),
        }
        return {**defaults, **self._connection, "subscribe": self._name}

    def publish(self, messages: DataFrame) -> None:
        """Publish each ``value``, blocking until the brokers have acknowledged all of them.

        Tasks send in parallel and may be retried, so messages can be reordered or duplicated.
        """
        messages.select("value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self) -> DataFrame:
        """Read all retained messages as a batch."""
        return from_kafka(
            self._spark.read.format("kafka").options(**self.read_options()).load()
        )

    def subscribe(self) -> DataFrame:
        """Stream the backlog, then new messages."""
        reader = self._spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka(reader.load())


Topic = FolderTopic | KafkaTopic


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``, with the broker timestamp in UTC."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros("timestamp")
    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        (wall_clock(datetime(1970, 1, 1)) + since_epoch).alias("appended_at"),
        "value",
    )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, anything else as a folder."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(spark, address)
    bootstrap_servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (bootstrap_servers and name):
        raise ValueError(f"expected kafka://host:port/name, got {address}")
    return KafkaTopic(spark, bootstrap_servers, name)
