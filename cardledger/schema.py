"""Schema and constraints of the transactions table."""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(10, 2)

# The ten record fields, followed by the four columns added during ingestion.
TABLE_SCHEMA = StructType(
    [
        StructField("id", LongType(), nullable=False),
        StructField("date", TimestampNTZType(), nullable=False),
        StructField("client_id", StringType()),
        StructField("card_id", StringType()),
        StructField("amount", AMOUNT_TYPE),
        StructField("use_chip", BooleanType()),
        StructField("merchant_id", StringType()),
        StructField("merchant_city", StringType()),
        StructField("merchant_state", StringType()),
        StructField("zip", StringType()),
        StructField("processing_timestamp", TimestampNTZType(), nullable=False),
        StructField("hour_of_day", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("month", IntegerType()),
    ]
)
TABLE_COLUMNS = tuple(TABLE_SCHEMA.names)
FIELDS = TABLE_COLUMNS[:10]
FIELDS_WITH_TIMESTAMP = TABLE_COLUMNS[:11]
PROCESSING_TS_COL = "processing_timestamp"

REQUIRED_FIELDS = ("id", "date")

# Maximum length of each text field, in code points.
MAX_TEXT_LENGTHS = {
    "client_id": 50,
    "card_id": 50,
    "merchant_id": 50,
    "merchant_city": 100,
    "merchant_state": 2,
    "zip": 10,
}

CHUNK_INTERVAL_DAYS = 7

# During ingestion, each row keeps its source columns and gains two more: a struct of the ten
# typed fields, and a reject reason that stays null unless the row fails a check.
RECORD_COL = "record"
REJECT_REASON_COL = "reject_reason"
