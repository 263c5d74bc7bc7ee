"""DuckDB SQL equivalent of the ``live`` result."""

from cardledger.streaming.cards_sql import CARD_STATUS
from cardledger.streaming.ingest_sql import TABLE_FROM_TOPIC

CARD_STATUS_FROM_TOPIC = f"WITH stored_txns AS ({TABLE_FROM_TOPIC}) {CARD_STATUS}"
