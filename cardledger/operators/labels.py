"""Fraud labels for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_fraud`` label per id, resolving ties as fraud."""
    latest_fraud_time = F.max(F.when(F.col("is_fraud"), F.col("labelled_at")))
    is_fraud = latest_fraud_time.eqNullSafe(F.max("labelled_at")).alias("is_fraud")
    return labels.filter(F.isnotnull("is_fraud")).groupBy("id").agg(is_fraud)
