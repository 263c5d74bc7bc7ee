"""Approximate distinct counts using fixed-size sketches that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 14 registers: a standard error of 0.8% in about 16 kB.
HLL_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first so empty strings count."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_PRECISION
    )
