"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "id digest row kept source node class group bytes score shard slot item length offset spans"
    " token_ids doc version anchor start count key"
).split()


def prose(seed: int, num_words: int) -> str:
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrstéü", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, prose(4, 40)),
        (4, prose(4, 40)),
        (5, prose(5, 40)),
        (5, prose(6, 40)),
        (None, prose(7, 40)),
        (None, prose(5, 40)),
        (-8, "naïve 😀 ΣΑΣ \x00 漢字"),
        (9, prose(9, 60_000)),
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose column name collisions."""
    extra_cols = {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return make_df(spark, DOCS_SCHEMA, rows).withColumns(extra_cols)


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        data_dir / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb_rows(data_dir: Path, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / f"{table}.parquet")).create_view(table)
        return conn.sql(query).fetchall()
