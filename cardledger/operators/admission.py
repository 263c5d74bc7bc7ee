"""Enforce the table's unique id constraint, keeping the first record to arrive for each id.

Deduplication shuffles ids and positions rather than full rows, with map-side aggregation of
duplicates. The full rows are then joined only against the few ids that occur more than once.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.footprint import Footprint
from cardledger.operators.id_set import IdSet
from cardledger.operators.keyed import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
)
from cardledger.operators.records import (
    ValidationResult,
    flatten_struct,
    split_by_reason,
)
from cardledger.schema import REJECT_REASON_COL, RECORD_COL, PROCESSING_TS_COL
from cardledger.session import ROWS_PER_TASK, cached

DUPLICATE_REASON = "duplicate_id"
ID_BLOCK_BITS = 20

REPORT_SCHEMA = (
    "rows_in bigint, rows_invalid bigint, rows_duplicate bigint, rows_written bigint,"
    " amount_written decimal(20,2)"
)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for one batch; invalid, duplicate and written rows sum to ``rows_in``."""

    rows_in: int
    rows_invalid: int
    rows_duplicate: int
    rows_written: int
    amount_written: Decimal


@dataclass(frozen=True)
class DeduplicationResult:
    """A deduplicated batch. ``new_ids`` holds only the id and position of each accepted row."""

    accepted: DataFrame
    rejected: DataFrame
    new_ids: DataFrame
    report: LoadReport


def deduplicate_by_id(
    screened: DataFrame, position: Sequence[str], known: DataFrame | None = None
) -> ValidationResult:
    """Keep the first valid record for each id that is not already in ``known``.

    The ``position`` columns order and uniquely identify rows. Accepted rows contain their position,
    any processing timestamp and the ten fields; rejected rows, their source columns and the reason.
    """
    return _resolve_duplicates(
        screened,
        position,
        _filter_duplicate_ids(_aggregate_id_occurrences(screened, position, known)),
    )


@contextmanager
def admit(
    screened: DataFrame, position: Sequence[str], known: IdSet | DataFrame | None = None
) -> Iterator[DeduplicationResult]:
    """Like ``deduplicate_by_id``, but cache the batch for multiple writes and prune ``known``."""
    with cached(screened):
        ids = screened.selectExpr(
            f"if({REJECT_REASON_COL} IS NULL, {RECORD_COL}.id, NULL) AS id"
        )
        batch = compute_id_footprint(ids)
        existing_ids = None if known is None else prune_known_ids(known, ids, batch)
        with cached(
            _aggregate_id_occurrences(screened, position, existing_ids)
        ) as occurrences:
            rows_written, amount_written, duplicate_id_count = occurrences.selectExpr(
                "count(winner)", "coalesce(sum(amount), 0)", "count_if(claims > 1)"
            ).first()
            duplicate_ids = broadcast_if_small(
                _filter_duplicate_ids(occurrences), duplicate_id_count
            )
            new_ids = occurrences.filter("winner IS NOT NULL").select("id", "winner.*")
            if batch.filled - rows_written > max(rows_written, ROWS_PER_TASK):
                # Rebalance so write tasks, sized for the few new ids, do not scan all occurrences.
                new_ids = new_ids.hint("rebalance")
            yield DeduplicationResult(
                *_resolve_duplicates(screened, position, duplicate_ids),
                new_ids=new_ids,
                report=LoadReport(
                    rows_in=batch.rows,
                    rows_invalid=batch.rows - batch.filled,
                    rows_duplicate=batch.filled - rows_written,
                    rows_written=rows_written,
                    amount_written=amount_written,
                ),
            )


def compute_id_footprint(ids: DataFrame) -> Footprint:
    """Compute a batch's row counts and the ranges that cover its ids."""
    return Footprint.of(ids, "id", ID_BLOCK_BITS)


def prune_known_ids(
    known: IdSet | DataFrame, ids: DataFrame, batch: Footprint
) -> DataFrame:
    """Return the ``known`` ids that may collide with a batch's ``ids``.

    A duplicate id can have any date, so pruning uses id ranges rather than time.
    """
    if isinstance(known, IdSet):
        return known.among(ids, batch)
    return prefilter_by_keys(
        known.select("id").filter(batch.covers("id")), ids, batch.rows
    )


def _aggregate_id_occurrences(
    screened: DataFrame, position: Sequence[str], known: DataFrame | None
) -> DataFrame:
    """Return each id's count (``claims``) and its first row's position (``winner``) and amount.

    A known id counts as an occurrence with a null position, which sorts first.
    """
    occurrences = screened.filter(f"{REJECT_REASON_COL} IS NULL").selectExpr(
        f"{RECORD_COL}.id", f"{_as_struct(position)} AS winner", f"{RECORD_COL}.amount"
    )
    if known is not None:
        occurrences = occurrences.unionByName(
            known.select("id"), allowMissingColumns=True
        )
    agg_exprs = ("count(*) AS claims", "min(struct(winner, amount)) AS earliest")
    return (
        occurrences.groupBy("id")
        .agg(*map(F.expr, agg_exprs))
        .select("id", "claims", "earliest.*")
    )


def _filter_duplicate_ids(occurrences: DataFrame) -> DataFrame:
    return occurrences.filter("claims > 1").selectExpr("id AS _id", "claims", "winner")


def _resolve_duplicates(
    screened: DataFrame, position: Sequence[str], duplicate_ids: DataFrame
) -> ValidationResult:
    is_duplicate = f"claims IS NOT NULL AND NOT {_as_struct(position)} <=> winner"
    flagged = (
        null_safe_join(
            screened.selectExpr("*", f"{RECORD_COL}.id AS _id"),
            duplicate_ids,
            ["_id"],
            "left",
        )
        .withColumn(
            REJECT_REASON_COL,
            F.expr(
                f"coalesce({REJECT_REASON_COL}, if({is_duplicate}, '{DUPLICATE_REASON}', NULL))"
            ),
        )
        .drop("_id", "claims", "winner")
    )
    accepted, rejected = split_by_reason(flagged)
    metadata_cols = [
        *position,
        *({PROCESSING_TS_COL} & {*screened.columns} - {*position}),
    ]
    return ValidationResult(
        flatten_struct(accepted, keep=metadata_cols),
        rejected.drop(RECORD_COL, PROCESSING_TS_COL),
    )


def _as_struct(position: Sequence[str]) -> str:
    return f"struct({', '.join(position)})"
