"""Skew-tolerant running totals and previous-row lookups per key.

A window partitioned by card or client sorts each key in a single task. This module splits skewed
keys into slices of consecutive rows. Slices are processed in parallel, and each is seeded with the
aggregates of the preceding slices. Slice boundaries affect only performance, never the result.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardledger.functions.clock import interval_seconds, wall_clock
from cardledger.operators.keyed import null_safe_join
from cardledger.session import (
    checkpoint_and_observe,
    parallelism,
    materialize_and_count,
)

EVENT_ORDER = ("date", "id")

MIN_SLICE_ROWS_SETTING = "spark.cardledger.minSliceRows"
MIN_SLICE_ROWS = 8_000
# Slices are hash-partitioned across tasks, so many small slices are needed to balance the load.
SLICES_PER_TASK = 24
SAMPLES_PER_SLICE = 8
# Keys that would have fewer slices than this are not split.
MIN_SLICES = 6
# Each join attaches fewer than 2 ** CUT_BITS of a key's slice boundaries to a row.
CUT_BITS = 6

_DUMMY_KEY = "_only_key"

Measures = Mapping[str, Column]


class SlicedWindow:
    """A window per key, sorted ascending by ``order_by``, which must be unique within a key.

    ``reference_df`` is sampled once to find skewed keys and their slice boundaries. It needs only
    the key and ordering columns, so it can be a cheaper scan than the derived rows passed in later.
    If ``keys`` is empty, the window is global. Passing ``row_count`` avoids an extra count.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys = list(keys) or [_DUMMY_KEY]
        self._order = list(order_by)
        row_count = reference_df.count() if row_count is None else row_count
        self._cuts, self._most_cuts = self._find_cuts(
            self._with_keys(reference_df), row_count
        )

    def look_back(
        self,
        rows: DataFrame,
        totals: Measures | None = None,
        latest: Measures | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Add aggregates over the preceding rows of each key, excluding the current row.

        Each entry in ``totals`` is a running sum that defaults to 0. Each entry in ``latest`` is
        the last non-null value. Skewed keys are read twice, so if ``rows`` only adds expensive
        columns to another DataFrame, pass that as ``source`` for the second read.
        """
        rows = self._with_keys(rows)
        totals = totals or {}
        latest = latest or {}
        if not self._most_cuts:
            rows = rows.withColumns(
                _build_running_aggregates(totals, latest, self._keys, self._order)
            )
        else:
            source = rows if source is None else self._with_keys(source)
            rows = self._look_back_in_slices(rows, source, totals, latest)
        return rows.drop(_DUMMY_KEY)

    def trailing(
        self,
        rows: DataFrame,
        totals: Mapping[str, tuple[Column, int]],
        latest: Measures | None = None,
    ) -> DataFrame:
        """Like ``look_back``, but sum each ``(value, span)`` over only the last ``span`` seconds.

        The first ordering column is the timestamp. A sliding frame would be re-aggregated for every
        row, whereas subtracting two running totals takes constant time per row.
        """
        rows, latest = self._with_keys(rows), latest or {}
        if not self._most_cuts:
            return self._trail_in_place(rows, totals, latest).drop(_DUMMY_KEY)
        unsliced_df = self._trail_in_place(
            self._join_large(rows, "anti"), totals, latest
        )
        sliced_df = self._trail_across_slices(
            self._join_large(rows, "semi"), totals, latest
        )
        return unsliced_df.unionByName(sliced_df).drop(_DUMMY_KEY)

    def _with_keys(self, rows: DataFrame) -> DataFrame:
        if self._keys != [_DUMMY_KEY]:
            return rows
        # Spark would constant-fold a literal, leaving the joins without a join key.
        return rows.withColumn(_DUMMY_KEY, F.hash(self._order[0]) % 1)

    def _join_large(self, rows: DataFrame, how: str) -> DataFrame:
        skewed_keys = self._cuts.filter("_cut_no = 1").select(*self._keys)
        return null_safe_join(rows, F.broadcast(skewed_keys), self._keys, how)

    def _find_cuts(
        self, reference_df: DataFrame, row_count: int
    ) -> tuple[DataFrame | None, int | None]:
        """Return each skewed key's slice boundaries, numbered from 1, and the highest number.

        The sample and boundaries scale with cluster size, not data size, so the boundaries are safe
        to broadcast.
        """
        spark = reference_df.sparkSession
        rows_per_slice = max(
            int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
            row_count // (SLICES_PER_TASK * parallelism(spark)),
        )
        if row_count < MIN_SLICES * rows_per_slice:
            return None, None
        samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
        key_window = Window.partitionBy(*self._keys)
        boundaries = (
            reference_df.select(*self._keys, F.struct(*self._order).alias("_cut"))
            .sample(samples_per_slice / rows_per_slice, seed=0)
            .withColumn("_nth", F.row_number().over(key_window.orderBy("_cut")))
            .withColumn("_samples", F.count("*").over(key_window))
            .filter(
                f"_nth % {samples_per_slice} = 0 AND _samples >= {MIN_SLICES * samples_per_slice}"
            )
            .select(
                *self._keys,
                "_cut",
                F.expr(f"_nth div {samples_per_slice}").alias("_cut_no"),
            )
        )
        return checkpoint_and_observe(boundaries, F.max("_cut_no"))

    def _look_back_in_slices(
        self, rows: DataFrame, source: DataFrame, totals: Measures, latest: Measures
    ) -> DataFrame:
        sliced_df = self._with_slice(rows)
        slice_keys = [*self._keys, "_slice"]
        partial_aggs = sliced_df.withColumns(
            _build_running_aggregates(totals, latest, slice_keys, self._order)
        )
        prefix_aggs = F.broadcast(self._slice_starts(source, totals, latest))
        carry_cols = {name: f"_carried_{name}" for name in (*totals, *latest)}
        return (
            null_safe_join(partial_aggs, prefix_aggs, slice_keys, "left")
            .withColumns(
                {n: F.col(n) + F.coalesce(carry_cols[n], F.lit(0)) for n in totals}
            )
            .withColumns({n: F.coalesce(n, carry_cols[n]) for n in latest})
            .drop("_slice", *carry_cols.values())
        )

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of its key's boundaries at or before the row.

        A key may have many thousands of boundaries, too many to attach to every row. The binary
        search therefore runs from coarse to fine, joining only the remaining candidates per level.
        """
        offset = F.col("_found")
        sort_key = F.struct(*self._order)
        rows = rows.withColumn("_slice", F.lit(0))
        num_bits = self._most_cuts.bit_length()
        for stride_bits in reversed(range(0, num_bits, CUT_BITS)):
            boundaries = F.broadcast(self._cuts_within_slices(1 << stride_bits))
            rows = null_safe_join(rows, boundaries, [*self._keys, "_slice"], "left")
            rows = rows.withColumn("_found", F.lit(0))
            for bit in reversed(range(min(CUT_BITS, num_bits - stride_bits))):
                next_offset = offset + (1 << bit)
                can_advance = F.try_element_at("_cuts", next_offset) <= sort_key
                rows = rows.withColumn(
                    "_found", F.when(can_advance, next_offset).otherwise(offset)
                )
            rows = rows.withColumn("_slice", F.shiftleft("_slice", CUT_BITS) + offset)
            rows = rows.drop("_cuts", "_found")
        return rows

    def _cuts_within_slices(self, stride: int) -> DataFrame:
        """Collect every ``stride``-th boundary, grouped by the parent ``_slice`` it subdivides."""
        parent_stride = stride << CUT_BITS
        return (
            self._cuts.filter(
                f"_cut_no % {stride} = 0 AND _cut_no % {parent_stride} != 0"
            )
            .groupBy(
                *self._keys, F.expr(f"int(_cut_no div {parent_stride})").alias("_slice")
            )
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )

    def _slice_starts(
        self, rows: DataFrame, totals: Measures, latest: Measures
    ) -> DataFrame:
        """Return one row per slice of a skewed key, with aggregates over all preceding slices."""
        sort_key = F.struct(*self._order)
        slice_aggs = (
            self._with_slice(self._join_large(rows, "semi"))
            .groupBy("_slice", *self._keys)
            .agg(
                *(F.sum(value).alias(name) for name, value in totals.items()),
                *(
                    F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                    for name, value in latest.items()
                ),
            )
        )
        prefix_aggs = _build_running_aggregates(
            {name: F.col(name) for name in totals},
            {name: F.col(name) for name in latest},
            self._keys,
            ["_slice"],
        )
        carry_cols = (
            value.alias(f"_carried_{name}") for name, value in prefix_aggs.items()
        )
        return slice_aggs.select(*self._keys, "_slice", *carry_cols)

    def _trail_in_place(
        self, rows: DataFrame, totals: Mapping, latest: Measures
    ) -> DataFrame:
        epoch_micros = F.expr(
            f"({self._order[0]} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
        )
        values = {name: value for name, (value, _) in totals.items()}
        columns = _build_running_aggregates(
            values, latest, self._keys, ["_micros", *self._order[1:]]
        )
        time_window = Window.partitionBy(*self._keys).orderBy("_micros")
        for name, (value, span) in totals.items():
            expired_frame = time_window.rangeBetween(
                Window.unboundedPreceding, -span * 1_000_000 - 1
            )
            columns[name] -= _sum_over(value, expired_frame)
        return (
            rows.withColumn("_micros", epoch_micros)
            .withColumns(columns)
            .drop("_micros")
        )

    def _trail_across_slices(
        self, rows: DataFrame, totals: Mapping, latest: Measures
    ) -> DataFrame:
        """Compute trailing sums using probe rows that read the running total at each span start."""
        time_col, *tiebreakers = self._order
        spans = sorted({span for _, span in totals.values()})
        is_original = F.col("_span").isNull()
        # Probe rows have null tiebreakers, so they sort before original rows with the same timestamp.
        expanded_df = rows.select(
            "*",
            F.struct("*").alias("_row"),
            F.explode(F.lit([None, *spans])).alias("_span"),
        ).withColumns(
            {
                time_col: F.col(time_col)
                - interval_seconds(1) * F.coalesce("_span", F.lit(0))
            }
            | {name: F.when(is_original, F.col(name)) for name in tiebreakers}
        )
        running_df = self.look_back(
            expanded_df,
            {name: F.when(is_original, value) for name, (value, _) in totals.items()},
            {name: F.when(is_original, value) for name, value in latest.items()},
        )
        trailing_sums = [
            F.sum(
                F.when(is_original, F.col(name)).when(
                    F.col("_span") == span, -F.col(name)
                )
            ).alias(name)
            for name, (_, span) in totals.items()
        ]
        latest_values = [
            F.first(F.when(is_original, F.col(name)), True).alias(name)
            for name in latest
        ]
        return (
            running_df.groupBy("_row")
            .agg(*trailing_sums, *latest_values)
            .select("_row.*", *totals, *latest)
        )


def _sum_over(value: Column, frame: WindowSpec) -> Column:
    return F.coalesce(F.sum(value).over(frame), F.lit(0))


def _build_running_aggregates(
    totals: Measures, latest: Measures, keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, Column]:
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {name: _sum_over(value, preceding) for name, value in totals.items()}
    return sums | {
        name: F.last(value, True).over(preceding) for name, value in latest.items()
    }


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the preceding row with the same key."""
    return SlicedWindow(rows, keys, order_by).look_back(
        rows, latest={"previous": F.struct(*columns)}
    )


def compute_exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value at ascending rank ``ceiling(q * n)`` for each key and quantile ``q``.

    Duplicates are counted before the shuffle and ranks come from a running total, so unlike with
    ``percentile``, no task holds all values of a key. The input is read once and nulls are
    ignored.
    """
    values = rows.filter(F.col(value).isNotNull()).select(*keys, value)
    counts = values.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    counts, row_count = materialize_and_count(counts, "value-counts")
    key_sizes = counts.groupBy(*keys).agg(F.sum("_copies").alias("_size"))
    ranked_df = SlicedWindow(counts, keys, [value], row_count).look_back(
        counts, {"_below": F.col("_copies")}
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        rank = F.col("_below") + F.col("_copies")
        meets_quantile = (
            rank * quantile.denominator >= F.col("_size") * quantile.numerator
        )
        return F.min(F.when(meets_quantile, F.col(value)))

    quantile_cols = (
        build_quantile_expr(Fraction(str(q))).alias(name)
        for name, q in quantiles.items()
    )
    return null_safe_join(ranked_df, key_sizes, keys).groupBy(*keys).agg(*quantile_cols)


def assign_time_slices(rows: DataFrame, time_col: str, count: int) -> Column:
    """Bucket rows by time into ``count`` slices of similar size; equal timestamps share a slice."""
    quantiles = [i / count for i in range(1, count)]
    bounds = (
        rows.agg(F.percentile_approx(time_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    exceeds_bounds = [
        (F.col(time_col) > wall_clock(bound)).cast("int") for bound in bounds or ()
    ]
    return sum(exceeds_bounds, F.lit(0))
