"""Bin-pack tokenised documents into fixed-capacity sequences, splitting only oversized documents.

Pieces shorter than the capacity are hash-partitioned into batches (*lots*) of a few thousand. Each
lot is packed by an island-model genetic algorithm (``grouping_ga``), with one Spark group per
island. Between epochs, a shuffle copies each island's best packing to the next island of its lot.
Finally, the pieces in each lot's least-filled sequence are pooled and repacked the same way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import lengths_to_offsets
from cardledger.llm.bpe import ID_BYTES, token_count
from cardledger.llm.grouping_ga import Island
from cardledger.llm.runtime import prepare_python_workers, save, unpack_struct

_ISLAND_SCHEMA = "lot long, island int, items array<long>, lengths array<long>, population array<binary>"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_loose boolean"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget for the genetic algorithm. Each task holds one lot at a time."""

    pieces_per_lot: int = 4_096
    islands: int = 3
    epochs: int = 3
    children_per_epoch: int = 40
    seed: int = 0


def split_into_pieces(
    encoded: DataFrame,
    capacity: int,
    end_id: int,
    ids_col: str = "token_ids",
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Append ``end_id`` to each document and split it into pieces of at most ``capacity`` tokens.

    Returns the ``keep`` columns, then ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``token_ids``. Null token ids are treated as empty, so every row
    produces at least one piece.
    """
    end_token = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    piece_bytes = capacity * ID_BYTES
    terminated = encoded.select(
        F.struct(*keep), F.coalesce(F.concat(ids_col, end_token), end_token)
    )
    starts = F.sequence(F.lit(1), F.octet_length("ids"), F.lit(piece_bytes))
    chunks = F.transform(starts, lambda start: F.substring("ids", start, piece_bytes))
    pieces = (
        terminated.toDF("kept", "ids")
        .select("kept", F.posexplode(chunks).alias("piece", "token_ids"))
        .withColumns(
            {"start": F.col("piece").cast("long") * capacity, "length": token_count()}
        )
    )
    return unpack_struct(pieces, "kept", ["piece", "start", "length", "token_ids"])


def pack(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    search: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it, replacing columns of those names.

    A sequence holds at most ``capacity`` tokens with no gaps, and no lot uses more sequences than
    best-fit decreasing would. Null or negative lengths are treated as 0, and an oversized piece
    gets its own sequence. Duplicate rows are placed separately; empty input returns no rows.
    """
    length = F.greatest(F.col(length_col).cast("long"), F.lit(0))
    items = pieces.select(F.monotonically_increasing_id(), length, F.struct("*"))
    items = save(items.toDF("item", "length", "kept"), "pieces")
    short_items = items.filter(F.col("length") < capacity).select("item", "length")
    placements, num_lots = _pack_in_lots(short_items, capacity, search)
    if num_lots > 1:
        items_to_repack = placements.filter("is_loose").select("item", "length")
        placements = placements.filter("NOT is_loose").union(
            _pack_in_lots(items_to_repack, capacity, search)[0]
        )
    placement_cols = {
        "sequence_id": F.coalesce("sequence_id", "item"),
        "offset": F.zeroifnull("offset"),
    }
    return unpack_struct(
        items.join(placements, "item", "left").withColumns(placement_cols),
        "kept",
        placement_cols,
    )


def assemble_sequences(packed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return each sequence's ``token_ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    piece = F.struct("offset", F.col(id_col).alias("doc_id"), "token_ids")
    pieces = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return pieces.select(
        "sequence_id",
        F.aggregate(
            "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _pack_in_lots(
    items: DataFrame, capacity: int, search: EvolutionConfig
) -> tuple[DataFrame, int]:
    """Pack ``(item, length)`` rows by lot, and return the placements and the number of lots."""
    num_lots = max(1, math.ceil(items.count() / search.pieces_per_lot))
    longest_first = F.sort_array(F.collect_list(F.struct("length", "item")), asc=False)
    islands = (
        prepare_python_workers(items)
        .groupBy(F.pmod(F.xxhash64("item"), F.lit(num_lots)).alias("lot"))
        .agg(longest_first.alias("pieces"))
        .select(
            "lot",
            F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias("island"),
            F.col("pieces.item").alias("items"),
            F.col("pieces.length").alias("lengths"),
            F.array().cast("array<binary>").alias("population"),
        )
    )
    islands = _evolve(islands, capacity, search, 0)
    for epoch in range(1, search.epochs):
        islands = _evolve(
            _add_migrants(islands, search.islands), capacity, search, epoch
        )

    def apply_best_packing(lot: pa.Table) -> pa.Table:
        island = Island(_get_first_array(lot, "lengths"), capacity)
        return _build_placements(
            _get_first_array(lot, "items"),
            island,
            min(_decode_packings(lot), key=island.cost),
        )

    elites = islands.withColumn("population", F.slice("population", 1, 1))
    return (
        save(
            elites.groupBy("lot").applyInArrow(apply_best_packing, _PLACEMENT_SCHEMA),
            "placements",
        ),
        num_lots,
    )


def _evolve(
    islands: DataFrame, capacity: int, search: EvolutionConfig, epoch: int
) -> DataFrame:
    """Run one epoch. Each group is seeded deterministically, so task retries are reproducible."""

    def evolve_island(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        seed = (search.seed, epoch, *(part.as_py() for part in key))
        island = Island(_get_first_array(rows, "lengths"), capacity, seed)
        population = island.evolve(
            _decode_packings(rows) or island.founders(), search.children_per_epoch
        )
        island_row = rows.drop_null().drop_columns("population")
        return island_row.append_column(
            "population", pa.array([[p.tobytes() for p in population]])
        )

    return islands.groupBy("lot", "island").applyInArrow(evolve_island, _ISLAND_SCHEMA)


def _add_migrants(islands: DataFrame, num_islands: int) -> DataFrame:
    """Add a row per island that copies only its best packing to the next island in the ring."""
    is_migrant = F.col("is_migrant")
    return islands.withColumn("is_migrant", F.explode(F.lit([False, True]))).select(
        "lot",
        ((F.col("island") + is_migrant.cast("int")) % num_islands).alias("island"),
        *(
            F.when(~is_migrant, F.col(name)).alias(name)
            for name in ("items", "lengths")
        ),
        F.filter("population", lambda _, rank: ~is_migrant | (rank == 0)).alias(
            "population"
        ),
    )


def _get_first_array(rows: pa.Table, column: str) -> np.ndarray:
    return rows[column].drop_null()[0].values.to_numpy()


def _decode_packings(rows: pa.Table) -> list[np.ndarray]:
    packings = sorted(
        packing
        for population in rows["population"].to_pylist()
        for packing in population
    )
    return [np.frombuffer(packing, np.int32) for packing in packings]


def _build_placements(
    items: np.ndarray, island: Island, packing: np.ndarray
) -> pa.Table:
    """Build placement rows. A sequence takes its first item's id, which is unique across lots."""
    order = np.argsort(packing, kind="stable")
    items = items[order]
    lengths = island.lengths[order]
    bins = packing[order]
    first_in_bin = np.searchsorted(bins, bins)
    starts = lengths_to_offsets(lengths)
    bin_loads = island.fills(packing)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[first_in_bin],
            "offset": starts[:-1] - starts[first_in_bin],
            "is_loose": (bins == bin_loads.argmin())
            & (bin_loads.min() < island.capacity),
        }
    )
