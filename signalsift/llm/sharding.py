"""Cluster rows into shards along a Hilbert curve over several metadata columns, enabling data skipping on any of them.

Each column is quantised into equal-frequency bins, a row's bins determine its Hilbert index, and the sorted rows are
split into contiguous ranges. The curve only moves between adjacent cells, so each range has a compact bounding box.
Rows are shuffled once, and all earlier steps read only the id and metadata columns.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    get,
    getbit,
    lit,
    sequence,
    struct,
)

from signalsift.cluster import map_concurrently
from signalsift.functions.literals import typed_literal
from signalsift.llm.arrays import partition_point, let
from signalsift.llm.frames import with_column_once, named, select_with_results
from signalsift.llm.ranks import SCATTER_BITS, compute_quantile_boundaries, with_rank
from signalsift.operators.joins import make_unique_column_name

MAX_DIMENSIONS = 6
MAX_BITS = 12


def _build_hilbert_transitions(num_dimensions: int) -> list[int]:
    """Build the Hilbert curve's state transition table (Hamilton, "Compact Hilbert Indices", 2006).

    A state encodes the curve's entry corner and exit axis for a cube. The entry for each (state, sub-cube) pair holds
    the next state and, in the low bits, the sub-cube's position in the traversal order.
    """
    num_corners = 1 << num_dimensions

    def to_gray_code(value: int) -> int:
        return value ^ (value >> 1)

    def rotate_left(corner: int, shift: int) -> int:
        return (corner << shift | corner >> (num_dimensions - shift)) % num_corners

    transitions = [0] * (num_dimensions * num_corners * num_corners)
    for state in range(num_dimensions * num_corners):
        axis, entry = divmod(state, num_corners)
        for position in range(num_corners):
            odd_position = (position - 1) | 1
            inner_entry, inner_axis = (
                (
                    to_gray_code(odd_position - 1),
                    (odd_position ^ (odd_position + 1)).bit_length() - 1,
                )
                if position
                else (0, 0)
            )
            next_state = (axis + inner_axis + 1) % num_dimensions * num_corners + (
                entry ^ rotate_left(inner_entry, axis + 1)
            )
            transitions[
                state * num_corners
                + (entry ^ rotate_left(to_gray_code(position), axis + 1))
            ] = (next_state * num_corners + position)
    return transitions


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point with integer coordinates below ``2**bits``."""
    num_corners = 1 << len(coordinates)
    transitions = typed_literal(
        _build_hilbert_transitions(len(coordinates)), "array<int>"
    )

    def apply_transition(point: Column, acc: Column, level: Column) -> Column:
        corner = reduce(
            add,
            (
                getbit(point[axis], level) * (1 << axis)
                for axis in range(len(coordinates))
            ),
        )
        return let(
            get(transitions, acc["state"] + corner),
            lambda transition: struct(
                (transition - transition % num_corners).alias("state"),
                (acc["index"] * num_corners + transition % num_corners).alias("index"),
            ),
        )

    levels = sequence(lit(bits - 1), lit(0), lit(-1))
    initial = struct(lit(0).alias("state"), lit(0).cast("long").alias("index"))
    return let(
        array(*coordinates),
        lambda point: aggregate(
            levels, initial, lambda acc, level: apply_transition(point, acc, level)
        )["index"],
    )


def _bin_dimension(docs: DataFrame, dimension: str, bits: int) -> Column:
    """Map a column's values to order-preserving quantile bins. Nulls go to bin 0."""
    boundaries, _ = compute_quantile_boundaries(docs, named(dimension), 1 << bits)
    if not boundaries:
        return lit(0)
    edges = array(*(lit(boundary.first_value) for boundary in boundaries))
    bin_ids = typed_literal(
        [0, *(boundary.part for boundary in boundaries)], "array<int>"
    )
    return get(bin_ids, partition_point(edges, lambda edge: edge <= named(dimension)))


def assign_hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = 8,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add or replace the ``curve_index``, ``shard`` and ``slot`` columns.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. ``slot`` is a row's zero-based
    position in its shard, in curve order. ``dimensions`` may be numeric, string or temporal columns; each gets
    ``2**bits`` bins, with nulls in the first. Rows in the same cell are ordered by a hash of their id, so a skewed
    cell is spread across shards and tasks. Every row gets its own slot, including duplicates and rows with a null id.
    Empty input returns no rows.
    """
    if not 1 <= len(dimensions) <= MAX_DIMENSIONS or num_shards < 1:
        raise ValueError(
            f"give 1 to {MAX_DIMENSIONS} dimensions and at least one shard"
        )
    if not 1 <= bits <= min(MAX_BITS, (63 - SCATTER_BITS) // len(dimensions)):
        raise ValueError(f"{len(dimensions)} dimensions cannot have {bits} bits each")
    coordinates = map_concurrently(
        docs.sparkSession,
        lambda name: _bin_dimension(docs, name, bits),
        dimensions,
        len(dimensions),
    )
    index_col = make_unique_column_name(docs, "index")
    rank_col = make_unique_column_name(docs, "rank")
    indexed = with_column_once(docs, index_col, hilbert_index(coordinates, bits))
    ranked, row_count = with_rank(indexed, rank_col, col(index_col), [named(id_col)])
    shard = call_function("div", col(rank_col) * num_shards, lit(max(row_count, 1)))
    first_rank = call_function(
        "div", shard * row_count + (num_shards - 1), lit(num_shards)
    )
    results = {
        "curve_index": col(index_col),
        "shard": shard.cast("int"),
        "slot": col(rank_col) - first_rank,
    }
    return select_with_results(ranked, docs, results)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard data skipping statistics: ``n_rows`` and each dimension's ``min`` and ``max``."""
    ranges = [
        struct(F.min(named(d)).alias("min"), F.max(named(d)).alias("max")).alias(d)
        for d in dimensions
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *ranges)


def write_shards(sharded: DataFrame, path: str, num_shards: int) -> None:
    """Write one Parquet file per shard, sorted by slot, to a new directory.

    Any Parquet reader can then prune files using their min/max statistics. Each file is written by a single task, so
    choose the number of shards based on the target file size.
    """
    ordered = sharded.repartitionById(num_shards, col("shard")).sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")
