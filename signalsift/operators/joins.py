"""Lookup joins that handle skewed join keys."""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from signalsift.cluster import checkpoint, core_count, get_shuffle_partitions

# Broadcast threshold, measured as the table's JSON size. Affects the join strategy only, never results.
MAX_BROADCAST_BYTES = 8 << 20
_SALTS_PER_PARTITION = 8


def make_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a column name based on ``name`` that does not collide with an existing column."""
    existing_cols = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_cols:
        name += "_"
    return name


def can_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Measure the table's JSON size and return whether it is within the broadcast threshold."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= (
        MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    )


class SizedTable(NamedTuple):
    """A checkpointed table, and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    def renamed(self, *names: str) -> Self:
        """Return a copy with the columns renamed to ``names``."""
        return self._replace(rows=self.rows.toDF(*names))


def checkpoint_and_measure(
    table: DataFrame, max_bytes: int | None = None
) -> SizedTable:
    """Checkpoint and measure a table once, for reuse across lookups.

    A checkpoint keeps the partition count of the preceding shuffle, so a small table is coalesced to one task per core.
    """
    checkpointed_df = checkpoint(table)
    coalesced_df = checkpointed_df.coalesce(core_count(table.sparkSession))
    return (
        SizedTable(coalesced_df, True)
        if can_broadcast(coalesced_df, max_bytes)
        else SizedTable(checkpointed_df, False)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    key: str | list[str],
    salt_by: Column | None = None,
    how: str = "left",
    max_bytes: int | None = None,
) -> DataFrame:
    """Join rows to a lookup table with few rows per key, checkpointing it eagerly unless it is a ``SizedTable``.

    A small enough table is broadcast. Otherwise the rows are salted by ``salt_by``, an expression that varies
    within a join key, and each lookup row is replicated only to the salts at which its key occurs. If the key
    cannot be skewed, ``salt_by`` can be omitted, and ``key`` may then be a list of columns.
    """
    table, is_small = (
        table
        if isinstance(table, SizedTable)
        else checkpoint_and_measure(table, max_bytes)
    )
    if is_small:
        return rows.join(broadcast(table), key, how)
    if salt_by is None:
        return rows.join(table.hint("merge"), key, how)
    salt_col = make_unique_column_name(rows, "salt")
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(salt_col, pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = (
        salted_df.select(key, salt_col).distinct().join(table.hint("merge"), key)
    )
    return salted_df.join(replicated_df.hint("merge"), [key, salt_col], how).drop(
        salt_col
    )
