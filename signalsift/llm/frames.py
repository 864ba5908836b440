"""Helpers for reading and adding columns on DataFrames with arbitrary schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from signalsift.functions.literals import quoted


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a composite join key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        named(id_col).alias("id"), xxhash64(sanitize_text(text_col)).alias("text_hash")
    )


def row_salt(docs: DataFrame, text_col: str) -> Column | None:
    """Build a salt for skewed join keys from the int, bigint and string columns, or return ``None`` if there are none.

    The text column is excluded to avoid reading it.
    """
    candidate_cols = (
        name for name, dtype in docs.dtypes if dtype in ("int", "bigint", "string")
    )
    salt_cols = [
        named(name) for name in candidate_cols if name.lower() != text_col.lower()
    ]
    return struct(*salt_cols) if salt_cols else None


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, preventing the optimiser from inlining it into later filters and projections."""
    return df.withColumn(name, explode(array(value)))


def select_with_results(
    df: DataFrame, original: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Select the columns of ``original`` from ``df``, followed by ``results``, which replace same-named columns."""
    passthrough_cols = [
        named(column) for column in original.columns if column.lower() not in results
    ]
    return df.select(
        *passthrough_cols, *(value.alias(name) for name, value in results.items())
    )
