"""Uniform random values in [0, 1) for sampling, train/test splitting and fold assignment."""

import zlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    floor,
    lit,
    md5,
    rand,
    substring,
    when,
)

from signalsift.schema import SEED, TRAIN_FRACTION

RANDOM_RANGE = 2**32


def random_draw(purpose: str, key_col: str | None, seed: int = SEED) -> Column:
    """Return a uniform random value per row. Values for different purposes are independent.

    With a key column, the value is derived from the first 32 bits of ``md5('<purpose>:<seed>:<key>')``,
    so it is reproducible across engines and file layouts. Without one, it comes from Spark's seeded
    generator, which is reproducible only with the same partitioning and row order.
    """
    salt = f"{purpose}:{seed}:"
    if key_col is None:
        return rand(zlib.crc32(salt.encode()))
    digest = md5(concat(lit(salt), col(key_col).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / float(RANDOM_RANGE)


def assign_split(
    key_col: str | None, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign each row to ``'train'`` with probability ``train_fraction``, otherwise to ``'test'``."""
    return when(
        random_draw("split", key_col, seed) < train_fraction, "train"
    ).otherwise("test")


def assign_fold(key_col: str | None, num_folds: int, seed: int = SEED) -> Column:
    """Assign each row uniformly to one of ``num_folds`` folds, numbered from 0."""
    return floor(random_draw("fold", key_col, seed) * num_folds).cast("int")
