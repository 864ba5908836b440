"""Predicates that validate values and rows for training and evaluation.

The predicates return null for null input, so filters and ``count_if`` treat missing values as invalid.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from signalsift.functions.literals import quoted
from signalsift.schema import FEATURES, LABEL


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def is_binary(column: str) -> Column:
    """Check whether the value is exactly 0 or 1."""
    return col(column).isin(0, 1)


def all_finite(columns: Sequence[str] = FEATURES) -> Column:
    """Check whether all the given columns are finite."""
    return expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
    )


def is_valid_training_row(feature_cols: Sequence[str] = FEATURES) -> Column:
    """Check whether the label is 0 or 1 and all features are finite."""
    return is_binary(LABEL) & all_finite(feature_cols)
