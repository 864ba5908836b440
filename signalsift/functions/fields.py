"""Parsing and validation of raw CSV lines.

Spark's casts accept ``1d``, ``0x1p3`` and ``nan`` as numbers. In an input file these indicate corrupt
data, so fields are validated against a stricter pattern before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, split, when

# Decimal or scientific notation, optionally padded with spaces or tabs, or one of the three non-finite literals.
NUMBER_PATTERN = r"[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+|NaN|Inf|-Inf"

_NON_NUMERIC_FIELD_PATTERN = rf"(?<![^,])(?!(?:{NUMBER_PATTERN})(?![^,]))[^,]++"
_NUMERIC_CHARS_PATTERN = r"\A[0-9.,eE+\- \t]*+\z"
_BLANK_LINE_PATTERN = r"\A[ \t]*+\z"


def is_blank(line_col: str) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return col(line_col).rlike(_BLANK_LINE_PATTERN)


def parse_numeric_fields(line_col: str, num_fields: int) -> Column:
    """Parse the line into an array of doubles, with null for each non-numeric field.

    Extra fields are left unsplit in one trailing element, so the array is longer than ``num_fields``
    if and only if the line has too many fields.
    """
    line = col(line_col)
    # Fast path: nearly all lines contain only numeric characters, and for those the cast agrees with the pattern.
    sanitized = when(line.rlike(_NUMERIC_CHARS_PATTERN), line).otherwise(
        regexp_replace(line, _NON_NUMERIC_FIELD_PATTERN, "")
    )
    return split(sanitized, ",", num_fields + 1).try_cast("array<double>")
