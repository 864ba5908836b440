"""Confusion matrix counts, derived classification metrics and formatting helpers.

The metric functions read columns named tn, fp, fn and tp, as produced by ``cell_counts``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    regexp_replace,
    struct,
    to_json,
    try_divide,
)

from signalsift.schema import LABEL

# Maps each confusion matrix cell to its (true class, predicted class).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def cell_counts() -> list[Column]:
    """Return aggregate expressions for tn, fp, fn and tp over ``label`` and ``prediction``."""
    label = col(LABEL)
    prediction = col("prediction")
    return [
        count_if((label == y) & (prediction == yhat)).alias(cell)
        for cell, (y, yhat) in CONFUSION_CELLS.items()
    ]


def confusion_counts_from_cells(cells_col: str) -> list[Column]:
    """Compute tn, fp, fn and tp from an array of ``(y, yhat, count)`` cells, summing duplicates."""

    def sum_counts(y: int, yhat: int) -> Column:
        matching = F.filter(
            cells_col, lambda cell: (cell["y"] == y) & (cell["yhat"] == yhat)
        )
        return aggregate(
            matching, lit(0).cast("long"), lambda acc, cell: acc + cell["count"]
        )

    return [
        sum_counts(y, yhat).alias(cell) for cell, (y, yhat) in CONFUSION_CELLS.items()
    ]


def total_count() -> Column:
    """Return the sum of the four confusion matrix counts."""
    return col("tn") + col("fp") + col("fn") + col("tp")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision() -> Column:
    """Compute precision for the signal class, or 0 if there are no predicted positives."""
    return _safe_divide(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    """Compute recall for the signal class, or 0 if there are no actual positives."""
    return _safe_divide(col("tp"), col("tp") + col("fn"))


def class_f1(pos_label: int = 1) -> Column:
    """Compute F1 for one class, or 0 if it appears in neither the labels nor the predictions."""
    numerator = 2 * col("tp" if pos_label == 1 else "tn")
    return _safe_divide(numerator, numerator + col("fp") + col("fn"))


def weighted_f1() -> Column:
    """Compute the mean of the per-class F1 scores, weighted by support."""
    positives = col("tp") + col("fn")
    negatives = col("tn") + col("fp")
    return _safe_divide(
        positives * class_f1(1) + negatives * class_f1(0), positives + negatives
    )


def confusion_matrix_array() -> Column:
    """Return the confusion matrix as the nested array ``[[tn, fp], [fn, tp]]``."""
    return array(array("tn", "fp"), array("fn", "tp"))


def format_confusion_matrix() -> Column:
    """Format the confusion matrix as the string ``[[tn, fp], [fn, tp]]``."""
    return format_string("[[%d, %d], [%d, %d]]", *CONFUSION_CELLS)


def nonzero_cells() -> Column:
    """Return the ``(y, yhat, count)`` cells with a nonzero count, ordered by true class, then predicted class."""
    cells = [
        struct(lit(y).alias("y"), lit(yhat).alias("yhat"), col(cell).alias("count"))
        for cell, (y, yhat) in CONFUSION_CELLS.items()
    ]
    return F.filter(array(*cells), lambda cell: cell["count"] > 0)


def format_cells_json(cells_col: str) -> Column:
    """Serialize an array of cells as single-line JSON, with a space after each colon and comma."""
    return regexp_replace(to_json(cells_col), "[:,]", "$0 ")
