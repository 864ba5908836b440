"""Column projections for labelled, scored and result DataFrames."""

from collections.abc import Collection

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json, when

from signalsift.functions.scores import positive_class_score
from signalsift.functions.validity import is_finite
from signalsift.schema import METADATA_COLUMNS, LABEL


def cast_label(df: DataFrame, data_type: str = "double") -> DataFrame:
    """Cast the label column. Use double for fitting and int for counting."""
    return df.withColumn(LABEL, col(LABEL).cast(data_type))


def get_feature_names(
    df: DataFrame, exclude: Collection[str] = METADATA_COLUMNS
) -> list[str]:
    """Return all column names except the label and the excluded columns, in schema order."""
    return [name for name in df.columns if name != LABEL and name not in exclude]


def select_prediction_columns(
    df: DataFrame, extra_cols: Collection[str] = ()
) -> DataFrame:
    """Select ``extra_cols``, the label, prediction, raw scores and, if present, probabilities from model output."""
    optional_cols = ["probability"] if "probability" in df.columns else []
    return df.select(*extra_cols, LABEL, "prediction", "rawPrediction", *optional_cols)


def with_positive_score(
    df: DataFrame, column: str = "probability", out: str = "score"
) -> DataFrame:
    """Add the positive-class score from a vector or array column; null if it is missing or not finite."""
    is_vector = isinstance(df.schema[column].dataType, VectorUDT)
    return df.withColumn(
        out, positive_class_score(vector_to_array(col(column)) if is_vector else column)
    )


def apply_threshold(
    df: DataFrame, score_col: str = "score", threshold: float = 0.5
) -> DataFrame:
    """Set ``prediction`` to 1 at or above the threshold, 0 below it, and null if the score is null or not finite."""
    return df.withColumn(
        "prediction",
        when(is_finite(score_col), (col(score_col) >= threshold).cast("int")),
    )


def nested_to_json(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """Replace a nested column with a JSON string, named ``<column>_json`` by default, so it can be written to CSV."""
    return df.withColumn(column, to_json(column)).withColumnRenamed(
        column, out or f"{column}_json"
    )


def with_run_metadata(
    df: DataFrame, run_id: str, **constants: Column | str | int | float
) -> DataFrame:
    """Prepend the run id and run settings as columns. Python integers are cast to bigint."""
    metadata_cols = [
        (lit(value).cast("long") if type(value) is int else lit(value)).alias(name)
        for name, value in {"run_id": run_id, **constants}.items()
    ]
    return df.select(*metadata_cols, "*")
