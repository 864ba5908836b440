"""Feature vector assembly and scaling."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import PCA, ElementwiseProduct, PCAModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    sqrt,
    when,
)

from signalsift.functions.literals import quoted
from signalsift.schema import FEATURES

FEATURES_COL = "features"
UNSCALED_FEATURES_COL = "unscaled_features"
ROTATED_FEATURES_COL = "rotated_features"


def assemble_feature_vector(
    df: DataFrame, features: Sequence[str] = FEATURES, output_col: str = FEATURES_COL
) -> DataFrame:
    """Assemble the features into an MLlib vector column. A null or NaN feature fails the job."""
    return VectorAssembler(inputCols=list(features), outputCol=output_col).transform(df)


def compute_feature_stddevs(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute ``std_sample`` and ``std_population`` in a single pass, returning one row per feature."""
    # Merging partial aggregates can give a constant column a stddev like 1e-17, which must not be used as a divisor.
    stddev_sql = ", ".join(
        f"if(min({name}) = max({name}), 0d, stddev_pop({name}))"
        for name in map(quoted, features)
    )
    row_count = col("row_count")
    std_population = col("std_population")
    return (
        df.agg(
            count("*").alias("row_count"),
            expr(f"array({stddev_sql})").alias("deviations"),
        )
        .select(
            "row_count",
            posexplode_outer("deviations").alias("feature_no", "std_population"),
        )
        .select(
            lit(list(features))[col("feature_no")].alias("feature"),
            "feature_no",
            "row_count",
            when(
                row_count > 1, std_population * sqrt(row_count / (row_count - 1))
            ).alias("std_sample"),
            "std_population",
        )
    )


def compute_scaling_divisors(
    train_df: DataFrame, features: Sequence[str] = FEATURES, ddof: int = 1
) -> list[float]:
    """Return each feature's sample (``ddof=1``) or population (``ddof=0``) standard deviation, or 0 if undefined."""
    stddev_col = {0: "std_population", 1: "std_sample"}[ddof]
    stddevs = dict(
        compute_feature_stddevs(train_df, features)
        .select("feature", stddev_col)
        .collect()
    )
    return [stddevs[name] or 0.0 for name in features]


def build_scaled_array(features: Sequence[str], divisors: Sequence[float]) -> Column:
    """Build an array column of the features, each divided by its divisor. A divisor of 0 gives 0."""
    return array(
        *(
            col(name) / std if std else lit(0.0)
            for name, std in zip(features, divisors, strict=True)
        )
    )


def fit_scaler(
    train_df: DataFrame, features: Sequence[str] = FEATURES, ddof: int = 1
) -> ElementwiseProduct:
    """Fit a scaler that divides by the training standard deviations, without centring. Constant features become 0."""
    factors = [
        1 / std if std else 0.0
        for std in compute_scaling_divisors(train_df, features, ddof)
    ]
    return ElementwiseProduct(
        scalingVec=Vectors.dense(factors),
        inputCol=UNSCALED_FEATURES_COL,
        outputCol=FEATURES_COL,
    )


def fit_pca(
    train_df: DataFrame,
    features: Sequence[str],
    scaler: Transformer,
    min_variance: float,
) -> PCAModel | None:
    """Fit a PCA stage that decorrelates the scaled features by projecting them onto all principal components.

    Returns ``None`` if any component's variance is below ``min_variance``, as with duplicate features: a solver that
    standardises its inputs would amplify the rounding errors in that component. Requires at least two rows.
    """
    scaled_df = scaler.transform(
        assemble_feature_vector(train_df, features, UNSCALED_FEATURES_COL)
    )
    pca_model = PCA(
        k=len(features), inputCol=FEATURES_COL, outputCol=ROTATED_FEATURES_COL
    ).fit(scaled_df)
    return (
        pca_model
        if pca_model.explainedVariance.toArray().min() * len(features) >= min_variance
        else None
    )


def build_pipeline(
    classifier: Estimator,
    features: Sequence[str],
    scaler: Transformer | None = None,
    pca_model: PCAModel | None = None,
) -> Pipeline:
    """Chain the assembler, optional scaler and PCA stages, and classifier, so the model needs only raw columns."""
    assembler = VectorAssembler(
        inputCols=list(features),
        outputCol=UNSCALED_FEATURES_COL if scaler else FEATURES_COL,
    )
    if pca_model:
        classifier = classifier.copy({classifier.featuresCol: ROTATED_FEATURES_COL})
    return Pipeline(
        stages=[stage for stage in (assembler, scaler, pca_model, classifier) if stage]
    )
