"""Convert raw model scores to probabilities, predictions and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, get, greatest, lit, log1p, when

from signalsift.functions.validity import is_finite


def positive_class_score(scores: Column | str) -> Column:
    """Return the class 1 score from a per-class array, or null if it is missing or non-finite."""
    score = get(scores, 1)
    return when(is_finite(score), score)


def sigmoid(margin: Column) -> Column:
    """Convert the log-odds ``margin`` to a probability."""
    return 1.0 / (1.0 + exp(-margin))


def logistic_loss(margin: Column) -> Column:
    """Compute ``ln(1 + exp(-margin))`` without overflowing for large margins."""
    return greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def hinge_loss(margin: Column) -> Column:
    """Compute ``max(0, 1 - margin)``."""
    return greatest(1.0 - margin, lit(0.0))


def model_outputs(
    model_type: Column, raw_score: Column, trees: Column | int = 1
) -> list[Column]:
    """Return ``raw_score, probability, prediction`` for any saved model type. Probability is null for a linear SVM."""
    is_forest = model_type == "random_forest"
    vote_fraction = raw_score / trees
    probability = (
        when(is_forest, vote_fraction)
        .when(model_type == "gbt", sigmoid(2 * raw_score))
        .when(model_type == "logreg", sigmoid(raw_score))
    )
    prediction = (
        when(is_forest, vote_fraction > 0.5).otherwise(raw_score > 0).cast("double")
    )
    return [
        raw_score.alias("raw_score"),
        probability.alias("probability"),
        prediction.alias("prediction"),
    ]
