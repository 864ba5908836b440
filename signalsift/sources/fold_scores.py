"""Grid search log: one small JSON file per completed fit, so earlier scores survive a crash."""

from pyspark.sql import DataFrame, SparkSession

from signalsift.sources import files
from signalsift.sources.tables import create_results_table

FOLD_SCORE_SCHEMA = (
    "run_id string, sample_fraction double, num_folds int, max_depth int, max_iter int, step_size double, "
    "fold int, auc_roc double, finished_at timestamp, validation_rows bigint, attempt int, split string"
)


def read_fold_scores(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the complete score records of one or more searches. A missing directory gives an empty result."""
    if not files.glob_paths(spark, log_dir):
        return create_results_table(spark, [], FOLD_SCORE_SCHEMA)
    scores_df = spark.read.json(
        log_dir, schema=FOLD_SCORE_SCHEMA, multiLine=True, recursiveFileLookup=True
    )
    # ``split`` is written last, so it is missing from truncated files.
    return scores_df.dropna(subset="split")
