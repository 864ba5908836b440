"""``python -m signalsift.llm PLAN DATA_DIR OUTPUT``: run one corpus plan and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from signalsift.llm import plans

PLANS = dict(
    inspect.getmembers(
        plans,
        lambda plan: inspect.isfunction(plan) and plan.__module__ == plans.__name__,
    )
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan on the configured cluster."""
    parser = argparse.ArgumentParser(
        prog="signalsift.llm", description="Prepare a text corpus, on Spark."
    )
    parser.add_argument("plan", choices=PLANS, metavar="plan", help=", ".join(PLANS))
    parser.add_argument(
        "data_dir", help="the folder of the documents, benchmark and pages tables"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("signalsift")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    PLANS[args.plan](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
