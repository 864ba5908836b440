from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from signalsift.cluster import core_count
from signalsift.operators.joins import lookup, checkpoint_and_measure
from tests.support import get_executed_plan


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
def test_lookup_table_is_reusable_across_joins_with_skewed_key(spark, max_bytes, join):
    df = spark.range(300).withColumn(
        "key", when(col("id") < 200, 7).when(col("id") < 290, col("id"))
    )
    squares = checkpoint_and_measure(
        spark.range(250).selectExpr("id AS key", "id * id AS square"), max_bytes
    )
    joined_df = lookup(df, squares, "key", col("id"))
    result = lookup(joined_df, squares.renamed("id", "own_square"), "id").select(
        "id", "square", "own_square"
    )
    expected = (
        (n, 49 if n < 200 else n * n, n * n) if n < 250 else (n, None, None)
        for n in range(300)
    )
    assert Counter(map(tuple, result.collect())) == Counter(expected)
    assert join in get_executed_plan(joined_df)


def test_only_small_tables_are_coalesced_to_core_count(spark):
    cores = core_count(spark)
    df = spark.range(0, 1_000, numPartitions=3 * cores)
    small = checkpoint_and_measure(df)
    large = checkpoint_and_measure(df, max_bytes=1_000)
    assert (small.is_small, small.rows.rdd.getNumPartitions()) == (True, cores)
    assert (large.is_small, large.rows.rdd.getNumPartitions()) == (False, 3 * cores)
