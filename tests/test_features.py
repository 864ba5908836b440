import numpy as np
import pytest
from pyspark.sql.functions import lit

from signalsift.operators.columns import get_feature_names
from signalsift.operators.features import (
    UNSCALED_FEATURES_COL,
    assemble_feature_vector,
    fit_scaler,
    compute_scaling_divisors,
)
from signalsift.operators.holdout import (
    choose_num_partitions,
    cache_holdout,
    read_training_table,
    build_training_table,
)
from signalsift.plans.features import feature_bin_edges
from signalsift.plans.inputs import load_collisions, load_valid_collisions
from signalsift.schema import FEATURES
from signalsift.sources.tables import write_partitioned
from tests.support import create_df, is_within_sampling_error


def test_feature_names_exclude_metadata_columns(spark, small_data):
    assert get_feature_names(load_collisions(spark, small_data)) == list(FEATURES)


@pytest.mark.parametrize(("ddof", "std"), [(1, 1.0), (0, (2 / 3) ** 0.5)])
def test_scaler_divides_by_stddev_without_centring(spark, ddof, std):
    df = create_df(spark, {"x": [1.0, 2.0, 3.0], "a constant": 5.0})
    scaled_df = fit_scaler(df, df.columns, ddof).transform(
        assemble_feature_vector(df, df.columns, UNSCALED_FEATURES_COL)
    )
    vectors = np.array([row.features.toArray() for row in scaled_df.collect()])
    assert vectors == pytest.approx(
        np.array([[1 / std, 0], [2 / std, 0], [3 / std, 0]])
    )


def test_constant_column_has_zero_stddev_regardless_of_partitioning(spark):
    df = spark.range(0, 1_000, 1, 37).select(
        lit(0.1).alias("x"), lit(1e9 / 7).alias("y")
    )
    assert compute_scaling_divisors(df, ["x", "y"]) == [0, 0]
    assert compute_scaling_divisors(df.limit(1), ["x", "y"]) == [0, 0]


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data", "empty_data"])
def test_bin_edges_are_observed_values_near_target_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = load_valid_collisions(spark, data_dir).toPandas()
    edges = feature_bin_edges(spark, data_dir).toPandas()
    num_rows = len(values)
    assert (
        len(edges) == (len(FEATURES) * 31 if num_rows else 0)
        and (edges.row_count == num_rows).all()
    )
    for feature, feature_edges in edges.sort_values("edge_no").groupby("feature"):
        sorted_values = np.sort(values[feature])
        quantiles = feature_edges.edge_no / 32
        assert list(feature_edges.edge_no) == list(range(1, 32))
        assert (
            feature_edges.edge.is_monotonic_increasing
            and feature_edges.edge.isin(sorted_values).all()
        )
        assert (
            np.searchsorted(sorted_values, feature_edges.edge, "left")
            <= (quantiles + 0.005) * num_rows + 1
        ).all()
        assert (
            np.searchsorted(sorted_values, feature_edges.edge, "right")
            >= (quantiles - 0.005) * num_rows - 1
        ).all()


def test_invalid_rows_are_dropped_and_logged(spark, caplog):
    df = create_df(
        spark, {"label": [0, 1, 1, 0.5, None, 1], "x": [1, 2, np.inf, 3, 4, None]}
    )
    table = build_training_table(df)
    assert (table.features, table.usable_rows, table.unusable_rows) == (("x",), 2, 4)
    assert sorted(table.rows.select("label", "x").collect()) == [(0, 1), (1, 2)]
    assert "left out 4 of 6 rows" in caplog.text


def test_holdout_raises_without_valid_training_rows(spark):
    with pytest.raises(ValueError, match="no usable training rows"):
        with cache_holdout(
            build_training_table(create_df(spark, {"label": [2.0], "x": [1.0]}))
        ):
            pass


def test_keyless_table_split_is_independent_of_scan_partitioning(spark, tmp_path):
    write_partitioned(
        spark.range(0, 2_000, 1, 2).selectExpr("double(id % 2) AS label", "1d AS x"),
        str(tmp_path),
    )

    def split(fraction):
        with cache_holdout(read_training_table(spark, str(tmp_path)), fraction) as data:
            return data

    baseline = split(0.5)
    spark.conf.set("spark.sql.files.maxPartitionNum", "1")
    try:
        assert split(0.5).fingerprint == baseline.fingerprint != split(0.6).fingerprint
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionNum")
    assert is_within_sampling_error(
        baseline.train_rows, 2_000, 0.4
    ) and is_within_sampling_error(baseline.test_rows, 2_000, 0.1)


def test_training_partitions_scale_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        choose_num_partitions(spark, num_rows) for num_rows in (0, 100, 100_000 * cores)
    ] == [1, 1, cores]
    assert choose_num_partitions(spark, 10**12) == pytest.approx(2_500_000, abs=cores)
