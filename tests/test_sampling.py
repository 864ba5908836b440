import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from signalsift.cluster import checkpoints_in
from signalsift.operators import sampling
from signalsift.plans.inputs import load_collisions
from signalsift.plans.splits import seeded_sample_and_split
from tests.support import create_df, is_within_sampling_error

NUM_ROWS = 3_000


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS).withColumn("label", (col("id") % 7 < 2).cast("double"))


def sort_by_draw(salt, ids):
    return sorted(
        ids,
        key=lambda key: (hashlib.md5(f"{salt}:42:{key}".encode()).hexdigest()[:8], key),
    )


def collect_ids(df):
    return {row.id for row in df.collect()}


def test_keyed_sampling_is_independent_of_partitioning_and_other_rows(rows):
    def sample_and_assign_folds(df):
        train_df, _ = sampling.split(
            sampling.sample_fraction(df, 0.3, key="id"), key="id"
        )
        return set(sampling.assign_folds(train_df, 3, key="id").collect())

    sampled = sample_and_assign_folds(rows)
    assert sample_and_assign_folds(rows.where("id < 1000").repartition(5)) == {
        row for row in sampled if row.id < 1000
    }
    fold_sizes = Counter(row.fold for row in sampled)
    assert set(fold_sizes) == {0, 1, 2} and all(
        is_within_sampling_error(size, NUM_ROWS, 0.08) for size in fold_sizes.values()
    )


def test_different_seeds_produce_independent_samples(rows):
    first, second = (
        collect_ids(sampling.sample_fraction(rows, 0.5, seed, "id")) for seed in (1, 2)
    )
    assert is_within_sampling_error(len(first & second), NUM_ROWS, 0.25)


def test_keyless_split_is_stable_with_nondeterministic_row_order(rows):
    shuffled_df = rows.repartition(4).sortWithinPartitions(
        expr("reflect('java.util.UUID', 'randomUUID')")
    )
    train_df, test_df = sampling.split(shuffled_df)
    assert (
        collect_ids(train_df)
        == collect_ids(train_df)
        == set(range(NUM_ROWS)) - collect_ids(test_df)
    )


def test_seeded_split_is_deterministic_and_preserves_class_proportions(
    spark, medium_data
):
    first, second = (
        seeded_sample_and_split(spark, medium_data).toPandas() for _ in range(2)
    )
    assert first.equals(second) and first.collision_id.is_unique
    population_pdf = (
        load_collisions(spark, medium_data).select("label", "source_file").toPandas()
    )
    for predicate in (
        "source_file == source_file",
        "label == 0",
        "label == 1",
        "source_file == 'batch_bulk.csv.gz'",
    ):
        split_sizes = first.query(predicate).split.value_counts()
        total = len(population_pdf.query(predicate))
        assert is_within_sampling_error(
            split_sizes["train"], total, 0.24
        ) and is_within_sampling_error(split_sizes["test"], total, 0.06)


@pytest.mark.parametrize("n", [0, 1, 700, NUM_ROWS + 1])
def test_sample_n_selects_and_ranks_lowest_hashes(rows, n):
    sample = (
        sampling.sample_n(rows.repartition(3), n, key="id")
        .select("place", "id")
        .collect()
    )
    assert sorted(sample) == list(
        enumerate(sort_by_draw("pick", range(NUM_ROWS))[:n], 1)
    )


def test_sample_n_returns_n_rows_when_all_hashes_are_high(spark):
    high_hash_ids = sort_by_draw("pick", range(NUM_ROWS))[NUM_ROWS // 2 :]
    assert collect_ids(
        sampling.sample_n(create_df(spark, {"id": high_hash_ids}), 100, key="id")
    ) == set(high_hash_ids[:100])


def test_exact_size_sampling_handles_duplicate_rows_without_key(rows):
    duplicates_df = rows.select("label")
    assert sorted(
        row.place for row in sampling.sample_n(duplicates_df, 50).collect()
    ) == list(range(1, 51))
    test_df = sampling.stratified_split(duplicates_df).where("split = 'test'")
    assert dict(test_df.groupBy("label").count().collect()) == {0.0: 428, 1.0: 172}


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 162_750, 1: 137_250}, {0: 32_550, 1: 27_450}),
        ({0: 7, 1: 8}, {0: 1, 1: 2}),
        ({0: 1, 1: 1}, {0: 1, 1: 0}),
        ({1: 6}, {1: 2}),
        ({}, {}),
    ],
)
def test_class_quotas(sizes, quotas):
    assert sampling.allocate_class_quotas(sizes, 0.2) == quotas


@pytest.mark.parametrize("buckets", [4, sampling.BUCKETS_PER_PASS])
def test_stratified_cutoff_is_independent_of_pass_count(rows, monkeypatch, buckets):
    monkeypatch.setattr(sampling, "BUCKETS_PER_PASS", buckets)
    monkeypatch.setattr(sampling, "FEW_ROWS", 20)
    sorted_ids = sort_by_draw("stratify", range(NUM_ROWS))
    expected = [key for key in sorted_ids if key % 7 >= 2][:428] + [
        key for key in sorted_ids if key % 7 < 2
    ][:172]
    assert collect_ids(
        sampling.stratified_split(rows, key="id").where("split = 'test'")
    ) == set(expected)


def test_class_with_zero_quota_stays_in_train_split(spark):
    df = create_df(spark, {"id": [1, 2, 3], "label": [0.0, 1.0, 0.5]})
    assert sorted(sampling.stratified_split(df, key="id").collect()) == [
        (1, 0.0, "test"),
        (2, 1.0, "train"),
    ]


def test_materialized_partitions_are_balanced_sorted_and_cleaned_up(
    spark, rows, tmp_path
):
    with checkpoints_in(spark, str(tmp_path)), sampling.materialized(
        rows.coalesce(1), 5, "id"
    ) as cached_df:
        partitions = [
            [row.id for row in partition]
            for partition in cached_df.rdd.glom().collect()
        ]
        assert (
            cached_df.storageLevel.useMemory
            and len(list(tmp_path.rglob("part-*"))) == 5
        )
    assert len(partitions) == 5 and all(
        ids == sorted(ids) and is_within_sampling_error(len(ids), NUM_ROWS, 0.2)
        for ids in partitions
    )
    assert (
        sum(map(len, partitions)) == NUM_ROWS
        and not cached_df.storageLevel.useMemory
        and not any(tmp_path.rglob("part-*"))
    )


def test_invalid_arguments_raise_value_error(rows):
    with pytest.raises(ValueError, match="fraction"):
        sampling.sample_fraction(rows, 30)
    with pytest.raises(ValueError, match="two folds"):
        sampling.assign_folds(rows, 1)
