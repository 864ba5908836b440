import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import shiftright, spark_partition_id

from signalsift.llm import plans
from signalsift.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import assert_rows_preserved, assert_scalable_jvm_plan


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coords = [
        (shiftright("id", axis * bits) % 2**bits).cast("int")
        for axis in range(dimensions)
    ]
    curve = np.array(
        sorted(
            spark.range(2 ** (dimensions * bits))
            .select(hilbert_index(coords, bits), *coords)
            .collect()
        )
    )
    assert list(curve[:, 0]) == list(range(len(curve)))
    assert set(np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1)) == {1}


def test_manifest_has_equal_sized_shards_in_hilbert_order(
    spark, medium_data, stored_rows
):
    manifest = plans.shard_documents(spark, medium_data)
    assert_scalable_jvm_plan(manifest)
    actual = manifest.toPandas().sort_values(["shard", "slot"])
    encoded = {row["doc_id"]: row["text"].encode() for row in stored_rows}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(zip(actual.doc_id, actual["size"], actual.text_crc32)) == sorted(
        expected
    )
    assert list(zip(actual.shard, actual.slot)) == [
        divmod(rank, len(actual) // 40) for rank in range(len(actual))
    ]
    assert (
        actual.curve_index.is_monotonic_increasing
        and set(actual.law) == {"rows"}
        and actual.grown_shard.isna().all()
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    df = spark.range(6_400).selectExpr(
        "id AS doc_id", "exp(id % 80) AS x", "format_string('%03d', id div 80) AS y"
    )
    sharded = assign_hilbert_shards(df, ["x", "y"], 64).checkpoint()
    ranges = shard_ranges(sharded, ["x", "y"]).collect()
    assert sum(row.x.min <= np.exp(33) <= row.x.max for row in ranges) <= 12
    assert sum(row.y.min <= "033" <= row.y.max for row in ranges) <= 12

    write_shards(sharded, str(tmp_path / "shards"), 64)
    slots_per_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert slots_per_file == [list(range(100))] * 64


def test_skewed_cell_is_balanced_across_tasks_and_sharded_deterministically(spark):
    df = spark.range(4_003).selectExpr("id AS doc_id", "'hot' AS source")
    sharded = (
        assign_hilbert_shards(df, ["source"], 7)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        set(sharded.groupby("shard").size()) == {571, 572}
        and sharded.groupby("task").size().max() < 600
    )
    repartitioned = assign_hilbert_shards(df.repartition(3), ["source"], 7).toPandas()
    assert len(sharded.merge(repartitioned)) == len(sharded)


def test_edge_case_rows_get_unique_slots(odd_documents, no_documents):
    sharded = assign_hilbert_shards(odd_documents, ["lang", "n_chars", "a.b`c"], 3)
    rows = assert_rows_preserved(sharded, replaced=("shard", "slot"))
    expected_slots = [
        (shard, slot) for shard, size in enumerate((4, 3, 3)) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert assign_hilbert_shards(no_documents, ["lang"], 3).collect() == []
    with pytest.raises(ValueError, match="bits"):
        assign_hilbert_shards(odd_documents, ["lang"] * 6, 3, bits=8)
