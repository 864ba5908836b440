"""Tests for reading and ingesting CSV input files. All lines, including the malformed ones, are synthetic."""

import gzip
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from signalsift.plans import incremental_ingest
from signalsift.plans.incremental_ingest import GrowingTable, summarize_loads
from signalsift.plans.ingest import ingest, validate_and_ingest
from signalsift.sources import deliveries, folders
from signalsift.sources.deliveries import (
    list_input_files,
    read_input_files,
    parse_lines,
    read_labeled_csv,
    read_lines,
)
from signalsift.sources.tables import read_labelled_table, create_results_table

COLUMNS = ("label", "x", "y")


def write_delivery(directory, name, *lines):
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    return str(directory)


def collect_sorted_tuples(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def parse_field(field):
    if field in ("NaN", "Inf", "-Inf") or re.fullmatch(
        r"[-+.eE0-9]+", field.strip(" \t")
    ):
        try:
            return float(field)
        except ValueError:
            return None
    return None


FIELD_STRATEGY = (
    st.text("0123456789.eE+- \t", max_size=5)
    | st.text("019.e-dfxpNaIn_ \0−", max_size=4)
    | st.floats().map(str)
)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=5).map(",".join),
        min_size=30,
        max_size=60,
    )
)
def test_parse_lines_matches_python_reference(spark, lines):
    records = (
        {"line_id": line_id, "line_text": line} for line_id, line in enumerate(lines)
    )
    parsed_df = parse_lines(
        create_results_table(spark, records, "line_id int, line_text string"), COLUMNS
    )
    expected = [
        (line_id, *map(parse_field, f"{line},,".split(",")[:3]))
        for line_id, line in enumerate(lines)
        if line.strip(" \t")
    ]
    assert repr(collect_sorted_tuples(parsed_df)) == repr(sorted(expected, key=str))


def test_plain_and_gzip_files_parse_identically_and_keep_file_names(spark, tmp_path):
    lines = [
        "1.000000000000000000e+00,2.5e-01,3",
        "0,abc,4\r",
        "",
        "1,2",
        "0,1,2,9",
        "label,x,y",
    ]
    write_delivery(tmp_path, "a b+%41.csv", *lines)
    write_delivery(tmp_path, "deeper/b.csv.gz", *lines)
    values = [
        (1.0, 0.25, 3.0),
        (0.0, None, 4.0),
        (1.0, 2.0, None),
        (0.0, 1.0, 2.0),
        (None, None, None),
    ]
    expected = [(name, *row) for name in ("a b+%41.csv", "b.csv.gz") for row in values]
    assert collect_sorted_tuples(
        read_labeled_csv(spark, str(tmp_path), COLUMNS)
    ) == sorted(expected, key=str)


def test_large_and_small_gzip_files_are_each_read_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "SMALL_GZIP_BYTES", 200)
    write_delivery(tmp_path, "large.csv.gz", *(f"1,{i},0" for i in range(500)))
    write_delivery(tmp_path, "small.csv.gz", "0,0,0")
    counts = (
        read_labeled_csv(spark, str(tmp_path), COLUMNS).groupBy("file_name").count()
    )
    assert collect_sorted_tuples(counts) == [("large.csv.gz", 500), ("small.csv.gz", 1)]


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    write_delivery(tmp_path, "wanted one.csv", "1,2,3")
    (tmp_path / "broken.csv.gz").write_text("this is no gzip stream")
    selected_files = list_input_files(spark, str(tmp_path)).filter(
        "file_name = 'wanted one.csv'"
    )
    assert collect_sorted_tuples(read_input_files(selected_files)) == [
        ("wanted one.csv", "1,2,3")
    ]


def test_files_with_supported_extensions_are_loaded_regardless_of_name(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv.gz", "drop_12:30.csv", "_d=1.csv", "_e.csv"]
    input_dir = tmp_path / "inbox"
    for name in (
        *names[:-1],
        "deeper/still/_e.csv",
        "_SUCCESS",
        "notes.txt",
        "_temporary/0/f.csv",
    ):
        write_delivery(input_dir, name, "1,2,3")
    assert collect_sorted_tuples(read_lines(spark, str(input_dir))) == sorted(
        ((name, "1,2,3") for name in names), key=str
    )
    assert collect_sorted_tuples(read_lines(spark, str(input_dir / "_b.csv"))) == [
        ("_b.csv", "1,2,3")
    ]
    assert collect_sorted_tuples(read_lines(spark, str(input_dir / "notes.txt"))) == [
        ("notes.txt", "1,2,3")
    ]
    assert collect_sorted_tuples(
        read_lines(spark, str(input_dir / "deeper/{still,other}/?[a-e].*"))
    ) == [("_e.csv", "1,2,3")]

    table = GrowingTable(spark, str(tmp_path / "root"))
    table.load(str(input_dir))
    assert collect_sorted_tuples(summarize_loads(table)) == sorted(
        ((name, 1, 1, 1) for name in names), key=str
    )


def test_byte_range_reads_match_spark_text_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "BYTES_PER_TASK", 7)
    (tmp_path / "a.csv").write_bytes(
        "\ufeff1,2\r\n\n123456\nβ,a rather long line\r3\n4\n56789".encode()
    )
    assert collect_sorted_tuples(
        read_input_files(list_input_files(spark, str(tmp_path)))
    ) == collect_sorted_tuples(read_lines(spark, str(tmp_path)))


@pytest.mark.parametrize("name", ["b.csv.gz", "_b.csv.gz"])
def test_truncated_gzip_leaves_table_and_quarantine_unchanged(spark, tmp_path, name):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    source = write_delivery(tmp_path / "in", "a.csv", "1,2,3", "junk")
    validate_and_ingest(
        read_lines(spark, source), table_path, quarantine_path, COLUMNS[1:]
    )
    compressed = gzip.compress("".join(f"0,{i},1\n" for i in range(5_000)).encode())
    (tmp_path / "in" / name).write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises((Py4JJavaError, PySparkException)):
        ingest(spark, source, table_path, COLUMNS[1:])
    with pytest.raises((Py4JJavaError, PySparkException)):
        validate_and_ingest(
            read_lines(spark, source), table_path, quarantine_path, COLUMNS[1:]
        )
    assert collect_sorted_tuples(
        read_labelled_table(spark, table_path).select(*COLUMNS)
    ) == [(1.0, 2.0, 3.0)]
    assert collect_sorted_tuples(spark.read.parquet(quarantine_path)) == [
        ("a.csv", "junk", "field_count")
    ]


@pytest.mark.parametrize("source", ["nowhere", "empty", "in/*.gz"])
def test_missing_input_leaves_table_unchanged(spark, tmp_path, source):
    table_path = str(tmp_path / "table")
    ingest(
        spark,
        write_delivery(tmp_path / "in", "a.csv", "1,2,3"),
        table_path,
        COLUMNS[1:],
    )
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        ingest(spark, str(tmp_path / source), table_path, COLUMNS[1:])
    assert read_labelled_table(spark, table_path).count() == 1


def test_ingest_overwrites_table_partitioned_by_label(spark, tmp_path):
    table_path = tmp_path / "table"
    ingest(
        spark,
        write_delivery(tmp_path / "old", "a.csv", "7,1,1"),
        str(table_path),
        COLUMNS[1:],
    )
    source = write_delivery(
        tmp_path / "new",
        "a.csv",
        "0,1,-2",
        "-0,Inf,",
        "0,1,1",
        "1,1,1",
        "NaN,1,1",
        "?,1,1",
    )
    totals = {
        str(row.label): tuple(row[1:])
        for row in ingest(spark, source, str(table_path), COLUMNS[1:]).collect()
    }
    assert totals == {
        "0.0": (3, 1, 5.0),
        "1.0": (1, 0, 2.0),
        "nan": (1, 0, 2.0),
        "None": (1, 0, 2.0),
    }
    partition_values = {
        path.parent.name.removeprefix("label=")
        for path in table_path.rglob("*.snappy.parquet")
    }
    assert partition_values == {"0.0", "1.0", "NaN", "__HIVE_DEFAULT_PARTITION__"}
    labels = [
        row.label for row in read_labelled_table(spark, str(table_path)).collect()
    ]
    assert (
        labels.count(None) == 1
        and sum(math.isnan(label) for label in labels if label) == 1
    )


def test_quarantine_keeps_rejected_lines_unchanged(spark, tmp_path):
    rejected = {
        " \t": "blank",
        "1,2": "field_count",
        "1,2,3,": "field_count",
        " 2,x,3": "bad_label",
        "1,1e999,3": "bad_feature",
    }
    lines = read_lines(
        spark, write_delivery(tmp_path / "in", "a.csv", " 1 ,2,3", *rejected)
    )
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        validate_and_ingest(lines, table_path, quarantine_path, COLUMNS[1:])
    assert collect_sorted_tuples(
        read_labelled_table(spark, table_path).select(*COLUMNS)
    ) == [(1.0, 2.0, 3.0)]
    assert collect_sorted_tuples(spark.read.parquet(quarantine_path)) == sorted(
        (("a.csv", *pair) for pair in rejected.items()), key=str
    )


def test_interrupted_load_stays_uncommitted_and_is_retried(
    spark, tmp_path, monkeypatch
):
    table = GrowingTable(spark, str(tmp_path / "root"))
    input_dir = tmp_path / "inbox"
    assert table.read().count() == 0
    assert table.load(write_delivery(input_dir, "a.csv", "1", "0")) == 1

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental_ingest.files, "write_text", simulate_crash)
        table.load(write_delivery(input_dir, "b.csv.gz", "1", "1"))
    assert collect_sorted_tuples(summarize_loads(table)) == [("a.csv", 1, 2, 1)]

    write_delivery(input_dir, "again/a.csv", "1", "0")
    assert table.load(write_delivery(input_dir, "c.csv", "0")) == 2
    assert table.load(str(input_dir)) == 3
    assert collect_sorted_tuples(summarize_loads(table)) == [
        ("a.csv", 1, 2, 1),
        ("b.csv.gz", 2, 2, 2),
        ("c.csv", 2, 1, 0),
    ]
    assert collect_sorted_tuples(table.loaded_files()) == [
        ("a.csv", 1),
        ("b.csv.gz", 2),
        ("c.csv", 2),
    ]
