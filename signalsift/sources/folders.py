"""List and read files on the executors, for cases that Spark's built-in file sources cannot handle.

Those sources skip empty files and names starting with ``_`` or ``.``, cannot open names containing a colon, and
embed the file list in the query plan. This module represents the listing as a DataFrame instead. Files are accessed
through PyArrow file systems, which support local and mounted directories, HDFS, S3, GCS and Azure.
"""

import codecs
import io
import math
import posixpath
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    substring_index,
    timestamp_millis,
    when,
)

from signalsift.cluster import checkpoint, core_count
from signalsift.sources import files

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 64 << 20
_BLOCK_BYTES = 4 << 20

_LISTING_SCHEMA = "root string, file_path string, size long, written_at timestamp"
_ARROW_LISTING_SCHEMA = pa.schema(
    {
        "root": pa.string(),
        "file_path": pa.string(),
        "size": pa.int64(),
        "written_at": pa.timestamp("us", "UTC"),
    }
)
_GLOB_PARTS = re.compile(r"(\*|\?|\{[^}]*\}|\[[^\]]+\])")


def is_spark_unsafe_name(name: Column) -> Column:
    """Check whether Spark's file sources may skip or fail on a file with this name."""
    return name.rlike("^[_.]|:")


def get_basename(path: str) -> Column:
    """Extract the file name from a path column."""
    return substring_index(path, "/", -1)


def _resolve_listed_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pyarrow.fs.FileSystem, str]]:
    """Yield each listing row with its file system and resolved path."""
    root_cache = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["root"] not in root_cache:
                uri = quote(re.sub("^s3[an]:", "s3:", row["root"]), safe="/:@")
                root_cache[row["root"]] = pyarrow.fs.FileSystem.from_uri(uri)
            file_system, root = root_cache[row["root"]]
            yield row, file_system, posixpath.join(root, row["file_path"])


def _list_entries(
    row: dict, file_system: pyarrow.fs.FileSystem, path: str, recursive: bool
) -> Iterator[dict]:
    """Yield listing rows for a directory, skipping hidden and temporary subdirectories.

    Other subdirectories are traversed if ``recursive`` is set, and otherwise yielded without a size.
    """
    for file_info in file_system.get_file_info(pyarrow.fs.FileSelector(path)):
        entry = {
            "root": row["root"],
            "file_path": posixpath.join(row["file_path"], file_info.base_name),
        }
        if file_info.is_file:
            yield {**entry, "size": file_info.size, "written_at": file_info.mtime}
        elif re.match(r"\.|_[^=]*$", file_info.base_name):
            continue
        elif recursive:
            yield from _list_entries(entry, file_system, file_info.path, recursive)
        else:
            yield entry


def _expand_listing(listing_df: DataFrame, recursive: bool) -> DataFrame:
    def expand_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_ARROW_LISTING_SCHEMA)
            for directory in _resolve_listed_paths(
                [batch.filter(batch["size"].is_null())]
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_list_entries(*directory, recursive)), _ARROW_LISTING_SCHEMA
                )

    return listing_df.mapInArrow(expand_directories, _LISTING_SCHEMA)


def _glob_to_regex(pattern: str) -> str:
    def translate_wildcard(part: str) -> str:
        if part.startswith("{"):
            return f"(?:{'|'.join(map(_glob_to_regex, part[1:-1].split(',')))})"
        return {"*": "[^/]*", "?": "[^/]"}.get(part) or part.replace("[!", "[^")

    parts = enumerate(_GLOB_PARTS.split(pattern))
    return "".join(
        translate_wildcard(part) if index % 2 else re.escape(part)
        for index, part in parts
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``root, file_path, size, written_at`` for a file, or for all files under a directory or glob pattern.

    The listing is eagerly checkpointed, with subdirectories distributed across tasks. Raises ``FileNotFoundError``
    if the path matches nothing.
    """
    files.require_path(spark, path)
    root = files.qualify_path(spark, path)
    pattern = ""
    if wildcard := _GLOB_PARTS.search(root):
        slash_index = root.rindex("/", 0, wildcard.start())
        root, pattern = (
            root[:slash_index],
            _glob_to_regex(root[slash_index + 1 :]) + "(/|$)",
        )
    elif files.is_file(spark, path):
        root, name = root.rsplit("/", 1)
        size, written_at = files.get_size_and_mtime(spark, path)
        values = (
            lit(root),
            lit(name),
            lit(size).cast("long"),
            timestamp_millis(lit(written_at)),
        )
        return (
            spark.range(0, 1, 1, 1).select(*values).toDF(*_ARROW_LISTING_SCHEMA.names)
        )
    null_cols = lit(None).cast("long"), lit(None).cast("timestamp")
    root_df = spark.range(0, 1, 1, 1).select(lit(root), lit(""), *null_cols)
    top_level_df = _expand_listing(
        root_df.toDF(*_ARROW_LISTING_SCHEMA.names), recursive=False
    ).repartition(core_count(spark), "file_path")
    return checkpoint(
        _expand_listing(top_level_df, recursive=True).filter(
            col("file_path").rlike(f"^{pattern}")
        )
    )


def _read_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the lines that start within each byte range of an uncompressed file, or all lines of a gzip file."""
    for row, file_system, path in _resolve_listed_paths(batches):
        is_gzip = path.endswith(".gz")
        offset = row["start"]
        end = math.inf if is_gzip else row["end"]
        source = (
            file_system.open_input_stream(path, "gzip")
            if is_gzip
            else file_system.open_input_file(path)
        )
        with io.BufferedReader(source) as reader:
            if offset:
                reader.seek(offset - 1)
                offset += len(reader.readline()) - 1
            while offset < end and (
                block := reader.read(min(_BLOCK_BYTES, end - offset))
            ):
                block += b"" if block.endswith(b"\n") else reader.readline()
                lines = (
                    block if offset else block.removeprefix(codecs.BOM_UTF8)
                ).splitlines()
                offset += len(block)
                paths = pa.repeat(row["file_path"], len(lines))
                yield pa.record_batch(
                    {"file_path": paths, "line": pa.array(lines, pa.binary())}
                )


def read_listed_lines(listing_df: DataFrame, total_bytes: int) -> DataFrame:
    """Read the listed plain and gzip files as ``file_path, line_text``, splitting plain files into byte ranges.

    ``total_bytes`` is the approximate input size, used to choose the partition count.
    """
    split_size = when(col("file_path").endswith(".gz"), col("size")).otherwise(
        BYTES_PER_TASK
    )
    start_offsets = explode(sequence(lit(0).cast("long"), col("size") - 1, split_size))
    ranges_df = (
        listing_df.filter(col("size") > 0)
        .withColumn("start", start_offsets)
        .withColumn("end", col("start") + split_size)
    )
    num_partitions = max(
        core_count(listing_df.sparkSession), math.ceil(total_bytes / BYTES_PER_TASK)
    )
    lines_df = ranges_df.repartition(num_partitions, "file_path", "start").mapInArrow(
        _read_line_batches, "file_path string, line binary"
    )
    return lines_df.select("file_path", col("line").cast("string").alias("line_text"))


def _read_content_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row, file_system, path in _resolve_listed_paths(batches):
        with file_system.open_input_file(path) as reader:
            yield pa.RecordBatch.from_pylist(
                [row], _ARROW_LISTING_SCHEMA
            ).append_column("body", pa.array([reader.read()]))


def read_listed_contents(listing_df: DataFrame) -> DataFrame:
    """Read each listed file as one ``file_path, written_at, body`` row. Intended for small files."""
    contents_df = listing_df.mapInArrow(
        _read_content_batches, f"{_LISTING_SCHEMA}, body binary"
    )
    return contents_df.select("file_path", "written_at", col("body").cast("string"))
