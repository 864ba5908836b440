"""Incremental, exactly-once ingestion of new files into a training table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from signalsift.cluster import checkpointed_for_now
from signalsift.schema import RAW_SCHEMA, LABEL
from signalsift.sources import files
from signalsift.sources.deliveries import (
    list_input_files,
    read_input_files,
    parse_lines,
)
from signalsift.sources.tables import (
    read_labelled_table,
    create_results_table,
    write_partitioned,
)

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"
_LEDGER_SCHEMA = "file_name string, load_no int"
_TABLE_SCHEMA = f"{_LEDGER_SCHEMA}, {RAW_SCHEMA}"


@dataclass(frozen=True)
class GrowingTable:
    """A table at ``<root>/table`` partitioned by load and label, with ingested files tracked in ``<root>/ledger``.

    A load is committed by writing its marker to the ledger as the final step. An uncommitted load is
    retried under the same load number, overwriting any partial output. Loads must not run concurrently.
    """

    spark: SparkSession
    root: str

    def last_load(self) -> int:
        """Return the latest committed load number (1-based), or 0 if there is none."""
        markers = files.glob_paths(
            self.spark, f"{self.root}/ledger/load_no=*/{_COMMIT_MARKER}"
        )
        return max(
            (int(marker.split("/")[-2].removeprefix("load_no=")) for marker in markers),
            default=0,
        )

    def loaded_files(self) -> DataFrame:
        """Return ``file_name, load_no`` for every file in a committed load."""
        return self._committed("ledger", _LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        """Return ``file_name, load_no``, label and features for every row in a committed load."""
        return self._committed("table", _TABLE_SCHEMA)

    def load(self, input_dir: str) -> int:
        """Ingest the files under ``input_dir`` whose names are not in the ledger, and return the load number."""
        load_no = self.last_load() + 1
        ledger_path = f"{self.root}/ledger/load_no={load_no}"
        partition_path = f"{self.root}/table/load_no={load_no}"
        input_files_df = list_input_files(self.spark, input_dir).filter(col("size") > 0)
        with checkpointed_for_now(
            input_files_df.join(self.loaded_files(), "file_name", "left_anti")
        ) as new_files_df:
            new_files_df.select("file_name").distinct().write.parquet(
                ledger_path, mode="overwrite"
            )
            write_partitioned(
                parse_lines(read_input_files(new_files_df)), partition_path
            )
        files.write_text(self.spark, f"{ledger_path}/{_COMMIT_MARKER}", "")
        log.info("completed load %d of %s", load_no, self.root)
        return load_no

    def _committed(self, subdir: str, schema: str) -> DataFrame:
        last_load = self.last_load()
        if not last_load:
            return create_results_table(self.spark, [], schema)
        stored_df = read_labelled_table(
            self.spark, f"{self.root}/{subdir}", StructType.fromDDL(schema)
        )
        return stored_df.filter(col("load_no") <= last_load)


def summarize_loads(table: GrowingTable) -> DataFrame:
    """Return the load number, row count and positive (signal) row count for each ingested file."""
    return (
        table.read()
        .groupBy("file_name", "load_no")
        .agg(
            count("*").alias("row_count"), count_if(col(LABEL) == 1).alias("positives")
        )
    )
