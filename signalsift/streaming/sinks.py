"""Output sinks and checkpoint locations for streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalsift.sources.snapshots import SnapshotTable


@dataclass(frozen=True)
class StreamOutput:
    """A streaming query's output (``table``) and checkpoint (``progress``) under one root directory.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs.
    """

    root: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """Directory of the output table."""
        return f"{self.root}/table"

    @property
    def progress(self) -> str:
        """Checkpoint directory containing the offsets and state used to resume the query."""
        return f"{self.root}/progress"

    def append(self, df: DataFrame, *partition_by: str) -> StreamingQuery:
        """Append to a Parquet table. Spark's file sink log hides files from uncommitted micro-batches."""
        writer = self._writer(df).option("compression", "snappy")
        return writer.start(
            self.table, format="parquet", partitionBy=list(partition_by) or None
        )

    def keep_current(
        self,
        aggregated_df: DataFrame,
        keys: Sequence[str],
        finalize: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Upsert running aggregates into a ``SnapshotTable`` by ``keys`` after each micro-batch.

        Only keys updated by the micro-batch are emitted and passed through ``finalize``; other rows are carried
        over. The aggregates live in Spark's state store, so replaying a micro-batch is idempotent.
        """

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            table = SnapshotTable(batch_df.sparkSession, self.table)
            df = finalize(batch_df) if finalize else batch_df
            if table.version():
                combined_df = df.withColumn("is_new", lit(True)).union(
                    table.read().withColumn("is_new", lit(False))
                )
                df = (
                    combined_df.groupBy(*keys)
                    .agg(max_by(struct(*df.columns), "is_new").alias("row"))
                    .select("row.*")
                )
            table.publish(df)

        return (
            self._writer(aggregated_df)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.trigger(**trigger).option(
            "checkpointLocation", self.progress
        )
