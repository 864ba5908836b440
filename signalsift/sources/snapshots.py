"""A versioned result table that stays readable while the next snapshot is being written."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from signalsift.sources import files

# One slot each for the current version, the previous version (for in-flight readers) and the write in progress.
NUM_SNAPSHOT_SLOTS = 3


@dataclass(frozen=True)
class SnapshotTable:
    """Single-writer Parquet snapshots that rotate through a fixed set of subdirectories under ``path``.

    A version is committed by its marker file, which is written last. An interrupted write
    therefore leaves the previous version current.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest committed version number (starting at 1), or 0 if there is none."""
        markers = (
            files.read_text(self.spark, self._marker(slot))
            for slot in range(NUM_SNAPSHOT_SLOTS)
        )
        return max(
            int(marker) if marker and marker.endswith("\n") else 0 for marker in markers
        )

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.version()
        if not version:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.spark.read.parquet(self._folder(version))

    def publish(self, df: DataFrame) -> None:
        """Write and commit ``df`` as the next version. It may be derived from the current version."""
        version = self.version() + 1
        df.write.parquet(self._folder(version), mode="overwrite")
        files.write_text(self.spark, self._marker(version), f"{version}\n")

    def _folder(self, version: int) -> str:
        return f"{self.path}/slot-{version % NUM_SNAPSHOT_SLOTS}"

    def _marker(self, version: int) -> str:
        return f"{self._folder(version)}/_VERSION"
