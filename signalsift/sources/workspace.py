"""Storage paths for a run's models, metric records and reports."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from signalsift.cluster import new_scratch_path

# Run IDs are timestamps, so they sort by start time.
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"


def new_run_id() -> str:
    """Generate a run ID from the current UTC time."""
    return datetime.now(UTC).strftime(RUN_ID_FORMAT)


@dataclass(frozen=True)
class Workspace:
    """Artifact paths for one run, under a root directory that multiple runs may share."""

    root: str
    run_id: str

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, run_id: str | None = None
    ) -> "Workspace":
        """Open a workspace, defaulting to a new run ID and a new scratch path in the cluster's shared directory."""
        return cls(root or new_scratch_path(spark, "workspace"), run_id or new_run_id())

    @property
    def table(self) -> str:
        """Path of the label-partitioned training table."""
        return f"{self.root}/table"

    @property
    def metrics(self) -> str:
        """Directory containing the metric records of all runs."""
        return f"{self.root}/metrics"

    @property
    def overview(self) -> str:
        """Path of the CSV report summarizing the metric records of all runs."""
        return f"{self.root}/reports/all_runs"

    @property
    def promotion(self) -> str:
        """Path of the file recording which model this run promoted to production."""
        return f"{self.root}/promotions/{self.run_id}.json"

    def named(self, name: str) -> str:
        """Return the run-scoped name ``<name>_<run_id>``."""
        return f"{name}_{self.run_id}"

    def model(self, name: str) -> str:
        """Return the directory of a saved model."""
        return f"{self.root}/models/{self.named(name)}"

    def record(self, name: str) -> str:
        """Return the path of a model's metric record."""
        return f"{self.metrics}/{self.named(name)}.json"

    def layout(self, name: str) -> str:
        """Return the path of the partition layout metadata for a job's training data."""
        return f"{self.root}/layouts/{self.named(name)}.json"

    def report(self, name: str) -> str:
        """Return the directory of a CSV report."""
        return f"{self.root}/reports/{self.named(name)}"

    def search_log(self, name: str) -> str:
        """Return the path of a grid search's fold scores."""
        return f"{self.root}/searches/{self.named(name)}"
