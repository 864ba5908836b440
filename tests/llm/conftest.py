import pyarrow.parquet as pq
import pytest

from signalsift.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, create_df_with_conflicting_columns


@pytest.fixture(scope="session")
def stored_rows(medium_data):
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_documents(spark):
    return create_df_with_conflicting_columns(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return create_df_with_conflicting_columns(spark, [])


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcasting so that every join uses its large-table code path."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
