"""Helpers for quoting SQL identifiers and building literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quoted(name: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a large or nested value; ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
