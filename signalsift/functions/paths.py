"""Convert the file URIs reported by Spark to decoded, relative paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode, when


def percent_decode(uri_part: Column) -> Column:
    """Decode percent-encoded characters, preserving plus signs."""
    decoded = url_decode(replace(uri_part, lit("+"), lit("%2B")))
    return when(uri_part.contains("%"), decoded).otherwise(uri_part)


def relative_path(uri_col: str, base_depth: int) -> Column:
    """Return a file's path relative to its ancestor directory ``base_depth`` levels below the root."""
    return percent_decode(
        regexp_replace(uri_col, rf"\A[^:]+:(?://[^/]*)?(?:/[^/]+){{{base_depth}}}/", "")
    )
