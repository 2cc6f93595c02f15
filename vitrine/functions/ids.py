"""Validation and cleanup expressions for UUIDs and ID arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def is_uuid(text: Column, any_case: bool = True) -> Column:
    """Check whether the text is a UUID in 8-4-4-4-12 hex format. Return false for null."""
    return coalesce(text.rlike(f"(?i){_UUID}" if any_case else _UUID), lit(False))


def drop_null_ids(ids: Column | str) -> Column:
    """Remove null elements from the array. A null array becomes an empty array."""
    return coalesce(array_compact(ids), array())
