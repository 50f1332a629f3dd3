"""Accessors for MLlib sparse vectors that avoid UDFs."""

from pyspark.sql import Column
from pyspark.sql.functions import unwrap_udt


def vector_slots(vector: str) -> Column:
    """Return the indices of a sparse vector's active entries in ascending order."""
    return unwrap_udt(vector)["indices"]


def vector_values(vector: str) -> Column:
    """Return the values of a sparse vector's active entries."""
    return unwrap_udt(vector)["values"]
