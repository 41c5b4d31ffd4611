"""Small tables from rows that the caller lists in code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType


def numbered_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str, number: str = "seq") -> DataFrame:
    """The rows with their place in the list, from 1, as first column.

    They pass through the driver, so this is for lookup tables and rules, not for data."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if number in fields.names:
        raise ValueError(f"the rows have a column {number!r} of their own; name another one for their number")
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, start=1)], StructType([StructField(number, IntegerType(), False), *fields]))
