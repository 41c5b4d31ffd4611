"""Batch and streaming scans of the raw Parquet tables.

A table named ``name`` lives at ``<data_dir>/<name>.parquet``.  Reads use the explicit
schemas of :mod:`tidewater.schemas`, so Catalyst prunes columns and pushes filters into
the Parquet scan, and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one raw table."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
