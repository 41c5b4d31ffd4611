"""Several outputs of one job, written in one pass and complete together.

A job often has a second output beside its main one: rejected lines, late rows, orders that
timed out.  Here all rows go through one write, parted by their ``output`` column, into a
folder of that attempt.  A small row in the ``complete`` table then names the attempt, so
readers see all outputs of a load or none.  A load that is repeated after a failure gets a
new attempt; readers take one attempt of each load, and nothing is ever overwritten.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.types import StructType

_COMPLETE = "load bigint, attempt string, mark bigint"


class Load(NamedTuple):
    """A finished load and the number that was kept with it."""

    load: int
    attempt: str
    mark: int | None


def tagged(**outputs: DataFrame) -> DataFrame:
    """One DataFrame of all outputs by name; columns that an output lacks are null."""
    named = [df.withColumn("output", F.lit(name)) for name, df in outputs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def write_together(rows: DataFrame, folder: str, load: int = 0, mark: int | None = None) -> None:
    """Write the rows of every ``output`` and mark the load complete, with a number to remember."""
    attempt = uuid.uuid4().hex
    rows.write.partitionBy("output").parquet(f"{folder}/rows/attempt={attempt}")
    rows.sparkSession.createDataFrame([Row(load, attempt, mark)], _COMPLETE).coalesce(1).write.mode("append").parquet(f"{folder}/complete")


def _complete(spark: SparkSession, folder: str) -> DataFrame:
    loads = spark.read.schema(_COMPLETE).parquet(f"{folder}/complete")
    return loads.groupBy("load").agg(F.max(F.struct("attempt", "mark")).alias("last")).select("load", "last.*")


def last_load(spark: SparkSession, folder: str, before: int | None = None) -> Load | None:
    """The latest complete load, or the latest one before a number; null if there is none.

    The first load has number 0."""
    if before == 0:
        return None
    loads = _complete(spark, folder)
    found = loads.where(F.col("load") < before if before is not None else F.lit(True)).orderBy(F.desc("load")).first()
    return Load(*found) if found else None


def read_outputs(spark: SparkSession, folder: str, names: list[str], schema: str, load: Load | None = None) -> DataFrame:
    """Rows of some outputs with their name as ``output``, of all complete loads or of one."""
    columns = StructType.fromDDL(schema).names
    rows = spark.read.schema(f"{schema}, attempt string, output string").parquet(f"{folder}/rows").where(F.col("output").isin(names))
    if load is not None:
        rows = rows.where(F.col("attempt") == load.attempt)
    else:
        rows = rows.join(_complete(spark, folder), "attempt", "left_semi")
    return rows.select(*columns, "output")


def read_output(spark: SparkSession, folder: str, name: str, schema: str, load: Load | None = None) -> DataFrame:
    """Rows of one output, of all complete loads or of one."""
    return read_outputs(spark, folder, [name], schema, load).drop("output")
