"""Labelled output.  Jobs with several outputs use :mod:`tidewater.sources.outputs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def with_label(df: DataFrame, label: str | None = None) -> DataFrame:
    """All columns unchanged plus ``label`` (null when no label is given)."""
    return df.withColumn("label", F.lit(label).cast("string"))


def write_labelled(df: DataFrame, folder: str, label: str | None = None) -> DataFrame:
    """Write rows with their label as Parquet to ``folder`` and return what readers find there.

    A table needs a new folder.  A stream writes all rows there are and stops; called again, it
    adds those that came since, each exactly once, as its checkpoint stands beside its rows."""
    labelled, rows = with_label(df, label), f"{folder}/rows"
    if df.isStreaming:
        query = labelled.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start(rows)
        query.awaitTermination()
    else:
        labelled.write.parquet(rows)
    return df.sparkSession.read.schema(labelled.schema).parquet(rows)
