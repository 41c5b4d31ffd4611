"""Text files as numbered lines.

Spark cuts large files into splits and reads them side by side, so a line doesn't know how
many come before it.  Rows of one split have consecutive ids, though.  A table with one row
per split says how many lines the splits before it hold, and texts stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.window import WindowSpec


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder: (file, line_no, position, text).

    ``line_no`` counts from 1 in each file, ``position`` from 1 over all files by name.  Lines
    end at a newline only; all other characters, trailing blanks too, stay as they are.  Empty
    lines are rows; an empty file has none."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"),
    )
    splits = lines.groupBy("file", "start").agg(F.min("row").alias("first"), F.count("*").alias("n"))

    def earlier(by: WindowSpec) -> Column:
        return F.coalesce(F.sum("n").over(by.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    splits = splits.select(
        "file", "start", "first", earlier(Window.partitionBy("file").orderBy("start")).alias("in_file"), earlier(Window.orderBy("file", "start")).alias("in_all")
    )
    at = F.col("row") - F.col("first") + 1
    return lines.join(splits, ["file", "start"]).select("file", (at + F.col("in_file")).alias("line_no"), (at + F.col("in_all")).alias("position"), "text")
