"""Replaying a table as a file stream, in arrival order.

A captured table is cut into consecutive arrival-order ranges ("chunks").  Each
chunk is appended to the stream's source folder with the table's own write
parallelism, and the streaming query is run until it has consumed what is there
(an ``availableNow`` trigger) before the next chunk is staged.  Every micro-batch
therefore holds rows of one chunk only, so batches follow arrival order whatever
the order of files inside a chunk, and every chunk after the first is read by a
query restarted from its checkpoint, which records the files already consumed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROWS_PER_CHUNK = 20_000_000
MIN_CHUNKS = 3


def chunk_bounds(df: DataFrame, order_col: str, n_chunks: int | None = None) -> list[tuple[int, int]]:
    """Half-open ``[lo, hi)`` ranges of the order column of equal width.

    By default as many as keep a chunk near :data:`ROWS_PER_CHUNK` rows, and at least
    :data:`MIN_CHUNKS`."""
    row = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["lo"] is None:
        return []
    n_chunks = n_chunks or max(MIN_CHUNKS, math.ceil(row["n"] / ROWS_PER_CHUNK))
    lo, hi = int(row["lo"]), int(row["hi"]) + 1
    step = max(1, math.ceil((hi - lo) / n_chunks))
    return [(a, min(a + step, hi)) for a in range(lo, hi, step)]


def stage_chunk(df: DataFrame, order_col: str, folder: str, lo: int, hi: int) -> None:
    """Append the rows with ``lo <= order_col < hi`` to the source folder."""
    df.where((F.col(order_col) >= lo) & (F.col(order_col) < hi)).write.mode("append").parquet(folder)


def read_replay(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of a staged folder, oldest file first; by default one batch
    takes every file present, i.e. the chunk just staged."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(df: DataFrame, order_col: str, folder: str, start: Callable[[str], StreamingQuery], n_chunks: int | None = None) -> None:
    """Stage one chunk at a time and run ``start(source folder)`` over it, stopping the
    query and restarting it from the same checkpoint between chunks."""
    source = f"{folder}/source"
    for lo, hi in chunk_bounds(df, order_col, n_chunks):
        stage_chunk(df, order_col, source, lo, hi)
        query = start(source)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
