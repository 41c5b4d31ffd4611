"""Time windows: tumbling and sliding (by timestamp or integral epoch time),
gap-based sessions with a fixed or per-row gap, keyless windows and window contents.

Tumbling and sliding windows are plain grouped aggregates, so Spark combines them
map-side.  Sessions need each key's previous event, which the bucketed scan finds
without putting a hot key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.operators.scan import Running, bucket_of, bucket_width, running
from tidewater.operators.watermarks import window_start


def time_windows(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    size: str,
    aggs: list[Column],
    slide: str | None = None,
) -> DataFrame:
    """Aggregate per key and epoch-aligned ``[start, start + size)`` timestamp window
    (sliding every ``slide`` when given); adds ``window_start`` and ``window_end``."""
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in (*keys, "_w")]
    return out.select(
        *keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), *rest
    )


def epoch_windows(df: DataFrame, keys: list[str], ts: str, size: int, aggs: list[Column], with_end: bool = True) -> DataFrame:
    """Aggregate per key and ``[floor(ts/size)*size, +size)`` window of an integral time."""
    out = df.groupBy(*keys, window_start(ts, size).alias("window_start")).agg(*aggs)
    if with_end:
        cols = out.columns
        out = out.withColumn("window_end", F.col("window_start") + F.lit(size)).select(
            *keys, "window_start", "window_end", *[c for c in cols if c not in (*keys, "window_start")]
        )
    return out


def sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: list[str],
    gap_seconds: Column | int,
    width: int | None = None,
) -> DataFrame:
    """Gap sessions per key on a timestamp column.

    Each event covers ``[t, t + gap)``; events whose ranges overlap or touch merge,
    so a new session starts when an event is more than ``gap`` after the previous
    one of the key.  ``gap_seconds`` may be a column, constant per key.  Returns
    (key, session_start, session_end, n).
    """
    gap = F.lit(gap_seconds) if isinstance(gap_seconds, int) else gap_seconds
    base = df.select(key, time_col, *tiebreak, F.unix_micros(F.col(time_col)).alias("_us"), gap.cast("bigint").alias("_gap"))
    width = width or bucket_width(base, "_us")
    order = ["_us", *tiebreak]
    step1 = running(base, [key], order, [Running("_prev", "prev", F.col("_us"))], bucket_of("_us", width))
    starts = step1.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > F.col("_gap") * 1_000_000), F.col("_us"))
    )
    step2 = running(starts, [key], order, [Running("_session", "last", F.col("_start"))], bucket_of("_us", width))
    return step2.groupBy(key, "_session").agg(
        F.max(F.col("_us") + F.col("_gap") * 1_000_000).alias("_end"), F.count(F.lit(1)).alias("n")
    ).select(
        key,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "n",
    )


def window_contents(df: DataFrame, keys: list[str], ts: str, size: int, seq: str, value: str) -> DataFrame:
    """Per key and epoch window of an integral time: the window's ``seq`` values
    ascending and their ``value`` in the same order (nulls kept).  The lists are
    bounded by what one key produces in one window."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))))
    out = df.groupBy(*keys, window_start(ts, size).alias("window_start")).agg(ordered.alias("_rows"))
    return out.select(
        *keys,
        "window_start",
        (F.col("window_start") + F.lit(size)).alias("window_end"),
        F.col("_rows.s").alias(f"{seq}s"),
        F.col("_rows.v").alias(f"{value}s"),
    )
