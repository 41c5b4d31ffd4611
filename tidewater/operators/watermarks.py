"""Event-time watermarks and late-data classification in arrival order.

A watermark after a row is the highest event time seen so far minus the tolerated
disorder.  Over all keys together that is a keyless running maximum in arrival
order, computed with the bucketed prefix scan (no single-partition window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewater.operators.scan import Running, running_by_seq

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def with_max_event_time(
    df: DataFrame, seq: str, event_time: str, out: str = "max_ts", inclusive: bool = True, width: int | None = None
) -> DataFrame:
    """Add the highest ``event_time`` among rows with ``seq`` up to this row
    (``inclusive``) or strictly before it (null for the first row)."""
    kind = "max" if inclusive else "max_before"
    return running_by_seq(df, [], seq, [Running(out, kind, F.col(event_time))], width)


def window_start(ts: Column | str, size: int) -> Column:
    """Start of the epoch-aligned ``[start, start + size)`` window of an integral time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.floor(ts / F.lit(size)) * F.lit(size)).cast("bigint")


def lateness_status(m: Column, window_end: Column, delay: int, lateness: int) -> Column:
    """``on_time`` when nothing came before (``m`` null) or the watermark ``m - delay``
    is still before the window end; ``too_late`` once it has passed the end plus the
    allowed lateness; ``late_accepted`` in between."""
    wm = m - F.lit(delay)
    return (
        F.when(m.isNull() | (wm < window_end), F.lit(ON_TIME))
        .when(wm >= window_end + F.lit(lateness), F.lit(TOO_LATE))
        .otherwise(F.lit(LATE_ACCEPTED))
    )


def classify_lateness(
    df: DataFrame,
    seq: str,
    ts: str,
    size: int,
    delay: int,
    lateness: int = 0,
    width: int | None = None,
    highest: int | None = None,
) -> DataFrame:
    """Add ``window_start`` and ``status`` for each row of an event-time windowing in
    arrival order, with a watermark over all keys.  ``highest`` is the highest event
    time of rows that came before this input."""
    out = with_max_event_time(df, seq, ts, "_m", inclusive=False, width=width)
    if highest is not None:
        out = out.withColumn("_m", F.greatest("_m", F.lit(highest)))
    ws = window_start(ts, size)
    return out.withColumn("window_start", ws).withColumn(
        "status", lateness_status(F.col("_m"), ws + F.lit(size), delay, lateness)
    ).drop("_m")


def fire_windows(judged: DataFrame, highest: int | None, open_windows: DataFrame | None = None, size: int = 5, delay: int = 3, lateness: int = 3) -> tuple[DataFrame, DataFrame]:
    """(firings, windows still open) after readings that ``classify_lateness`` has judged.

    A window fires once for all its on-time readings, when the watermark passes its end, and
    again in full for every late reading that it accepts.  ``highest`` is the highest event
    time so far and ``open_windows`` what the readings before left open.

    On-time readings are summed before the shuffle; only accepted late ones travel singly,
    so no task holds more of a window than arrived within ``lateness``."""
    kept = judged.where(F.col("status") != TOO_LATE)
    value = F.col("vc")
    steps = kept.select(
        "id", "window_start", F.when(F.col("status") != ON_TIME, F.col("seq")).alias("trigger_seq"), F.lit(0).cast("bigint").alias("fired"),
        F.lit(1).cast("bigint").alias("n"), value.isNotNull().cast("bigint").alias("n_values"), value.cast("bigint").alias("sum_vc"),
    )
    if open_windows is not None:
        steps = steps.unionByName(open_windows, allowMissingColumns=True)
    steps = steps.groupBy("id", "window_start", "trigger_seq").agg(F.max("fired").alias("fired"), *[F.sum(c).alias(c) for c in ("n", "n_values", "sum_vc")])

    in_order = Window.partitionBy("id", "window_start").orderBy(F.col("trigger_seq").asc_nulls_first())
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_time = F.max(F.when(F.col("trigger_seq").isNull(), F.greatest("fired", F.lit(1)))).over(so_far)
    steps = steps.select(
        "id", "window_start", "trigger_seq", "fired",
        (F.coalesce(on_time, F.lit(0)) + F.count("trigger_seq").over(so_far)).alias("firing"),
        *[F.sum(c).over(so_far).alias(c) for c in ("n", "n_values", "sum_vc")],
        F.lead(F.lit(True)).over(in_order).isNull().alias("latest"),
    )
    passed = F.lit(highest) - delay - size - F.col("window_start")
    fires = F.col("trigger_seq").isNotNull() | ((F.col("fired") == 0) & (passed >= 0))
    firings = steps.where(fires).drop("fired", "latest")
    still_open = steps.where(F.col("latest") & (passed < lateness)).withColumn("fired", F.when(passed >= 0, F.col("firing")).otherwise(F.lit(0)))
    return firings, still_open.select("id", "window_start", "fired", "n", "n_values", "sum_vc")


def at_end(open_windows: DataFrame) -> DataFrame:
    """The firings of windows that are still waiting when the input ends."""
    waiting = open_windows.where(F.col("fired") == 0)
    return waiting.select("id", "window_start", F.lit(1).cast("bigint").alias("firing"), F.lit(None).cast("bigint").alias("trigger_seq"), "n", "n_values", "sum_vc")
