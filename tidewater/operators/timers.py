"""Timed alerts: timers registered by rows, fired by processing or event time.

* :func:`processing_time_alerts`: each qualifying row registers a timer ``delay``
  after its arrival; timers of a key at the same instant fire once.
* :func:`cancellable_deadlines`: a row sets a deadline ``delay`` seconds of event
  time ahead; a cancelling row of the key strictly between cancels it.
* :func:`no_fall_alerts`: an alert when a key's value has not fallen for ``delay``
  seconds of event time, with timers re-armed by falls and after each alert.

The last one is a sequential chain per key ("the next timer is armed by the first
row at or after the previous deadline").  Only a key's seconds matter to it: each is
first reduced to one row, in parallel, and these rows are read in order of time.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidewater.operators.scan import Running, cut, running

ROWS_PER_TASK = 1 << 20


def processing_time_alerts(df: DataFrame, key: str, arrival: str, condition: Column, delay_seconds: int) -> DataFrame:
    """One row per (key, fire_time): timers registered by rows meeting ``condition``.

    Few timers coincide, so a task holds about as many as it has rows.  Rows are dealt to
    more tasks as the input grows, before any are grouped."""
    fire = F.col(arrival) + F.make_interval(secs=F.lit(delay_seconds))
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
    timers = df.where(condition).select(key, fire.alias("fire_time")).repartition(tasks, key, "fire_time")
    return timers.groupBy(key, "fire_time").agg(F.count(F.lit(1)).alias("n_rows"))


def cancellable_deadlines(
    df: DataFrame, key: str, ts: str, row_id: str, sets: Column, cancels: Column, delay: int
) -> DataFrame:
    """Deadlines ``ts + delay`` set by ``sets`` rows, cancelled when the key has a
    ``cancels`` row with ts strictly between the setting ts and the deadline.

    Event times are whole seconds, so the cancelling window is the ``delay - 1``
    seconds after the setter: setters are fanned out to those seconds and
    anti-joined with the distinct (key, second) pairs that hold a cancelling row.
    ``row_id`` must be unique.  Returns (key, deadline, n_setters) for deadlines
    with an uncancelled setter."""
    setters = df.where(sets).select(key, ts, F.col(row_id).alias("_sid"))
    cancel_secs = df.where(cancels).select(key, F.col(ts).alias("_t")).distinct()
    probes = setters.select(key, "_sid", F.explode(F.sequence(F.col(ts) + 1, F.col(ts) + delay - 1)).alias("_t"))
    if delay <= 1:
        probes = probes.where(F.lit(False))
    cancelled = probes.join(cancel_secs, on=[key, "_t"], how="left_semi").select("_sid").distinct()
    alive = setters.join(cancelled, on="_sid", how="left_anti")
    return alive.groupBy(key, (F.col(ts) + delay).alias("deadline")).agg(F.count(F.lit(1)).alias("n_setters"))


def _fired(batches, delay: int):
    """Alerts from a key's seconds in order: (key, second, first row, last row with a fall or null)."""
    key = deadline = armed_by = schema = None
    for batch in batches:
        alerts = []
        for k, second, first, fall in zip(*(column.to_pylist() for column in batch.columns)):
            if deadline is not None and (k != key or deadline <= second):
                alerts.append((key, deadline, armed_by))
                deadline = None
            if fall is not None or deadline is None:
                deadline, armed_by = second + delay, first if fall is None else fall
            key = k
        schema = pa.schema([batch.schema.field(i).with_name(name) for i, name in enumerate(("key", "alert_time", "arm_seq"))])
        yield _alert_batch(alerts, schema)
    if deadline is not None:
        yield _alert_batch([(key, deadline, armed_by)], schema)


def _alert_batch(alerts: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*alerts) if alerts else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def no_fall_alerts(
    df: DataFrame,
    key: str,
    ts: str,
    seq: str,
    value: str,
    delay: int,
    width: int | None = None,
) -> DataFrame:
    """Alerts when a key's value has not fallen for ``delay`` seconds of event time.

    Per key, rows with a non-null value in (ts, seq) order.  A row is a fall when its
    value is below the previous row's.  A timer at ``ts + delay`` is armed by the
    first row, by every fall and by the first row after an alert fired; a fall
    strictly before the deadline cancels it (and re-arms), and end of input fires
    what is pending.  Returns (key, alert_time, arm_seq).

    Of the rows of one second only the first and the last fall can arm a timer that
    lasts.  So one task reads at most one row per second of a key, however many
    readings the key has, and keeps nothing but the pending timer."""
    rows = df.where(F.col(value).isNotNull()).select(key, ts, seq, value)
    prev = running(rows, [key], [ts, seq], [Running("_prev", "prev", F.col(value))], cut(rows, [key], ts, width))
    fall = F.when(F.col(value) < F.col("_prev"), F.col(seq))
    seconds = prev.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key, ts).agg(F.min(seq).alias("_first"), F.max(fall).alias("_fall"))
    in_order = seconds.repartition(key).sortWithinPartitions(key, ts)
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    alerts = in_order.mapInArrow(lambda batches: _fired(batches, delay), f"key {types[key]}, alert_time {types[ts]}, arm_seq {types[seq]}")
    return alerts.withColumnRenamed("key", key)
