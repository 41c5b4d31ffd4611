"""User logic per key with state and timers, over a stream that arrives in order of time.

Spark fires timers between batches, when its watermark passes them.  Between two rows of one
batch a timer must go off as well, or results would depend on where batches end.  So the
logic of a key is stepped through its rows by time, and every timer that is due before the
next row fires first.  What is still pending after the last row is kept with the state, and
the earliest one is left with Spark, which wakes the key even if it never sends again.

Batches must follow each other in time; within a batch rows may come in any order.  State
and timers live in the checkpoint and survive a restart.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from tidewater.schemas import SENSOR_READINGS
from tidewater.session import job_folder, rocksdb_state
from tidewater.sources.replay import read_replay, replay
from tidewater.sources.tables import read_table

SECOND = 1_000_000
STATE = "kept"


class Timers:
    """The timers of one key, in microseconds."""

    def __init__(self, pending: Iterable[int] = ()):
        self.pending = sorted(pending)

    def set(self, at: int) -> None:
        if at not in self.pending:
            bisect.insort(self.pending, at)

    def delete(self, at: int) -> None:
        if at in self.pending:
            self.pending.remove(at)


class Logic(Protocol):
    """What to do with the rows and timers of a key.

    Both methods return the new state and the rows to emit, without the key."""

    #: columns of the state, as DDL, and its values before the first row
    state: str
    start: tuple
    #: columns to emit after the key, as DDL
    output: str

    def on_row(self, state: tuple, time: int, row: tuple, timers: Timers) -> tuple[tuple, list[tuple]]: ...

    def on_timer(self, state: tuple, time: int, timers: Timers) -> tuple[tuple, list[tuple]]: ...


def fire_due(logic: Logic, state: tuple, timers: Timers, now: int | None) -> tuple[tuple, list[tuple]]:
    """Fire all timers up to ``now``, or all if that is null, with those they set in turn."""
    out = []
    while timers.pending and (now is None or timers.pending[0] <= now):
        state, rows = logic.on_timer(state, timers.pending.pop(0), timers)
        out += rows
    return state, out


class _Stepper(StatefulProcessor):
    def __init__(self, logic: Logic, columns: list[str]):
        self.logic, self.columns = logic, columns

    def init(self, handle) -> None:
        self.handle = handle
        self.kept = handle.getValueState(STATE, _kept(self.logic))

    def _load(self) -> tuple[tuple, Timers, int | None]:
        if not self.kept.exists():
            return self.logic.start, Timers(), None
        *state, pending, alarm = self.kept.get()
        return tuple(state), Timers(pending), alarm

    def _save(self, state: tuple, timers: Timers, alarm: int | None) -> None:
        # Spark counts in milliseconds: never wake before the timer is due
        earliest = -(-timers.pending[0] // 1000) if timers.pending else None
        if alarm != earliest:
            if alarm is not None:
                self.handle.deleteTimer(alarm)
            if earliest is not None:
                self.handle.registerTimer(earliest)
        self.kept.update((*state, timers.pending, earliest))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        state, timers, alarm = self._load()
        table = pd.concat(list(rows), ignore_index=True)
        columns = [table[c].tolist() for c in table.columns[3:-1]]
        times, out = table["step_time"].tolist(), []
        for i in np.lexsort((table["step_order"], table["step_time"])):
            state, fired = fire_due(self.logic, state, timers, times[i])
            state, emitted = self.logic.on_row(state, times[i], tuple(c[i] for c in columns), timers)
            out += fired + emitted
        self._save(state, timers, alarm)
        yield emitted_table(key, out, self.columns)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        state, timers, _ = self._load()
        state, out = fire_due(self.logic, state, timers, timerValues.getCurrentWatermarkInMs() * 1000)
        self._save(state, timers, None)
        yield emitted_table(key, out, self.columns)

    def close(self) -> None:
        pass


def emitted_table(key: tuple, out: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame([(*key, *row) for row in out], columns=columns, dtype=object)


def _kept(logic: Logic) -> str:
    return f"{logic.state}, timers array<bigint>, alarm bigint"


def step_through(stream: DataFrame, key: str, time: str, order: str, columns: list[str], logic: Logic) -> DataFrame:
    """What ``logic`` emits for the rows of each key, by ``time`` and then ``order``.

    ``time`` is a timestamp and ``order`` a number that tells rows of one time apart.  Rows
    carry only ``columns`` to the logic.  A task holds the rows of one key and batch."""
    kind = stream.schema[key].dataType.simpleString()
    output = f"`{key}` {kind}, {logic.output}"
    rows = stream.withWatermark(time, "0 seconds").select(
        F.col(key).alias("step_key"), F.unix_micros(time).alias("step_time"), F.col(order).alias("step_order"), *columns, F.col(time)
    )
    stepper = _Stepper(logic, StructType.fromDDL(output).names)
    return rows.groupBy("step_key").transformWithStateInPandas(stepper, output, "append", "eventTime")


def pending_at_end(spark: SparkSession, checkpoint: str, key: str, logic: Logic, until: int | None = None) -> DataFrame:
    """What the timers emit that are still pending when the input ends: those due up to
    ``until``, or all.  Reads the state from the checkpoint of a stopped query."""
    kept = spark.read.format("statestore").option("stateVarName", STATE).load(checkpoint)
    kind = kept.schema["key"].dataType[0].dataType.simpleString()
    output = f"`{key}` {kind}, {logic.output}"
    names = StructType.fromDDL(output).names
    waiting = kept.select(F.col("key.step_key").alias("step_key"), "value.*").drop("alarm").where(F.size("timers") > 0)

    def fire(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in tables:
            for group, *state, timers in table.astype(object).itertuples(index=False, name=None):
                _, out = fire_due(logic, tuple(state), Timers(timers), until)
                yield emitted_table((group,), out, names)

    return waiting.mapInPandas(fire, output)


def timed_stream(stream: DataFrame, folder: str, key: str, time: str, order: str, columns: list[str], logic: Logic) -> StreamingQuery:
    """Write what ``logic`` emits to ``<folder>/out``, exactly once."""
    out = step_through(stream, key, time, order, columns, logic)
    with rocksdb_state(stream.sparkSession):
        return out.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


# --- levels that don't fall -------------------------------------------------------------------


class NoFall:
    """Alert when a level has not fallen for some seconds.

    The first reading, every fall and the first reading after an alert start the wait anew."""

    state, start = "level int, armed_by bigint", (None, None)
    output = "alert_time bigint, arm_seq bigint"

    def __init__(self, seconds: int):
        self.wait = seconds * SECOND

    def on_row(self, state, time, row, timers):
        (level, armed_by), (vc, seq) = state, row
        if level is not None and vc < level:
            timers.pending.clear()
        if not timers.pending:
            timers.set(time + self.wait)
            armed_by = seq
        return (vc, armed_by), []

    def on_timer(self, state, time, timers):
        return state, [(time // SECOND, state[1])]


def streamed_rising_alerts(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """Alerts when a sensor's level has not fallen for 5 seconds of event time, from timers
    that each fall puts off; the stream is stopped and restarted."""
    folder, logic = job_folder(spark, "rising_alerts"), NoFall(5)

    def start(source: str) -> StreamingQuery:
        stream = read_replay(spark, source, SENSOR_READINGS).where("vc IS NOT NULL").withColumn("event_time", F.timestamp_seconds("ts"))
        return timed_stream(stream, folder, "id", "event_time", "seq", ["vc", "seq"], logic)

    replay(read_table(spark, data_dir, "sensor_readings"), "ts", folder, start, n_chunks)
    return spark.read.parquet(f"{folder}/out").unionByName(pending_at_end(spark, f"{folder}/checkpoint", "id", logic))


# --- silent sensors ---------------------------------------------------------------------------


class Silence:
    """Alert when nothing has come for longer than some seconds, and report when it is back."""

    state, start = "last_seen bigint, silent boolean", (None, False)
    output = "last_seen bigint, back_time bigint"

    def __init__(self, seconds: int):
        self.wait = seconds * SECOND

    def on_row(self, state, time, row, timers):
        last_seen, silent = state
        timers.pending.clear()
        timers.set(time + self.wait + 1)
        return (time, False), [(last_seen, time)] if silent else []

    def on_timer(self, state, time, timers):
        return (state[0], True), [(state[0], None)]


def streamed_silences(spark: SparkSession, data_dir: str, seconds: int = 20, n_chunks: int | None = None) -> DataFrame:
    """Every time that a sensor sent nothing for 20 seconds, and when it came back.

    The alert goes out when the timer expires; the return follows as a second row, and both
    are merged here."""
    folder, logic = job_folder(spark, "silences"), Silence(seconds)
    arrivals = read_table(spark, data_dir, "sensor_readings").withColumn("arrival", F.unix_micros("ingest_time"))

    def start(source: str) -> StreamingQuery:
        return timed_stream(read_replay(spark, source, arrivals.schema), folder, "id", "ingest_time", "seq", [], logic)

    replay(arrivals, "arrival", folder, start, n_chunks)
    latest = arrivals.agg(F.max("arrival")).first()[0]
    events = spark.read.parquet(f"{folder}/out").unionByName(pending_at_end(spark, f"{folder}/checkpoint", "id", logic, latest))
    silences = events.groupBy("id", "last_seen").agg(F.max("back_time").alias("back_time"))
    alert = F.col("last_seen") + seconds * SECOND
    return silences.select("id", F.timestamp_micros("last_seen").alias("last_seen"), F.timestamp_micros(alert).alias("alert_time"), F.timestamp_micros("back_time").alias("back_time"))


SILENCES_SQL = """
SELECT id, ingest_time AS last_seen, ingest_time + INTERVAL 20 SECOND AS alert_time, back_time
FROM (SELECT id, ingest_time, lead(ingest_time) OVER (PARTITION BY id ORDER BY ingest_time) AS back_time,
        max(ingest_time) OVER () AS latest
      FROM (SELECT DISTINCT id, ingest_time FROM sensor_readings))
WHERE coalesce(back_time, latest) > ingest_time + INTERVAL 20 SECOND
"""
