"""Windows, sessions, lateness, timers and control tagging on small hand-made rows."""

from __future__ import annotations

import random
import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import control as C
from tidewater.operators import timers as T
from tidewater.operators import watermarks as W
from tidewater.operators import windows as WN


def _ts(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 5, 6, 8, 0, 0) + dt.timedelta(seconds=seconds)


def test_tumbling_and_sliding(spark):
    df = spark.createDataFrame([(_ts(0),), (_ts(4),), (_ts(5),)], "t timestamp")
    tum = WN.time_windows(df, [], "t", "5 seconds", [F.count(F.lit(1)).alias("n")]).orderBy("window_start").collect()
    assert [r["n"] for r in tum] == [2, 1]
    two = spark.createDataFrame([(_ts(4),), (_ts(5),)], "t timestamp")
    sl = WN.time_windows(two, [], "t", "5 seconds", [F.count(F.lit(1)).alias("n")], slide="2 seconds").orderBy("window_start").collect()
    # 4 lies in three windows, 5 in two of them
    assert [r["n"] for r in sl] == [1, 2, 2]


def test_sessions_touching_ranges_merge(spark):
    df = spark.createDataFrame([("abc", _ts(0), 1), ("abc", _ts(3), 2), ("abc", _ts(7), 3)], "w string, t timestamp, i long")
    out = WN.sessions(df, "w", "t", ["i"], 3, width=1).orderBy("session_start").collect()
    assert [(r["session_start"], r["session_end"], r["n"]) for r in out] == [(_ts(0), _ts(6), 2), (_ts(7), _ts(10), 1)]
    dyn = WN.sessions(df, "w", "t", ["i"], F.char_length("w")).orderBy("session_start").collect()
    assert [r["n"] for r in dyn] == [2, 1]


def test_lateness_firings(spark):
    times = [1, 4, 8, 2, 11, 3]
    df = spark.createDataFrame([(i + 1, "k", t) for i, t in enumerate(times)], "seq long, id string, ts long")
    c = W.classify_lateness(df, "seq", "ts", 5, 3, 3, width=1)
    status = {r["seq"]: r["status"] for r in c.collect()}
    assert status == {1: W.ON_TIME, 2: W.ON_TIME, 3: W.ON_TIME, 4: W.LATE_ACCEPTED, 5: W.ON_TIME, 6: W.TOO_LATE}
    firings, still_open = W.fire_windows(c.withColumn("vc", F.lit(1)), 11)
    rows = firings.unionByName(W.at_end(still_open)).groupBy("window_start").agg(F.count("*").alias("fires"), F.max("n").alias("n"))
    f = {r["window_start"]: (r["fires"], r["n"]) for r in rows.collect()}
    assert f == {0: (2, 3), 5: (1, 1), 10: (1, 1)}


def test_cancellable_deadlines(spark):
    df = spark.createDataFrame([(1, "k", 1, 10), (2, "k", 2, 11), (3, "k", 2, 30)], "seq long, id string, ts long, vc int")
    out = T.cancellable_deadlines(df, "id", "ts", "seq", F.col("vc") > 10, F.col("vc") <= 10, 5).collect()
    assert [(r["deadline"], r["n_setters"]) for r in out] == [(7, 2)]
    cancel = spark.createDataFrame([(1, "k", 1, 11), (2, "k", 3, 5)], "seq long, id string, ts long, vc int")
    assert T.cancellable_deadlines(cancel, "id", "ts", "seq", F.col("vc") > 10, F.col("vc") <= 10, 5).count() == 0


def test_no_fall_alerts(spark):
    rows = [(1, 10), (3, 20), (4, 15), (6, 15), (8, 30), (10, 5)]
    df = spark.createDataFrame([(i + 1, "k", t, v) for i, (t, v) in enumerate(rows)], "seq long, id string, ts long, vc int")
    out = sorted((r["alert_time"], r["arm_seq"]) for r in T.no_fall_alerts(df, "id", "ts", "seq", "vc", 5, width=2).collect())
    assert out == [(9, 3), (15, 6)]


def test_long_rise_chains_through_many_alerts(spark):
    # a level that never falls: timers chain every 5 s over the readings' seconds
    rows = [(i + 1, "k", t, t) for i, t in enumerate([0, 1, 2, 5, 6, 11, 12, 13, 30, 31, 36])]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    out = sorted(r["alert_time"] for r in T.no_fall_alerts(df, "id", "ts", "seq", "vc", 5, width=3).collect())
    assert out == [5, 10, 16, 35, 41]


def test_control_tagging(spark):
    kinds = ["d", "c1", "d", "c2", "d", "cx", "d"]
    data = spark.createDataFrame([(i, _ts(i)) for i, k in enumerate(kinds) if k == "d"], "seq long, t timestamp")
    control = spark.createDataFrame([(i, _ts(i), k[1]) for i, k in enumerate(kinds) if k != "d"], "update_id long, t timestamp, value string")
    out = C.latest_control(data, control, "t", "seq", "update_id", ["value"], width=2).orderBy("seq").collect()
    assert [r["value"] for r in out] == [None, "1", "2", "x"]


def test_no_fall_alerts_match_a_sequential_walk(spark):
    rnd = random.Random(3)
    rows = [(i, f"k{rnd.randint(0, 2)}", rnd.randint(0, 300), rnd.choice([None, 1, 2, 2, 2, 3])) for i in range(1, 400)]
    expected = []
    for key in ("k0", "k1", "k2"):
        deadline = armed_by = last = None
        for seq, _, ts, vc in sorted((r for r in rows if r[1] == key and r[3] is not None), key=lambda r: (r[2], r[0])):
            if deadline is not None and deadline <= ts:
                expected.append((key, deadline, armed_by))
                deadline = None
            if deadline is None or vc < last:
                deadline, armed_by = ts + 5, seq
            last = vc
        expected.append((key, deadline, armed_by))
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    for width in (None, 20):
        out = T.no_fall_alerts(df, "id", "ts", "seq", "vc", 5, width=width)
        assert sorted(map(tuple, out.collect())) == sorted(expected)
    # readings are ordered once and their seconds moved twice, however long a level rises
    plan = T.no_fall_alerts(df, "id", "ts", "seq", "vc", 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and "Join" not in plan


def test_arrival_timers_are_dealt_to_more_tasks_as_rows_grow(spark, monkeypatch):
    monkeypatch.setattr(T, "ROWS_PER_TASK", 10)
    df = spark.range(1000).selectExpr("concat('k', id div 500) AS id", "timestamp_seconds(id div 2) AS t", "id % 4 AS v")
    out = T.processing_time_alerts(df, "id", "t", F.col("v") > 0, 5)
    assert out.select(F.spark_partition_id()).distinct().count() > 50
    assert out.count() == 500 and out.agg(F.sum("n_rows")).first()[0] == 750
