"""Jobs with no SQL statement checked against plain sequential Python over the
same tables (smallest scale and the copy with nulls, repeated rows and keys)."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from tidewater.plans import business, records, stateful, surfaces

FOLDERS = ["sf0.001", "odd"]


def _table(data_root, folder, name) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_root, folder, f"{name}.parquet"))


def _rising_alerts_by_hand(readings: pd.DataFrame, delay: int = 5) -> list[tuple]:
    out = []
    rows = readings[readings["vc"].notna()].sort_values(["id", "ts", "seq"])
    for sensor, group in rows.groupby("id", sort=False):
        deadline = arm_seq = prev = None
        rearm = True
        for seq, ts, vc in zip(group["seq"], group["ts"], group["vc"]):
            if deadline is not None and ts >= deadline:
                out.append((sensor, int(deadline), int(seq_armed)))
                deadline, rearm = None, True
            fall = prev is not None and vc < prev
            if fall or rearm:
                deadline, seq_armed, rearm = ts + delay, seq, False
            prev = vc
        if deadline is not None:
            out.append((sensor, int(deadline), int(seq_armed)))
    return sorted(out)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rising_level_alerts(spark, data_root, folder):
    want = _rising_alerts_by_hand(_table(data_root, folder, "sensor_readings"))
    got = sorted(tuple(r) for r in stateful.rising_level_alerts(spark, os.path.join(data_root, folder)).collect())
    assert got == want


def _json_by_hand(row) -> tuple:
    def obj(text):
        if text is None:
            return None
        try:
            v = json.loads(text)
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    value, key = obj(row.value), obj(row.key)
    key_id = key.get("id") if key is not None and isinstance(key.get("id"), str) else None
    if value is None:
        return (row.record_id, row.src_partition, row.src_offset, key_id, None, None, None, False)
    vc = value.get("vc")
    vc = vc if isinstance(vc, int) and not isinstance(vc, bool) else None
    ts = value.get("ts")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) else None
    ident = value.get("id") if isinstance(value.get("id"), str) else None
    return (row.record_id, row.src_partition, row.src_offset, key_id, ident, ts, vc, True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_ingest(spark, data_root, folder):
    raw = _table(data_root, folder, "sensor_json")
    want = sorted(_json_by_hand(r) for r in raw.itertuples())
    got = sorted(tuple(r) for r in records.ingest_json_records(spark, os.path.join(data_root, folder)).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_visitors_within_bounds(spark, data_root, folder):
    ub = _table(data_root, folder, "user_behavior")
    pv = ub[(ub["behavior"] == "pv") & ub["ts"].notna() & ub["user_id"].notna()]
    exact = pv.assign(h=(pv["ts"] // 3600) * 3600).groupby("h")["user_id"].nunique()
    got = {int(r["hour_start"].timestamp()): r["uv_approx"] for r in business.hourly_visitors_sketch(spark, os.path.join(data_root, folder)).collect()}
    assert set(got) == {int(h) for h in exact.index}
    for h, n in exact.items():
        if n < 100:
            assert got[int(h)] == n
        else:
            assert abs(got[int(h)] - n) <= 0.05 * n


@pytest.mark.parametrize("job", [surfaces.readings_by_sensor, surfaces.readings_round_robin, surfaces.readings_random_spread])
def test_redistribution_keeps_every_row(spark, data_root, job):
    data_dir = os.path.join(data_root, "odd")
    readings = _table(data_root, "odd", "sensor_readings")
    out = job(spark, data_dir).toPandas()
    assert sorted(out["seq"]) == sorted(readings["seq"])
    if job is surfaces.readings_by_sensor:
        # one partition per sensor
        assert out.groupby("id", dropna=False)[out.columns[-1]].nunique().max() == 1


def test_hand_alerts_follow_the_rules():
    # a small made-up trace: rise, fall before the deadline, fire at end of input
    df = pd.DataFrame({"seq": [1, 2, 3, 4], "id": ["a"] * 4, "ts": [0, 3, 4, 12], "vc": [5, 6, 2, 9]})
    assert _rising_alerts_by_hand(df) == [("a", 9, 3), ("a", 17, 4)]
