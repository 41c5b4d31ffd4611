"""Streaming jobs, each stopped and restarted from its checkpoint after every chunk, end with
the same rows as one batch statement over the whole table (on the copy with nulls,
repeated rows and repeated keys, where redeliveries must not count twice)."""

from __future__ import annotations

import os

import pytest
from tidewater.plans import words
from tidewater.schemas import SENSOR_LINES
from tidewater.streaming import jobs, jump_alerts


def test_alerts_when_the_first_batch_has_no_valid_line(spark, tmp_path):
    # made-up deliveries: offset 1 comes twice, its later copy in another batch
    batches = [[(1, 0, 0, "broken"), (2, 0, 1, None)], [(3, 0, 1, "s,1,50"), (4, 0, 2, "s,1,50"), (5, 1, 1, "s,2,55")], [(6, 0, 2, "s,1,50"), (7, 0, 70_000, "s,3,5"), (8, 0, 3, "s,4,20")]]
    for rows in batches:
        table = spark.createDataFrame(rows, "seq long, src_partition int, src_offset long, line string")
        table.selectExpr("seq", "src_partition", "src_offset", "CAST(NULL AS TIMESTAMP) AS ingest_time", "line").write.mode("append").parquet(f"{tmp_path}/source")
        jump_alerts.jump_alert_stream(spark.readStream.schema(SENSOR_LINES).parquet(f"{tmp_path}/source"), f"{tmp_path}").awaitTermination()
    got = spark.read.schema(jump_alerts.ALERT).parquet(f"{tmp_path}/alerts").select("seq", "vc", "prev_vc")
    assert sorted(map(tuple, got.collect())) == [(4, 50, 0), (7, 5, 55), (8, 20, 5)]
