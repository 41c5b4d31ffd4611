"""Timers fire at the same moments however the stream is cut into batches."""

from __future__ import annotations

import os

import pytest

from comparison import assert_same, rows_of_spark
from tidewater.plans import stateful
from tidewater.streaming import timers as T


@pytest.mark.parametrize("n_chunks", [1, 4])
def test_rising_alerts_equal_the_batch_job(spark, data_root, n_chunks):
    data_dir = os.path.join(data_root, "odd")
    want = stateful.rising_level_alerts(spark, data_dir)
    assert rows_of_spark(T.streamed_rising_alerts(spark, data_dir, n_chunks).select(want.columns)) == rows_of_spark(want)


@pytest.mark.parametrize("folder,n_chunks", [("sf0.001", 5), ("odd", 1), ("odd", 3)])
def test_silences(spark, data_root, folder, n_chunks):
    data_dir = os.path.join(data_root, folder)
    assert_same(T.streamed_silences(spark, data_dir, n_chunks=n_chunks), data_dir, T.SILENCES_SQL)


def test_timers_are_set_and_deleted():
    timers = T.Timers([30, 10])
    timers.set(20)
    timers.set(20)
    timers.delete(10)
    timers.delete(11)
    assert timers.pending == [20, 30]


def test_timers_may_set_timers():
    class Every(T.NoFall):
        def on_timer(self, state, time, timers):
            if time < 40:
                timers.set(time + 10)
            return state, [(time,)]

    timers = T.Timers([10])
    assert T.fire_due(Every(5), (None, None), timers, 25) == ((None, None), [(10,), (20,)])
    assert timers.pending == [30]
    assert T.fire_due(Every(5), (None, None), timers, None)[1] == [(30,), (40,)]
