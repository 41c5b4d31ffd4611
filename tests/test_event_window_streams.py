"""Windows over streams give the rows of one statement over everything, however batches are cut."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparison import assert_same, rows_of_spark
from tidewater.plans import event_time
from tidewater.schemas import SENSOR_READINGS
from tidewater.sources.outputs import read_output
from tidewater.streaming import event_windows as E


@pytest.mark.parametrize("n_chunks", [None, 1, 7])
def test_refirings_do_not_depend_on_batches(spark, data_root, n_chunks):
    data_dir = os.path.join(data_root, "odd")
    assert_same(E.streamed_refirings(spark, data_dir, n_chunks), data_dir, E.REFIRINGS_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_window_means(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(E.streamed_window_means(spark, data_dir, 4), data_dir, event_time.WATERMARKED_WINDOW_MEANS_SQL)


def test_each_batch_emits_what_has_closed(spark, tmp_path):
    # seq, id, ts, vc: the window [0, 5) closes at the reading of second 8, accepts seq 4 and refuses seq 6
    batches = [[(1, "a", 1, 10), (2, "a", 4, None)], [(3, "b", 8, 1), (4, "a", 2, 5)], [(5, "b", 11, 1), (6, "a", 3, 7), (7, "a", 9, 2)]]
    source, folder = f"{tmp_path}/source", f"{tmp_path}/job"
    seen = []
    for rows in batches:
        table = spark.createDataFrame(rows, "seq long, id string, ts long, vc int").withColumn("ingest_time", F.lit(None).cast("timestamp"))
        table.write.mode("append").parquet(source)
        E.window_stream(spark.readStream.schema(SENSOR_READINGS).parquet(source), folder).awaitTermination()
        seen.append(rows_of_spark(read_output(spark, folder, "firings", E.FIRINGS)))
    on_time, again = ("a", 0, 1, None, 2, 1, 10), ("a", 0, 2, 4, 3, 2, 15)
    assert seen == [[], [on_time, again], [on_time, again]]
    assert rows_of_spark(read_output(spark, folder, "late", E.LATE)) == [(6, "a", 3, 7, 0)]
    assert rows_of_spark(E.all_firings(spark, folder)) == sorted([on_time, again, ("b", 5, 1, None, 1, 1, 1), ("b", 10, 1, None, 1, 1, 1), ("a", 5, 1, None, 1, 1, 2)], key=repr)
