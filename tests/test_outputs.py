"""Jobs with a second output: all rows are in one output each, and readers see whole loads only."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparison import rows_of_spark
from tidewater.operators.watermarks import TOO_LATE
from tidewater.plans import business, event_time, records, sequences
from tidewater.sources.outputs import last_load, read_output, read_outputs, tagged, write_together
from tidewater.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(data_root, request):
    return os.path.join(data_root, request.param)


def test_json_records(spark, data_dir, tmp_path):
    records.write_json_records(spark, data_dir, f"{tmp_path}")
    table = {r.record_id: r.value for r in read_table(spark, data_dir, "sensor_json").collect()}
    bad = rows_of_spark(read_output(spark, f"{tmp_path}", "quarantine", "record_id bigint, value string"))
    good = rows_of_spark(read_output(spark, f"{tmp_path}", "records", "record_id bigint, value string"))
    assert bad and all(table[i] == value for i, value in bad)
    assert sorted(r[0] for r in bad + good) == sorted(table)


def test_late_readings(spark, data_dir, tmp_path):
    event_time.write_judged_readings(spark, data_dir, f"{tmp_path}")
    late = read_output(spark, f"{tmp_path}", TOO_LATE, "seq bigint, id string, ts bigint, vc int, window_start bigint")
    assert rows_of_spark(late) == rows_of_spark(event_time.too_late_readings(spark, data_dir))
    every = read_outputs(spark, f"{tmp_path}", ["on_time", "late_accepted", TOO_LATE], "seq bigint")
    assert every.count() == read_table(spark, data_dir, "sensor_readings").count()


def test_timed_matches(spark, data_dir, tmp_path):
    sequences.write_timed_matches(spark, data_dir, f"{tmp_path}")
    matches = read_output(spark, f"{tmp_path}", "matches", "a_seq bigint, b_seq bigint, id string")
    assert rows_of_spark(matches) == rows_of_spark(sequences.low_then_high_within(spark, data_dir))


@pytest.mark.parametrize("judged,written", [(business.judged_orders, business.order_payment_status), (business.matched_receipts, business.payment_receipts)])
def test_statuses_survive_the_write(spark, data_dir, judged, written):
    want = judged(spark, data_dir)
    assert rows_of_spark(written(spark, data_dir).select(want.columns)) == rows_of_spark(want)


def test_only_complete_loads_are_read(spark, tmp_path):
    folder = f"{tmp_path}/job"
    rows = lambda n: tagged(numbers=spark.range(n), names=spark.range(1).select(F.lit(f"load of {n}").alias("name")))
    write_together(rows(3), folder, 0, mark=7)
    # a load that stopped before it was complete, and one that was repeated
    rows(50).write.partitionBy("output").parquet(f"{folder}/rows/attempt=stopped")
    write_together(rows(4), folder, 1)
    write_together(rows(4), folder, 1)
    assert read_output(spark, folder, "numbers", "id bigint").count() == 7
    assert rows_of_spark(read_output(spark, folder, "names", "name string")) == [("load of 3",), ("load of 4",)]
    assert last_load(spark, folder).load == 1
    first = last_load(spark, folder, before=1)
    assert (first.load, first.mark) == (0, 7)
    assert read_output(spark, folder, "numbers", "id bigint", first).count() == 3
    assert last_load(spark, folder, before=0) is None
