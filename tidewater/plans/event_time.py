"""Event-time and arrival-time window jobs over sensor readings: watermarks, late
data, tumbling windows, keyless windows and window contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import watermarks as W
from tidewater.operators import windows as WN
from tidewater.plans.readings import readings
from tidewater.session import job_folder
from tidewater.sources.outputs import read_output, read_outputs, write_together

WINDOW = 5
DELAY = 3
LATENESS = 3


def bounded_watermark(spark: SparkSession, data_dir: str, delay: int = DELAY) -> DataFrame:
    """Each reading with its event time and the watermark after it (epoch seconds)."""
    r = readings(spark, data_dir).select("seq", "ts")
    out = W.with_max_event_time(r, "seq", "ts", "_m")
    return out.select("seq", F.timestamp_seconds("ts").alias("event_time"), (F.col("_m") - delay).alias("watermark"))


BOUNDED_WATERMARK_SQL = """
SELECT seq, to_timestamp(ts) AS event_time, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) - 3 AS watermark
FROM sensor_readings
"""


def out_of_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose event time is below the highest earlier event time."""
    r = readings(spark, data_dir).select("seq", "ts")
    out = W.with_max_event_time(r, "seq", "ts", "_m", inclusive=False)
    return out.select("seq", "ts", F.coalesce(F.col("ts") < F.col("_m"), F.lit(False)).alias("out_of_order"))


OUT_OF_ORDER_FLAGS_SQL = """
SELECT seq, ts, coalesce(ts < max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS out_of_order
FROM sensor_readings
"""


def watermark_lag_ms(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Watermark in milliseconds after each reading and the reading's lag behind it."""
    r = readings(spark, data_dir).select("seq", (F.col("ts") * 1000).alias("ms"))
    out = W.with_max_event_time(r, "seq", "ms", "_m")
    wm = F.greatest(F.col("_m"), F.lit(0)) - delay_ms
    return out.select("seq", wm.alias("watermark_ms"), (wm - F.col("ms")).alias("lag_ms"))


WATERMARK_LAG_MS_SQL = """
SELECT seq, greatest(max(ts * 1000) OVER w, 0) - 3000 AS watermark_ms,
  greatest(max(ts * 1000) OVER w, 0) - 3000 - ts * 1000 AS lag_ms
FROM sensor_readings WINDOW w AS (ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def write_judged_readings(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write readings that are on time, late but accepted, and too late to an output each."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    judged = W.classify_lateness(r, "seq", "ts", WINDOW, DELAY, LATENESS)
    write_together(judged.withColumnRenamed("status", "output"), folder)


_JUDGED = "seq bigint, id string, ts bigint, vc int, window_start bigint"


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its 5 s window and status: on time, accepted late, too late.

    Each status is an output of its own, so late readings can be read by themselves."""
    folder = job_folder(spark, "late_data")
    write_judged_readings(spark, data_dir, folder)
    out = read_outputs(spark, folder, [W.ON_TIME, W.LATE_ACCEPTED, W.TOO_LATE], _JUDGED)
    return out.select("seq", "id", "ts", "window_start", F.col("output").alias("status"))


_CLASSIFIED_CTE = """
WITH c AS (
  SELECT seq, id, ts, vc, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings),
k AS (
  SELECT *, CASE WHEN m IS NULL OR m - 3 < window_start + 5 THEN 'on_time'
                 WHEN m - 3 >= window_start + 5 + 3 THEN 'too_late' ELSE 'late_accepted' END AS status
  FROM c)
"""

LATENESS_CLASSES_SQL = _CLASSIFIED_CTE + "SELECT seq, id, ts, window_start, status FROM k"


def lateness_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s window, how often it fired and what it held in the end.

    A window fires when the watermark passes its end and again, in full, for every late
    reading it accepts."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    judged = W.classify_lateness(r, "seq", "ts", WINDOW, DELAY, LATENESS)
    firings, still_open = W.fire_windows(judged, r.agg(F.max("ts")).first()[0], None, WINDOW, DELAY, LATENESS)
    firings, n_late = firings.unionByName(W.at_end(still_open)), F.count("trigger_seq")
    return firings.groupBy("id", "window_start").agg(
        (F.max("n") - n_late).alias("n_on_time"), n_late.alias("n_late"), F.count(F.lit(1)).alias("fires"), F.max("n").alias("n")
    )


LATENESS_FIRINGS_SQL = _CLASSIFIED_CTE + """
SELECT id, window_start, n_on_time, n_late,
  CASE WHEN n_on_time > 0 THEN n_late + 1 ELSE n_late END AS fires, n_on_time + n_late AS n
FROM (SELECT id, window_start, count(*) FILTER (WHERE status = 'on_time') AS n_on_time,
        count(*) FILTER (WHERE status = 'late_accepted') AS n_late
      FROM k WHERE status <> 'too_late' GROUP BY 1, 2)
"""


def too_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output: readings that arrive after their window's lateness passed."""
    folder = job_folder(spark, "late_readings")
    write_judged_readings(spark, data_dir, folder)
    return read_output(spark, folder, W.TOO_LATE, _JUDGED)


TOO_LATE_READINGS_SQL = _CLASSIFIED_CTE + "SELECT seq, id, ts, vc, window_start FROM k WHERE status = 'too_late'"


def watermarked_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor per 5 s event-time window, counting only rows that are
    not behind the 3 s watermark when they arrive."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    c = W.classify_lateness(r, "seq", "ts", WINDOW, DELAY, 0)
    counted = c.where(F.col("status") == W.ON_TIME)
    return counted.groupBy("id", "window_start").agg(
        F.count("vc").alias("n"), F.avg("vc").alias("avg_vc")
    )


WATERMARKED_WINDOW_MEANS_SQL = _CLASSIFIED_CTE + """
SELECT id, window_start, count(vc) AS n, avg(vc) AS avg_vc FROM k WHERE status = 'on_time' GROUP BY 1, 2
"""


def event_window_means(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Mean level per sensor per event-time window from a mergeable (sum, count)."""
    r = readings(spark, data_dir)
    out = WN.epoch_windows(
        r, ["id"], "ts", size, [F.count("vc").alias("n"), F.sum("vc").cast("bigint").alias("sum_vc")], with_end=False
    )
    return out.withColumn("avg_vc", F.when(F.col("n") > 0, F.col("sum_vc") / F.col("n")))


EVENT_WINDOW_MEANS_SQL = """
SELECT id, CAST(floor(ts / 15) * 15 AS BIGINT) AS window_start, count(vc) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc,
  CASE WHEN count(vc) > 0 THEN sum(vc) / count(vc) END AS avg_vc
FROM sensor_readings GROUP BY 1, 2
"""


def arrival_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 5 s arrival-time windows."""
    r = readings(spark, data_dir)
    return WN.time_windows(
        r, ["id"], "ingest_time", "5 seconds",
        [F.count(F.lit(1)).alias("n"), F.count("vc").alias("n_vc"), F.max("vc").alias("max_vc")],
    )


ARRIVAL_WINDOW_COUNTS_SQL = """
SELECT id, to_timestamp(floor(epoch_us(ingest_time) / 5000000) * 5) AS window_start,
  to_timestamp(floor(epoch_us(ingest_time) / 5000000) * 5 + 5) AS window_end,
  count(*) AS n, count(vc) AS n_vc, max(vc) AS max_vc
FROM sensor_readings GROUP BY 1, 2, 3
"""


def event_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sum per sensor per 5 s event-time window over the whole input."""
    r = readings(spark, data_dir)
    return WN.epoch_windows(r, ["id"], "ts", WINDOW, [F.count(F.lit(1)).alias("n"), F.sum("vc").cast("bigint").alias("sum_vc")])


EVENT_WINDOW_SUMS_SQL = """
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
  count(*) AS n, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM sensor_readings GROUP BY 1, 2, 3
"""


def all_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sensors together in 3 s arrival-time windows: rows and distinct sensors."""
    r = readings(spark, data_dir)
    return WN.time_windows(
        r, [], "ingest_time", "3 seconds", [F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("n_ids")]
    )


ALL_SENSOR_WINDOWS_SQL = """
SELECT to_timestamp(floor(epoch_us(ingest_time) / 3000000) * 3) AS window_start,
  to_timestamp(floor(epoch_us(ingest_time) / 3000000) * 3 + 3) AS window_end,
  count(*) AS n, count(DISTINCT id) AS n_ids
FROM sensor_readings GROUP BY 1, 2
"""


def readings_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's readings per 5 s event-time window, in arrival order."""
    return WN.window_contents(readings(spark, data_dir), ["id"], "ts", WINDOW, "seq", "vc")


READINGS_PER_WINDOW_SQL = """
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, CAST(floor(ts / 5) * 5 + 5 AS BIGINT) AS window_end,
  list(seq ORDER BY seq) AS seqs, list(vc ORDER BY seq) AS vcs
FROM sensor_readings GROUP BY 1, 2, 3
"""
