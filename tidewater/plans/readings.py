"""Jobs over typed sensor readings: row transforms, de-duplication and rolling
aggregates per sensor in arrival (``seq``) order.

Each job takes the session and the folder holding the tables and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over the
raw tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import running as R
from tidewater.sources.tables import read_table


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


# --- row transforms -------------------------------------------------------------------------


def level_times_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading: the level times 10 as bigint (null stays null)."""
    return readings(spark, data_dir).select("seq", (F.col("vc").cast("bigint") * 10).alias("vc10"))


LEVEL_TIMES_TEN_SQL = "SELECT seq, CAST(vc AS BIGINT) * 10 AS vc10 FROM sensor_readings"


def even_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level is even; null levels are dropped."""
    return readings(spark, data_dir).where(F.col("vc") % 2 == 0).select("seq", "id", "ts", "vc")


EVEN_LEVELS_SQL = "SELECT seq, id, ts, vc FROM sensor_readings WHERE vc % 2 = 0"


def level_and_sensor_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero, one or two rows per reading: slot 0 holds an even level, slot 1 the
    sensor number (the ASCII digits after the id's last ``_``, if they fit bigint)."""
    r = readings(spark, data_dir)
    suffix = F.substring_index("id", "_", -1)
    number = F.when(F.col("id").contains("_") & suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("bigint"))
    items = F.array(
        F.struct(F.lit(0).alias("slot"), F.when(F.col("vc") % 2 == 0, F.col("vc").cast("bigint")).alias("value")),
        F.struct(F.lit(1).alias("slot"), number.alias("value")),
    )
    return (
        r.select("seq", F.explode(F.filter(items, lambda x: x["value"].isNotNull())).alias("e"))
        .select("seq", "e.slot", "e.value")
    )


LEVEL_AND_SENSOR_NUMBER_SQL = r"""
SELECT seq, 0 AS slot, CAST(vc AS BIGINT) AS value FROM sensor_readings WHERE vc % 2 = 0
UNION ALL
SELECT seq, 1 AS slot, TRY_CAST(regexp_extract(id, '_([0-9]+)$', 1) AS BIGINT) AS value
FROM sensor_readings
WHERE regexp_matches(id, '_[0-9]+$')
  AND TRY_CAST(regexp_extract(id, '_([0-9]+)$', 1) AS BIGINT) IS NOT NULL
"""


# --- de-duplication -------------------------------------------------------------------------


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop redelivered readings: one row per (id, ts, vc), the earliest by seq, with
    the number of copies."""
    return R.first_rows(readings(spark, data_dir), ["id", "ts", "vc"], "seq")


FIRST_ARRIVALS_SQL = """
SELECT seq, id, ts, vc, ingest_time, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts, vc ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY id, ts, vc) AS copies
  FROM sensor_readings) WHERE rn = 1
"""


# --- rolling aggregates ---------------------------------------------------------------------


def rolling_sum_first_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor, with the event time of the sensor's first reading."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    out = R.rolling_sum_first_fields(r, "id", "seq", "vc", "ts")
    return out.select("seq", "id", "first_ts", "sum_vc")


ROLLING_SUM_FIRST_TS_SQL = """
SELECT seq, id,
  first_value(ts) OVER (PARTITION BY id ORDER BY seq) AS first_ts,
  CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sum_vc
FROM sensor_readings
"""


def rolling_sum_current_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor, with the current reading's event time."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    return R.running_sum(r, "id", "seq", "vc").select("seq", "id", "ts", "sum_vc")


ROLLING_SUM_CURRENT_TS_SQL = """
SELECT seq, id, ts,
  CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sum_vc
FROM sensor_readings
"""


def all_sensors_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum over all sensors in arrival order (a keyless prefix scan)."""
    r = readings(spark, data_dir).select("seq", "vc")
    return R.running_sum(r, None, "seq", "vc", out="total").select("seq", "total")


ALL_SENSORS_RUNNING_SUM_SQL = """
SELECT seq, CAST(sum(vc) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM sensor_readings
"""


def running_total_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and running total only; 0 until a non-null level arrives."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    out = R.running_sum(r, "id", "seq", "vc", out="total")
    return out.select("seq", "id", F.coalesce("total", F.lit(0).cast("bigint")).alias("total"))


RUNNING_TOTAL_PER_SENSOR_SQL = """
SELECT seq, id,
  CAST(coalesce(sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), 0) AS BIGINT) AS total
FROM sensor_readings
"""


def running_mean_level(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return R.running_mean(r, "id", "seq", "vc").select("seq", "id", "n", "avg_vc")


RUNNING_MEAN_LEVEL_SQL = """
SELECT seq, id,
  count(vc) OVER w AS n,
  CASE WHEN count(vc) OVER w > 0 THEN CAST(sum(vc) OVER w AS DOUBLE) / count(vc) OVER w END AS avg_vc
FROM sensor_readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def running_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return R.running_distinct_count(r, "id", "seq", "vc").select("seq", "id", "n_distinct", "first_seen")


RUNNING_DISTINCT_LEVELS_SQL = """
WITH f AS (
  SELECT seq, id, vc,
    (vc IS NOT NULL AND seq = min(seq) OVER (PARTITION BY id, vc)) AS first_seen
  FROM sensor_readings)
SELECT seq, id,
  CAST(sum(CASE WHEN first_seen THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n_distinct,
  first_seen
FROM f
"""


def consecutive_above_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return R.both_above(r, "id", "seq", "vc", 10).select("seq", "id", "flag")


CONSECUTIVE_ABOVE_TEN_SQL = """
SELECT seq, id,
  coalesce(vc > 10 AND lag(vc) OVER (PARTITION BY id ORDER BY seq) > 10, false) AS flag
FROM sensor_readings
"""


def level_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level differs from the sensor's previous level by 10 or more."""
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return R.jumps(r, "id", "seq", "vc", 10).select("seq", "id", "vc", "prev_vc")


LEVEL_JUMPS_SQL = """
SELECT seq, id, vc, prev_vc FROM (
  SELECT seq, id, vc, coalesce(lag(vc) OVER (PARTITION BY id ORDER BY seq), 0) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
WHERE abs(vc - prev_vc) >= 10
"""


def running_top3_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir).select("seq", "id", "vc")
    return R.running_top_k(r, "id", "seq", "vc", 3).select("seq", "id", "top")


RUNNING_TOP3_LEVELS_SQL = """
SELECT seq, id,
  CAST(list_slice(list_reverse_sort(list_filter(
    list(vc) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING), lambda x: x IS NOT NULL)), 1, 3) AS INTEGER[]) AS top
FROM sensor_readings
"""


def top3_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir)
    return R.top_k_per_key(r, "id", "vc", 3).select("id", F.col("rank").cast("int"), "vc")


TOP3_LEVELS_SQL = """
SELECT id, CAST(rank AS INTEGER) AS rank, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rank
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rank <= 3
"""
