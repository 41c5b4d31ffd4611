"""Jobs that exercise the general-purpose surfaces on the raw tables: strict unions,
connect-and-map, redistribution, user functions, lookup tables listed in code, and the
labelled and topic sinks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import transforms as X
from tidewater.operators import udfs as U
from tidewater.operators.watermarks import window_start
from tidewater.plans.readings import readings
from tidewater.plans.words import word_lines
from tidewater.session import job_folder
from tidewater.sources.records import to_topic_records, topic_record_value
from tidewater.sources.sinks import write_labelled
from tidewater.sources.tables import read_table
from tidewater.sources.values import numbered_rows


def creates_and_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The create rows and the pay rows of the order log, unioned after a strict type check."""
    o = read_table(spark, data_dir, "order_log")
    return X.union_all(o.where(F.col("event_type") == "create"), o.where(F.col("event_type") == "pay"))


CREATES_AND_PAYS_SQL = "SELECT * FROM order_log WHERE event_type = 'create' UNION ALL SELECT * FROM order_log WHERE event_type = 'pay'"


def sensor_and_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and orders, each mapped by its own function to (source, label)."""
    return X.connect_map(
        readings(spark, data_dir),
        read_table(spark, data_dir, "order_log"),
        lambda r: r.select(F.lit("sensor").alias("source"), F.concat(F.lit("int:"), F.coalesce(F.col("vc").cast("string"), F.lit("null"))).alias("label")),
        lambda o: o.select(F.lit("order").alias("source"), F.concat(F.lit("long:"), F.col("order_id").cast("string")).alias("label")),
    )


SENSOR_AND_ORDER_LABELS_SQL = """
SELECT 'sensor' AS source, 'int:' || coalesce(CAST(vc AS VARCHAR), 'null') AS label FROM sensor_readings
UNION ALL SELECT 'order', 'long:' || CAST(order_id AS VARCHAR) FROM order_log
"""


def readings_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hash-partitioned by sensor, with the partition each landed in."""
    return X.with_partition(X.key_by(readings(spark, data_dir).select("seq", "id"), "id"))


def readings_round_robin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings dealt evenly to as many partitions as the session shuffles into."""
    return X.with_partition(X.rebalance(readings(spark, data_dir).select("seq", "id")))


def readings_random_spread(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Readings spread at random, the same way in every run with this seed."""
    return X.with_partition(X.random_shuffle(readings(spark, data_dir).select("seq", "id"), seed, ["seq"]))


# --- user functions ---------------------------------------------------------------------------


def level_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """vc cubed by a per-row function with per-task setup and teardown."""

    def setup():
        return {"rows": 0}

    def cube(state, batch: pd.DataFrame) -> pd.DataFrame:
        state["rows"] += len(batch)
        vc = batch["vc"].astype("Int64")
        return pd.DataFrame({"seq": batch["seq"], "cube": vc * vc * vc})

    def teardown(state):
        state.clear()

    return U.map_with_setup(readings(spark, data_dir).select("seq", "vc"), setup, cube, teardown, "seq long, cube long")


LEVEL_CUBES_SQL = "SELECT seq, CAST(vc AS BIGINT) * vc * vc AS cube FROM sensor_readings"


def level_band_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function per value: the level's band (low, mid, high or unknown)."""

    def band(vc):
        if vc is None:
            return "unknown"
        return "low" if vc < 20 else ("high" if vc >= 30 else "mid")

    f = U.vectorize(band, "string")
    return readings(spark, data_dir).select("seq", f(F.col("vc")).alias("band"))


LEVEL_BAND_BY_FUNCTION_SQL = """
SELECT seq, CASE WHEN vc IS NULL THEN 'unknown' WHEN vc < 20 THEN 'low' WHEN vc >= 30 THEN 'high' ELSE 'mid' END AS band FROM sensor_readings
"""


def words_with_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function yielding (position, word, characters) for each non-empty word of a line."""

    def words(text):
        for i, w in enumerate(text.rstrip(" ").split(" ") if text.rstrip(" ") else []):
            if w:
                yield (i, w, len(w))

    return U.flat_map(word_lines(spark, data_dir), words, ["text"], ["line_id"], "line_id long, pos int, word string, n_chars int")


WORDS_WITH_LENGTHS_SQL = r"""
WITH s AS (SELECT line_id, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM word_lines)
SELECT line_id, CAST(g.i - 1 AS INTEGER) AS pos, toks[g.i] AS word, CAST(length(toks[g.i]) AS INTEGER) AS n_chars
FROM s, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) g WHERE toks[g.i] <> ''
"""


class MeanLevel:
    """(sum, count) accumulator of non-null levels; the result is the mean or None."""

    def create(self):
        return (0, 0)

    def add(self, acc, value):
        return acc if value is None else (acc[0] + int(value), acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return acc[0] / acc[1] if acc[1] else None


def window_mean_by_aggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor and 15 s event-time window from a user aggregator."""
    r = readings(spark, data_dir).select("id", window_start("ts", 15).alias("window_start"), "vc")
    return U.aggregate_by(r, ["id", "window_start"], "vc", MeanLevel(), "avg_vc", "double")


WINDOW_MEAN_BY_AGGREGATOR_SQL = """
SELECT id, CAST(floor(ts / 15) * 15 AS BIGINT) AS window_start, avg(vc) AS avg_vc FROM sensor_readings GROUP BY 1, 2
"""


def window_range_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function over all rows of each sensor's 5 s event-time window: rows,
    the level spread (max - min) and the arrival seq of the first highest level."""

    def spread(key, cols):
        vc = cols["vc"].astype(float)
        ok = ~np.isnan(vc)
        if ok.any():
            levels, seqs = vc[ok], cols["seq"][ok]
            yield (key[0], int(key[1]), len(vc), int(levels.max() - levels.min()), int(seqs[int(np.argmax(levels))]))
        else:
            yield (key[0], int(key[1]), len(vc), None, None)

    r = readings(spark, data_dir).select("seq", "id", window_start("ts", 5).alias("window_start"), "vc")
    return U.per_group(
        r, ["id", "window_start"], spread, "id string, window_start long, n long, spread int, top_seq long", order=["seq"]
    )


WINDOW_RANGE_BY_FUNCTION_SQL = """
SELECT id, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start, count(*) AS n, max(vc) - min(vc) AS spread,
  arg_max(seq, (vc, -seq)) FILTER (WHERE vc IS NOT NULL) AS top_seq
FROM sensor_readings GROUP BY 1, 2
"""


# --- sources and sinks ------------------------------------------------------------------------

# Level bands: name, lower bound (inclusive), upper bound (exclusive).
LEVEL_BANDS = [("low", None, 20), ("mid", 20, 30), ("high", 30, None)]


def banded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged with a band from a small table listed in code, numbered in list order."""
    bands = numbered_rows(spark, LEVEL_BANDS, "band string, lo int, hi int", "band_no")
    r = readings(spark, data_dir).select("seq", "vc")
    cond = (F.col("lo").isNull() | (F.col("vc") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("vc") < F.col("hi")))
    # three literal rows: broadcasting them is bounded by construction
    return r.join(F.broadcast(bands), on=cond, how="left").select("seq", "band_no", "band")


BANDED_READINGS_SQL = """
SELECT seq, CASE WHEN vc IS NULL THEN NULL WHEN vc < 20 THEN 1 WHEN vc < 30 THEN 2 ELSE 3 END AS band_no,
  CASE WHEN vc IS NULL THEN NULL WHEN vc < 20 THEN 'low' WHEN vc < 30 THEN 'mid' ELSE 'high' END AS band
FROM sensor_readings
"""


def labelled_readings(spark: SparkSession, data_dir: str, label: str | None = "sensor") -> DataFrame:
    """Readings as they come back from a sink that adds a label to each."""
    folder = job_folder(spark, "labelled_readings")
    return write_labelled(readings(spark, data_dir), folder, label)


LABELLED_READINGS_SQL = "SELECT *, 'sensor' AS label FROM sensor_readings"


def readings_as_topic_records(spark: SparkSession, data_dir: str, topic: str = "sensor_out") -> DataFrame:
    r = readings(spark, data_dir)
    return to_topic_records(r, topic, topic_record_value(F.col("id"), F.col("ts"), F.col("vc")), "seq")


READINGS_AS_TOPIC_RECORDS_SQL = """
SELECT 'sensor_out' AS topic, CAST(NULL AS BLOB) AS key,
  encode(id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '')) AS value, seq AS record_id
FROM sensor_readings
"""
