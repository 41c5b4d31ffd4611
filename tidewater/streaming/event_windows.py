"""Event-time windows over a stream, with a watermark that moves with every row.

The watermark is the highest event time so far, over all keys, less the tolerated disorder.
Spark moves its own watermark between micro-batches, so which rows count as late depends on
where batches end.  Here every row is judged by the rows before it: a batch scans its own
running maximum and goes on from the highest time of the batch before.  Results are the same
however the stream is cut, and the same as those of one batch over everything.

Windows that may still change are written with each batch, as are the highest time and all
outputs; a restarted or repeated batch goes on from the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.watermarks import TOO_LATE, at_end, classify_lateness, fire_windows
from tidewater.schemas import SENSOR_READINGS
from tidewater.session import job_folder
from tidewater.sources.outputs import last_load, read_output, tagged, write_together
from tidewater.sources.replay import read_replay, replay
from tidewater.sources.tables import read_table

SIZE = 5
DELAY = 3
LATENESS = 3

FIRINGS = "id string, window_start bigint, firing bigint, trigger_seq bigint, n bigint, n_values bigint, sum_vc bigint"
OPEN = "id string, window_start bigint, fired bigint, n bigint, n_values bigint, sum_vc bigint"
LATE = "seq bigint, id string, ts bigint, vc int, window_start bigint"


def window_stream(stream: DataFrame, folder: str, size: int = SIZE, delay: int = DELAY, lateness: int = LATENESS) -> StreamingQuery:
    """Fire windows over a stream of readings (seq, id, ts, vc) that arrives in order of ``seq``.

    Each batch writes its ``firings``, its ``late`` readings and the ``open`` windows together."""

    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = last_load(spark, folder, before=number)
        batch = batch.select("seq", "id", "ts", "vc").cache()
        highest = batch.agg(F.max("ts")).first()[0]
        earlier = before.mark if before else None
        highest = max((t for t in (highest, earlier) if t is not None), default=None)
        judged = classify_lateness(batch, "seq", "ts", size, delay, lateness, highest=earlier).cache()
        carried = read_output(spark, folder, "open", OPEN, before) if before else None
        firings, still_open = fire_windows(judged, highest, carried, size, delay, lateness)
        late = judged.where(F.col("status") == TOO_LATE).drop("status")
        write_together(tagged(firings=firings, open=still_open, late=late), folder, number, highest)
        judged.unpersist()
        batch.unpersist()

    return stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def _replayed(spark: SparkSession, data_dir: str, job: str, lateness: int, n_chunks: int | None) -> str:
    folder = job_folder(spark, job)
    start = lambda source: window_stream(read_replay(spark, source, SENSOR_READINGS), folder, lateness=lateness)
    replay(read_table(spark, data_dir, "sensor_readings"), "seq", folder, start, n_chunks)
    return folder


def all_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every firing of a stream whose input has ended."""
    last = last_load(spark, folder)
    return read_output(spark, folder, "firings", FIRINGS).unionByName(at_end(read_output(spark, folder, "open", OPEN, last)))


def streamed_window_means(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """Mean level per sensor and 5-second window, each window once, from a stream that is
    stopped and restarted; readings behind the 3-second watermark don't count."""
    firings = all_firings(spark, _replayed(spark, data_dir, "window_means", 0, n_chunks))
    mean = F.when(F.col("n_values") > 0, F.col("sum_vc") / F.col("n_values"))
    return firings.select("id", "window_start", F.col("n_values").alias("n"), mean.alias("avg_vc"))


def streamed_refirings(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """Each sensor's 5-second windows when they close and again, in full, for every late
    reading they still accept, from a stream that is stopped and restarted."""
    firings = all_firings(spark, _replayed(spark, data_dir, "refirings", LATENESS, n_chunks))
    return firings.select("id", "window_start", "firing", "trigger_seq", "n", "sum_vc")


REFIRINGS_SQL = """
WITH judged AS (
  SELECT seq, id, ts, vc, CAST(floor(ts / 5) * 5 AS BIGINT) AS window_start,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS watermark
  FROM sensor_readings),
accepted AS (
  SELECT *, CASE WHEN watermark >= window_start + 5 THEN seq END AS trigger_seq
  FROM judged WHERE watermark IS NULL OR watermark < window_start + 5 + 3),
steps AS (
  SELECT id, window_start, trigger_seq, count(*) AS n, sum(vc) AS sum_vc FROM accepted GROUP BY ALL)
SELECT id, window_start, row_number() OVER w AS firing, trigger_seq,
  CAST(sum(n) OVER w AS BIGINT) AS n, CAST(sum(sum_vc) OVER w AS BIGINT) AS sum_vc
FROM steps WINDOW w AS (PARTITION BY id, window_start ORDER BY trigger_seq NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""
