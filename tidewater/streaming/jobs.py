"""Structured Streaming jobs with checkpoints that survive a stop and restart.

Each ``*_stream`` function starts a streaming query over a stream DataFrame and
returns it; each job function of (spark, data_dir) replays a captured table as a
stream chunk by chunk, stopping the query and restarting it from the same
checkpoint between chunks, and returns what the sink holds at the end.

Sinks are exactly-once: file sinks commit through their metadata log, and
``foreachBatch`` writers replace the batch's own partition (``batch_id``) with a
dynamic overwrite, so a replayed batch rewrites rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.text import tokens
from tidewater.schemas import SENSOR_LINES, SENSOR_READINGS, WORD_LINES
from tidewater.session import job_folder
from tidewater.sources.replay import read_replay, replay
from tidewater.sources.tables import read_table


# --- line stream ------------------------------------------------------------------------------


def lines_stream(stream: DataFrame, out: str, checkpoint: str):
    """Copy every delivered line to a file sink, exactly once."""
    return (
        stream.select("seq", "ingest_time", "line")
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def replayed_lines(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """All lines of the captured topic, read as a stream restarted after every chunk."""
    folder = job_folder(spark, "line_stream")
    table = read_table(spark, data_dir, "sensor_lines")
    start = lambda src: lines_stream(read_replay(spark, src, SENSOR_LINES), f"{folder}/out", f"{folder}/checkpoint")
    replay(table, "seq", folder, start, n_chunks)
    return spark.read.parquet(f"{folder}/out")


# --- streaming word count ---------------------------------------------------------------------


def word_count_stream(stream: DataFrame, out: str, checkpoint: str):
    """Running word totals; each micro-batch writes the words it updated, tagged with
    the batch id, so the latest row per word is its total."""
    toks = F.when(F.rtrim(F.col("text")) == "", F.array().cast("array<string>")).otherwise(tokens("text"))
    counts = stream.select(F.explode(toks).alias("word")).groupBy("word").count().withColumnRenamed("count", "n")

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_per_key(updates: DataFrame, key: str, order: str = "batch_id") -> DataFrame:
    """The last update of each key (largest ``order``)."""
    latest = updates.groupBy(key).agg(F.max(F.struct(order, *[c for c in updates.columns if c not in (key, order)])).alias("_l"))
    return latest.select(key, "_l.*").drop(order)


def streamed_word_counts(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    folder = job_folder(spark, "word_count_stream")
    table = read_table(spark, data_dir, "word_lines")
    start = lambda src: word_count_stream(read_replay(spark, src, WORD_LINES), f"{folder}/updates", f"{folder}/checkpoint")
    replay(table, "line_id", folder, start, n_chunks)
    return latest_per_key(spark.read.parquet(f"{folder}/updates"), "word").select("word", "n")


# --- latest level per sensor (upsert) ---------------------------------------------------------


def latest_level_stream(stream: DataFrame, out: str, checkpoint: str):
    """Upsert the latest reading per sensor: each micro-batch writes the sensors it
    changed (an update-mode aggregate), keyed by sensor and batch id."""
    state = stream.where(F.col("vc").isNotNull()).groupBy("id").agg(
        F.max(F.struct("ts", "seq", "vc")).alias("_l"), F.count(F.lit(1)).alias("n")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("id", F.col("_l.ts").alias("ts"), F.col("_l.vc").alias("vc"), F.col("_l.seq").alias("seq"), "n")
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(out)
        )

    return state.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def streamed_latest_levels(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    folder = job_folder(spark, "latest_level")
    table = read_table(spark, data_dir, "sensor_readings")
    start = lambda src: latest_level_stream(read_replay(spark, src, SENSOR_READINGS), f"{folder}/updates", f"{folder}/checkpoint")
    replay(table, "seq", folder, start, n_chunks)
    return latest_per_key(spark.read.parquet(f"{folder}/updates"), "id").select("id", "ts", "vc", "seq", "n")
