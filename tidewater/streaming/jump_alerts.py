"""Level jumps over a topic that delivers some records twice, exactly once through restarts.

Two keyed states in one query: which offsets of the topic have come, and each sensor's last
level.  Both are checkpointed as changes only, so the work of a batch follows the records in
it, not the length of the topic or the number of sensors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidewater.functions.parsing import parse_sensor_lines
from tidewater.schemas import SENSOR_LINES
from tidewater.session import job_folder, rocksdb_state
from tidewater.sources.replay import read_replay, replay
from tidewater.sources.tables import read_table

#: Offsets of a partition that share one state, a bit each.
OFFSETS = 1 << 16
RECORD = "seq bigint, src_partition int, src_offset bigint, line string"
ALERT = "seq bigint, src_partition int, src_offset bigint, id string, ts bigint, vc int, prev_vc int"


class _FirstDelivery(StatefulProcessor):
    """Pass on the first delivery of each offset."""

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(rows), ignore_index=True).sort_values("seq").drop_duplicates("src_offset")
        bits = np.frombuffer(self.seen.get()[0], np.uint8) if self.seen.exists() else np.zeros(OFFSETS // 8, np.uint8)
        seen = np.unpackbits(bits).astype(bool)
        place = table["src_offset"].to_numpy() % OFFSETS
        new = ~seen[place]
        seen[place] = True
        self.seen.update((np.packbits(seen).tobytes(),))
        yield table.loc[new, ["seq", "src_partition", "src_offset", "line"]]

    def close(self) -> None:
        pass


class _Jumps(StatefulProcessor):
    """Readings whose level differs from the sensor's previous one by at least a threshold."""

    def __init__(self, threshold: int):
        self.threshold = threshold

    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "vc int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(rows), ignore_index=True).sort_values("seq")
        levels = table["vc"].to_numpy().astype(np.int64)
        before = np.append(self.last.get()[0] if self.last.exists() else 0, levels[:-1])
        self.last.update((int(levels[-1]),))
        table["prev_vc"] = before
        yield table.loc[np.abs(levels - before) >= self.threshold, ["seq", "src_partition", "src_offset", "id", "ts", "vc", "prev_vc"]]

    def close(self) -> None:
        pass


def jump_alert_stream(stream: DataFrame, folder: str, threshold: int = 10) -> StreamingQuery:
    """Write an alert to ``<folder>/alerts`` for every jump; a sensor starts from level 0."""
    records = stream.select("seq", "src_partition", "src_offset", "line", F.floor(F.col("src_offset") / OFFSETS).alias("offsets"))
    first = records.groupBy("src_partition", "offsets").transformWithStateInPandas(_FirstDelivery(), RECORD, "append", "None")
    valid = parse_sensor_lines(first).where("ok").drop("reason", "ok")
    alerts = valid.groupBy("id").transformWithStateInPandas(_Jumps(threshold), ALERT, "append", "None")
    with rocksdb_state(stream.sparkSession):
        return alerts.writeStream.format("parquet").option("path", f"{folder}/alerts").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def resumable_jump_alerts(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """Jump alerts of the whole topic from a stream that is stopped and restarted."""
    folder = job_folder(spark, "jump_alerts")
    start = lambda source: jump_alert_stream(read_replay(spark, source, SENSOR_LINES), folder)
    replay(read_table(spark, data_dir, "sensor_lines"), "seq", folder, start, n_chunks)
    return spark.read.schema(ALERT).parquet(f"{folder}/alerts")
