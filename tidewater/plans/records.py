"""Jobs over JSON sensor records taken from a topic (JSON key and value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.json import is_json_object, json_field_text, json_string, string_in, typed_fields
from tidewater.session import job_folder
from tidewater.sources.outputs import read_outputs, write_together
from tidewater.sources.tables import read_table


def sensor_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_json")


def level_field_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``vc`` field of each value as text."""
    return sensor_json(spark, data_dir).select("record_id", json_field_text(F.col("value"), "vc").alias("vc_text"))


def write_json_records(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write typed ``records`` with their topic metadata, and values that are not a complete
    JSON object unchanged to ``quarantine``."""
    typed = sensor_json(spark, data_dir).withColumn("fields", typed_fields(F.col("value"), "id variant, ts bigint, vc int"))
    parsed = F.col("fields").isNotNull()
    rows = typed.select(
        "record_id", "src_partition", "src_offset", json_string(F.col("key"), "id").alias("key_id"),
        string_in(F.col("fields.id")).alias("id"), F.col("fields.ts").alias("ts_ms"), F.col("fields.vc").alias("vc"),
        F.when(~parsed, F.col("value")).alias("value"), F.when(parsed, "records").otherwise("quarantine").alias("output"),
    )
    write_together(rows, folder)


_RECORDS = "record_id bigint, src_partition int, src_offset bigint, key_id string, id string, ts_ms bigint, vc int"


def ingest_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as it was taken in; those in quarantine have ``parsed = false`` and no fields."""
    folder = job_folder(spark, "json_records")
    write_json_records(spark, data_dir, folder)
    out = read_outputs(spark, folder, ["records", "quarantine"], _RECORDS)
    return out.select("*", (F.col("output") == "records").alias("parsed")).drop("output")


def json_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values read as JSON lines with schema (id string, ts bigint, vc int); a line
    that is not a complete object is flagged ``corrupt``; null values give no row."""
    j = sensor_json(spark, data_dir).where(F.col("value").isNotNull())
    v = typed_fields(F.col("value"), "id string, ts bigint, vc int")
    return j.select(
        "record_id", json_string(F.col("value"), "id").alias("id"), v["ts"].alias("ts"), v["vc"].alias("vc"), (~is_json_object(F.col("value"))).alias("corrupt")
    )
