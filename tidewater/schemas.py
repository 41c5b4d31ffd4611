"""Explicit schemas of the raw tables.

Streaming reads need a schema up front, and batch reads use the same one so that a
stream and a batch over the same files see the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)

SENSOR_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

SENSOR_JSON = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

WORD_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)

RULE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

ORDER_LOG = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

RECEIPT_LOG = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

LOGIN_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

AD_CLICK_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("event_time", T.LongType()),
    ]
)

USER_BEHAVIOR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

MARKETING_BEHAVIOR = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "sensor_json": SENSOR_JSON,
    "word_lines": WORD_LINES,
    "rule_updates": RULE_UPDATES,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "login_log": LOGIN_LOG,
    "ad_click_log": AD_CLICK_LOG,
    "user_behavior": USER_BEHAVIOR,
    "marketing_behavior": MARKETING_BEHAVIOR,
}
