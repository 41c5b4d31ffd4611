"""Control-stream tagging: each data row takes the latest control value that
arrived at or before it (an as-of join on arrival time).

Data and control rows are merged into one arrival order and the control value is
carried forward with a keyless bucketed scan: inside each time bucket a running
"last control" frame, and across buckets a small table of each bucket's final
control value, which is broadcast to every data task.  That table has one row per
time bucket, so its size is bounded by the bucket count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidewater.operators.scan import DEFAULT_ROWS_PER_BUCKET, Running, bucket_of, bucket_width, running


def latest_control(
    data: DataFrame,
    control: DataFrame,
    time: str,
    data_id: str,
    control_id: str,
    control_cols: list[str],
    width: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Data rows with ``control_id`` and ``control_cols`` of the control row with the
    largest ``time`` not after theirs (ties: largest ``control_id``); nulls if none."""
    d = data.select(
        F.unix_micros(F.col(time)).alias("_us"), F.lit(1).alias("_kind"), F.col(data_id).alias("_id"),
        F.lit(None).cast("struct<" + ",".join([f"{control_id}:bigint"] + [f"{c}:string" for c in control_cols]) + ">").alias("_ctl"),
    )
    c = control.select(
        F.unix_micros(F.col(time)).alias("_us"), F.lit(0).alias("_kind"), F.col(control_id).alias("_id"),
        F.struct(F.col(control_id).cast("bigint").alias(control_id), *[F.col(x).cast("string").alias(x) for x in control_cols]).alias("_ctl"),
    )
    both = d.unionByName(c)
    width = width or bucket_width(both, "_us", rows_per_bucket)
    # at equal time control rows sort first, in update order, so the last one seen wins
    tagged = running(both, [], ["_us", "_kind", "_id"], [Running("_cur", "last", F.col("_ctl"))], bucket_of("_us", width))
    return tagged.where(F.col("_kind") == 1).select(
        F.col("_id").alias(data_id), F.col(f"_cur.{control_id}").alias(control_id), *[F.col(f"_cur.{x}").alias(x) for x in control_cols]
    )
