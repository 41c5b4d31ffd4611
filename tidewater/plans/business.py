"""Business-log analytics: order payment timeouts, payment/receipt reconciliation,
login failure bursts, ad-click blacklists, sliding-window click and view counts,
hourly page views and visitors, marketing and category breakdowns.

Sliding windows are computed from panes: events are first counted per key and
slide-sized slot (a partial aggregate), and only those counts are fanned out to
the windows that cover each slot, so the fan-out does not grow with the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tidewater.operators.scan import Running, bucket_of, bucket_width, running
from tidewater.session import job_folder
from tidewater.sources.outputs import read_outputs, write_together
from tidewater.sources.tables import read_table

PAY_LIMIT = 900
RECEIPT_TOLERANCE = 5
CLICK_LIMIT = 100
HOUR = 3600
SLIDE = 300


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- orders -----------------------------------------------------------------------------------


def judged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: earliest create and pay times and paid / late_pay / timeout / no_create."""
    o = _t(spark, data_dir, "order_log")
    agg = o.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("event_time"))).alias("create_time"),
        F.min(F.when(F.col("event_type") == "pay", F.col("event_time"))).alias("pay_time"),
    )
    c, p = F.col("create_time"), F.col("pay_time")
    status = (
        F.when(c.isNotNull() & p.isNotNull() & (p - c <= PAY_LIMIT), "paid")
        .when(c.isNotNull() & p.isNotNull(), "late_pay")
        .when(c.isNotNull(), "timeout")
        .otherwise("no_create")
    )
    return agg.select("order_id", "create_time", "pay_time", status.alias("status"))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by payment status; each status, such as timeouts, is an output of its own."""
    folder = job_folder(spark, "order_status")
    write_together(judged_orders(spark, data_dir).withColumnRenamed("status", "output"), folder)
    out = read_outputs(spark, folder, ["paid", "late_pay", "timeout", "no_create"], "order_id bigint, create_time bigint, pay_time bigint")
    return out.withColumnRenamed("output", "status")


ORDER_PAYMENT_STATUS_SQL = """
SELECT order_id, c AS create_time, p AS pay_time,
  CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p - c <= 900 THEN 'paid'
       WHEN c IS NOT NULL AND p IS NOT NULL THEN 'late_pay'
       WHEN c IS NOT NULL THEN 'timeout' ELSE 'no_create' END AS status
FROM (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS c,
             min(event_time) FILTER (WHERE event_type = 'pay') AS p FROM order_log GROUP BY 1)
"""


def matched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction id from either side with its pay and receipt and whether they
    match within 5 seconds either way."""
    pays = (
        _t(spark, data_dir, "order_log")
        .where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
        .groupBy("tx_id")
        .agg(F.min(F.struct("event_time", "order_id")).alias("_p"))
        .select("tx_id", F.col("_p.order_id").alias("order_id"), F.col("_p.event_time").alias("pay_time"))
    )
    receipts = (
        _t(spark, data_dir, "receipt_log")
        .groupBy("tx_id")
        .agg(F.min(F.struct("event_time", "pay_channel")).alias("_r"))
        .select("tx_id", F.col("_r.event_time").alias("receipt_time"), F.col("_r.pay_channel").alias("pay_channel"))
    )
    j = pays.join(receipts, on="tx_id", how="full")
    p, r = F.col("pay_time"), F.col("receipt_time")
    status = (
        F.when(p.isNotNull() & r.isNotNull() & (F.abs(r - p) <= RECEIPT_TOLERANCE), "matched")
        .when(p.isNotNull() & r.isNotNull(), "unmatched")
        .when(p.isNotNull(), "no_receipt")
        .otherwise("no_pay")
    )
    return j.select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel", status.alias("status"))


def payment_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and receipts by whether they match; each kind is an output of its own."""
    folder = job_folder(spark, "payment_receipts")
    write_together(matched_receipts(spark, data_dir).withColumnRenamed("status", "output"), folder)
    columns = "tx_id string, order_id bigint, pay_time bigint, receipt_time bigint, pay_channel string"
    return read_outputs(spark, folder, ["matched", "unmatched", "no_receipt", "no_pay"], columns).withColumnRenamed("output", "status")


PAYMENT_RECEIPTS_SQL = """
WITH p AS (SELECT tx_id, arg_min(order_id, (event_time, order_id)) AS order_id, min(event_time) AS pay_time
           FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '' GROUP BY 1),
r AS (SELECT tx_id, min(event_time) AS receipt_time, arg_min(pay_channel, (event_time, pay_channel)) AS pay_channel
      FROM receipt_log GROUP BY 1)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id, order_id, pay_time, receipt_time, pay_channel,
  CASE WHEN pay_time IS NOT NULL AND receipt_time IS NOT NULL AND abs(receipt_time - pay_time) <= 5 THEN 'matched'
       WHEN pay_time IS NOT NULL AND receipt_time IS NOT NULL THEN 'unmatched'
       WHEN pay_time IS NOT NULL THEN 'no_receipt' ELSE 'no_pay' END AS status
FROM p FULL OUTER JOIN r ON p.tx_id = r.tx_id
"""


# --- logins -----------------------------------------------------------------------------------


def failed_login_pairs(spark: SparkSession, data_dir: str, within: int = 2, width: int | None = None) -> DataFrame:
    """Adjacent failed logins of a user less than ``within`` seconds apart, numbered
    per user.  Exact repeats are separate attempts; the previous attempt and the pair
    count come from bucketed scans, so a user with a huge burst is still spread out."""
    log = _t(spark, data_dir, "login_log").select("user_id", "event_time", "event_type", "ip")
    order = ["event_time", "event_type", "ip"]
    width = width or bucket_width(log, "event_time")
    bucket = bucket_of("event_time", width)
    prev = running(log, ["user_id"], order, [Running("_prev", "prev", F.struct("event_time", "event_type"))], bucket)
    pair = (
        (F.col("event_type") == "fail")
        & (F.col("_prev.event_type") == "fail")
        & (F.col("event_time") - F.col("_prev.event_time") < within)
    )
    flagged = prev.withColumn("_pair", F.coalesce(pair, F.lit(False))).withColumn("_pt", F.col("_prev.event_time")).drop("_prev")
    # copies of one attempt differ only in what precedes them, so ordering by it too
    # makes the pair numbering independent of how ties are broken
    numbered = running(flagged, ["user_id"], [*order, "_pt"], [Running("pair_no", "count", F.when(F.col("_pair"), 1))], bucket_of("event_time", width))
    return numbered.where("_pair").select(
        "user_id", "pair_no", F.col("_pt").alias("first_time"), F.col("event_time").alias("second_time"), "ip"
    )


FAILED_LOGIN_PAIRS_SQL = """
WITH s AS (SELECT user_id, event_time, event_type, ip,
             lag(event_time) OVER w AS pt, lag(event_type) OVER w AS pe
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_type, ip)),
f AS (SELECT *, coalesce(event_type = 'fail' AND pe = 'fail' AND event_time - pt < 2, false) AS pair FROM s)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_type, ip, pt) AS pair_no,
  pt AS first_time, event_time AS second_time, ip
FROM f WHERE pair
"""


# --- ad clicks --------------------------------------------------------------------------------


def click_blacklist(spark: SparkSession, data_dir: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """(user, ad, day) groups with more than ``limit`` clicks, with the time of the
    click that crossed the limit.

    Clicks are counted per (group, second) first, so the cumulative count that finds
    the crossing click runs over at most one row per second of a day, however hot
    the group."""
    clicks = _t(spark, data_dir, "ad_click_log").withColumn("day", F.to_date(F.timestamp_seconds("event_time")))
    per_second = clicks.groupBy("user_id", "ad_id", "day", "event_time").agg(F.count(F.lit(1)).alias("_c"))
    totals = per_second.groupBy("user_id", "ad_id", "day").agg(F.sum("_c").alias("n")).where(F.col("n") > limit)
    hot = per_second.join(totals, on=["user_id", "ad_id", "day"], how="left_semi")
    w = Window.partitionBy("user_id", "ad_id", "day").orderBy("event_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = (
        hot.withColumn("_cum", F.sum("_c").over(w))
        .where(F.col("_cum") > limit)
        .groupBy("user_id", "ad_id", "day")
        .agg(F.min("event_time").alias("first_time"))
    )
    return totals.join(crossing, on=["user_id", "ad_id", "day"]).select("user_id", "ad_id", "day", "n", "first_time")


CLICK_BLACKLIST_SQL = """
SELECT user_id, ad_id, day, count(*) AS n,
  (list(event_time ORDER BY event_time))[101] AS first_time
FROM (SELECT *, CAST(to_timestamp(event_time) AS DATE) AS day FROM ad_click_log)
GROUP BY 1, 2, 3 HAVING count(*) > 100
"""


def _pane_windows(counts: DataFrame, keys: list[str], time_slot: str, size: int, slide: int, n: str) -> DataFrame:
    """Fan per-slot counts out to the sliding windows covering each slot and sum."""
    per = size // slide
    expanded = counts.select(
        *keys, F.explode(F.sequence(F.col(time_slot) - (per - 1), F.col(time_slot))).alias("_ws"), n
    )
    return expanded.groupBy(*keys, "_ws").agg(F.sum(n).alias(n)).select(
        *keys,
        F.timestamp_seconds(F.col("_ws") * slide).alias("window_start"),
        F.timestamp_seconds(F.col("_ws") * slide + size).alias("window_end"),
        n,
    )


def province_click_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per province in one-hour windows sliding every 5 minutes, without the
    blacklisted (user, ad, day) groups.

    Clicks are first counted per (user, ad, day, province, 5-minute slot), so the
    anti-join with the blacklist sees at most one row per slot of even the hottest
    group instead of every click."""
    clicks = _t(spark, data_dir, "ad_click_log").withColumn("day", F.to_date(F.timestamp_seconds("event_time")))
    group = ["user_id", "ad_id", "day"]
    per_slot = clicks.groupBy(*group, "province", F.floor(F.col("event_time") / SLIDE).alias("_slot")).agg(
        F.count(F.lit(1)).alias("n")
    )
    black = click_blacklist(spark, data_dir).select(*group)
    kept = per_slot.join(black, on=group, how="left_anti")
    slots = kept.groupBy("province", "_slot").agg(F.sum("n").alias("n"))
    return _pane_windows(slots, ["province"], "_slot", HOUR, SLIDE, "n")


PROVINCE_CLICK_WINDOWS_SQL = """
WITH c AS (SELECT *, CAST(to_timestamp(event_time) AS DATE) AS day FROM ad_click_log),
b AS (SELECT user_id, ad_id, day FROM c GROUP BY 1, 2, 3 HAVING count(*) > 100),
k AS (SELECT c.* FROM c ANTI JOIN b ON c.user_id = b.user_id AND c.ad_id = b.ad_id AND c.day = b.day),
e AS (SELECT province, CAST(floor(event_time / 300) AS BIGINT) - g.k AS ws FROM k, LATERAL (SELECT unnest(range(0, 12)) AS k) g)
SELECT province, to_timestamp(ws * 300) AS window_start, to_timestamp(ws * 300 + 3600) AS window_end, count(*) AS n
FROM e GROUP BY 1, 2, 3
"""


# --- page views -------------------------------------------------------------------------------


def _page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "user_behavior").where(F.col("behavior") == "pv")


def _hour(ts: str) -> Column:
    return F.timestamp_seconds(F.floor(F.col(ts) / HOUR) * HOUR)


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_views(spark, data_dir).groupBy(_hour("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))


HOURLY_VIEWS_SQL = """
SELECT to_timestamp(floor(ts / 3600) * 3600) AS hour_start, count(*) AS n FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def hourly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _page_views(spark, data_dir).groupBy(_hour("ts").alias("hour_start")).agg(F.countDistinct("user_id").alias("uv"))


HOURLY_VISITORS_SQL = """
SELECT to_timestamp(floor(ts / 3600) * 3600) AS hour_start, count(DISTINCT user_id) AS uv FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""


def hourly_visitors_sketch(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct viewers per hour from a mergeable HLL sketch of 2^lg_k
    buckets per hour (about 0.8% standard error at lg_k 14; small counts are held
    exactly as a list of hashed coupons)."""
    views = _page_views(spark, data_dir)
    sketch = views.groupBy(_hour("ts").alias("hour_start")).agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"))
    return sketch.select("hour_start", F.hll_sketch_estimate("_s").alias("uv_approx"))


def top_items_sliding(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` items by views in each one-hour window sliding every 5 minutes
    (ties by item id).  Views are counted per (item, 5-minute slot) before the
    window fan-out, and ``row_number() <= k`` lets Spark limit each task's rows per
    window before the shuffle."""
    views = _page_views(spark, data_dir)
    slots = views.groupBy("item_id", F.floor(F.col("ts") / SLIDE).alias("_slot")).agg(F.count(F.lit(1)).alias("n"))
    windows = _pane_windows(slots, ["item_id"], "_slot", HOUR, SLIDE, "n")
    w = Window.partitionBy("window_end").orderBy(F.col("n").desc(), F.col("item_id").asc())
    ranked = windows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "n")


TOP_ITEMS_SLIDING_SQL = """
WITH e AS (SELECT item_id, CAST(floor(ts / 300) AS BIGINT) - g.k AS ws FROM user_behavior, LATERAL (SELECT unnest(range(0, 12)) AS k) g WHERE behavior = 'pv'),
c AS (SELECT item_id, ws, count(*) AS n FROM e GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n DESC, item_id) AS rank FROM c)
SELECT to_timestamp(ws * 300 + 3600) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, n FROM r WHERE rank <= 3
"""


def marketing_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _t(spark, data_dir, "marketing_behavior")
    return m.groupBy("channel", "behavior", _hour("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))


MARKETING_HOURLY_SQL = """
SELECT channel, behavior, to_timestamp(floor(ts / 3600) * 3600) AS hour_start, count(*) AS n FROM marketing_behavior GROUP BY 1, 2, 3
"""


def category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _t(spark, data_dir, "user_behavior")
    return b.groupBy("category_id", "behavior", F.to_date(F.timestamp_seconds("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users")
    )


CATEGORY_DAILY_SQL = """
SELECT category_id, behavior, CAST(to_timestamp(ts) AS DATE) AS day, count(*) AS n, count(DISTINCT user_id) AS users
FROM user_behavior GROUP BY 1, 2, 3
"""
