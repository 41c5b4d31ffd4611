"""Timer, control-stream and keyed-state jobs: timed alerts, rule tagging, latest
state per sensor, per-source token lists, and count-based windows over words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import control as C
from tidewater.operators import timers as T
from tidewater.operators.scan import Running, bucket_of, bucket_width, running, running_by_seq
from tidewater.plans.lines import sensor_lines
from tidewater.plans.readings import readings
from tidewater.plans.words import running_word_counts, word_lines, word_tokens
from tidewater.sources.tables import read_table

# --- timers -----------------------------------------------------------------------------------


def rising_level_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's level has not fallen for 5 seconds of event time."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    return T.no_fall_alerts(r, "id", "ts", "seq", "vc", 5)


def arrival_delayed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timers 5 s of arrival time after each reading above 10, one firing per instant."""
    r = readings(spark, data_dir)
    return T.processing_time_alerts(r, "id", "ingest_time", F.col("vc") > 10, 5)


ARRIVAL_DELAYED_ALERTS_SQL = """
SELECT id, ingest_time + INTERVAL 5 SECOND AS fire_time, count(*) AS n_rows FROM sensor_readings WHERE vc > 10 GROUP BY 1, 2
"""


def event_time_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadlines 5 s after readings above 10, cancelled by a reading at or below 10
    of the sensor strictly before the deadline."""
    r = readings(spark, data_dir).where(F.col("vc").isNotNull())
    return T.cancellable_deadlines(r, "id", "ts", "seq", F.col("vc") > 10, F.col("vc") <= 10, 5)


EVENT_TIME_DEADLINES_SQL = """
SELECT s.id, s.ts + 5 AS deadline, count(*) AS n_setters FROM sensor_readings s
WHERE s.vc > 10 AND NOT EXISTS (
  SELECT 1 FROM sensor_readings c WHERE c.id = s.id AND c.vc <= 10 AND c.ts > s.ts AND c.ts < s.ts + 5)
GROUP BY 1, 2
"""


# --- control stream ---------------------------------------------------------------------------


def rule_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each data line tagged with the rule of the latest control value before it."""
    data = sensor_lines(spark, data_dir).select("seq", "ingest_time")
    control = read_table(spark, data_dir, "rule_updates")
    tagged = C.latest_control(data, control, "ingest_time", "seq", "update_id", ["value"])
    rule = F.when(F.col("value") == "1", "rule1").when(F.col("value") == "2", "rule2").otherwise("default")
    return tagged.select("seq", "update_id", rule.alias("rule"))


RULE_TAGGED_LINES_SQL = """
SELECT d.seq, c.update_id,
  CASE WHEN c.value = '1' THEN 'rule1' WHEN c.value = '2' THEN 'rule2' ELSE 'default' END AS rule
FROM sensor_lines d ASOF LEFT JOIN (
  SELECT * FROM rule_updates QUALIFY row_number() OVER (PARTITION BY ingest_time ORDER BY update_id DESC) = 1) c
ON d.ingest_time >= c.ingest_time
"""


# --- keyed state ------------------------------------------------------------------------------


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, the reading with the largest (ts, seq) and the count of readings;
    a partial aggregate, so a late older reading never replaces a newer one."""
    r = readings(spark, data_dir).where(F.col("vc").isNotNull())
    agg = r.groupBy("id").agg(F.max(F.struct("ts", "seq", "vc")).alias("_l"), F.count(F.lit(1)).alias("n"))
    return agg.select("id", F.col("_l.ts").alias("ts"), F.col("_l.vc").alias("vc"), F.col("_l.seq").alias("seq"), "n")


LATEST_READING_PER_SENSOR_SQL = """
SELECT id, arg_max(ts, (ts, seq)) AS ts, arg_max(vc, (ts, seq)) AS vc, arg_max(seq, (ts, seq)) AS seq, count(*) AS n
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY 1
"""


def token_list_progress(spark: SparkSession, data_dir: str, width: int | None = None) -> DataFrame:
    """Per source in line order: tokens so far and the last token so far."""
    lines = word_lines(spark, data_dir)
    toks = F.when(F.rtrim(F.col("text")) == "", F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(F.col("text")), " ", -1)
    )
    per_line = lines.select(
        "line_id", "source", F.size(toks).cast("bigint").alias("_n"), F.when(F.size(toks) > 0, F.element_at(toks, -1)).alias("_last")
    )
    out = running_by_seq(
        per_line, ["source"], "line_id",
        [Running("n_tokens_so_far", "sum", F.col("_n")), Running("last_token", "last", F.col("_last"))], width,
    )
    return out.select("line_id", "source", "n_tokens_so_far", "last_token")


TOKEN_LIST_PROGRESS_SQL = r"""
WITH s AS (SELECT line_id, source, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM word_lines)
SELECT line_id, source,
  CAST(sum(len(toks)) OVER w AS BIGINT) AS n_tokens_so_far,
  last(CASE WHEN len(toks) > 0 THEN toks[len(toks)] END IGNORE NULLS) OVER w AS last_token
FROM s WINDOW w AS (PARTITION BY source ORDER BY line_id ROWS UNBOUNDED PRECEDING)
"""


# --- count windows ----------------------------------------------------------------------------

_WORD_N_CTE = r"""
WITH s AS (
  SELECT line_id, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM word_lines),
t AS (
  SELECT line_id, g.i - 1 AS pos, toks[g.i] AS word FROM s, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) g),
c AS (SELECT *, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n,
             count(*) OVER (ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS g FROM t)
"""


def word_count_windows(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Per word, a window of every ``size`` occurrences; an incomplete tail never fires."""
    n = running_word_counts(word_lines(spark, data_dir))
    wn = ((F.col("n") - 1) / size).cast("bigint") + 1
    agg = n.groupBy("word", wn.alias("window_no")).agg(
        F.count(F.lit(1)).alias("_c"), F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id")
    )
    return agg.where(F.col("_c") == size).select("word", "window_no", "first_line_id", "last_line_id")


WORD_COUNT_WINDOWS_SQL = _WORD_N_CTE + """
SELECT word, (n - 1) // 3 + 1 AS window_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM c GROUP BY 1, 2 HAVING count(*) = 3
"""


def word_sliding_count_windows(spark: SparkSession, data_dir: str, size: int = 5, every: int = 2) -> DataFrame:
    """Per word, at every ``every``-th occurrence a window over the last ``size``."""
    n = running_word_counts(word_lines(spark, data_dir))
    return n.where(F.col("n") % every == 0).select(
        "word", F.col("n").alias("j"), F.least(F.col("n"), F.lit(size)).cast("int").alias("size")
    )


WORD_SLIDING_COUNT_WINDOWS_SQL = _WORD_N_CTE + """
SELECT word, n AS j, CAST(least(n, 5) AS INTEGER) AS size FROM c WHERE n % 2 = 0
"""


def global_trigger_firings(spark: SparkSession, data_dir: str, every: int = 3, width: int | None = None) -> DataFrame:
    """Every ``every``-th token over all words fires its word's buffer: the tokens of
    that word since its previous firing, the firing token included.

    A keyless count gives each token's global number, a keyed count its number
    within the word, and among firing tokens the word's previous firing count
    comes from one more keyed scan; all three are bucketed scans."""
    lines = word_lines(spark, data_dir)
    toks = word_tokens(lines)
    width = width or bucket_width(lines, "line_id", rows_per_bucket=1 << 17)
    bucket = bucket_of("line_id", width)
    order = ["line_id", "pos"]
    g = running(toks, [], order, [Running("_g", "count", F.lit(1))], bucket)
    c = running(g, ["word"], order, [Running("_c", "count", F.lit(1))], bucket_of("line_id", width))
    fires = c.where(F.col("_g") % every == 0)
    p = running(fires, ["word"], order, [Running("_pc", "prev", F.col("_c"))], bucket_of("line_id", width))
    return p.select(
        (F.col("_g") / every).cast("bigint").alias("fire_no"), "word", (F.col("_c") - F.coalesce(F.col("_pc"), F.lit(0))).alias("n")
    )


GLOBAL_TRIGGER_FIRINGS_SQL = _WORD_N_CTE + """
SELECT g // 3 AS fire_no, word, n - coalesce(lag(n) OVER (PARTITION BY word ORDER BY line_id, pos), 0) AS n
FROM c WHERE g % 3 = 0
"""
