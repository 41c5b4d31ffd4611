"""Word counts over arrival-time windows and sessions.

Tokens follow the running word count's rule (case-sensitive, empty tokens kept, an
empty or blank line gives none); each token takes its line's arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.text import tokens
from tidewater.operators import windows as WN
from tidewater.plans.words import word_lines


def timed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = word_lines(spark, data_dir)
    toks = F.when(F.rtrim(F.col("text")) == "", F.array().cast("array<string>")).otherwise(tokens("text"))
    return lines.select("line_id", "ingest_time", F.posexplode(toks).alias("pos", "word"))


_TOKENS_CTE = r"""
WITH s AS (
  SELECT line_id, ingest_time, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM word_lines),
t AS (
  SELECT line_id, ingest_time, g.i - 1 AS pos, toks[g.i] AS word
  FROM s, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) g)
"""


def sliding_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 5 s windows starting every 2 s of arrival time."""
    return WN.time_windows(timed_tokens(spark, data_dir), ["word"], "ingest_time", "5 seconds", [F.count(F.lit(1)).alias("n")], slide="2 seconds")


SLIDING_WORD_COUNTS_SQL = _TOKENS_CTE + """
SELECT word, to_timestamp(s0 + k * 2) AS window_start, to_timestamp(s0 + k * 2 + 5) AS window_end, count(*) AS n
FROM (SELECT word, epoch_us(ingest_time) / 1000000.0 AS t, CAST(floor(epoch_us(ingest_time) / 2000000) * 2 AS BIGINT) AS s0 FROM t) x,
  LATERAL (SELECT unnest([-2, -1, 0]) AS k) g
WHERE s0 + k * 2 <= t AND t < s0 + k * 2 + 5
GROUP BY 1, 2, 3
"""


def tumbling_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 5 s arrival-time window (partial counts merged per window)."""
    return WN.time_windows(timed_tokens(spark, data_dir), ["word"], "ingest_time", "5 seconds", [F.count(F.lit(1)).alias("n")])


TUMBLING_WORD_COUNTS_SQL = _TOKENS_CTE + """
SELECT word, to_timestamp(floor(epoch_us(ingest_time) / 5000000) * 5) AS window_start,
  to_timestamp(floor(epoch_us(ingest_time) / 5000000) * 5 + 5) AS window_end, count(*) AS n
FROM t GROUP BY 1, 2, 3
"""


def word_sessions(spark: SparkSession, data_dir: str, gap: int = 3) -> DataFrame:
    """Per-word sessions that close after ``gap`` seconds without the word."""
    return WN.sessions(timed_tokens(spark, data_dir), "word", "ingest_time", ["line_id", "pos"], gap)


def _session_sql(gap_expr: str, where: str = "") -> str:
    return _TOKENS_CTE + f"""
, g AS (SELECT word, epoch_us(ingest_time) AS us, line_id, pos, {gap_expr} AS gap FROM t {where}),
h AS (SELECT *, CASE WHEN lag(us) OVER (PARTITION BY word ORDER BY us, line_id, pos) IS NULL
                       OR us - lag(us) OVER (PARTITION BY word ORDER BY us, line_id, pos) > gap * 1000000 THEN 1 ELSE 0 END AS st FROM g),
i AS (SELECT *, sum(st) OVER (PARTITION BY word ORDER BY us, line_id, pos ROWS UNBOUNDED PRECEDING) AS sid FROM h)
SELECT word, make_timestamp(min(us)) AS session_start, make_timestamp(max(us + gap * 1000000)) AS session_end, count(*) AS n
FROM i GROUP BY word, sid
"""


WORD_SESSIONS_SQL = _session_sql("3")


def word_length_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-word sessions where each token extends the session by the word's length in
    seconds; touching ranges merge."""
    toks = timed_tokens(spark, data_dir).where(F.col("word") != "")
    return WN.sessions(toks, "word", "ingest_time", ["line_id", "pos"], F.char_length("word"))


WORD_LENGTH_SESSIONS_SQL = _session_sql("length(word)", "WHERE word <> ''")
