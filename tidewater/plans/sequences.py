"""Sequence-pattern jobs over sensor readings, per sensor in (ts, seq) order.

Conditions: low (A) is ``vc < 20``, high (B) is ``vc >= 30``, mid (C) is
``20 <= vc <= 29`` and stop (U) is ``vc > 20``; a null level satisfies none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.operators import patterns as P
from tidewater.plans.readings import readings
from tidewater.session import job_folder, written_table
from tidewater.sources.outputs import read_output, write_together

WITHIN = 2


def _conditions():
    vc = F.col("vc")
    return {"a": vc < 20, "b": vc >= 30, "c": (vc >= 20) & (vc <= 29), "u": vc > 20}


def judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with condition flags."""
    return P.flagged(readings(spark, data_dir).select("seq", "id", "ts", "vc"), _conditions())


def sequenced(spark: SparkSession, data_dir: str, shared: bool = False) -> DataFrame:
    """Readings numbered per sensor with condition flags and running counts.

    A pattern reads this table from several branches of its plan (the rows, the
    shifted rows, the candidates), and column pruning makes each branch's scan
    different, so Spark recomputes the numbering per branch.  Patterns with three or
    more branches pass ``shared`` to write it once as a table, from which each
    branch reads only the columns it needs; with two, recomputing is cheaper."""
    r = readings(spark, data_dir).select("seq", "id", "ts", "vc")
    seqd = P.sequence(r, "id", "ts", "seq", _conditions())
    return written_table(seqd, "sequenced-readings") if shared else seqd


# Row numbers per sensor in (ts, seq) order with condition flags, for the SQL below.
_SEQ_CTE = """
WITH s AS (
  SELECT seq, id, ts, vc,
    coalesce(vc < 20, false) AS is_a, coalesce(vc >= 30, false) AS is_b,
    coalesce(vc BETWEEN 20 AND 29, false) AS is_c, coalesce(vc > 20, false) AS is_u,
    row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS rn
  FROM sensor_readings),
n AS (SELECT s.*, lead(seq) OVER w AS nxt_seq, lead(ts) OVER w AS nxt_ts, lead(is_b) OVER w AS nxt_b,
        lead(is_a) OVER w AS nxt_a, lead(is_c) OVER w AS nxt_c
      FROM s WINDOW w AS (PARTITION BY id ORDER BY rn)),
an AS (SELECT seq, id, ts, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS i FROM s WHERE is_a)
"""


def low_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir).where(F.col("vc") < 20).select("seq", "id", "ts")


LOW_READINGS_SQL = "SELECT seq, id, ts FROM sensor_readings WHERE vc < 20"


def hot_sensor_or_high(spark: SparkSession, data_dir: str, hot: str = "sensor_1") -> DataFrame:
    r = readings(spark, data_dir)
    return r.where((F.col("id") == hot) | F.coalesce(F.col("vc") > 20, F.lit(False))).select("seq", "id", "vc")


HOT_SENSOR_OR_HIGH_SQL = "SELECT seq, id, vc FROM sensor_readings WHERE id = 'sensor_1' OR coalesce(vc > 20, false)"


def low_then_high(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.next_row_pairs(judged(spark, data_dir), "id", "a")
    return p.where(F.col("nxt_is_b")).select("a_seq", F.col("nxt_seq").alias("b_seq"), "id")


LOW_THEN_HIGH_SQL = _SEQ_CTE + "SELECT seq AS a_seq, nxt_seq AS b_seq, id FROM n WHERE is_a AND nxt_b"


def low_then_first_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.first_later(sequenced(spark, data_dir), "id", "a", "b").select("a_seq", "b_seq", "id")


LOW_THEN_FIRST_HIGH_SQL = _SEQ_CTE + """
SELECT a.seq AS a_seq, b.seq AS b_seq, a.id FROM s a
JOIN LATERAL (SELECT min(rn) AS brn FROM s b WHERE b.id = a.id AND b.is_b AND b.rn > a.rn) f ON true
JOIN s b ON b.id = a.id AND b.rn = f.brn
WHERE a.is_a
"""


def low_high_pairs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.pairs_within(sequenced(spark, data_dir), "id", "a", "b", WITHIN)
    return p.select("a_seq", "b_seq", "id")


LOW_HIGH_PAIRS_WITHIN_SQL = _SEQ_CTE + """
SELECT a.seq AS a_seq, b.seq AS b_seq, a.id FROM s a JOIN s b
  ON a.id = b.id AND b.rn > a.rn AND b.ts - a.ts < 2
WHERE a.is_a AND b.is_b
"""


def low_not_followed_by_high(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.next_row_pairs(judged(spark, data_dir), "id", "a")
    return p.where(F.col("nxt_seq").isNotNull() & ~F.col("nxt_is_b")).select(F.col("a_seq").alias("seq"), "id")


LOW_NOT_FOLLOWED_BY_HIGH_SQL = _SEQ_CTE + "SELECT seq, id FROM n WHERE is_a AND nxt_seq IS NOT NULL AND NOT nxt_b"


def low_then_mid(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.next_row_pairs(judged(spark, data_dir), "id", "a")
    return p.where(F.col("nxt_is_c")).select("a_seq", F.col("nxt_seq").alias("c_seq"), "id")


LOW_THEN_MID_SQL = _SEQ_CTE + "SELECT seq AS a_seq, nxt_seq AS c_seq, id FROM n WHERE is_a AND nxt_c"


def two_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    m = P.nth_next_of(sequenced(spark, data_dir), "id", "a", 1)
    return m.select(F.col("seqs")[0].alias("first_seq"), F.col("seqs")[1].alias("second_seq"), "id")


TWO_LOWS_SQL = _SEQ_CTE + """
SELECT x.seq AS first_seq, y.seq AS second_seq, x.id FROM an x JOIN an y ON x.id = y.id AND y.i = x.i + 1
"""


def low_runs_two_to_three(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sequenced(spark, data_dir, shared=True)
    two = P.nth_next_of(s, "id", "a", 1)
    three = P.nth_next_of(s, "id", "a", 2)
    out = two.unionByName(three)
    return out.select("start_seq", F.size("seqs").cast("int").alias("len"), "seqs", "id")


LOW_RUNS_TWO_TO_THREE_SQL = _SEQ_CTE + """
SELECT x.seq AS start_seq, CAST(L AS INTEGER) AS len,
  (SELECT list(z.seq ORDER BY z.i) FROM an z WHERE z.id = x.id AND z.i BETWEEN x.i AND x.i + L - 1) AS seqs, x.id
FROM an x, (SELECT unnest([2, 3]) AS L) l
WHERE EXISTS (SELECT 1 FROM an z WHERE z.id = x.id AND z.i = x.i + L - 1)
"""


def low_runs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.pairs_within(sequenced(spark, data_dir), "id", "a", "a", WITHIN, include_self=True)
    return p.select(
        F.col("a_seq").alias("start_seq"), (F.col("b_n") - F.col("a_n") + 1).cast("int").alias("len"), F.col("b_seq").alias("end_seq"), "id"
    )


LOW_RUNS_WITHIN_SQL = _SEQ_CTE + """
SELECT x.seq AS start_seq, CAST(y.i - x.i + 1 AS INTEGER) AS len, y.seq AS end_seq, x.id
FROM an x JOIN an y ON x.id = y.id AND y.i >= x.i AND y.ts - x.ts < 2
"""


def low_loops_until_high(spark: SparkSession, data_dir: str) -> DataFrame:
    out = P.loops_until(sequenced(spark, data_dir), "id", "a", "u", 2)
    return out.select("start_seq", "len", "end_seq", "id")


LOW_LOOPS_UNTIL_HIGH_SQL = _SEQ_CTE + """
, g AS (SELECT seq, id, is_a, is_u, rn, sum(CASE WHEN is_u THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY rn) AS seg FROM s),
ga AS (SELECT seq, id, seg, row_number() OVER (PARTITION BY id ORDER BY rn) AS i FROM g WHERE is_a AND NOT is_u)
SELECT x.seq AS start_seq, CAST(y.i - x.i + 1 AS INTEGER) AS len, y.seq AS end_seq, x.id
FROM ga x JOIN ga y ON x.id = y.id AND x.seg = y.seg AND y.i >= x.i + 1
"""


def adjacent_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.next_row_pairs(judged(spark, data_dir), "id", "a")
    return p.where(F.col("nxt_is_a")).select(F.col("a_seq").alias("first_seq"), F.col("nxt_seq").alias("second_seq"), "id")


ADJACENT_LOWS_SQL = _SEQ_CTE + "SELECT seq AS first_seq, nxt_seq AS second_seq, id FROM n WHERE is_a AND nxt_a"


def low_pairs_within(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.pairs_within(sequenced(spark, data_dir), "id", "a", "a", WITHIN)
    return p.select(F.col("a_seq").alias("first_seq"), F.col("b_seq").alias("second_seq"), "id")


LOW_PAIRS_WITHIN_SQL = _SEQ_CTE + """
SELECT x.seq AS first_seq, y.seq AS second_seq, x.id FROM an x JOIN an y ON x.id = y.id AND y.i > x.i AND y.ts - x.ts < 2
"""


def low_high_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    m = P.adjacent_run(sequenced(spark, data_dir, shared=True), "id", ["a", "b", "a", "b"])
    return m.select("start_seq", "seqs", "id")


LOW_HIGH_TWICE_SQL = _SEQ_CTE + """
SELECT r0.seq AS start_seq, [r0.seq, r1.seq, r2.seq, r3.seq] AS seqs, r0.id
FROM s r0 JOIN s r1 ON r1.id = r0.id AND r1.rn = r0.rn + 1
JOIN s r2 ON r2.id = r0.id AND r2.rn = r0.rn + 2 JOIN s r3 ON r3.id = r0.id AND r3.rn = r0.rn + 3
WHERE r0.is_a AND r1.is_b AND r2.is_a AND r3.is_b
"""


def low_high_twice_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each low-high-low-high match as a map from step name to the seqs of its rows."""
    m = low_high_twice(spark, data_dir)
    s = F.col("seqs")
    steps = F.create_map(F.lit("s1"), F.array(s[0], s[2]), F.lit("s2"), F.array(s[1], s[3]))
    return m.select("start_seq", "id", steps.alias("steps"))


LOW_HIGH_TWICE_STEPS_SQL = _SEQ_CTE + """
SELECT r0.seq AS start_seq, r0.id, MAP {'s1': [r0.seq, r2.seq], 's2': [r1.seq, r3.seq]} AS steps
FROM s r0 JOIN s r1 ON r1.id = r0.id AND r1.rn = r0.rn + 1
JOIN s r2 ON r2.id = r0.id AND r2.rn = r0.rn + 2 JOIN s r3 ON r3.id = r0.id AND r3.rn = r0.rn + 3
WHERE r0.is_a AND r1.is_b AND r2.is_a AND r3.is_b
"""


def low_then_high_within(spark: SparkSession, data_dir: str) -> DataFrame:
    p = P.next_row_pairs(judged(spark, data_dir), "id", "a")
    ok = F.col("nxt_is_b") & (F.col("nxt_ts") - F.col("a_ts") < WITHIN)
    return p.where(ok).select("a_seq", F.col("nxt_seq").alias("b_seq"), "id")


LOW_THEN_HIGH_WITHIN_SQL = _SEQ_CTE + "SELECT seq AS a_seq, nxt_seq AS b_seq, id FROM n WHERE is_a AND nxt_b AND nxt_ts - ts < 2"


def write_timed_matches(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write full 'low next high within 2 s' matches and those that time out to an output each."""
    p = P.next_row_pairs(judged(spark, data_dir), "id", "a")
    in_time = F.col("nxt_is_b") & (F.col("nxt_ts") - F.col("a_ts") < WITHIN)
    output = F.when(in_time, "matches").when(F.col("nxt_seq").isNull() | F.col("nxt_is_b"), "timeouts")
    rows = p.select("a_seq", F.when(in_time, F.col("nxt_seq")).alias("b_seq"), "id", (F.col("a_ts") + WITHIN).alias("timeout_time"), output.alias("output"))
    write_together(rows.where(F.col("output").isNotNull()), folder)


def expired_partial_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial 'low next high within 2 s' matches that time out, with their timeout time."""
    folder = job_folder(spark, "timed_matches")
    write_timed_matches(spark, data_dir, folder)
    return read_output(spark, folder, "timeouts", "a_seq bigint, id string, timeout_time bigint")


EXPIRED_PARTIAL_MATCHES_SQL = _SEQ_CTE + """
SELECT seq AS a_seq, id, ts + 2 AS timeout_time FROM n
WHERE is_a AND (nxt_seq IS NULL OR (nxt_b AND nxt_ts - ts >= 2))
"""


def loop_then_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 to 2 adjacent lows, then the first later high; every match is kept."""
    m = P.loop_then_first_later(sequenced(spark, data_dir, shared=True), "id", "a", "b", 2)
    return m.select("seqs", "id")


LOOP_THEN_HIGH_SQL = _SEQ_CTE + """
, fb AS (SELECT a.seq, a.id, a.rn, (SELECT b.seq FROM s b WHERE b.id = a.id AND b.is_b AND b.rn > a.rn ORDER BY b.rn LIMIT 1) AS bseq FROM s a WHERE a.is_a)
SELECT [seq, bseq] AS seqs, id FROM fb WHERE bseq IS NOT NULL
UNION ALL
SELECT [x.seq, y.seq, y.bseq] AS seqs, x.id FROM fb x JOIN fb y ON x.id = y.id AND y.rn = x.rn + 1 WHERE y.bseq IS NOT NULL
"""


def skip_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loop-then-high matches under each after-match skip rule."""
    # the matches feed all four rules: write them once
    m = written_table(P.loop_then_first_later(sequenced(spark, data_dir, shared=True), "id", "a", "b", 2), "loop-then-high-matches")
    return P.apply_skip_rules(m, "id").select("rule", "seqs", "id")
