"""Sequence patterns on six hand-made rows (A = sensor_1, B = sensor_2), one key,
ordered by (ts, seq); rows 3 and 4 share a second."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import patterns as P

ROWS = [(1, "sensor_1", 1, 10), (2, "sensor_1", 2, 20), (3, "sensor_2", 4, 30), (4, "sensor_1", 4, 400), (5, "sensor_2", 5, 50), (6, "sensor_2", 6, 60)]


@pytest.fixture(scope="module")
def seqd(spark):
    df = spark.createDataFrame(ROWS, "seq long, id string, ts long, vc int").withColumn("k", F.lit("all"))
    conds = {"a": F.col("id") == "sensor_1", "b": F.col("id") == "sensor_2", "u": F.col("vc") > 20}
    return P.sequence(df, "k", "ts", "seq", conds, width=1).cache()


def pairs(df, a, b):
    return sorted((r[a], r[b]) for r in df.collect())


def lists(df, col="seqs"):
    return sorted(list(r[col]) for r in df.collect())


def test_next(seqd):
    p = P.next_row_pairs(seqd, "k", "a", width=1)
    assert pairs(p.where("nxt_is_b"), "a_seq", "nxt_seq") == [(2, 3), (4, 5)]
    assert sorted(r["a_seq"] for r in p.where(F.col("nxt_seq").isNotNull() & ~F.col("nxt_is_b")).collect()) == [1]


def test_followed_by_and_any(seqd):
    assert pairs(P.first_later(seqd, "k", "a", "b"), "a_seq", "b_seq") == [(1, 3), (2, 3), (4, 5)]
    anyb = P.pairs_within(seqd, "k", "a", "b", 100)
    assert pairs(anyb, "a_seq", "b_seq") == [(1, 3), (1, 5), (1, 6), (2, 3), (2, 5), (2, 6), (4, 5), (4, 6)]


def test_times_and_ranges(seqd):
    assert lists(P.nth_next_of(seqd, "k", "a", 1)) == [[1, 2], [2, 4]]
    both = P.nth_next_of(seqd, "k", "a", 1).unionByName(P.nth_next_of(seqd, "k", "a", 2))
    assert lists(both) == [[1, 2], [1, 2, 4], [2, 4]]


def test_one_or_more_and_combinations(seqd):
    runs = P.pairs_within(seqd, "k", "a", "a", 100, include_self=True)
    got = sorted((r["a_seq"], r["b_n"] - r["a_n"] + 1, r["b_seq"]) for r in runs.collect())
    assert got == [(1, 1, 1), (1, 2, 2), (1, 3, 4), (2, 1, 2), (2, 2, 4), (4, 1, 4)]
    assert pairs(P.pairs_within(seqd, "k", "a", "a", 100), "a_seq", "b_seq") == [(1, 2), (1, 4), (2, 4)]


def test_until_and_consecutive(seqd):
    loops = P.loops_until(seqd, "k", "a", "u", 2)
    assert sorted((r["start_seq"], r["len"], r["end_seq"]) for r in loops.collect()) == [(1, 2, 2)]
    assert lists(P.adjacent_run(seqd, "k", ["a", "a"])) == [[1, 2]]


def test_group_within_and_timeout(seqd):
    assert lists(P.adjacent_run(seqd, "k", ["a", "b", "a", "b"])) == [[2, 3, 4, 5]]
    p = P.next_row_pairs(seqd, "k", "a", width=1)
    within = p.where(F.col("nxt_is_b") & (F.col("nxt_ts") - F.col("a_ts") < 2))
    assert pairs(within, "a_seq", "nxt_seq") == [(4, 5)]
    expired = p.where(F.col("nxt_seq").isNull() | (F.col("nxt_is_b") & (F.col("nxt_ts") - F.col("a_ts") >= 2)))
    assert sorted((r["a_seq"], r["a_ts"] + 2) for r in expired.collect()) == [(2, 4)]


def test_skip_rules(seqd):
    m = P.loop_then_first_later(seqd, "k", "a", "b", 2)
    assert lists(m) == [[1, 2, 3], [1, 3], [2, 3], [4, 5]]
    rules = P.apply_skip_rules(m, "k").collect()
    by_rule = {}
    for r in rules:
        by_rule.setdefault(r["rule"], []).append(list(r["seqs"]))
    assert sorted(by_rule[P.NO_SKIP]) == [[1, 2, 3], [1, 3], [2, 3], [4, 5]]
    assert sorted(by_rule[P.SKIP_TO_NEXT]) == [[1, 2, 3], [2, 3], [4, 5]]
    assert sorted(by_rule[P.SKIP_TO_LAST]) == [[1, 2, 3], [2, 3], [4, 5]]
    assert sorted(by_rule[P.SKIP_PAST_LAST_EVENT]) == [[1, 2, 3], [4, 5]]


def test_not_followed_by_uses_next(spark):
    classes = ["A", "C", "A", "B", "C", "A", "X", "C"]
    df = spark.createDataFrame([(i + 1, "k", i + 1, c) for i, c in enumerate(classes)], "seq long, k string, ts long, cls string")
    s = P.sequence(df, "k", "ts", "seq", {"a": F.col("cls") == "A", "b": F.col("cls") == "B", "c": F.col("cls") == "C"}, width=2)
    p = P.next_row_pairs(s, "k", "a", width=2)
    assert pairs(p.where("nxt_is_c"), "a_seq", "nxt_seq") == [(1, 2)]


def _loops_by_hand(rows, min_len):
    out = []
    for key in {r[1] for r in rows}:
        seg = []
        for seq, _, ts, vc in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0])):
            if vc is not None and vc > 20:
                seg = []
            elif vc is not None and vc < 20:
                seg.append(seq)
                for i in range(len(seg) - min_len + 1):
                    out.append((key, seg[i], len(seg) - i, seq))
    return sorted(out)


def test_loops_across_many_ranges_match_a_sequential_walk(spark):
    import random

    rnd = random.Random(5)
    rows = [(i, f"k{rnd.randint(0, 2)}", rnd.randint(0, 40), rnd.choice([None, 5, 10, 19, 20, 25])) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    seqd = P.sequence(df, "id", "ts", "seq", {"a": F.col("vc") < 20, "u": F.col("vc") > 20}, width=3)
    for min_len, width in [(2, 3), (1, 7), (3, None)]:
        got = sorted((r["id"], r["start_seq"], r["len"], r["end_seq"]) for r in P.loops_until(seqd, "id", "a", "u", min_len, width=width).collect())
        assert got == _loops_by_hand(rows, min_len)


def _skip_to_last_by_hand(classes, max_loop):
    """Search from each row in turn; after a match, go on from its last loop row."""
    found, at = [], 0
    while at < len(classes):
        end = next((j for j in range(at, len(classes)) if classes[j] == "B"), None)
        if classes[at] != "A" or end is None:
            at += 1
            continue
        loop = 1
        while loop < max_loop and classes[at + loop] == "A":
            loop += 1
        found.append([*range(at, at + loop), next(j for j in range(at + loop, len(classes)) if classes[j] == "B")])
        at = max(at + 1, at + loop - 1)
    return found


@pytest.mark.parametrize("max_loop", [1, 2, 3, 4])
def test_skip_to_last_follows_each_match(spark, max_loop):
    rng = random.Random(max_loop)
    keys = {"short": "AAAB", "none": "AAAA"} | {f"k{i}": "".join(rng.choice("AAABX") for _ in range(40)) for i in range(6)}
    rows = [(n * 1000 + i, k, i, c) for n, (k, classes) in enumerate(keys.items()) for i, c in enumerate(classes)]
    df = spark.createDataFrame(rows, "seq long, k string, ts long, cls string")
    seqd = P.sequence(df, "k", "ts", "seq", {"a": F.col("cls") == "A", "b": F.col("cls") == "B"}, width=5)
    rules = P.apply_skip_rules(P.loop_then_first_later(seqd, "k", "a", "b", max_loop), "k").where(F.col("rule") == P.SKIP_TO_LAST)
    want = [[n * 1000 + i for i in match] for n, classes in enumerate(keys.values()) for match in _skip_to_last_by_hand(classes, max_loop)]
    assert lists(rules) == sorted(want)
    if max_loop == 3:
        assert sum(m[0] < 1000 for m in want) == 2


def test_loops_need_no_second_scan(spark):
    df = spark.range(50).selectExpr("id AS seq", "'k' AS id", "id AS ts", "IF(id % 20 = 19, 25, 5) AS vc")
    seqd = P.sequence(df, "id", "ts", "seq", {"a": F.col("vc") < 20, "u": F.col("vc") > 20})
    loops = P.loops_until(seqd, "id", "a", "u", 2, width=4)
    assert "Window" not in loops._jdf.queryExecution().executedPlan().toString()
    assert loops.count() == 2 * (19 * 18 // 2) + 10 * 9 // 2
