"""The segmented scan: values cross order ranges, ranges are even, and full rows move once."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.operators.patterns import flagged, next_row_pairs
from tidewater.operators.scan import KINDS, Ranges, Running, bucket_of, bucket_width, cut, running


def expected(rows, kind, i, key):
    own = [r for r in rows if r[0] == key]
    before, here, after = own[:i], own[i][2], own[i + 1 :]
    so_far = [r[2] for r in before] + [here]
    seen = [v for v in so_far if v is not None]
    return {
        "sum": sum(seen) if seen else None, "count": len(seen), "max": max(seen, default=None), "min": min(seen, default=None),
        "last": seen[-1] if seen else None, "prev": so_far[-2] if before else None, "next": after[0][2] if after else None,
        "first": so_far[0], "max_before": max([v for v in so_far[:-1] if v is not None], default=None),
    }[kind]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_every_kind(spark, width):
    rng = random.Random(width)
    rows = [(rng.choice(["hot", "hot", "x", None]), t, rng.choice([None, *range(-3, 9)])) for t in sorted(rng.sample(range(-200, 400), 150))]
    df = spark.createDataFrame(rows, "k string, t long, v int").repartition(5)
    got = running(df, ["k"], ["t"], [Running(kind, kind, F.col("v")) for kind in KINDS], bucket_of("t", width)).collect()
    places = Counter()
    for r in sorted(got, key=lambda r: r.t):
        assert {kind: r[kind] for kind in KINDS} == {kind: expected(rows, kind, places[r.k], r.k) for kind in KINDS}
        places[r.k] += 1
    assert len(got) == len(rows)


def test_ranges_are_even_despite_stray_and_bursty_values(spark):
    rng = random.Random(1)
    times = [rng.randrange(10**6) for _ in range(20_000)] + [5 * 10**8 + rng.randrange(1000) for _ in range(20_000)] + [-(10**15), 10**15]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    ranges = bucket_width(df, "t", rows_per_bucket=500)
    assert isinstance(ranges, Ranges)
    numbered = sorted((r.t, r.b) for r in df.select("t", bucket_of("t", ranges).alias("b")).collect())
    assert [b for _, b in numbered] == sorted(b for _, b in numbered)
    assert max(Counter(b for _, b in numbered).values()) < 3 * 500


def test_only_large_keys_are_cut(spark):
    df = spark.range(1000).selectExpr("IF(id % 2 = 0, 'large', concat('k', id % 100)) AS k", "id AS ts", "id AS seq", "true AS is_a")
    plan = next_row_pairs(df, "k", "a")._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and plan.count("Exchange") == 1
    bucket = cut(df, ["k"], "ts", rows_per_bucket=100)
    buckets = {r.k: r.n for r in df.groupBy("k").agg(F.countDistinct(bucket).alias("n")).collect()}
    assert buckets.pop("large") > 1 and set(buckets.values()) == {1}
    got = running(df, ["k"], ["ts"], [Running("nxt", "next", F.col("seq")), Running("n", "count", F.lit(1))], bucket).collect()
    for r in got:
        step = 2 if r.k == "large" else 100
        assert (r.nxt, r.n) == (r.seq + step if r.seq + step < 1000 else None, r.seq // step + 1)
