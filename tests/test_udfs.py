"""User aggregates over more keys than a task keeps at once."""

from __future__ import annotations

import random
from collections import defaultdict

from tidewater.operators.udfs import aggregate_by


def test_few_accumulators_at_a_time(spark):
    class Spread:
        """Difference between the largest and smallest value."""

        def create(self):
            return None

        def add(self, acc, value):
            return acc if value is None else (min(acc[0], value), max(acc[1], value)) if acc else (value, value)

        def merge(self, a, b):
            return (min(a[0], b[0]), max(a[1], b[1])) if a and b else a or b

        def result(self, acc):
            return int(acc[1] - acc[0]) if acc else None

    rng = random.Random(5)
    rows = [(rng.choice([None, *range(40)]), rng.choice(["a", "b", None]), rng.choice([None, rng.randrange(1000)])) for _ in range(3000)]
    want = defaultdict(list)
    for k, g, v in rows:
        want[k, g] += [] if v is None else [v]
    df = spark.createDataFrame(rows, "k long, g string, v int").repartition(6)
    got = aggregate_by(df, ["k", "g"], "v", Spread(), "spread", "long", held_keys=7).collect()
    assert {(r.k, r.g): r.spread for r in got} == {key: max(v) - min(v) if v else None for key, v in want.items()}
    assert len(got) == len(want)
    assert aggregate_by(df.limit(0), ["k", "g"], "v", Spread(), "spread", "long").collect() == []
