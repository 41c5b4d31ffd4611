import re
from collections import defaultdict

import pytest

from tidewater.llm.curriculum import curriculum_mix


def shared_out(sizes, weights, total):
    """Share by weight, then move what exceeds twice a source's size, again and again."""
    target = {s: 0.0 for s in sizes}
    free, left = set(sizes), total
    while free and left > 1e-9:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if target[s] + level * weights[s] >= 2 * sizes[s] - 1e-9}
        for s in free:
            target[s] = min(2.0 * sizes[s], target[s] + level * weights[s])
        left, free = total - sum(target.values()), free - full
    return target


@pytest.mark.parametrize("slice_documents", [100000, 4])
def test_targets_and_limits(spark, odd_docs, slice_documents):
    docs = odd_docs.unionByName(odd_docs.limit(9))
    rows = docs.select("doc_id", "text", "source").collect()
    got = curriculum_mix(docs, slice_documents=slice_documents).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((r.doc_id, r.size) for r in got) == sorted((r.doc_id, count(r.text)) for r in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += count(r.text)
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    for r in got:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        assert (r.position is None) == (r.taken == 0) and (r.position is None or 0 <= r.position <= 1)
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, curriculum_mix(docs.repartition(2), slice_documents=slice_documents).collect()))


def test_positions_follow_the_schedule(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'a b' text", "concat('s', id % 3) source")
    got = curriculum_mix(docs, total_share=1.0, weights=(1, 1, 1)).collect()
    half = {s: sum(r.position < 0.5 for r in got if r.source == s) / 2000 for s in ("s0", "s1", "s2")}
    # weights 2 to 1, 1 to 1 and 1 to 3 put 7/12, 1/2 and 3/8 of the demand in the first half
    assert half == {"s0": pytest.approx(7 / 12, abs=0.01), "s1": pytest.approx(1 / 2, abs=0.01), "s2": pytest.approx(3 / 8, abs=0.01)}


def test_empty_tables(spark, odd_docs):
    assert curriculum_mix(odd_docs.limit(0)).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, "", "s")], "doc_id long, text string, source string")
    assert [r.taken for r in curriculum_mix(blank).collect()] == [0, 0]
