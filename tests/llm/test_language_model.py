import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidewater.llm.language_model import score_texts


def model(texts, order):
    """Counts of the byte after every context of up to ``order`` bytes."""
    seen = defaultdict(Counter)
    for t in texts:
        t = b"\xfe" * order + t + b"\xff"
        for i in range(order, len(t)):
            for n in range(order + 1):
                seen[t[i - n : i]][t[i]] += 1
    return seen


def chance(seen, context, byte):
    known, out = set(), 0.0
    for n in range(len(context), -1, -1):
        here = {b: c for b, c in seen.get(context[len(context) - n :], {}).items() if b not in known}
        total = sum(here.values())
        if byte in here:
            return out + math.log10((here[byte] - 0.5) / total)
        if here:
            out += math.log10(0.5 * len(here) / total)
        known |= here.keys()
    return out - math.log10(256 - len(known))


@pytest.mark.parametrize("order,chunk_bytes", [(5, 1 << 23), (4, 3000)])
def test_same_as_a_plain_trie(spark, odd_docs, order, chunk_bytes):
    docs = odd_docs.where("coalesce(length(text), 0) < 3000").withColumn("learnt", F.col("doc_id") % 3 > 0)
    docs = docs.unionByName(docs.where("doc_id < 60"))
    rows = docs.collect()
    learnt = [(r.text or "").encode() for r in rows if r.learnt]
    seen = model(learnt, order)
    tokens = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t.lower()) + [None]
    counts = Counter(w for t in learnt for w in tokens(t))
    total = sum(counts.values())
    want = []
    for r in rows:
        t = (r.text or "").encode()
        padded = b"\xfe" * order + t + b"\xff"
        score = sum(chance(seen, padded[i - order : i], padded[i]) for i in range(order, len(padded)))
        own = [counts[w] for w in tokens(t)]
        base = sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in own)
        want.append((r.doc_id, r.learnt, len(own), sum(c > 0 for c in own), total, base, score))
    got = score_texts(docs, F.col("learnt"), order=order, chunk_bytes=chunk_bytes).collect()
    for g, w in zip(sorted(map(tuple, got)), sorted(want), strict=True):
        assert g[:5] == w[:5] and g[5:] == pytest.approx(w[5:], rel=1e-5)


def test_nothing_to_learn_from_and_empty_table(spark, odd_docs):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert got[1].score == pytest.approx(-3 * math.log10(256), rel=1e-5) and got[2].n_known == 0 == got[2].train_tokens
    assert score_texts(odd_docs.limit(0), F.lit(True)).collect() == []
