"""Source audits against a count of everything in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm.source_audit import audit_sources, keep_skybands, share, skyband

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(0x41, 0x5B)}


def expected(rows, min_docs, top):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = TERM.findall(text.translate(UPPER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        q = shares(sum((counts[lang, s] for s in names), Counter()))
        p = {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in names - {s})
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


def made_up_rows():
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "abcdé日" for b in "xyz𝒳" for c in ["", "q", "ß", "\u0085", "｡"]]
    rows = []
    for i in range(900):
        lang, source = rng.choice(["en", "en", "fr", None, ""]), rng.choice(["hot"] * 4 + ["s1", "S1", "é", "｡", "𝒳", None, ""])
        favoured = words[hash_of(source) % 60 :][:20]
        rows.append((" ".join(rng.choice(favoured if rng.random() < 0.3 else words).upper() for _ in range(rng.randrange(60))), lang, source))
    rows += [(None, "en", "no text"), ("", "de", "alone"), ("rare words only", "nl", "one"), ("12 34", "nl", "two"), (None, None, None)]
    return rows + rows[:5]


def hash_of(source):
    return sum((source or "").encode())


def test_ranks(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, term string").repartition(7)
    for min_docs, top in ((30, 50), (3, 4), (1, 1)):
        got = [tuple(r) for r in audit_sources(docs, min_docs=min_docs, top=top, slices=5).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(rows, min_docs, top)


def test_skyband_holds_all_that_few_dominate():
    rng = np.random.default_rng(6)
    for size, k in ((0, 3), (1, 1), (40, 1), (3000, 1), (3000, 20)):
        n, lang_n, term = rng.integers(1, 60, size), rng.integers(1, 60, size), rng.permutation(size)
        dominators = [((n >= n[i]) & (lang_n <= lang_n[i]) & (term < term[i])).sum() for i in range(size)]
        assert sorted(skyband(n, lang_n, term, k)) == [i for i in range(size) if dominators[i] < k]


def test_shares_are_exact(spark):
    cases = [(0, 1, 0), (7, 3, 11), (10**12, 10**9, 3 * 10**15), (2**62, 7, 2**62), (999_999_999_999, 10**6, 10**12)]
    got = spark.createDataFrame(cases, "n long, terms long, total long").select(share(F.col("n"), F.col("terms"), F.col("total"))).collect()
    assert [r[0] for r in got] == [1 + 10**9 * (n + 5) // (total + 5 * terms) for n, terms, total in cases]


def test_empty_table(odd_docs):
    assert audit_sources(odd_docs.limit(0)).collect() == []
    assert list(keep_skybands([], 3)) == []
