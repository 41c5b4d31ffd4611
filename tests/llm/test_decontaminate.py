import re

import pytest

from tidewater.llm.decontaminate import find_benchmark_passages


def words(t):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))


def expected(text, items, window):
    w, hit, names = words(text), set(), set()
    for name, item in items:
        v = words(item)
        size = min(window, len(v))
        for k in range(len(v) - size + 1) if v else ():
            for i in range(len(w) - size + 1):
                if w[i : i + size] == v[k : k + size]:
                    hit.update(range(i, i + size))
                    names.update([] if name is None else [str(name)])
    return len(w), len(hit), sorted(names)


@pytest.mark.parametrize("window,block_bytes", [(10, 1 << 20), (10, 900), (3, 1 << 20)])
def test_same_as_comparing_every_window(spark, odd_docs, odd_texts, window, block_bytes):
    copied, shared = odd_texts[8].split(), odd_texts[-16].split()
    items = [(1, " ".join(copied[5:40])), (2, "x " + ", ".join(shared[:11]).upper() + " y"), (10, "One!"), (11, "a A a"), (12, ""), (13, None), (None, "é 日本 x")]
    items += [(20, " ".join(copied[:9])), (21, " ".join(copied[:10])), (21, " ".join(copied[:10])), (22, "nowhere " * 12)]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = odd_docs.unionByName(odd_docs.limit(9))
    got = sorted(
        (r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"])
        for r in find_benchmark_passages(docs, table, window=window, block_bytes=block_bytes).collect()
    )
    assert got == sorted((r.doc_id, *expected(r.text, items, window)) for r in docs.select("doc_id", "text").collect())
    assert sum(x[2] > 0 for x in got) > 5


def test_empty_tables(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(not r.hits and r["items"] == [] for r in find_benchmark_passages(odd_docs, none).collect())
    assert find_benchmark_passages(odd_docs.limit(0), none).collect() == []
