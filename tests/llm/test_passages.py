import re
from collections import Counter

import pytest

from tidewater.llm.passages import remove_repeated_passages


def expected(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("window,chunk_bytes", [(35, 1 << 30), (35, 9000), (6, 9000), (1, 50000)])
def test_same_as_counting_every_window(odd_docs, window, chunk_bytes):
    rows = odd_docs.select("doc_id", "text").collect()
    got = {r.doc_id: r for r in remove_repeated_passages(odd_docs, window=window, chunk_bytes=chunk_bytes).collect()}
    assert len(got) == len(rows)
    for row, want in zip(rows, expected([r.text for r in rows], window)):
        r = got[row.doc_id]
        assert (r.n_words, r.n_removed, r.kept_text) == want
        assert sum(s.end - s.start for s in r.removed) == r.n_removed


def test_repeated_rows_empty_table_and_null_ids(spark, odd_docs):
    twice = odd_docs.unionByName(odd_docs).withColumn("chunk", odd_docs.doc_id)
    assert remove_repeated_passages(twice, window=5).count() == 2 * odd_docs.count()
    assert remove_repeated_passages(odd_docs.limit(0)).collect() == []
    null_id = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r.n_removed for r in remove_repeated_passages(null_id, window=2).collect()] == [3, 3]
