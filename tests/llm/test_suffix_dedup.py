import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm.lookup import in_chunks, split_by_range
from tidewater.llm.suffix_dedup import _segments, equal_suffixes, remove_known_strings
from tidewater.llm.textbytes import buffer_of


@pytest.mark.parametrize("letters,depth", [(2, 50), (26, 50), (1, 33), (3, 7)])
def test_suffix_order(letters, depth):
    rng = np.random.default_rng(letters)
    text = rng.integers(97, 97 + letters, 3000).astype(np.uint8)
    text[1000:1500] = text[:500]
    starts = rng.permutation(len(text) - depth)
    order, group = equal_suffixes(text, starts, depth)
    strings = [text[s : s + depth].tobytes() for s in starts[order]]
    # bytes beyond the branching word order a blind trie's leaves, so only groups are compared
    assert len(set(strings)) == len(set(group))
    assert len({(g, s) for g, s in zip(group, strings)}) == len(set(group))
    assert [s[:8] for s in strings] == sorted(s[:8] for s in strings)


def expected(rows, size):
    least = {}
    for i, t in rows:
        for k in range(len(t) - size + 1):
            s = t[k : k + size]
            least[s] = min(i, least.get(s, i))
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - size + 1):
            if least[t[k : k + size]] < i:
                gone[k : k + size] = True
        yield i, (len(t), int(gone.sum()), bytes(b for b, g in zip(t, gone) if not g))


@pytest.mark.parametrize("size,chunk_bytes", [(50, 1 << 30), (50, 9000), (9, 20000)])
def test_same_as_comparing_every_string(odd_docs, size, chunk_bytes):
    rows = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.select("doc_id", "text").collect()]
    got = {r.doc_id: r for r in remove_known_strings(odd_docs, size=size, chunk_bytes=chunk_bytes).collect()}
    assert len(got) == len(rows)
    for i, want in expected(rows, size):
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == want
        assert sum(s.end - s.start for s in got[i].removed) == got[i].n_removed


def test_repeated_rows_null_ids_and_empty_table(spark, odd_docs):
    text = "0123456789" * 6
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (8, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 99, r.n_removed) for r in remove_known_strings(rows).collect()) == [(3, 0), (3, 0), (8, 60), (99, 60)]
    assert remove_known_strings(odd_docs.limit(0)).collect() == []


def test_rows_without_ids_are_one_document_in_many_chunks(spark):
    text = "0123456789" * 6
    rows = spark.createDataFrame([(None, f"{i} {text}") for i in range(200)] + [(3, text)], "doc_id long, text string")
    assert in_chunks(rows, "doc_id", "text", 1000)[0].select("chunk").distinct().count() > 5
    got = remove_known_strings(rows, chunk_bytes=1000).collect()
    assert sorted({(r.doc_id or 99, r.n_removed) for r in got}) == [(3, 0), (99, 60)] and len(got) == 201


def test_parts_are_even():
    rng = np.random.default_rng(4)
    data, offsets = buffer_of(pa.array(["".join(map(chr, rng.integers(97, 123, 20_000))) for _ in range(40)]))
    anchors = np.unique(_segments(data, offsets, 50, 20)[3])
    sizes = [b - a for _, a, b in split_by_range(anchors, 366)]
    assert len(sizes) == 366 and max(sizes) < 3 * len(anchors) / 366
