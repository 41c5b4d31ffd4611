"""Rearranged texts against a count of their tokens by one regular expression."""

import random
import re
from hashlib import sha256

from tidewater.llm.fill_in_middle import MEMO_BYTES, Memo, Tokens, chunks_of, document_forms, fill_in_middle
from made_up import sentence

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, seed=42):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    spm = h4 % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(tokens), "spm" if spm else "psm", len(prefix), len(middle), output


def odd_rows(odd_texts):
    rng = random.Random(3)
    marks = ["a <P> b", "<P", "<S", "<<S>", "<", "x" * 200_000, " " * 200_000 + "é", "é" * 70_000 + "   日本 " * 9000]
    mixed = ["".join(rng.choice(["ab", " ", "\n", "é", "日", "\u0085", "<S", "\x1c", "."]) for _ in range(rng.randrange(9000))) for _ in range(60)]
    texts = [*odd_texts, *marks, *mixed]
    return [(i, t) for i, t in enumerate(texts)] + [(i + 5000, t) for i, t in enumerate(texts)] + [(None, "no id here"), (None, None), (3, "again"), (3, "again")]


def test_forms(spark, odd_texts):
    rows = odd_rows(odd_texts)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, output string, n int").repartition(3)
    got = sorted((tuple(r) for r in fill_in_middle(docs).collect()), key=repr)
    assert got == sorted((expected(*r) for r in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_digests(spark, odd_texts, tmp_path):
    rows = odd_rows(odd_texts)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: sha256((text or "").encode()).hexdigest()
    want = sorted(((*(e := expected(*r))[:5], digest(e[5]), digest(r[1])) for r in rows), key=repr)
    assert sorted((tuple(r) for r in document_forms(spark, str(tmp_path)).collect()), key=repr) == want


def test_shared_passages_are_counted_once():
    rng = random.Random(8)
    shared = sentence(rng, 20_000, 10**6)
    texts = [(sentence(rng, 50 + i) + " " + shared).encode()[:60_000].strip() for i in range(20)]
    memo = Memo()
    for text in texts:
        assert b"".join(chunks_of(text)) == text
        assert Tokens(text, memo).count == len(text.split())
    assert memo.held < 3 * len(texts[0])


def test_memo_is_bounded():
    memo = Memo(limit=10_000)
    rng = random.Random(9)
    for _ in range(30):
        text = sentence(rng, 2000, 10**6).encode()
        assert Tokens(text, memo).count == 2000
        assert memo.held < 10_000 + 65_536 < MEMO_BYTES


def test_empty_table(odd_docs):
    assert fill_in_middle(odd_docs.limit(0)).collect() == []
