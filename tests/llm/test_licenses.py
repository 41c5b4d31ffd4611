import re
import time

from tidewater.llm.licenses import PHRASES, document_licenses, find_licenses, rules


def expected(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, p) for p in PHRASES for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    return len(w), sorted(places)


CASES = [
    "mit license",
    "MIT\nLicense, MIT-License mit license",
    "Released under the MIT License. Or: Apache  License / General Public License!",
    "permit license; mit licenses; mit é license; émit license",
    "a b " * 50 + "General public license " * 40 + "end",
    "Licensed under the Apache License, Version 2.0.",
    "Licensed under CC BY-NC 4.0",
    "SPDX-License-Identifier: BSD-3-Clause",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "a\u2028b mit license \u2029 apache license a\u0085 b general public license",
]


def test_phrases_and_labels(spark, odd_docs):
    extra = spark.createDataFrame([(3000 + i, t) for i, t in enumerate(CASES)] + [(3000, CASES[0])], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionAll(extra)
    got = sorted((r.doc_id, r.n_words, [(p.start, p.found) for p in r.phrases]) for r in find_licenses(docs).collect())
    assert got == sorted((r.doc_id, *expected(r.text)) for r in docs.collect())
    notices = {r.doc_id - 3000: [(n.label, n.priority, n.start, n.end) for n in r.notices] for r in find_licenses(extra).collect()}
    assert notices[5] == [("apache-2.0", 1, 0, 8)]
    assert notices[6] == [("cc-by-nc", 1, 0, 7)]
    assert [n[0] for n in notices[7]] == ["bsd-3-clause"] and [n[:2] for n in notices[8]] == [("mit", 2)]


def examples(pattern):
    """For each alternative of a regex, a text that it matches."""
    while group := re.search(r"\((?:\?:)?([^()]*)\)(\?|\{0[^}]*\})?(?:\{[^}]*\})?", pattern):
        choice = "" if group[2] else group[1].split("|")[0]
        pattern = pattern[: group.start()] + choice + pattern[group.end() :]
    return re.sub(r".\?", "", re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace(r"\S+", "x"))).split("|")


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r.doc_id]: {n.label for n in r.notices} for r in find_licenses(docs).collect()}


def test_every_rule_has_its_keyword(spark):
    found = rules()
    assert len(found) > 200 and all(re.compile(pattern) for *_, pattern in found)
    assert all(len(keyword) > 2 for *_, keywords, _ in found for keyword in keywords)
    wanted = [(label, text) for label, _, keywords, pattern in found for text in examples(pattern)]
    assert all(any(keyword in f" {text} " for keyword in keywords) for _, _, keywords, pattern in found for text in examples(pattern))
    got = labels(spark, [text for _, text in wanted])
    assert [(label, text, got[text]) for label, text in wanted if label not in got[text]] == []


def test_notices_without_the_word_license(spark):
    wanted = {
        "Released under Apache 2.0": "apache-2.0",
        "Distributed under MPL 2.0": "mpl-2.0",
        "CDDL 1.0": "cddl",
        "EUPL 1.2": "eupl",
        "WTFPL": "wtfpl",
        "It is in the public\ndomain": "public-domain",
        "a public-domain dedication": "public-domain",
    }
    assert labels(spark, list(wanted)) == {text: {label} for text, label in wanted.items()}


def test_common_notices(spark):
    wanted = {
        "It is released under the GPL.": "gpl",
        "GPL version 2": "gpl-2.0",
        "GPLv3+": "gpl-3.0",
        "LGPL": "lgpl",
        "MIT licence": "mit",
        "License: MIT": "mit",
        "Distributed under the BSD.": "bsd",
        "Apache License": "apache",
        "the Mozilla Public Licence, v. 2.0": "mpl-2.0",
        "This file is part of the Sleepycat License": "sleepycat",
        "The Software shall be used for Good, not Evil.": "json",
    }
    assert labels(spark, list(wanted)) == {text: {label} for text, label in wanted.items()}


def test_labels_of_a_table(spark, tmp_path, odd_docs):
    spark.createDataFrame([(1, CASES[5]), (2, None), (3, "Apache License")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].base_labels, got[1].labels, got[1].score) == (1, 3, "apache", "apache,apache-2.0", 0.9)
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert (got[3].labels, got[3].score) == ("apache", 0.5)
    assert find_licenses(odd_docs.limit(0)).collect() == []


def test_thousands_of_notices_in_one_text(spark):
    """Places keep their order over many lists, and twice the notices take about twice the time."""

    def taken(n):
        docs = spark.createDataFrame([(1, "see the mit license or " * n)], "doc_id long, text string")
        start = time.monotonic()
        row = find_licenses(docs).first()
        assert [p.start for p in row.phrases] == [2 + 5 * i for i in range(n)] and len(row.notices) == n
        return time.monotonic() - start

    taken(10)
    short, long = taken(4000), taken(16000)
    assert long < 8 * short + 2
