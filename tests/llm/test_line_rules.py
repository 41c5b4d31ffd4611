import re
from collections import Counter

from tidewater.llm.line_rules import clean_lines


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, again = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            again.update(range(i, i + 8))
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed


def test_counts(spark, odd_docs):
    extra = [(2000, "x y\nx y\n\n \nx y \n# | <b>\x0b\x1cz w"), (2001, "a b c d e f g h"), (2002, "a b c d e f g h " * 2), (2002, "a b c d e f g h " * 2), (2003, "a " * 9)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(extra, "doc_id long, text string"))
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in clean_lines(docs).collect())
    assert got == sorted((r.doc_id, *expected(r.text)) for r in docs.collect())


def test_lines(spark):
    prose = "\n".join(f"Morning {i} was cold, so {i * i} of them stayed in until {i + 3}." for i in range(6))
    menu = "Home | News | Sport | Weather | Contact"
    cases = {
        1: (prose, prose, True),
        2: (menu + "\n" + prose + "\nPrivacy policy", prose, True),
        3: ("\n".join(f"{menu} {i} {i * i} x{i} y{i} z{i}" for i in range(9)), "", False),
        4: ("\n".join(f"WIN{chr(65 + i)} BIG!! NOW!! CALL!! US{i} TODAY!!" for i in range(9)), "", False),
    }
    got = clean_lines(spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.clean_text, r.kept) for r in got} == {k: v[1:] for k, v in cases.items()}


def test_closing_marks(spark):
    prose = [f"Morning {i} was cold, so {i * i} of them stayed in until {i + 3}." for i in range(6)]
    entries = [f"{a} {b}" for a in ("Garden", "Kitchen", "Office") for b in ("chairs", "tables", "lamps", "shelves")]
    cases = {
        1: ("\r\n".join(prose) + "\r\n", "\r\n".join(prose) + "\r", True),
        2: ("\t\n".join(prose) + "\u00a0", "\t\n".join(prose) + "\u00a0", True),
        3: ("\n".join(entries), "", False),
        4: ("\n".join([*prose[:2], *(f"{e} for every room of the house" for e in entries)]), "\n".join(prose[:2]), False),
        5: ("\n".join([*prose, "Garden chairs", prose[0]]), "\n".join([*prose, prose[0]]), True),
        6: ("\n".join(["„Bleib noch ein wenig hier“", "「もう少しここにいて」", "Garden chairs"] + prose), "\n".join(["„Bleib noch ein wenig hier“", "「もう少しここにいて」"] + prose), True),
    }
    got = clean_lines(spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.clean_text, r.kept) for r in got} == {k: v[1:] for k, v in cases.items()}


def test_empty_table(odd_docs):
    assert clean_lines(odd_docs.limit(0)).collect() == []


def test_filters_come_after_the_rules(spark, odd_docs):
    cleaned = clean_lines(odd_docs)
    assert cleaned.where("kept").count() == sum(r.kept for r in cleaned.collect())
    plan = cleaned.where("kept AND lost < 0.1")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_count") == cleaned._jdf.queryExecution().optimizedPlan().toString().count("regexp_count")
    assert plan.index("Filter") < plan.index("Generate")
