"""Quality and toxicity on texts made up for the test, judged on rows that weren't learnt from."""

import random

from made_up import sentence
from tidewater.llm.quality import score_quality
from tidewater.llm.toxicity import grade_toxicity

#: harmless words that stand for insults
TELLING = ["grumble", "snarl", "gruff"]


def test_quality_on_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        text = sentence(rng, rng.randrange(30, 90)).capitalize() + "."
        bad = i % 5 == 0
        rows.append((i, text.replace(" ", "### ").upper() if bad else text, not bad))
    rows += [(4000, None, None), (4001, "", None), (4001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3)
    seen = docs.where("doc_id % 4 <> 2")
    scored = score_quality(docs.drop("good"), seen.where("good"), seen).collect()
    got = {r.doc_id: r.score for r in scored}
    unseen = [(got[i] >= 0.7) == good for i, _, good in rows[:3000] if i % 4 == 2]
    assert len(scored) == 3003 and all(0 <= s <= 1 for s in got.values())
    assert sum(unseen) / len(unseen) > 0.97
    assert {r.score for r in score_quality(docs, docs.limit(0), docs).collect()} == {0.5}
    assert score_quality(docs.limit(0), seen, seen).collect() == []


def test_grades_of_unseen_texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(2000):
        words = sentence(rng, rng.randrange(20, 80)).split()
        grade = (0, 0, 0, 1, 2)[i % 5]
        for _ in range((0, 2, 12)[grade]):
            words.insert(rng.randrange(len(words)), rng.choice(TELLING) + rng.choice(["", "s", "ing"]))
        rows.append((i, " ".join(words), grade, int(grade > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, toxic int")
    labels = docs.where("doc_id % 4 <> 2").drop("text")
    for column in ("grade", None):
        got = {r.doc_id: r for r in grade_toxicity(docs, labels, grade=column).collect()}
        unseen = [i for i in range(2000) if i % 4 == 2]
        assert sum(got[i].toxic == (rows[i][3] > 0) for i in unseen) / len(unseen) > 0.98
        assert sum(got[i].grade == rows[i][2] for i in unseen) / len(unseen) > 0.9
        mean = [sum(got[i].severity for i in unseen if rows[i][2] == g) for g in (0, 1, 2)]
        assert mean[0] < mean[1] < mean[2]


def test_odd_rows(spark, odd_docs):
    labels = odd_docs.selectExpr("doc_id", "if(doc_id % 2 = 0, 0, null) toxic")
    assert [r.toxic for r in grade_toxicity(odd_docs, labels).collect()] == [False] * odd_docs.count()
    assert [r.toxic for r in grade_toxicity(odd_docs, labels.limit(0)).collect()] == [False] * odd_docs.count()
    assert grade_toxicity(odd_docs.limit(0), labels).collect() == []
