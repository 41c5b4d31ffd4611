"""Tokenizing, strict line parsing, JSON fields and word-count traces on small
hand-made inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.functions.json import is_json_object, json_field_text, json_string, typed_fields
from tidewater.functions.text import tokens
from tidewater.plans.words import running_word_counts

WORDS = ["tide river", "river stone", "tide tide river", "stone", "moss stone moss"]


def test_tokens_keep_inner_empties_and_drop_trailing(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("\tx\t ",), (None,)], "text string")
    got = [r[0] for r in df.select(tokens("text")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["\tx\t"], None]


def test_word_count_trace(spark):
    df = spark.createDataFrame(list(enumerate(WORDS, start=1)), "line_id long, text string")
    out = running_word_counts(df, width=1).orderBy("line_id", "pos").collect()
    assert [r["n"] for r in out] == [1, 1, 2, 1, 2, 3, 3, 2, 1, 3, 2]


def test_json_fields(spark):
    # made-up records: a good one, a quoted level, a truncated value and an array
    rows = [
        (1, '{"id": "s_1", "ts": 1000, "vc": 5}'),
        (2, '{"ts": 7, "vc": "12", "id": "s_2", "x": {"a": [1]}}'),
        (3, '{"id": "s_3", "ts": 1000, "vc": 5, "extra": {"a'),
        (4, "[1, 2]"),
        (5, None),
        (6, '{"vc": 1} junk'),
        (7, '{"vc": 1}{"vc": 2}'),
        (8, "{'vc': 1}"),
    ]
    df = spark.createDataFrame(rows, "rid int, value string")
    v = typed_fields(F.col("value"), "id string, ts bigint, vc int")
    out = df.select("rid", is_json_object(F.col("value")).alias("ok"), json_field_text(F.col("value"), "vc").alias("t"), v["vc"].alias("vc")).orderBy("rid").collect()
    assert [tuple(r) for r in out] == [(1, True, "5", 5), (2, True, "12", None), (3, False, None, None), (4, False, None, None), *[(i, False, None, None) for i in (5, 6, 7, 8)]]


def test_json_string_fields_only(spark):
    df = spark.createDataFrame([(1, '{"id": "a"}'), (2, '{"id": 5}'), (3, '{"id": {"b": 1}}'), (4, '{"id": null}'), (5, "{}"), (6, None)], "rid int, value string")
    assert {r.rid: r.got for r in df.select("rid", json_string(F.col("value"), "id").alias("got")).collect()} == {1: "a", **dict.fromkeys(range(2, 7))}


def test_json_objects_with_repeated_keys_and_odd_ends(spark):
    texts = {
        '{"id":"a","id":"b"}': (True, "b"), '{"x":{"y":1,"y":2},"id":"c"}': (True, "c"), ' {"id":"d"} \n': (True, "d"), "{}": (True, None),
        '{"a":1},"end"],["x"': (False, None), '{"a":1},{"end":"x"}],["x"': (False, None), '{"a":1}],[{"a":2}': (False, None), '{"a":1},{"b":2}': (False, None),
        '{"a":1}]': (False, None), '{"a":1} x': (False, None), '{"a":1': (False, None), "{'a':1}": (False, None), '{"a":NaN}': (False, None), "[1]": (False, None), '"{}"': (False, None), "1": (False, None), "null": (False, None),
    }
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = df.select("value", is_json_object(F.col("value")).alias("ok"), json_string(F.col("value"), "id").alias("id")).collect()
    assert {r.value: (r.ok, r.id) for r in got} == texts
