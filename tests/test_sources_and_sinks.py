"""Text files read in splits, rows listed in code, labelled output and redistribution."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

from tidewater.operators.transforms import key_by, random_shuffle, rebalance, union_all, with_partition
from tidewater.plans.words import count_words_in_files
from tidewater.sources.sinks import write_labelled
from tidewater.sources.text_files import read_text_lines
from tidewater.sources.values import numbered_rows


@pytest.fixture
def small_splits(spark):
    """Files are cut every 500 bytes, and several pieces go to one task."""
    names = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _files(folder: Path) -> dict[str, list[str]]:
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice(["tide", "moss", "", "río\t", "石"]) for _ in range(rng.randrange(12)))
    files = {f"{name}.txt": [line() for _ in range(n)] for name, n in (("b", 300), ("a", 40), ("c", 1), ("d", 0))}
    files["e.txt"] = ["x " * 900 + "end", "", "carriage\rreturn\r", " "]
    for name, lines in files.items():
        (folder / name).write_bytes("".join(t + "\n" for t in lines).encode())
    return files


def test_lines_keep_their_numbers_across_splits(spark, tmp_path, small_splits):
    files = _files(tmp_path)
    lines = read_text_lines(spark, str(tmp_path))
    got = sorted((r.position, r.file.rsplit("/", 1)[1], r.line_no, r.text) for r in lines.collect())
    want = [(name, i, t) for name in sorted(files) for i, t in enumerate(files[name], start=1)]
    assert got == [(i, *row) for i, row in enumerate(want, start=1)]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5


def test_word_count_of_files(spark, tmp_path, small_splits):
    (tmp_path / "in").mkdir()
    files = _files(tmp_path / "in")
    count_words_in_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    seen, want = Counter(), []
    for i, text in enumerate((t for name in sorted(files) for t in files[name]), start=1):
        for pos, word in enumerate(text.rstrip(" ").split(" ") if text.rstrip(" ") else []):
            seen[word] += 1
            want.append((i, pos, word, seen[word]))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == want


def test_rows_are_numbered_in_list_order(spark):
    rows = [("z", None), ("a", 2), ("z", None)]
    assert sorted(map(tuple, numbered_rows(spark, rows, "name string, n int").collect())) == [(1, "z", None), (2, "a", 2), (3, "z", None)]
    assert numbered_rows(spark, [], "name string").collect() == []
    with pytest.raises(ValueError, match="seq"):
        numbered_rows(spark, [(1,)], "seq int")


def test_labelled_tables_and_streams(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, t string")
    assert sorted(map(tuple, write_labelled(df, str(tmp_path / "plain")).collect())) == [(1, "a", None), (2, None, None)]
    df.write.parquet(str(tmp_path / "in"))
    stream = lambda: spark.readStream.schema(df.schema).parquet(str(tmp_path / "in"))
    assert write_labelled(stream(), str(tmp_path / "out"), "x").count() == 2
    df.limit(1).write.mode("append").parquet(str(tmp_path / "in"))
    again = write_labelled(stream(), str(tmp_path / "out"), "x").collect()
    assert len(again) == 3 and {r.label for r in again} == {"x"}


def test_redistribution(spark):
    df = spark.range(4000).selectExpr("id", "id % 7 AS k")
    keyed = with_partition(key_by(df, "k", partitions=5)).select("k", "partition").distinct()
    assert keyed.count() == 7
    sizes = lambda d: [r["count"] for r in with_partition(d).groupBy("partition").count().collect()]
    assert len(sizes(rebalance(df))) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    even = sizes(rebalance(df, 5))
    assert len(even) == 5 and max(even) - min(even) <= 8
    spread = random_shuffle(df, 7, ["id"], 5)
    assert sum(sizes(spread)) == 4000 and max(sizes(spread)) < 1000
    assert sorted(with_partition(spread).collect()) == sorted(with_partition(random_shuffle(df.repartition(3), 7, ["id"], 5)).collect())


def test_union_needs_equal_columns(spark):
    with pytest.raises(TypeError, match="differ"):
        union_all(spark.range(1), spark.range(1).selectExpr("CAST(id AS int) AS id"))
