"""Clean web text line by line, then reject documents that lose too much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

WINDOW_WORDS = 8
MIN_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_LOST = 0.5

#: A line that one of these finds is dropped.
LINE_RULES = {
    "navigation": r"(?:[|»›•·>][^|»›•·>\n]{0,60}){3}|(?i:^\s*(?:home|menu|next|previous|back to top|skip to content|sign in|log ?in|share this)\b.{0,40}$)",
    "boilerplate": r"(?i:all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|accept (?:all )?cookies|subscribe to our|click here|enable javascript|lorem ipsum)",
    "symbols": r"(?:[#*$%&<>{}\\^~=_]{2,}[^#*$%&<>{}\\^~=_]{0,40}){4}",
    "shouting": r"(?:!{2,}[^!]{0,60}){3}|(?:\b\p{Lu}{2,}[^\p{L}]{1,4}){8}",
}
#: A line that ends otherwise, white space aside, is not prose.
CLOSING = r"[.!?…:;,\"'”’»“‘«›)\]。！？：；，、」』）】؟۔،।॥։።](?U:\s)*\z"


def repeated_window_words(words: Column, windows: Column, size: int) -> Column:
    """Words in windows that occur twice, from (fingerprint, place) of each window in order."""
    again = F.filter(windows, lambda w, i: (w["key"] == F.get(windows, i - 1)["key"]) | (w["key"] == F.get(windows, i + 1)["key"]))
    places = F.array_sort(F.transform(again, lambda w: w["place"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    add = lambda seen, at: F.struct((seen["words"] + at + size - F.greatest(at, seen["end"])).alias("words"), (at + size).alias("end"))
    return F.aggregate(places, start, add, lambda seen: seen["words"])


def clean_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    min_words: int = MIN_WORDS,
    most_repeated_percent: int = MOST_REPEATED_PERCENT,
    most_lost: float = MOST_LOST,
) -> DataFrame:
    """Drop lines that aren't prose and judge each document by what is left.

    Every line is held against :data:`LINE_RULES` and must end in a closing mark
    (:data:`CLOSING`); lines that fail are removed, as headings and menu entries are.  A
    document that loses more than ``most_lost`` of its characters is rejected, as are
    those of fewer than ``min_words`` words or with more than ``most_repeated_percent``
    of their words in runs of ``window`` words that occur twice.

    Returns per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``clean_text``, ``lost``, ``base_failed`` and
    ``kept``.  Null and empty texts have no words and fail; repeated rows are judged
    alike.  Everything is a SQL expression on one row, so nothing is shuffled.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("text"))
    rows = rows.withColumns({"words": F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""), "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    starts = F.when(F.size("words") > window, F.sequence(F.lit(0), F.size("words") - window)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("keys", F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(window)))))
    repeats = F.size(F.array_distinct("keys")) < F.size("keys")
    placed = F.array_sort(F.transform("keys", lambda x, i: F.struct(x.alias("key"), i.alias("place"))))
    rows = rows.withColumn("windows", F.when(repeats, placed)).drop("keys")

    fails = lambda line: line.rlike("|".join(f"(?:{r})" for r in LINE_RULES.values())) | ~line.rlike(CLOSING)
    rows = rows.withColumn("clean_text", F.array_join(F.filter("lines", lambda line: ~fails(line)), "\n"))
    chars = F.length(F.array_join("lines", "\n"))
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated_window_words(F.col("words"), F.col("windows"), window), F.lit(0)).cast("long").alias("n_repeat_words"),
        "clean_text",
        F.when(chars > 0, 1 - F.length("clean_text") / chars).otherwise(F.lit(0.0)).alias("lost"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= most_lost))
    # a generated row is computed once; a filter on it would otherwise compute its columns anew
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules of each document, and whether it is kept."""
    return clean_lines(read_table(spark, data_dir, "documents")).drop("clean_text")
