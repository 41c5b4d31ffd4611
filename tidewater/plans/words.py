"""Jobs over text lines: tokens and running word counts, of tables and of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater.functions.text import tokens
from tidewater.operators.scan import Running, bucket_of, bucket_width, running
from tidewater.sources.tables import read_table
from tidewater.sources.text_files import read_text_lines


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token (line_id, 0-based pos, token); an empty line gives one ''."""
    return word_lines(spark, data_dir).select("line_id", F.posexplode(tokens("text")).alias("pos", "token"))


# DuckDB's string_split keeps empty pieces, like the tokenizer.
LINE_TOKENS_SQL = r"""
WITH t AS (
  SELECT line_id, text, rtrim(text, ' ') AS tt FROM word_lines),
s AS (
  SELECT line_id, CASE WHEN text = '' THEN [''] WHEN tt = '' THEN [] ELSE string_split(tt, ' ') END AS toks FROM t)
SELECT line_id, CAST(g.i - 1 AS INTEGER) AS pos, toks[g.i] AS token
FROM s, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) g
"""


def word_tokens(df: DataFrame, text: str = "text", order: str = "line_id") -> DataFrame:
    """Tokens for counting: like :func:`tokens` but an empty or blank line gives none."""
    toks = F.when(F.rtrim(F.col(text)) == "", F.array().cast("array<string>")).otherwise(tokens(text))
    return df.select(order, F.posexplode(toks).alias("pos", "word"))


def running_word_counts(
    df: DataFrame, text: str = "text", order: str = "line_id", width: int | None = None
) -> DataFrame:
    """After every token, the number of tokens equal to it so far in (line, position)
    order.  Hot words are spread over line-range buckets by the segmented scan."""
    toks = word_tokens(df, text, order)
    width = width or bucket_width(df, order, rows_per_bucket=1 << 17)
    return running(toks, ["word"], [order, "pos"], [Running("n", "count", F.lit(1))], bucket_of(order, width))


def word_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_word_counts(word_lines(spark, data_dir)).select("line_id", "pos", "word", "n")


WORD_RUNNING_COUNTS_SQL = r"""
WITH s AS (
  SELECT line_id, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM word_lines),
t AS (
  SELECT line_id, CAST(g.i - 1 AS INTEGER) AS pos, toks[g.i] AS word
  FROM s, LATERAL (SELECT unnest(range(1, len(toks) + 1)) AS i) g)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n FROM t
"""


def count_words_in_files(spark: SparkSession, path: str, folder: str) -> None:
    """Write the running count of every word of the text files at ``path`` as Parquet to a new folder.

    Columns: line (its number over all files by name), pos, word, n."""
    lines = read_text_lines(spark, path).select(F.col("position").alias("line"), "text")
    running_word_counts(lines, order="line").select("line", "pos", "word", "n").write.parquet(folder)


WORD_TOTALS_SQL = r"""
WITH s AS (
  SELECT CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS toks FROM word_lines)
SELECT word, count(*) AS n FROM (SELECT unnest(toks) AS word FROM s) GROUP BY 1
"""
