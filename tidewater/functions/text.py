"""Tokenizing text lines on single spaces."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def tokens(text: Column | str) -> Column:
    """Case-sensitive tokens of a line, split on each single space.

    Trailing spaces (only U+0020, not tabs) are removed first, then the line is split
    on every space, so leading and inner empty tokens stay as ``''``.  An empty line
    gives ``['']`` and a line of only spaces gives ``[]``.  Null stays null.
    """
    text = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def explode_tokens(df, text_col: str = "text", pos_col: str = "pos", token_col: str = "word"):
    """One row per token with its 0-based position in the line; other columns kept."""
    others = [c for c in df.columns if c != text_col]
    return df.select(*others, F.posexplode(tokens(text_col)).alias(pos_col, token_col))
