"""Keep every token of a text stream in a list per source.

The list is state that is only ever appended to: a batch adds its own tokens and reads none
of the old ones back, so its work doesn't grow with the list.  Each token carries its place,
and the lists can be read from the checkpoint of a stopped query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidewater.schemas import WORD_LINES
from tidewater.session import job_folder, rocksdb_state
from tidewater.sources.replay import read_replay, replay
from tidewater.sources.tables import read_table

TOKENS = "tokens"
#: Tokens handed to the state store at once.
PIECE = 10_000


class _TokenLists(StatefulProcessor):
    """Append the tokens of new lines and emit how long each list has become."""

    def init(self, handle) -> None:
        self.tokens = handle.getListState(TOKENS, "list_pos bigint, token string, line_id bigint")
        self.progress = handle.getValueState("progress", "n bigint, last string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        n, last = self.progress.get() if self.progress.exists() else (0, None)
        lines = pd.concat(list(rows), ignore_index=True)
        ids, texts = lines["line_id"].to_numpy(), lines["text"].tolist()
        piece, counts, lasts = [], [], []
        order = np.argsort(ids)
        for i in order:
            text = (texts[i] or "").rstrip(" ")
            for token in text.split(" ") if text else []:
                piece.append((n, token, int(ids[i])))
                n, last = n + 1, token
            counts.append(n)
            lasts.append(last)
            if len(piece) >= PIECE:
                self.tokens.appendList(piece)
                piece = []
        if piece:
            self.tokens.appendList(piece)
        self.progress.update((n, last))
        yield pd.DataFrame({"line_id": ids[order], "source": key[0], "n_tokens_so_far": counts, "last_token": lasts})

    def close(self) -> None:
        pass


def token_list_stream(stream: DataFrame, folder: str) -> StreamingQuery:
    """Extend the list of each source; ``<folder>/progress`` has a row for every line."""
    lines = stream.select("line_id", "source", "text")
    progress = lines.groupBy("source").transformWithStateInPandas(
        _TokenLists(), "line_id bigint, source string, n_tokens_so_far bigint, last_token string", "append", "None"
    )
    with rocksdb_state(stream.sparkSession):
        return progress.writeStream.format("parquet").option("path", f"{folder}/progress").option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def kept_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The lists as a stopped query left them: (source, list_pos, token, line_id)."""
    entries = spark.read.format("statestore").option("stateVarName", TOKENS).load(f"{folder}/checkpoint")
    return entries.selectExpr("key.source AS source", "list_element.*").select("source", "list_pos", "token", "line_id")


def _replayed(spark: SparkSession, data_dir: str, n_chunks: int | None) -> str:
    folder = job_folder(spark, "token_lists")
    start = lambda source: token_list_stream(read_replay(spark, source, WORD_LINES), folder)
    replay(read_table(spark, data_dir, "word_lines"), "line_id", folder, start, n_chunks)
    return folder


def streamed_token_progress(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """Tokens so far and last token of the source after each line, through restarts."""
    return spark.read.parquet(f"{_replayed(spark, data_dir, n_chunks)}/progress")


def restored_token_lists(spark: SparkSession, data_dir: str, n_chunks: int | None = None) -> DataFrame:
    """All tokens of each source in order, restored from the state of a stream that was stopped
    and restarted."""
    return kept_tokens(spark, _replayed(spark, data_dir, n_chunks))


TOKEN_LISTS_SQL = """
WITH lines AS (
  SELECT source, line_id, CASE WHEN rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END AS tokens FROM word_lines),
places AS (
  SELECT source, line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM lines)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY line_id, place) - 1 AS list_pos, token, line_id FROM places
"""
