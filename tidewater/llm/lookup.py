"""Look up fingerprints of a corpus in the corpus itself.

Exploding every window of every text into a row would shuffle many times the corpus.
Here documents are dealt into chunks of a few MB; a chunk sends each *distinct*
fingerprint once, packed with its neighbours into one row per range of fingerprints,
and gets the answers back the same way.  A passage that stands in a third of all
documents is one entry per chunk, so no range grows with the passage's frequency.
All functions are deterministic in the set of documents of a chunk, so a lost
executor's share can be computed again at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 8 << 20
MESSAGE = "chunk long, part long, payload binary"
_SCHEMA = pa.schema([("chunk", pa.int64()), ("part", pa.int64()), ("payload", pa.binary())])


def in_chunks(docs: DataFrame, doc_id: str, text: str, chunk_bytes: int = CHUNK_BYTES, extra: Column | None = None) -> tuple[DataFrame, int]:
    """Rows (chunk, doc_id, text, extra) dealt by id into chunks, and their number.

    Rows without an id, which may be many, are dealt by their text.
    The number follows from the size of all texts, so a chunk's size does not grow."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // chunk_bytes))
    dealt = F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))
    columns = [F.pmod(dealt, F.lit(n)).alias("chunk"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")]
    return docs.select(*columns, (extra if extra is not None else F.lit(None).cast("int")).alias("extra")).repartition(n, "chunk"), n


def in_order(chunk: pa.Table) -> pa.Table:
    """A chunk's documents by id, nulls last, so that each pass sees the same order."""
    return chunk.take(pc.sort_indices(chunk, [("doc_id", "ascending"), ("text", "ascending")]))


def split_by_range(sorted_keys: np.ndarray, parts: int):
    """(part, from, to) for each part of the 64-bit range that holds keys."""
    bounds = np.array([(p << 64) // parts for p in range(parts)], np.uint64)
    cuts = np.append(np.searchsorted(sorted_keys, bounds), len(sorted_keys))
    for p in np.flatnonzero(np.diff(cuts)):
        yield int(p), int(cuts[p]), int(cuts[p + 1])


def _rows(chunk: int, messages: Iterable[tuple[int, bytes]]) -> pa.Table:
    messages = list(messages)
    return pa.table([[chunk] * len(messages), [m[0] for m in messages], [m[1] for m in messages]], schema=_SCHEMA)


def _by_part(replies: pa.Table) -> dict[int, bytes]:
    return dict(zip(replies["part"].to_pylist(), replies["payload"].to_pylist()))


def ask(chunks: DataFrame, question: Callable[..., Iterable[tuple[int, bytes]]], replies: DataFrame | None = None) -> DataFrame:
    """Messages of every chunk: ``question(documents[, replies by part])`` gives (part, payload).

    A negative part is a memo that the chunk gets back unread."""
    if replies is None:
        return chunks.groupBy("chunk").applyInArrow(lambda key, docs: _rows(key[0].as_py(), question(in_order(docs))), MESSAGE)
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        lambda key, docs, got: _rows(key[0].as_py(), question(in_order(docs), _by_part(got))), MESSAGE
    )


def answer(messages: DataFrame, respond: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """One reply per message; ``respond`` sees all payloads of a part together."""

    def apply(group: pa.Table) -> pa.Table:
        if group["part"][0].as_py() < 0:
            return group.select(_SCHEMA.names)
        return group.select(["chunk", "part"]).append_column("payload", pa.array(respond(group["payload"].to_pylist()), pa.binary()))

    # a chunk's memo is a group of its own
    own = F.when(F.col("part") < 0, F.col("chunk")).otherwise(F.lit(-1))
    return messages.withColumn("own", own).groupBy("part", "own").applyInArrow(apply, MESSAGE)


def answer_from(messages: DataFrame, table: DataFrame, respond: Callable[[list[bytes], pa.Table], list[bytes]]) -> DataFrame:
    """Like :func:`answer`, with the rows of ``table`` that have the same part."""

    def apply(group: pa.Table, rows: pa.Table) -> pa.Table:
        if not group.num_rows:
            return _SCHEMA.empty_table()
        return group.select(["chunk", "part"]).append_column("payload", pa.array(respond(group["payload"].to_pylist(), rows), pa.binary()))

    return messages.groupBy("part").cogroup(table.groupBy("part")).applyInArrow(apply, MESSAGE)


def conclude(chunks: DataFrame, replies: DataFrame, result: Callable[[pa.Table, dict[int, bytes]], pa.Table], schema: str | StructType) -> DataFrame:
    """Rows that each chunk's documents and replies lead to."""

    def apply(docs: pa.Table, got: pa.Table) -> pa.Table:
        return result(in_order(docs), _by_part(got))

    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(apply, schema)
