"""Score texts with a byte model learnt from the corpus itself."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import hash_remainder
from tidewater.llm.lookup import answer, ask, conclude, in_chunks, split_by_range
from tidewater.llm.textbytes import LOWER, SPACE, buffer_of, mix, row_blocks, words_of
from tidewater.sources.tables import read_table

#: bytes before a byte that the model looks at
ORDER = 5
#: Text of a chunk; every byte becomes one event per length of context.
CHUNK_BYTES = 4 << 20
#: contexts of fewer bytes than this are few enough for every task to know them all
SPLIT = 3
#: bytes that no UTF-8 text holds
START, END = 0xFE, 0xFF
END_WORD = np.uint64(0x5851F42D4C957F2D)
FOLDS, HELD_OUT = 7, 2


class Level:
    """One depth of the context trie: how often each byte follows each context of ``n`` bytes.

    An event is the context, its last byte first, and then the byte that follows."""

    def __init__(self, events: np.ndarray, counts: np.ndarray, lower: Level | None):
        self.events, self.counts = events, counts
        context = events >> np.uint64(8)
        heads = np.flatnonzero(np.append(True, context[1:] != context[:-1])[: len(context)])
        self.contexts = context[heads]
        self.total = np.add.reduceat(counts, heads) if len(heads) else np.zeros(0)
        self.kinds = np.diff(np.append(heads, len(events))).astype(float)
        #: how often the shorter context has the bytes that follow this one
        self.below = np.add.reduceat(lower.count(shorter(events)), heads) if lower and len(heads) else np.zeros(len(heads))

    def count(self, events: np.ndarray) -> np.ndarray:
        return _pick(self.events, self.counts, events)


def _pick(keys: np.ndarray, values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """The values at the sorted keys that are sought; 0 where there is none."""
    if not len(keys):
        return np.zeros(len(sought))
    place = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return np.where(keys[place] == sought, values[place], 0.0)


def shorter(events: np.ndarray) -> np.ndarray:
    """The same byte after the context without its first byte."""
    return (events >> np.uint64(16) << np.uint64(8)) | (events & np.uint64(255))


def summed(events: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct events in ascending order and their total counts."""
    distinct, place = np.unique(events, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct))


def trie(events: np.ndarray, counts: np.ndarray, order: int, lower: list[Level]) -> list[Level]:
    """All levels up to ``order``, given those that are known."""
    steps = [(events, counts)]
    for _ in range(order - len(lower)):
        steps.append(summed(shorter(steps[-1][0]), steps[-1][1]))
    levels = list(lower)
    for step in reversed(steps):
        levels.append(Level(*step, levels[-1] if levels else None))
    return levels


def log_chances(events: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Log10 of the chance of each event under prediction by partial matching.

    The longest context speaks first.  Each byte that it knows gives half a count to the
    escape.  A byte that it never saw costs an escape and goes to the next shorter context,
    where bytes that the longer one knows no longer count.  A byte unknown everywhere is
    one of all remaining values."""
    out, unseen = np.zeros(len(events)), np.ones(len(events), bool)
    below = known = np.zeros(len(events))
    for level in reversed(levels):
        context = events >> np.uint64(8)
        total, kinds = (_pick(level.contexts, x, context) for x in (level.total, level.kinds))
        left, new = total - below, kinds - known
        count = level.count(events)
        hit = unseen & (count > 0)
        out[hit] += np.log10((count[hit] - 0.5) / left[hit])
        unseen &= ~hit
        escape = unseen & (new > 0)
        out[escape] += np.log10(0.5 * new[escape] / left[escape])
        below, known = _pick(level.contexts, level.below, context), kinds
        events = shorter(events)
    out[unseen] -= np.log10(256 - known[unseen])
    return out


def text_events(column: pa.Array | pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and event of every byte of the texts and of their ends."""
    data, offsets = buffer_of(column)
    rows, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(rows), size + 1)
    first = offsets[:-1] + np.arange(rows)
    text = np.full(len(row) + order * (rows + 1), START, np.uint8)
    at = np.arange(len(row)) + order * (row + 1)
    ends = np.zeros(len(row), bool)
    ends[first + size] = True
    text[at[~ends]] = data
    text[at[ends]] = END
    event = text[at].astype(np.uint64)
    for back in range(1, order + 1):
        event |= text[at - back].astype(np.uint64) << np.uint64(8 * (order + 1 - back))
    return row, event


def text_tokens(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and fingerprint of every word, without regard to case, and of each text's end."""
    data, offsets = buffer_of(column)
    words = words_of(LOWER[data], offsets, SPACE)
    rows = np.arange(len(offsets) - 1)
    return np.append(words.row, rows), np.append(words.key, np.full(len(rows), END_WORD))


def _planes(*arrays: np.ndarray) -> bytes:
    """Arrays of equal length, byte by byte: equal high bytes stand together and compress well."""
    return np.int64(len(arrays[0])).tobytes() + b"".join(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes() for x in arrays)


def _from_planes(payload: bytes, *types: type) -> list[np.ndarray]:
    n, at, out = int(np.frombuffer(payload, np.int64, 1)[0]), 8, []
    for kind in types:
        width = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(np.frombuffer(payload, np.uint8, n * width, at).reshape(width, n).T).view(kind).reshape(n))
        at += n * width
    return out


def _counted(row: np.ndarray, key: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each stands in a text to learn from."""
    every = np.unique(key)
    keys, counts = np.unique(key[learnt[row]], return_counts=True)
    total = np.zeros(len(every), np.uint32)
    total[np.searchsorted(every, keys)] = counts
    return every, total


def _short_contexts(docs: DataFrame) -> list[Level]:
    """The trie's levels below :data:`SPLIT`: 2**24 events at most, so they fit every task."""

    def count(batches):
        events, counts = np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            for a, b in row_blocks(buffer_of(batch["text"])[1]):
                found = np.unique(text_events(batch["text"].slice(a, b - a), SPLIT - 1)[1], return_counts=True)
                events, counts = summed(np.append(events, found[0]), np.append(counts, found[1]))
        yield pa.RecordBatch.from_arrays([pa.array(events.view(np.int64)), pa.array(counts.astype(np.int64))], ["event", "n"])

    rows = docs.select("text").mapInArrow(count, "event long, n long").groupBy("event").agg(F.sum("n").alias("n")).toArrow()
    events, counts = rows["event"].to_numpy().astype(np.uint64), rows["n"].to_numpy().astype(float)
    return trie(*summed(events, counts), SPLIT - 1, [])


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add the log10 probability of each text, learnt from those where ``learn`` is true.

    Prediction by partial matching over a trie of the ``order`` bytes before each byte,
    with escapes and symbol exclusion (:func:`log_chances`).  The trie of a large corpus
    fits no machine.  Its first levels are known to all tasks and the rest is dealt by the
    last :data:`SPLIT` bytes of the context, which keeps each context with all shorter
    ones.  Chunks of documents send their distinct events and get the chances back.

    As a plain yardstick, words and text ends are also scored one by one by how often
    they occur, add-one smoothed.  Returns per input row: ``doc_id``, ``learnt``,
    ``n_tokens`` (words and the end), ``n_known`` (those that occur in learnt texts),
    ``train_tokens``, ``base_score`` and ``score``.  Null texts are empty and an empty
    text has a probability too; repeated rows count each.  If there is nothing to learn
    from, all bytes are equally likely.
    """
    learn = F.coalesce(learn, F.lit(False))
    low = _short_contexts(docs.where(learn).select(F.col(text).alias("text")))
    chunks, parts = in_chunks(docs, doc_id, text, chunk_bytes, learn)
    shared = docs.sparkSession.sparkContext.broadcast(low)
    part_shift = np.uint64(8 * (order + 1 - SPLIT))

    def by_context(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """An order in which events of a part stand together, and the bounds of the parts."""
        part = (mix(events >> part_shift) % np.uint64(parts)).astype(np.int64)
        return np.argsort(part, kind="stable"), np.searchsorted(np.sort(part), np.arange(parts + 1))

    def question(docs: pa.Table):
        learnt = docs["extra"].to_numpy()
        keys, counts = _counted(*text_tokens(docs["text"]), learnt)
        cuts = {part: (a, b) for part, a, b in split_by_range(keys, parts)}
        for part in range(parts):
            a, b = cuts.get(part, (0, 0))
            yield 2 * part, b"w" + _planes(keys[a:b], counts[a:b])
        events, counts = _counted(*text_events(docs["text"], order), learnt)
        by, bounds = by_context(events)
        for part in np.flatnonzero(np.diff(bounds)):
            own = by[bounds[part] : bounds[part + 1]]
            yield 2 * int(part) + 1, b"e" + _planes(events[own], counts[own])

    def respond(payloads: list[bytes]) -> list[bytes]:
        sent = [_from_planes(p[1:], np.uint64, np.uint32) for p in payloads]
        cuts = np.cumsum([len(s[0]) for s in sent])[:-1]
        keys, place = np.unique(np.concatenate([s[0] for s in sent]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([s[1] for s in sent]), len(keys))
        if payloads[0][:1] == b"w":
            totals = np.array([counts.sum(), (counts > 0).sum()]).tobytes()
            return [totals + x.tobytes() for x in np.split(counts[place], cuts)]
        seen = counts > 0
        chances = log_chances(keys, trie(keys[seen], counts[seen], order, shared.value))
        return [x.tobytes() for x in np.split(chances[place].astype(np.float32), cuts)]

    def total(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        rows = docs.num_rows
        row, key = text_tokens(docs["text"])
        keys, place = np.unique(key, return_inverse=True)
        got = [np.frombuffer(replies[2 * part], np.float64) for part in range(parts)]
        all_tokens, all_kinds = (sum(g[i] for g in got) for i in (0, 1))
        counts = np.concatenate([g[2:] for g in got])[place]
        n_tokens = np.bincount(row, minlength=rows)
        base = np.bincount(row, np.log10(counts + 1), rows) - n_tokens * np.log10(all_tokens + all_kinds + 1)
        n_known = np.bincount(row[counts > 0], minlength=rows)
        row, key = text_events(docs["text"], order)
        events, place = np.unique(key, return_inverse=True)
        by, bounds = by_context(events)
        chances = np.zeros(len(events))
        for part in np.flatnonzero(np.diff(bounds)):
            chances[by[bounds[part] : bounds[part + 1]]] = np.frombuffer(replies[2 * int(part) + 1], np.float32)
        score = np.bincount(row, chances[place], rows)
        columns = [docs["doc_id"], docs["extra"], n_tokens, n_known, np.full(rows, int(all_tokens)), base, score]
        return pa.table(columns, names=["doc_id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return conclude(chunks, answer(ask(chunks, question), respond), total, schema)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of all documents but the held-out seventh."""
    held_out = hash_remainder("doc_id", FOLDS) == HELD_OUT
    scored = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
