"""Find benchmark passages in training documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textbytes import LOWER, PUNCTUATION, Words, buffer_of, covered, distinct, ranges, rolling, words_of
from tidewater.session import written_table
from tidewater.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
BLOCK_BYTES = 16 << 20


def _words(column) -> Words:
    data, offsets = buffer_of(column)
    return words_of(LOWER[data], offsets, PUNCTUATION)


class Windows:
    """The distinct word windows of a block of items, with the shingles they hold."""

    def __init__(self, items: pa.Table, window: int, shingle: int):
        words = _words(items["text"])
        per_item = np.diff(words.first)
        sizes = np.minimum(per_item, window)
        count = np.where(per_item > 0, per_item - sizes + 1, 0)
        item = np.repeat(np.arange(len(count)), count)
        start = np.repeat(words.first[:-1] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        size = sizes[item]
        keys = np.zeros((len(item), window), np.uint64)
        for i in range(window):
            has = size > i
            keys[has, i] = words.key[start[has] + i]
        self.keys, place = np.unique(keys, axis=0, return_inverse=True)
        place = place.reshape(-1)
        self.size = np.zeros(len(self.keys), np.int64)
        self.size[place] = size
        pairs = np.unique(np.stack((place, item)), axis=1) if len(item) else np.zeros((2, 0), np.int64)
        self.items, self.items_from = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.keys) + 1))
        # (window, offset in it, shingle of `length` words); a shorter item is one shingle
        self.length = np.minimum(self.size, shingle)
        found = []
        for length in distinct(self.length):
            own = np.flatnonzero(self.length == length)
            for at in range(window - length + 1):
                held = own[self.size[own] >= at + length]
                if len(held):
                    block = self.keys[held, at : at + length].reshape(-1)
                    found.append((held, np.full(len(held), at), rolling(block, length)[::length]))
        self.holder, self.offset, self.shingle = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        self.lengths = [int(x) for x in distinct(self.length)]


def _matches(words: Words, lengths: list[int], sought: np.ndarray):
    """(place in the documents, place in the sorted ``sought``) of every shingle that is sought."""
    marked = np.zeros(1 << 20, bool)
    marked[(sought & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
    for length in lengths:
        keys = rolling(words.key, length)
        maybe = np.flatnonzero(marked[(keys & np.uint64((1 << 20) - 1)).astype(np.int64)] & words.windows(length))
        if len(maybe):
            place = np.minimum(np.searchsorted(sought, keys[maybe]), len(sought) - 1)
            same = sought[place] == keys[maybe]
            yield maybe[same], place[same]


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
    extra: Column | None = None,
) -> DataFrame:
    """Mark the words of each document that stand in a benchmark item's window.

    A window is ``window`` consecutive words of an item; an item with fewer is one
    window.  Prefix-filtered set join: the shingles of each window are ordered by how
    rare they are in all documents.  Full containment makes a prefix of one shingle
    necessary, so only the rarest one is joined.  Each match fixes where the window must
    lie; it must fit in the document before and after the match (positional and length
    bounds), and is then compared word by word.

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters.
    Items are sent to every task in blocks of ``block_bytes`` of text, so any number of
    them fits.  Returns one row per document: ``doc_id``, ``n_words``, ``hits`` (word
    spans [start, end)), ``items`` (ids of the items found, as sorted strings) and
    ``extra`` (any column that the caller needs along with them).  Null
    and empty documents or items have no words and match nothing; repeated items count
    once; items without an id mark words but aren't listed.
    """
    extra = extra if extra is not None else F.lit(None).cast("int")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), extra.alias("extra"))
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    found = docs.withColumns({"n_words": F.lit(0).cast("long"), "hits": nothing, "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        index = Windows(rows, window, shingle)
        # with more blocks to come, this one's index leaves the executors before the next
        found = written_table(found, "benchmark_passages") if block else found
        found = _mark(found, index, _rarest(docs, index), rows["item_id"].to_pylist(), last=block == blocks - 1)
    return found


def _rarest(docs: DataFrame, index: Windows) -> np.ndarray:
    """For each window, the place among the index's shingles of the one rarest in all documents."""
    sought = distinct(index.shingle)
    lengths = index.lengths

    def tally(batches):
        total = np.zeros(len(sought), np.int64)
        for batch in batches:
            for _, place in _matches(_words(batch["text"]), lengths, sought):
                total += np.bincount(place, minlength=len(sought))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    common = np.zeros(len(sought), np.int64)
    if len(sought):
        counts = docs.select("text").mapInArrow(tally, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
        common[counts["shingle"].to_numpy()] = counts["n"].to_numpy()
    common = common[np.searchsorted(sought, index.shingle)]
    by = np.lexsort((index.offset, index.shingle, common, index.holder))
    return by[np.append(True, index.holder[by][1:] != index.holder[by][:-1])[: len(by)]]


def _mark(found: DataFrame, index: Windows, rarest: np.ndarray, ids: list[str | None], last: bool) -> DataFrame:
    """Add the hits and items of one block of the benchmark."""
    rarest = rarest[np.argsort(index.shingle[rarest], kind="stable")]
    anchors = distinct(index.shingle[rarest])
    bounds = np.append(np.searchsorted(index.shingle[rarest], anchors), len(rarest))
    holder, offset = index.holder[rarest], index.offset[rarest]
    shared = found.sparkSession.sparkContext.broadcast((index, anchors, bounds, holder, offset, ids))

    def scan(batches):
        index, anchors, bounds, holder, offset, ids = shared.value
        for batch in batches:
            words = _words(batch["text"])
            gone = np.zeros(len(words.key), bool)
            named: dict[int, set[str]] = {}
            for place, anchor in _matches(words, index.lengths, anchors) if len(anchors) else ():
                each = bounds[anchor + 1] - bounds[anchor]
                pick = np.repeat(bounds[anchor] - (np.cumsum(each) - each), each) + np.arange(int(each.sum()))
                row = np.repeat(words.row[place], each)
                start, held = np.repeat(place, each) - offset[pick], holder[pick]
                fits = (start >= words.first[row]) & (start + index.size[held] <= words.first[row + 1])
                row, start, held = row[fits], start[fits], held[fits]
                same = np.ones(len(start), bool)
                for i in range(index.keys.shape[1]):
                    inner = np.flatnonzero(same & (index.size[held] > i))
                    same[inner] = words.key[start[inner] + i] == index.keys[held[inner], i]
                row, start, held = row[same], start[same], held[same]
                for size in distinct(index.size[held]):
                    gone |= covered(start[index.size[held] == size], int(size), len(gone))
                for r, h in np.unique(np.stack((row, held)), axis=1).T:
                    known = (ids[i] for i in index.items[index.items_from[h] : index.items_from[h + 1]])
                    named.setdefault(int(r), set()).update(i for i in known if i is not None)
            hits, items = batch["hits"].to_pylist(), batch["items"].to_pylist()
            start, end = _spans(gone, words.first)
            for r in distinct(words.row[start]) if len(start) else ():
                own = words.row[start] == r
                old = [(h["start"], h["end"]) for h in hits[r]]
                new = [(int(a - words.first[r]), int(b - words.first[r])) for a, b in zip(start[own], end[own])]
                hits[r] = [{"start": a, "end": b} for a, b in _joined(old + new)]
                items[r] = sorted({*items[r], *named.get(int(r), ())})
            columns = {"n_words": pa.array(np.diff(words.first), pa.int64()), "hits": pa.array(hits, batch["hits"].type), "items": pa.array(items, batch["items"].type)}
            yield pa.RecordBatch.from_arrays([columns[name] if name in columns else batch[name] for name in kept], kept)

    schema = found.drop("text").schema if last else found.schema
    kept = schema.names
    return found.mapInArrow(scan, schema)


def _spans(flags: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of true values, cut where a new row begins."""
    start, end = ranges(flags)
    cuts = distinct(first[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(flags))]
    cuts = cuts[flags[cuts] & flags[cuts - 1]] if len(cuts) else cuts
    return np.sort(np.append(start, cuts)), np.sort(np.append(end, cuts))


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and a digest of the items."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
