"""Remove passages that stand more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.lookup import CHUNK_BYTES, answer, ask, conclude, in_chunks, split_by_range
from tidewater.llm.textbytes import SPACE, Words, buffer_of, covered, distinct, gather, ranges, rolling, words_of
from tidewater.sources.tables import read_table

WINDOW_WORDS = 35
MEMO = -1


def _words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, Words]:
    data, offsets = buffer_of(docs["text"])
    return data, offsets, words_of(data, offsets, SPACE)


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
    extra: Column | None = None,
    layout: bool = False,
) -> DataFrame:
    """Cut every word that a repeated run of ``window`` words covers.

    Fixed-block anchors: each text is indexed in non-overlapping blocks of half a
    window, and every rolling run of that length in the corpus probes the index.  Any
    repeated window holds a whole block of its other copy, so only windows around a hit
    can repeat.  Hits are extended by looking up the windows that contain them; windows
    found twice join to the maximal exact repeats.  Windows are judged on the input,
    all copies lose their words, and two copies may stand in one document.

    Words are runs of non-space characters.  Returns one row per input row: ``doc_id``,
    ``n_words``, ``removed`` (word spans [start, end)), ``n_removed``, ``kept_text``
    (the other words joined by one space or, with ``layout``, the text as it stands but
    for the removed words and the space after each) and ``extra`` (any column that the
    caller needs along with them).  Null and empty texts have no
    words; texts shorter than a window stay whole; repeated rows are copies of one
    another.  Windows are compared by 63-bit fingerprints.
    """
    block = (window + 1) // 2
    chunks, parts = in_chunks(docs, doc_id, text, chunk_bytes, extra)

    def probes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inside = words.windows(block)
        grams = rolling(words.key, block)
        return grams, inside, inside & (words.position()[: len(inside)] % block == 0)

    def index_and_probe(docs: pa.Table):
        grams, inside, anchored = probes(_words(docs)[2])
        asked = distinct(grams[inside])
        anchors, count = np.unique(grams[anchored], return_counts=True)
        blocks = np.zeros(len(asked), np.uint32)
        blocks[np.searchsorted(asked, anchors)] = np.minimum(count, 2)
        packed = (asked.astype(np.uint32) << np.uint32(2)) | blocks
        for part, a, b in split_by_range(asked, parts):
            yield part, packed[a:b].tobytes()

    def match_blocks(payloads: list[bytes]) -> list[bytes]:
        sent = [np.frombuffer(p, np.uint32) for p in payloads]
        every = np.concatenate(sent)
        _, place = np.unique(every >> np.uint32(2), return_inverse=True)
        blocks = np.bincount(place, weights=every & np.uint32(3))[place]
        out, at = [], 0
        for s in sent:
            own = blocks[at : at + len(s)]
            out.append(np.packbits(np.concatenate((own >= 1, own >= 2))).tobytes())
            at += len(s)
        return out

    def candidates(docs: pa.Table, replies: dict[int, bytes]):
        words = _words(docs)[2]
        grams, inside, anchored = probes(words)
        asked, place = np.unique(grams[inside], return_inverse=True)
        found = np.zeros((2, len(asked)), bool)
        for part, a, b in split_by_range(asked, parts):
            bits = np.unpackbits(np.frombuffer(replies[part], np.uint8), count=2 * (b - a))
            found[:, a:b] = bits.reshape(2, b - a)
        hit = np.zeros(len(words.key) + 1, np.int64)
        at = np.flatnonzero(inside)
        # a block always finds itself; only a second one counts
        hit[at + 1] = found[anchored[at].astype(int), place]
        hits = np.cumsum(hit)
        whole = words.windows(window)
        n = len(whole)
        near = whole & (hits[window - block + 1 :][:n] > hits[:n])
        yield MEMO, np.packbits(near).tobytes()
        asked, count = np.unique(rolling(words.key, window)[near] | np.uint64(1), return_counts=True)
        packed = asked - (count < 2)
        for part, a, b in split_by_range(asked, parts):
            yield part, packed[a:b].tobytes()

    def repeated(payloads: list[bytes]) -> list[bytes]:
        sent = [np.frombuffer(p, np.uint64) for p in payloads]
        every = np.concatenate(sent)
        _, place = np.unique(every | np.uint64(1), return_inverse=True)
        twice = np.bincount(place, weights=1 + (every & np.uint64(1)))[place] >= 2
        cuts = np.cumsum([len(s) for s in sent])[:-1]
        return [np.packbits(x).tobytes() for x in np.split(twice, cuts)]

    def cut(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        data, offsets, words = _words(docs)
        n = max(0, len(words.key) - window + 1)
        gone = np.zeros(len(words.key), bool)
        near = np.flatnonzero(np.unpackbits(np.frombuffer(replies.get(MEMO, b""), np.uint8), count=n)) if n else np.zeros(0, int)
        if len(near):
            asked, place = np.unique(rolling(words.key, window)[near] | np.uint64(1), return_inverse=True)
            twice = np.zeros(len(asked), bool)
            for part, a, b in split_by_range(asked, parts):
                twice[a:b] = np.unpackbits(np.frombuffer(replies[part], np.uint8), count=b - a)
            gone = covered(near[twice[place]], window, len(gone))
        data = np.append(data, np.uint8(0x20))
        texts, spans = [], []
        for row in range(docs.num_rows):
            a, b = words.first[row], words.first[row + 1]
            start, end = ranges(gone[a:b])
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(start, end)])
            if layout:
                # a removed word goes with all up to the next word
                stay = np.ones(offsets[row + 1] - offsets[row], bool)
                for s, e in zip(start, end):
                    until = words.start[a + e] if a + e < b else offsets[row + 1]
                    stay[words.start[a + s] - offsets[row] : until - offsets[row]] = False
                texts.append(data[offsets[row] : offsets[row + 1]][stay].tobytes().decode("utf-8", "replace"))
                continue
            keep = a + np.flatnonzero(~gone[a:b])
            # each word with the byte after it, which becomes the space between words
            size = words.end[keep] - words.start[keep] + 1
            kept = gather(data, words.start[keep], size)
            kept[np.cumsum(size) - 1] = 0x20
            texts.append(kept[:-1].tobytes().decode("utf-8", "replace"))
        total = np.diff(words.first)
        lost = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (total > 0)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(lost, pa.int64()),
                "removed": pa.array(spans, span),
                "kept_text": pa.array(texts, pa.string()),
                "extra": docs["extra"],
            }
        )

    hits = answer(ask(chunks, index_and_probe), match_blocks)
    replies = answer(ask(chunks, candidates, hits), repeated)
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string")
    return conclude(chunks, replies, cut, schema.add("extra", chunks.schema["extra"].dataType))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in repeated 35-word passages, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
