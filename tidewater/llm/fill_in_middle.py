"""Rearrange texts so that a model learns to fill in their middle.

Where a text is cut depends on how many tokens it has, and every cut must fall between two
tokens.  Web text repeats itself, so tokens aren't counted text by text: a rolling hash
divides each text into chunks at places that depend only on the bytes around them, which
gives shared passages the same chunks wherever they stand.  What a chunk adds to the count
is kept under the chunk's own bytes and looked up when they come again.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: A chunk ends where this many bits of the rolling hash are zero: 1 KiB on average.
CHUNK_BITS = 10
#: Chunks also end at multiples of this many bytes, which bounds what is hashed at once.
STRIP_BYTES = 1 << 16
#: Chunks are forgotten when a task holds this many bytes of them.
MEMO_BYTES = 16 << 20
OUTPUT_BYTES = 4 << 20

_GEAR = np.random.default_rng(32).integers(0, 1 << 32, 256, dtype=np.uint32)
_LATER_BYTES = bytes(range(0x80, 0xC0))


class Summary(NamedTuple):
    """What a chunk adds to its text; a word may go on in the chunks beside it."""

    words: int
    chars: int
    opens_in_word: bool
    closes_in_word: bool


def chars_in(text: bytes) -> int:
    """Code points that begin in a piece of UTF-8."""
    return len(text.translate(None, _LATER_BYTES))


def chunks_of(text: bytes) -> Iterator[bytes]:
    """The text in pieces whose ends depend on the 32 bytes before them."""
    for at in range(0, len(text), STRIP_BYTES):
        strip = text[at : at + STRIP_BYTES]
        rolling = _GEAR[np.frombuffer(strip, np.uint8)]
        for step in (1, 2, 4, 8, 16):
            rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step))
        ends = (np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist()
        for start, end in zip([0, *ends], [*ends, len(strip)]):
            if start < end:
                yield strip[start:end]


class Memo:
    """Summaries by the bytes of their chunk, so that equal hashes can't be mistaken."""

    def __init__(self, limit: int = MEMO_BYTES):
        self.known: dict[bytes, Summary] = {}
        self.held, self.limit = 0, limit

    def summary(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            found = Summary(len(chunk.split()), chars_in(chunk), not chunk[:1].isspace(), not chunk[-1:].isspace())
            if self.held > self.limit:
                self.known.clear()
                self.held = 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found


class Tokens:
    """Where the tokens of one text end.  A token is a word with the white space before it;
    white space at the end of the text is a token of its own."""

    def __init__(self, text: bytes, memo: Memo):
        self.text, self.chunks = text, list(chunks_of(text))
        summaries = [memo.summary(chunk) for chunk in self.chunks]
        #: bytes, characters and finished words up to the start of each chunk, then of all
        self.bytes, self.chars, self.words = [0], [0], [0]
        for chunk, this, later in zip(self.chunks, summaries, [*summaries[1:], None]):
            unfinished = this.closes_in_word and later is not None and later.opens_in_word
            self.bytes.append(self.bytes[-1] + len(chunk))
            self.chars.append(self.chars[-1] + this.chars)
            self.words.append(self.words[-1] + this.words - unfinished)
        self.count = self.words[-1] + text[-1:].isspace()

    def end_of(self, n: int) -> tuple[int, int]:
        """(bytes, characters) of the first ``n`` tokens."""
        if not n or n > self.words[-1]:
            return (len(self.text), self.chars[-1]) if n else (0, 0)
        at = bisect_left(self.words, n) - 1
        chunk, nth = self.chunks[at], n - self.words[at]
        after = chunk.split(None, nth)[nth:]
        head = chunk[: len(chunk) - len(after[0])] if after else chunk
        head = head.rstrip()
        return self.bytes[at] + len(head), self.chars[at] + chars_in(head)


def rearranged(key: str, text: bytes, memo: Memo, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int | None, int | None, bytes]:
    """(tokens, form, characters of prefix and middle, text in that form) of one text."""
    tokens = Tokens(text, memo)
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, whether, which = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return tokens.count, "plain", None, None, text
    cuts = sorted((first % (tokens.count + 1), second % (tokens.count + 1)))
    (start, start_chars), (end, end_chars) = map(tokens.end_of, cuts)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if which % 100 < suffix_first:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return tokens.count, form, start_chars, end_chars - start_chars, b"".join(parts)


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Turn ``percent`` of the texts into prefix, suffix and middle, cut between tokens.

    The digest of seed and id settles whether a text is changed, its two cuts, and whether
    the suffix comes first (``suffix_first`` percent of those changed), so reruns agree.
    Texts that already contain one of the marks stay plain.

    Returns per input row: ``doc_id``, ``n`` (tokens), ``form`` (plain, psm or spm),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``.  Null and empty
    texts are plain and empty with no tokens; rows with the same id and text get the same
    result; a null id counts as an empty one.  Other columns are left out; an empty table
    gives no rows.  Nothing is shuffled, and a task holds one batch and :data:`MEMO_BYTES`.
    """
    schema = StructType().add("doc_id", docs.schema[doc_id].dataType)
    for name, kind in (("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output", "binary")):
        schema = schema.add(name, kind)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def table(ids: list[pa.Array], made: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *(pa.array(c, k) for c, k in zip(zip(*made), kinds))], schema.names)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo()
        for batch in batches:
            ids, made, size = [], [], 0
            for i in range(batch.num_rows):
                made.append(rearranged(batch["key"][i].as_py(), batch["text"][i].as_py(), memo, seed, percent, suffix_first))
                ids.append(batch["doc_id"].slice(i, 1))
                size += len(made[-1][-1])
                if size > OUTPUT_BYTES:
                    yield table(ids, made)
                    ids, made, size = [], [], 0
            if made:
                yield table(ids, made)

    return rows.mapInArrow(apply, schema).withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an ``output`` in this ``form`` was made from."""
    parts = F.split(output, "<[PSM]>")
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def document_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of each document, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
