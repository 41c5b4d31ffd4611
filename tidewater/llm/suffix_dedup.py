"""Remove byte strings that an earlier document already has, by sorting suffixes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.lookup import CHUNK_BYTES, answer, ask, conclude, in_chunks, split_by_range
from tidewater.llm.textbytes import BYTE_VALUES, between, buffer_of, covered, gather, mix, ranges, rolling, row_blocks, sums
from tidewater.sources.tables import read_table

STRING_BYTES = 50
ANCHOR_BYTES = 20
SHALLOW_BYTES = 16
#: sorting takes many times the memory of the strings
PARTS_PER_CHUNK = 6
MEMO = -1
NO_ID = np.iinfo(np.int64).max


def equal_suffixes(text: np.ndarray, starts: np.ndarray, depth: int, shallow: int = SHALLOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes: the order and each one's group of equals.

    Deep-shallow sorting.  A multikey quicksort orders the suffixes word by word (eight
    bytes at a time) down to the ``shallow`` depth and only looks at groups that are
    still tied.  Groups that are tied there share long prefixes; each becomes a blind
    trie: its members are compared with one of them to find the next byte where any
    branches off, bytes before it are skipped unread, and the group splits there.  All
    groups of a level are handled together.
    """
    text = np.concatenate((text, np.zeros(depth + 8, np.uint8)))
    loads = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))

    def word(places: np.ndarray, at) -> np.ndarray:
        """Eight bytes from depth ``at``, with those beyond ``depth`` cleared."""
        spare = np.maximum(np.asarray(at) + 8 - depth, 0).astype(np.uint64) * np.uint64(8)
        return loads[places + at].astype(np.uint64) >> spare

    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)

    def split(members: np.ndarray, keys: np.ndarray) -> None:
        """Order the tied members (positions in ``order``) by key within their groups."""
        by = np.lexsort((keys, group[members]))
        old, keys = group[members], keys[by]
        order[members] = order[members][by]
        fresh = np.append(True, (old[1:] != old[:-1]) | (keys[1:] != keys[:-1]))
        group[members] = members[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]

    def tied() -> np.ndarray:
        same = group[1:] == group[:-1]
        return np.flatnonzero(np.append(same, False) | np.append(False, same))

    for at in range(0, min(shallow, depth), 8):
        members = np.arange(len(order)) if at == 0 else tied()
        if len(members):
            split(members, word(starts[order[members]], at))
    members = tied()
    while len(members):
        heads = np.flatnonzero(np.append(True, group[members][1:] != group[members][:-1]))
        sizes = np.diff(np.append(heads, len(members)))
        places = starts[order[members]]
        leader = np.repeat(places[heads], sizes)
        branch = np.full(len(members), depth)
        for at in reversed(range(shallow, depth, 8)):
            branch[word(places, at) != word(leader, at)] = at
        branch = np.minimum.reduceat(branch, heads)
        open_ = np.repeat(branch < depth, sizes)
        if not open_.any():
            break
        members, at = members[open_], np.repeat(branch, sizes)[open_]
        split(members, word(places[open_], np.minimum(at, depth - 1)))
        same = group[members][1:] == group[members][:-1]
        members = members[np.append(same, False) | np.append(False, same)]
    return order, group


def _segments(data: np.ndarray, offsets: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share their least anchor: row, first start, count, anchor, content."""
    parts = []
    for a, b in row_blocks(offsets):
        text = data[offsets[a] : offsets[b]]
        if len(text) < size:
            continue
        values = BYTE_VALUES[text]
        least, width = rolling(values, anchor), size - anchor + 1
        reach = 1
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[: len(least) - (width - reach)], least[width - reach :])
        row = np.repeat(np.arange(a, b), np.diff(offsets[a : b + 1]))
        whole = row[: len(least)] == row[size - 1 :]
        fresh = np.append(True, (least[1:] != least[:-1]) | (row[1 : len(least)] != row[: len(least) - 1]))
        fresh[1:] |= whole[1:] != whole[:-1]
        first = np.flatnonzero(fresh)
        count = np.diff(np.append(first, len(least)))
        first, count = first[whole[first]], count[whole[first]]
        content = between(sums(values), first, first + count + size - 1)
        # least values crowd at the low end; mixed, they spread evenly over all parts
        parts.append((row[first], first + offsets[a], count, mix(least[first]), content))
    if not parts:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*parts))


def remove_known_strings(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = STRING_BYTES,
    anchor: int = ANCHOR_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Cut every byte in a string of ``size`` bytes that also starts in a document with a smaller id.

    One suffix array of a large corpus fits no machine, so suffixes are dealt by the
    least fingerprint among the ``anchor``-byte strings that the first ``size`` bytes
    hold: equal strings have equal anchors and meet in one part, and neighbouring
    suffixes mostly share theirs and travel as one segment.  Segments whose anchor
    occurs once in the corpus stay at home, and equal segments of a chunk travel once.
    Each part sorts its suffixes (:func:`equal_suffixes`) and finds the smallest
    document of every string.

    Strings are UTF-8 bytes, overlap, never cross documents and are judged on the input.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed``
    (byte spans [start, end)) and ``kept`` (binary, as a cut may split a character).
    Null texts are empty, shorter texts stay whole.  Rows with equal ids are one
    document; null ids come after all others and are one document too.
    """
    chunks, parts = in_chunks(docs, doc_id, text, chunk_bytes)
    anchor, parts = min(anchor, size), PARTS_PER_CHUNK * parts

    def segments(docs: pa.Table):
        data, offsets = buffer_of(docs["text"])
        return data, offsets, _segments(data, offsets, size, anchor)

    def anchors(docs: pa.Table):
        asked, count = np.unique(segments(docs)[2][3], return_counts=True)
        packed = (asked.astype(np.uint32) << np.uint32(1)) | (count > 1)
        for part, a, b in split_by_range(asked, parts):
            yield part, packed[a:b].astype(np.uint32).tobytes()

    def frequent(payloads: list[bytes]) -> list[bytes]:
        sent = [np.frombuffer(p, np.uint32) for p in payloads]
        every = np.concatenate(sent)
        _, place = np.unique(every >> np.uint32(1), return_inverse=True)
        often = np.bincount(place, weights=1 + (every & np.uint32(1)))[place] > 1
        return [np.packbits(x).tobytes() for x in np.split(often, np.cumsum([len(s) for s in sent])[:-1])]

    def suffixes(docs: pa.Table, replies: dict[int, bytes]):
        data, _, (row, first, count, least, content) = segments(docs)
        asked, place = np.unique(least, return_inverse=True)
        often = np.zeros(len(asked), bool)
        for part, a, b in split_by_range(asked, parts):
            often[a:b] = np.unpackbits(np.frombuffer(replies[part], np.uint8), count=b - a)
        kept = np.flatnonzero(often[place])
        row, first, count, least, content = (x[kept] for x in (row, first, count, least, content))
        ids = pc.fill_null(docs["doc_id"], NO_ID).to_numpy()
        # equal segments have equal anchors; rows are in order of id, so the first has the smallest
        by = np.lexsort((np.arange(len(least)), content, least))
        fresh = np.append(True, content[by][1:] != content[by][:-1])[: len(by)]
        one = by[fresh]
        member = np.empty(len(by), np.int64)
        member[by] = np.cumsum(fresh) - 1
        later = ids[row] > ids[row[one]][member] if len(by) else np.zeros(0, bool)
        memo = [first, count, member, later]
        yield MEMO, b"".join([np.int64(len(first)).tobytes(), *(x.astype(np.uint32).tobytes() for x in memo)])
        for part, a, b in split_by_range(least[one], parts):
            own = one[a:b]
            lengths = count[own] + size - 1
            yield part, b"".join([np.int64(b - a).tobytes(), ids[row[own]].tobytes(), lengths.astype(np.uint32).tobytes(), gather(data, first[own], lengths).tobytes()])

    def known(payloads: list[bytes]) -> list[bytes]:
        ids, lengths, texts, contents = [], [], [], []
        for p in payloads:
            n = int(np.frombuffer(p, np.int64, 1)[0])
            ids.append(np.frombuffer(p, np.int64, n, 8))
            lengths.append(np.frombuffer(p, np.uint32, n, 8 + 8 * n).astype(np.int64))
            texts.append(np.frombuffer(p, np.uint8, -1, 8 + 12 * n))
            ends = np.cumsum(lengths[-1])
            contents.append(between(sums(BYTE_VALUES[texts[-1]]), ends - lengths[-1], ends))
        owner, length, content = (np.concatenate(x) for x in (ids, lengths, contents))
        # of equal segments only the smallest document's is sorted; the others' strings are all known
        by = np.lexsort((owner, content))
        fresh = np.append(True, content[by][1:] != content[by][:-1])
        one = by[fresh]
        member = np.empty(len(by), np.int64)
        member[by] = np.cumsum(fresh) - 1
        text = gather(np.concatenate(texts), (np.cumsum(length) - length)[one], length[one])
        count = length[one] - size + 1
        first = np.cumsum(count) - count
        starts = np.repeat(np.cumsum(length[one]) - length[one] - first, count) + np.arange(int(count.sum()))
        owners = np.repeat(owner[one], count)
        order, group = equal_suffixes(text, starts, size)
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least = np.repeat(np.minimum.reduceat(owners[order], heads), np.diff(np.append(heads, len(order))))
        old = np.empty(len(order), bool)
        old[order] = least < owners[order]
        out, at = [], 0
        for sent in ids:
            own = member[at : at + len(sent)]
            n = count[own]
            place = np.repeat(first[own] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
            flags = old[place] | np.repeat(sent > owner[one][own], n)
            out.append(np.int64(len(flags)).tobytes() + np.packbits(flags).tobytes())
            at += len(sent)
        return out

    def cut(docs: pa.Table, replies: dict[int, bytes]) -> pa.Table:
        data, offsets = buffer_of(docs["text"])
        gone = np.zeros(len(data), bool)
        memo = replies.pop(MEMO, None)
        if memo and len(memo) > 8:
            first, count, member, later = np.frombuffer(memo, np.uint32, -1, 8).astype(np.int64).reshape(4, -1)
            sizes = np.zeros(member.max() + 1, np.int64)
            sizes[member] = count
            got = [replies[part] for part in sorted(replies)]
            old = np.concatenate([np.unpackbits(np.frombuffer(r, np.uint8, -1, 8), count=int(np.frombuffer(r, np.int64, 1)[0])) for r in got]).astype(bool)
            place = np.repeat(np.cumsum(count) - count, count)
            step = np.arange(int(count.sum())) - place
            told = old[np.repeat((np.cumsum(sizes) - sizes)[member], count) + step] | np.repeat(later.astype(bool), count)
            gone = covered((np.repeat(first, count) + step)[told], size, len(gone))
        kept, spans = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            start, end = ranges(gone[a:b])
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(start, end)])
            kept.append(data[a:b][~gone[a:b]].tobytes())
        lost = [sum(s["end"] - s["start"] for s in x) for x in spans]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": pa.array(np.diff(offsets), pa.int64()),
                "n_removed": pa.array(lost, pa.int64()),
                "removed": pa.array(spans, span),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    replies = answer(ask(chunks, suffixes, answer(ask(chunks, anchors), frequent)), known)
    return conclude(chunks, replies, cut, "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")


def known_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document stand in 50-byte strings of earlier ones, and a digest of the rest."""
    cut = remove_known_strings(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
