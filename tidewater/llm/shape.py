"""Numbers that describe the shape of texts: kinds of characters, words and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidewater.llm.textbytes import SPACE, buffer_of, row_blocks, words_of

#: Byte kinds whose share of a text is one number each; the last one is all non-ASCII bytes.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&~^_=\\@", b"<>{}[]", b"|", b"!", b"?", b".", b",;:", b"\n", b" \t", bytes(range(128, 256))]
_KIND = np.zeros((256, len(KINDS)), bool)
for _i, _bytes in enumerate(KINDS):
    _KIND[list(_bytes), _i] = True
_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True
_CLOSING = np.zeros(256, bool)
_CLOSING[list(b".!?:;\"')")] = True
N_SHAPES = len(KINDS) + 11


def _repeats(row: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """How many of each row's keys equal an earlier one of the same row."""
    by = np.lexsort((key, row))
    same = (row[by][1:] == row[by][:-1]) & (key[by][1:] == key[by][:-1])
    return np.bincount(row[by][1:][same], minlength=rows)


def shapes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of :data:`N_SHAPES` numbers per text; null and empty texts are all zeros."""
    data, offsets = buffer_of(column)
    out = [np.zeros((0, N_SHAPES))]
    for a, b in row_blocks(offsets):
        text, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        rows, size = b - a, np.maximum(np.diff(cuts), 1)
        row_of = np.repeat(np.arange(rows), np.diff(cuts))
        histogram = np.bincount(row_of * 256 + text, minlength=rows * 256).reshape(rows, 256)
        words, lines = words_of(text, cuts, SPACE), words_of(text, cuts, _NEWLINE)
        n_words, n_lines = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(lines.first), 1)
        follows = (words.row[1:] == words.row[:-1]) & (words.key[1:] == words.key[:-1])
        unclosed = np.bincount(lines.row[~_CLOSING[text[lines.end - 1]]], minlength=rows) if len(lines.end) else np.zeros(rows)
        long_words = np.bincount(words.row[words.end - words.start > 25], minlength=rows)
        pair = words.key[1:] * np.uint64(31) + words.key[:-1]
        inside = words.row[1:] == words.row[:-1]
        columns = [
            histogram @ _KIND / size[:, None],
            np.log1p(np.diff(cuts)),
            np.diff(cuts) / n_words,
            np.log1p(n_words / n_lines),
            _repeats(words.row, words.key, rows) / n_words,
            _repeats(words.row[1:][inside], pair[inside], rows) / n_words,
            np.bincount(words.row[1:][follows], minlength=rows) / n_words,
            _repeats(lines.row, lines.key, rows) / n_lines,
            unclosed / n_lines,
            long_words / n_words,
            (histogram > 0).sum(axis=1) / np.sqrt(size),
            np.log1p(np.diff(lines.first)),
        ]
        out.append(np.column_stack(columns) * (np.diff(cuts) > 0)[:, None])
    return np.concatenate(out)
