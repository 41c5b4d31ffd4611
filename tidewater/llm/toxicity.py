"""Grade how toxic texts are."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.labelled import drawn, texts_of
from tidewater.llm.textbytes import BYTE_VALUES, LOWER, PUNCTUATION, between, buffer_of, row_blocks, sums, words_of
from tidewater.sources.tables import read_table

SAMPLE_ROWS = 20_000
#: bytes
BEGINNINGS = (4, 5, 6, 8)
LEAST_TEXTS = 5
APART = 3.5
SPARSITY = 5e-4
STEPS = 400
LEAST_GAP = 0.1


def word_parts(column: pa.Array | pa.ChunkedArray):
    """Row and fingerprint of each text's words and their beginnings, block by block.

    Beginnings find words that share a stem.  Case is ignored; places repeat."""
    data, offsets = buffer_of(column)
    for a, b in row_blocks(offsets):
        text = LOWER[data[offsets[a] : offsets[b]]]
        words = words_of(text, offsets[a : b + 1] - offsets[a], PUNCTUATION)
        running, rows, keys = sums(BYTE_VALUES[text]), [words.row], [words.key]
        for size in BEGINNINGS:
            longer = np.flatnonzero(words.end - words.start > size)
            rows.append(words.row[longer])
            keys.append(between(running, words.start[longer], words.start[longer] + size))
        yield np.concatenate(rows) + a, np.concatenate(keys)


def _once(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by = np.lexsort((key, row))
    row, key = row[by], key[by]
    fresh = np.append(True, (row[1:] != row[:-1]) | (key[1:] != key[:-1]))[: len(row)]
    return row[fresh], key[fresh]


def word_sets(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and fingerprint of each text's distinct word parts, in order of row."""
    found = [_once(*part) for part in word_parts(column)]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


@dataclass
class OrdinalModel:
    """Chance of a grade above k: the logistic function of the words' weights less threshold k."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """For each text, the chance that its grade exceeds 0, 1, ..."""
        total = np.zeros(len(column))
        for row, key in word_parts(column) if len(self.words) else ():
            place = np.minimum(np.searchsorted(self.words, key), len(self.words) - 1)
            known = np.flatnonzero(self.words[place] == key)
            row, place = _once(row[known], place[known])
            total += np.bincount(row, self.weights[place], len(total))
        return _sigmoid(total[:, None] - self.thresholds)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def _descend(row: np.ndarray, place: np.ndarray, grade: np.ndarray, words: int, thresholds: np.ndarray, sparsity: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Accelerated proximal gradient steps: the words' weights and the thresholds."""
    n, index = len(grade), np.arange(len(grade))
    weights = seen = np.zeros(words)
    # a bound on the curvature along each weight lets those of rare words take longer steps
    size, pace = 2 * n / np.maximum(1, np.bincount(place, np.bincount(row, minlength=n)[row], words)), 1.0
    for _ in range(steps):
        # chance of a grade of at least 0, 1, ..., and of one above the last
        reach = np.column_stack([np.ones(n), _sigmoid(np.bincount(row, seen[place], n)[:, None] - thresholds), np.zeros(n)])
        slope = reach * (1 - reach)
        chance = np.maximum(reach[index, grade] - reach[index, grade + 1], 1e-12)
        by_total = (slope[index, grade + 1] - slope[index, grade]) / chance
        fresh = seen - size * np.bincount(place, by_total[row], words) / n
        fresh = np.sign(fresh) * np.maximum(np.abs(fresh) - size * sparsity, 0)
        # a higher threshold k makes grade k likelier and grade k + 1 less so
        step = [(slope[:, k + 1] / chance * ((grade == k) * 1.0 - (grade == k + 1))).mean() / (slope[:, k + 1].mean() + 1e-3) for k in range(len(thresholds))]
        thresholds = thresholds + np.clip(step, -0.5, 0.5)
        for k in range(1, len(thresholds)):
            thresholds[k] = max(thresholds[k], thresholds[k - 1] + LEAST_GAP)
        pace, last = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        seen, weights = fresh + (last - 1) / pace * (fresh - weights), fresh
    return weights, thresholds


def fit_grades(row: np.ndarray, key: np.ndarray, grade: np.ndarray) -> OrdinalModel:
    """Cumulative-link regression on word sets, with one weight per word for all thresholds.

    A first fit sets the weights of words that tell little to zero, so long harmless texts
    don't add up to toxic ones; a second one gives the words left their full weight."""
    top, n = max(1, int(grade.max())), len(grade)
    share = np.array([(grade > k).mean() for k in range(top)]).clip(0.5 / (n + 1), 1 - 0.5 / (n + 1))
    words, place = np.unique(key, return_inverse=True)
    kept, thresholds, weights = np.ones(len(words), bool), np.log((1 - share) / share), np.zeros(0)
    for sparsity in (SPARSITY, SPARSITY / 50):
        inside = kept[place]
        words, place, row = words[kept], (np.cumsum(kept) - 1)[place[inside]], row[inside]
        weights, thresholds = _descend(row, place, grade, len(words), thresholds, sparsity, STEPS)
        kept = weights != 0
    return OrdinalModel(words, weights, thresholds)


def telling_parts(sample: DataFrame) -> np.ndarray:
    """Word parts that stand apart from the grades of (label, text) by more than chance explains."""

    def count(batches):
        for batch in batches:
            row, key = word_sets(batch["text"])
            parts, place, texts = np.unique(key, return_inverse=True, return_counts=True)
            bad = np.bincount(place, (batch["label"].to_numpy() > 0)[row], len(parts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(parts.view(np.int64)), pa.array(texts), pa.array(bad)], ["part", "texts", "bad"])

    texts, bad = sample.agg(F.count("*"), F.count_if(F.col("label") > 0)).first()
    if not 0 < bad < texts:
        return np.zeros(0, np.uint64)
    expected, spread = F.col("texts") * (bad / texts), F.sqrt(F.col("texts") * (bad / texts * (1 - bad / texts)))
    parts = sample.mapInArrow(count, "part long, texts long, bad long").groupBy("part").agg(F.sum("texts").alias("texts"), F.sum("bad").alias("bad"))
    found = parts.where((F.col("texts") >= LEAST_TEXTS) & (F.abs(F.col("bad") - expected) > APART * spread)).select("part").toArrow()
    return np.sort(found["part"].to_numpy().view(np.uint64))


def severity_grades(row: np.ndarray, key: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from yes-or-no labels.

    Word parts that stand in at least ten times as many toxic as other texts, by share,
    tell toxic texts; those with more of them than the median toxic text are of grade 2."""
    parts, place = np.unique(key, return_inverse=True)
    bad = np.bincount(place, toxic[row], len(parts))
    good = np.bincount(place, minlength=len(parts)) - bad
    ratio = (bad + 0.1) / max(1, toxic.sum()) / ((good + 0.1) / max(1, (~toxic).sum()))
    telling = np.bincount(row, ((bad >= LEAST_TEXTS) & (ratio > 10))[place], len(toxic))
    return toxic * (1 + (telling > np.median(telling[toxic]))) if toxic.any() else np.zeros(len(toxic), np.int64)


def grade_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", grade: str | None = None, sample_rows: int = SAMPLE_ROWS, extra: Column | None = None) -> DataFrame:
    """Add how toxic each text is, learnt from labelled ones.

    ``labels`` holds ids with a whole-number ``grade`` from 0 up, or else a 0/1 column
    ``toxic``, from which grades 0 to 2 are made (:func:`severity_grades`).  A
    cumulative-link ordinal regression on the texts' words is fitted on at most
    ``sample_rows`` labelled texts and applied to all.

    Returns (doc_id, severity, grade, toxic, extra) per input row: the expected grade, the
    most fitting whole grade, whether a grade above 0 is likelier than not, and any column
    of the documents that the caller needs along with them.  Null and empty
    texts have no words; rows without a label aren't learnt from; without any labelled
    text nothing is toxic.
    """
    chosen = labels.select(doc_id, F.col(grade or toxic).cast("long").alias("label")).where("label >= 0")
    sample = texts_of(docs, drawn(chosen, doc_id, sample_rows), doc_id, text)

    known = telling_parts(sample)

    def list_words(batches):
        for batch in batches:
            row, key = word_sets(batch["text"])
            place = np.minimum(np.searchsorted(known, key), max(0, len(known) - 1))
            own = known[place] == key if len(known) else np.zeros(len(key), bool)
            cuts = pa.array(np.searchsorted(row[own], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["label"], pa.ListArray.from_arrays(cuts, pa.array(key[own].view(np.int64)))], ["label", "words"])

    rows = sample.mapInArrow(list_words, "label long, words array<long>").toArrow().combine_chunks()
    label, words = rows["label"].to_numpy(), rows["words"].combine_chunks()
    row = np.repeat(np.arange(len(label)), words.value_lengths().to_numpy(zero_copy_only=False))
    key = words.flatten().to_numpy().view(np.uint64)
    model = fit_grades(row, key, label if grade else severity_grades(row, key, label > 0)) if len(label) else OrdinalModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0]))

    def judge(batches):
        for batch in batches:
            above = model.above(batch["text"])
            columns = [batch["doc_id"], pa.array(above.sum(axis=1)), pa.array((above >= 0.5).sum(axis=1)), pa.array(above[:, 0] >= 0.5), batch["extra"]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade", "toxic", "extra"])

    extra = extra if extra is not None else F.lit(None).cast("int")
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), extra.alias("extra"))
    schema = StructType([texts.schema["doc_id"]]).add("severity", "double").add("grade", "long").add("toxic", "boolean")
    return texts.mapInArrow(judge, schema.add("extra", texts.schema["extra"].dataType))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    return grade_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).drop("extra")
