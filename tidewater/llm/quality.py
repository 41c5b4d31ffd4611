"""Score the quality of texts, learning from good examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import drawn, hash_remainder, texts_of
from tidewater.llm.shape import N_SHAPES, shapes
from tidewater.sources.tables import read_table

SAMPLE_ROWS = 20_000
BINS = 17
RIDGE = 3e-2
STEPS = 600
ACCEPTED = 0.7
#: training rows are those whose hashed id leaves another remainder
FOLDS, HELD_OUT = 4, 2


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


@dataclass
class BinnedLinear:
    """A weight for each range of each number, so that a score may rise and fall with it."""

    edges: list[np.ndarray]
    weights: np.ndarray

    def places(self, numbers: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x, side="right") + i * BINS for i, (e, x) in enumerate(zip(self.edges, numbers.T))])

    def scores(self, numbers: np.ndarray) -> np.ndarray:
        return _sigmoid(self.weights[self.places(numbers)].sum(axis=1) + self.weights[-1])


def _descend(good: np.ndarray, unlabelled: np.ndarray, slopes: Callable, steps: int) -> np.ndarray:
    """Adam on the rows' weights; ``slopes`` gives the loss's slope at each row's score."""
    n = N_SHAPES * BINS + 1
    w, mean, square = np.zeros(n), np.zeros(n), np.zeros(n)
    for step in range(1, steps + 1):
        good_slopes, other_slopes = slopes(w[good].sum(axis=1) + w[-1], w[unlabelled].sum(axis=1) + w[-1])
        slope = RIDGE * w
        for rows, each in ((good, good_slopes), (unlabelled, other_slopes)):
            slope += np.bincount(rows.ravel(), np.repeat(each, rows.shape[1]), n)
            slope[-1] += each.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w = w - 0.03 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def class_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts in the unlabelled ones.

    A classifier tells good from unlabelled texts.  Above a high score nearly all unlabelled
    texts are good, so the two groups' shares above it stand in the ratio sought.  Each
    half is judged by the other half's classifier, at the score with the least upper
    confidence bound."""
    found = []
    for half in (0, 1):
        fit = [x[half::2] for x in (good, unlabelled)]
        w = _descend(*fit, lambda a, b: (-_sigmoid(-a) / len(a), _sigmoid(b) / len(b)), STEPS // 3)
        a, b = (np.sort(w[x[1 - half :: 2]].sum(axis=1)) for x in (good, unlabelled))
        cut = np.quantile(a, np.linspace(0, 0.9, 91))
        above_a, above_b = (1 - np.searchsorted(x, cut) / len(x) for x in (a, b))
        slack = np.sqrt(np.log(40) / 2) * (len(a) ** -0.5 + len(b) ** -0.5)
        best = np.argmin((above_b + slack) / above_a)
        found.append(above_b[best] / above_a[best])
    return float(np.clip(np.mean(found), 0.01, 0.99))


def fit_quality(good: np.ndarray, unlabelled: np.ndarray) -> BinnedLinear:
    """Minimise the non-negative unbiased risk of telling good texts from bad ones.

    The unlabelled texts' loss as bad ones, less the part that their good share explains,
    estimates the loss on bad texts.  It can't really be negative; where it gets there the
    model has learnt its sample by heart, and the step goes the other way."""
    model = BinnedLinear([np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) for x in unlabelled.T], np.zeros(N_SHAPES * BINS + 1))
    good, unlabelled = model.places(good), model.places(unlabelled)
    prior = class_prior(good, unlabelled)

    def slopes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bad_loss = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        if bad_loss >= 0:
            return np.full(len(a), -prior / len(a)), _sigmoid(b) / len(b)
        return prior * _sigmoid(a) / len(a), -_sigmoid(b) / len(b)

    model.weights = _descend(good, unlabelled, slopes, STEPS)
    return model


def score_quality(docs: DataFrame, good: DataFrame, unlabelled: DataFrame, doc_id: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is as good as the trusted ones.

    Positive-unlabelled learning: ``good`` and ``unlabelled`` hold ids of documents; no bad
    examples are needed.  The model sees the shape of a text only (:mod:`.shape`), not its
    words.  It is fitted on at most ``sample_rows`` texts of each kind and scores all.

    Returns (doc_id, score) per input row.  Null and empty texts get the score of an empty
    text, repeated rows the same score.  With fewer than two good or unlabelled texts
    every score is 0.5.
    """
    chosen = drawn(good.select(doc_id), doc_id, sample_rows).withColumn("good", F.lit(True))
    chosen = chosen.unionAll(drawn(unlabelled.select(doc_id), doc_id, sample_rows).withColumn("good", F.lit(False)))

    def describe(batches):
        for batch in batches:
            numbers = shapes(batch["text"])
            rows = pa.FixedSizeListArray.from_arrays(pa.array(numbers.ravel()), N_SHAPES).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["good"], rows], ["good", "numbers"])

    rows = texts_of(docs, chosen, doc_id, text).mapInArrow(describe, "good boolean, numbers array<double>").toArrow()
    is_good = rows["good"].to_numpy()
    numbers = np.array(rows["numbers"].combine_chunks().flatten()).reshape(-1, N_SHAPES)
    # rows arrive in any order; the same model needs the same one
    order = np.lexsort((*numbers.T, is_good))
    order = order[np.random.default_rng(7).permutation(len(order))]
    numbers, is_good = numbers[order], is_good[order]
    model = fit_quality(numbers[is_good], numbers[~is_good]) if min(is_good.sum(), (~is_good).sum()) > 1 else None

    def score(batches):
        for batch in batches:
            found = model.scores(shapes(batch["text"])) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "score"])

    scored = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return scored.mapInArrow(score, f"doc_id {scored.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from documents labelled good outside the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    training = hash_remainder("doc_id", FOLDS) != HELD_OUT
    scored = score_quality(docs, labels.where((F.col("quality") == 1) & training), docs.where(training))
    held_out = hash_remainder("doc_id", FOLDS) == HELD_OUT
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
