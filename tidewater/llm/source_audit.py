"""Compare the vocabularies of a corpus's sources: how far they lie apart and which terms set each one apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import written_table
from tidewater.sources.tables import read_table

MIN_DOCS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
SMOOTHING = 5
#: A task sends its counts on when it holds this many.
HELD_COUNTS = 500_000
#: Terms are dealt into so many slices for the distances between sources.
SLICES = 64
#: Numbers in the largest array of a task that compares terms or sources.
CELLS = 1 << 21

#: ASCII other than letters becomes a space, A-Z their small letters; other UTF-8 bytes stay.
_LETTERS = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))
COUNTS = "lang string, source string, term binary, n long, docs long"
POINTS = "lang string, source string, term string, n long, lang_n long"


def count_terms(batches: Iterable[pa.RecordBatch], limit: int = HELD_COUNTS) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, in parts."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def parts() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            columns = [[lang] * len(n), [source] * len(n), list(n), list(n.values()), [docs[term] for term in n]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()))], ["lang", "source", "term", "n", "docs"])
        held.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
            n, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = text.as_py().translate(_LETTERS).split()
            size -= len(n)
            n.update(terms)
            docs.update(set(terms))
            size += len(n)
            if size > limit:
                yield from parts()
                size = 0
    yield from parts()


def share(n: Column, terms: Column, total: Column) -> Column:
    """Smoothed share of ``n`` among ``total`` occurrences of ``terms`` terms, in billionths from 1."""
    wide = lambda c: c.cast("decimal(19,0)")
    above = (wide(F.lit(SCALE)) * wide(n + SMOOTHING)).cast("decimal(38,0)")
    below = (wide(total) + wide(F.lit(SMOOTHING)) * wide(terms)).cast("decimal(38,0)")
    return 1 + F.call_function("div", above, below)


def skyband(n: np.ndarray, lang_n: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Places of the terms that fewer than ``k`` others dominate.

    A term dominates another if it is at least as frequent in the source, at most as
    frequent in the language and earlier in UTF-8 (``term`` holds ranks).  It then also
    ranks before the other by any score that grows with the first and falls with the second."""
    order = np.lexsort((term, lang_n, -n))
    kept = order[:0]
    at = 0
    while at < len(order):
        size = max(1, min(1024, CELLS // (len(kept) + 1)))
        block = order[at : at + size]
        at += size
        before = lambda these, others: (lang_n[others] <= lang_n[these, None]) & (term[others] < term[these, None])
        over = before(block, kept).sum(axis=1)
        block, over = block[over < k], over[over < k]
        # a dominated term stands later in the order, so only earlier ones of the block count
        over = over + np.tril(before(block, block), -1).sum(axis=1)
        kept = np.append(kept, block[over < k])
    return kept


def keep_skybands(batches: Iterable[pa.RecordBatch], k: int, limit: int = HELD_COUNTS) -> Iterator[pa.RecordBatch]:
    """Rows of :data:`POINTS` that lie in the skyband of their language and source."""
    held: list[pa.RecordBatch] = []

    def prune() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        groups = np.unique(np.array([f"{a}\0{b}" for a, b in zip(table["lang"].to_pylist(), table["source"].to_pylist())], object), return_inverse=True)[1]
        # UTF-8 order is code point order
        term = np.unique(np.array(table["term"].to_pylist(), object), return_inverse=True)[1]
        n, lang_n = table["n"].to_numpy(), table["lang_n"].to_numpy()
        by_group = np.argsort(groups, kind="stable")
        kept = [rows[skyband(n[rows], lang_n[rows], term[rows], k)] for rows in np.split(by_group, np.flatnonzero(np.diff(groups[by_group])) + 1)]
        return table.take(np.sort(np.concatenate(kept))).combine_chunks().to_batches()[0]

    rows = least = 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows > max(limit, 2 * least):
            held[:] = [prune()]
            rows = least = held[0].num_rows
    if held:
        yield prune()


def slice_distances(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Sum over a slice's terms of the difference in share, for each two sources of the language."""
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    absent = sources["absent"].to_numpy()
    terms, row = np.unique(np.array(counts["term"].to_pylist(), object), return_inverse=True)
    column = np.array([place[s] for s in counts["source"].to_pylist()], np.int64)
    shares, by_row = counts["share"].to_numpy(), np.argsort(row, kind="stable")
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, CELLS // max(1, len(names)))
    for at in range(0, len(terms), step):
        here = by_row[np.searchsorted(row[by_row], at) : np.searchsorted(row[by_row], at + step)]
        table = np.tile(absent, (min(step, len(terms) - at), 1))
        table[row[here] - at, column[here]] = shares[here]
        for i in range(len(names)):
            total[i] += np.abs(table - table[:, i : i + 1]).sum(axis=0)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = [sources["lang"].take(a), sources["source"].take(a), sources["source"].take(b), pa.array(total[a, b])]
    return pa.table(columns, ["lang", "source", "item", "value"])


def audit_sources(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    min_docs: int = MIN_DOCS,
    top: int = TOP_TERMS,
    slices: int = SLICES,
) -> DataFrame:
    """Rank, for each source of a language, the other sources by distance and its own telling terms.

    A term is a run of letters (A-Z lower-cased; every character beyond ASCII counts as a
    letter).  Each language keeps the terms that stand in ``min_docs`` of its documents.
    A term's share is smoothed by :data:`SMOOTHING` occurrences and given in whole
    billionths, so all sums are exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language and the sum of differences in share;
    * part ``term``: the ``top`` terms by how far their share in the source exceeds that in
      the language.

    Ties go by the UTF-8 order of ``item``.  Null languages, sources and texts count as empty;
    repeated rows count each time; other columns aren't read; an empty table gives no rows.

    Telling terms are found without ranking whole vocabularies: every partition keeps the
    :func:`skyband` of each source, which holds all terms that can be among the ``top``;
    skybands are merged by taking their skyband once more, and what is left is ranked.
    """
    spark = docs.sparkSession
    columns = {"lang": lang, "source": source, "text": text}
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()])
    groups = rows.select("lang", "source").distinct()
    # all counts of a term go to one task, which sums them by source and by language
    counted = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    by_source = by_source.withColumns({"lang_n": F.sum("n").over(of_term), "lang_docs": F.sum("docs").over(of_term), "first": F.min("source").over(of_term) == F.col("source")})
    kept = by_source.where(F.col("lang_docs") >= min_docs).select("lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n", "first")
    kept = written_table(kept, "source_terms")

    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("terms"))
    sizes = groups.join(sizes, ["lang", "source"], "left").fillna(0, ["total", "terms"])
    of_lang = Window.partitionBy("lang")
    sizes = sizes.select("lang", "source", "total", F.sum("total").over(of_lang).alias("lang_total"), F.sum("terms").over(of_lang).alias("terms"))
    sizes = written_table(sizes, "source_sizes")

    sliced = kept.join(sizes, ["lang", "source"]).select("lang", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "source", "term", share(F.col("n"), F.col("terms"), F.col("total")).alias("share"))
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("terms"), F.col("total"))).otherwise(0)
    everywhere = sizes.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "source", absent.alias("absent"))
    parts = sliced.groupBy("lang", "slice").cogroup(everywhere.groupBy("lang", "slice")).applyInArrow(slice_distances, "lang string, source string, item string, value long")
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked.alias("rank"))

    points = kept.select("lang", "source", "term", "n", "lang_n")
    band = points.mapInArrow(partial(keep_skybands, k=top), POINTS).repartition("lang", "source").mapInArrow(partial(keep_skybands, k=top), POINTS)
    above = share(F.col("n"), F.col("terms"), F.col("total")) - share(F.col("lang_n"), F.col("terms"), F.col("lang_total"))
    terms = band.join(sizes, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    terms = terms.withColumn("rank", ranked).where(F.col("rank") <= top)
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language and the terms that tell them apart."""
    return audit_sources(read_table(spark, data_dir, "documents"))
