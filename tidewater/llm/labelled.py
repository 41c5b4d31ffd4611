"""Bounded samples of documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_remainder(doc_id: str, parts: int) -> Column:
    """CRC32 of the id as text modulo ``parts``: a split that stays the same as data are added."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def drawn(labelled: DataFrame, doc_id: str, most: int) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of their id: the same ones on every run.

    ``labelled`` should hold ids and labels only, as each task may send that many rows."""
    labels = [c for c in labelled.columns if c != doc_id]
    rows = labelled.select(F.col(doc_id).alias("_id"), *labels).where("_id IS NOT NULL")
    return rows.orderBy(F.xxhash64("_id", F.lit("sample")), "_id", *labels).limit(most)


def texts_of(docs: DataFrame, chosen: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Labels and ``text`` of the drawn rows.  The sample is broadcast, so no text is shuffled."""
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").drop("_id")
