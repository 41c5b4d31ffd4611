"""Skew-safe running values over ordered rows (segmented prefix scans).

A running value per key in arrival order is naturally a window
``partitionBy(key).orderBy(order)``, but that puts every row of a key into one
task: a key holding a third of the input would sit on one executor.  Instead the
order column is cut into contiguous ranges ("buckets"), and

1. each (key, bucket) is reduced to one summary row, before any shuffle;
2. a window over the small summary table gives what other buckets of the same key
   hand to each bucket;
3. that becomes one more row, which joins the bucket's own rows in the only shuffle
   of full rows and sorts before them (or after them, for the next row's values);
4. plain window frames over (key, bucket) then give the running values.

The summary table has at most one row per (key, bucket), so it stays small next to
the data; with no key it has one row per bucket.

Only associative combinations are offered: ``sum``, ``count``, ``max``, ``min``,
``last`` (last non-null so far), ``prev`` and ``next`` (the previous or next row's
value, nulls kept), ``first`` (the key's first value overall) and ``max_before``
(maximum over the earlier rows only).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 20
# at most about this many order ranges, so the summary table of a keyless scan, which
# one task goes through, doesn't grow with the input
MAX_BUCKETS = 1 << 16

BUCKET = "_bucket"
#: Bucket of keys that aren't cut: they have no other bucket to hand values to.
WHOLE = -(1 << 63)
KINDS = ("sum", "count", "max", "min", "last", "prev", "next", "first", "max_before")

#: Shares of the rows below the borders that are looked up; the outermost ones keep a few
#: stray values from stretching the ranges of all others.
_SHARES = [0.0001, 0.001, *(i / 32 for i in range(1, 32)), 0.999, 0.9999]


@dataclass(frozen=True)
class Running:
    """One running output column: ``name`` = ``kind`` of ``expr`` over the rows so far."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}; use one of {KINDS}")


@dataclass(frozen=True)
class Ranges:
    """Order ranges that hold about equally many rows: a few borders taken from the data,
    with ``parts`` ranges of equal width between each two."""

    borders: tuple[int, ...]
    parts: int

    def number(self, value: Column) -> Column:
        """Number of the range that holds a value; never falls as the value grows."""

        def inside(i: int) -> Column:
            # a bare number keeps the search short: Java doesn't compile very long methods
            if self.parts == 1:
                return F.lit(i).cast("bigint")
            low, width = self.borders[i], max(1, -(-(self.borders[i + 1] - self.borders[i]) // self.parts))
            part = F.call_function("div", value.cast("bigint") - low, F.lit(width).cast("bigint"))
            return i * self.parts + F.greatest(F.lit(0).cast("bigint"), F.least(part, F.lit(self.parts - 1).cast("bigint")))

        def search(low: int, high: int) -> Column:
            if high - low == 1:
                return inside(low)
            middle = (low + high) // 2
            return F.when(value < self.borders[middle], search(low, middle)).otherwise(search(middle, high))

        return search(0, len(self.borders) - 1)


def bucket_width(df: DataFrame, order_value: Column | str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> int | Ranges:
    """How to cut the order into ranges of about ``rows_per_bucket`` rows, for :func:`bucket_of`.

    Input of one range needs only its smallest and largest value; beyond that a quantile
    sketch gives the borders, so bursts and stray values don't fill one range."""
    value = F.col(order_value) if isinstance(order_value, str) else order_value
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return 1
    lo, hi = int(row["lo"]), int(row["hi"])
    if row["n"] <= rows_per_bucket:
        return hi - lo + 1
    borders = df.agg(F.percentile_approx(value, _SHARES, 100_000)).first()[0]
    borders = sorted({lo, *map(int, borders), hi + 1})
    n_buckets = min(MAX_BUCKETS, math.ceil(row["n"] / max(1, rows_per_bucket)))
    return Ranges(tuple(borders), max(1, round(n_buckets / 32)))


def bucket_of(order_col: str, width: int | Ranges) -> Column:
    """Bucket number of an integral order column, by ranges or by a fixed width.

    Integer division truncates toward zero, which is still non-decreasing, so each
    bucket is a contiguous range of the order.
    """
    if isinstance(width, Ranges):
        return width.number(F.col(order_col))
    return F.expr(f"`{order_col}` div {int(width)}")


def cut(df: DataFrame, keys: list[str], order_col: str, width: int | Ranges | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Column:
    """Bucket numbers for :func:`running` that cut only keys of more than ``rows_per_bucket`` rows.

    All other keys fit a task as they are, so their rows need no summaries.  There is at
    most one large key per ``rows_per_bucket`` rows.  They are told by a hash: a small key
    that shares it is cut as well, which changes no result.  A ``width`` cuts every key."""
    if width:
        return bucket_of(order_col, width)
    mark = F.xxhash64(*keys)
    sizes = df.groupBy(mark.alias("_mark")).agg(F.count(F.lit(1)).alias("_n"))
    large = [row["_mark"] for row in sizes.where(F.col("_n") > rows_per_bucket).collect()]
    if not large:
        return F.lit(WHOLE)
    is_large = mark.isin(large)
    return F.when(is_large, bucket_of(order_col, bucket_width(df.where(is_large), order_col, rows_per_bucket))).otherwise(F.lit(WHOLE))


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: list[Running],
    bucket: Column,
) -> DataFrame:
    """Add each spec's running value over the key's rows up to and including this row.

    ``order`` must be a total order within a key (include a unique column) and
    ``bucket`` must be non-decreasing along it.
    """
    values = {s.name: F.when(s.expr.isNotNull(), 1).otherwise(0).cast("bigint") if s.kind == "count" else s.expr for s in specs}
    base = df.select("*", bucket.alias(BUCKET), *[v.alias(f"_v_{name}") for name, v in values.items()])
    part, in_order = [*keys, BUCKET], F.struct(*order)

    summaries = {"sum": F.sum, "count": F.sum, "max": F.max, "max_before": F.max, "min": F.min}
    summaries |= {kind: lambda v: F.min_by(v, in_order) for kind in ("first", "next")}
    summaries |= {"prev": lambda v: F.max_by(v, in_order), "last": lambda v: F.max_by(v, F.when(v.isNotNull(), in_order))}
    summary = base.where(~F.col(BUCKET).eqNullSafe(F.lit(WHOLE))).groupBy(*part).agg(*[summaries[s.kind](F.col(f"_v_{s.name}")).alias(f"_v_{s.name}") for s in specs])
    kinds = {f.name: f.dataType for f in summary.schema.fields}

    buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = buckets.rowsBetween(Window.unboundedPreceding, -1)
    handed = {"sum": lambda v: F.sum(v).over(earlier), "max": lambda v: F.max(v).over(earlier), "min": lambda v: F.min(v).over(earlier)}
    handed |= {"count": handed["sum"], "max_before": handed["max"], "first": lambda v: F.first(v).over(earlier)}
    handed |= {"last": lambda v: F.last(v, ignorenulls=True).over(earlier), "prev": lambda v: F.lag(v).over(buckets)}

    def border_rows(side: int, neighbour: Column, wanted: dict[str, Column]) -> DataFrame:
        """Rows that hand values to their bucket, where the key has rows on that side."""
        rows = summary.select(*part, neighbour.alias("_other"), *[v.cast(kinds[name]).alias(name) for name, v in wanted.items()])
        return rows.where(F.col("_other").isNotNull()).drop("_other").withColumn("_side", F.lit(side))

    typed = base.withColumns({f"_v_{s.name}": F.col(f"_v_{s.name}").cast(kinds[f"_v_{s.name}"]) for s in specs}).withColumn("_side", F.lit(0))
    back = {f"_v_{s.name}": handed[s.kind](F.col(f"_v_{s.name}")) for s in specs if s.kind != "next"}
    ahead = {f"_v_{s.name}": F.lead(f"_v_{s.name}").over(buckets) for s in specs if s.kind == "next"}
    rows = typed
    if back:
        rows = rows.unionByName(border_rows(-1, F.lag(F.lit(1)).over(buckets), back), allowMissingColumns=True)
    if ahead:
        rows = rows.unionByName(border_rows(1, F.lead(F.lit(1)).over(buckets), ahead), allowMissingColumns=True)

    w = Window.partitionBy(*part).orderBy("_side", *order)
    upto, before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow), w.rowsBetween(Window.unboundedPreceding, -1)
    frames = {"sum": lambda v: F.sum(v).over(upto), "max": lambda v: F.max(v).over(upto), "min": lambda v: F.min(v).over(upto)}
    frames |= {"count": frames["sum"], "max_before": lambda v: F.max(v).over(before), "first": lambda v: F.first(v).over(upto)}
    frames |= {"last": lambda v: F.last(v, ignorenulls=True).over(upto), "prev": lambda v: F.lag(v).over(w), "next": lambda v: F.lead(v).over(w)}
    results = {f"_r_{s.name}": frames[s.kind](F.col(f"_v_{s.name}")).cast(kinds[f"_v_{s.name}"]) for s in specs}
    out = rows.select("*", *[v.alias(name) for name, v in results.items()]).where(F.col("_side") == 0)
    return out.select(*df.columns, *[F.col(f"_r_{s.name}").alias(s.name) for s in specs])


def running_by_seq(
    df: DataFrame,
    keys: list[str],
    seq: str,
    specs: list[Running],
    width: int | Ranges | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """:func:`running` ordered by a unique integral column, bucketed by its ranges."""
    width = width or bucket_width(df, seq, rows_per_bucket)
    return running(df, keys, [seq], specs, bucket_of(seq, width))


def row_numbers(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket_value: str,
    name: str = "rn",
    width: int | Ranges | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """1-based row number per key along ``order``, without a one-task-per-key window.

    ``bucket_value`` is an integral column that is non-decreasing along ``order``
    (the order's leading column).  Neighbours then become equi-joins on
    (key, rn ± d), whose keys are unique and therefore never skewed.
    """
    width = width or bucket_width(df, bucket_value, rows_per_bucket)
    return running(df, keys, order, [Running(name, "count", F.lit(1))], bucket_of(bucket_value, width))
