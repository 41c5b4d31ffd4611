"""User-function surfaces, all Arrow-batched:

* :func:`vectorize` turns a per-value function into a pandas UDF;
* :func:`map_with_setup` runs a per-row function with setup and teardown once per task;
* :func:`flat_map` applies a function yielding zero or more rows per input row;
* :func:`aggregate_by` runs an aggregator with create / add / merge / result steps,
  partially per input partition and then merged per key, so a hot key is combined
  map-side and its final merge sees one accumulator per partition;
* :func:`per_group` applies a function to all rows of each group (for example one
  key's time window).

Functions are shipped to the workers inside closures built here.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F


def vectorize(fn: Callable[[Any], Any], return_type: str) -> Callable[..., Column]:
    """A pandas UDF applying ``fn`` to each value (nulls passed as None)."""

    def apply(s: pd.Series) -> pd.Series:
        return s.astype(object).where(s.notna(), None).map(fn)

    return F.pandas_udf(apply, return_type)


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    teardown: Callable[[Any], None],
    schema: str,
) -> DataFrame:
    """``fn(resource, batch)`` over every Arrow batch, with ``setup()`` before the
    first batch of a task and ``teardown(resource)`` after the last."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            teardown(resource)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], columns: list[str], keep: list[str], schema: str) -> DataFrame:
    """For each row, ``fn(*row[columns])`` yields output tuples; each is emitted with
    the row's ``keep`` columns in front.  ``schema`` describes keep + outputs."""
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            kept = batch[keep].itertuples(index=False, name=None)
            args = batch[columns].astype(object).where(batch[columns].notna(), None).itertuples(index=False, name=None)
            for k, a in zip(kept, args):
                for produced in fn(*a):
                    out.append((*k, *produced))
            yield pd.DataFrame(out, columns=names)

    return df.select(*dict.fromkeys([*keep, *columns])).mapInPandas(run, schema)


#: Accumulators that a task keeps before it sends them on.
HELD_KEYS = 100_000


class Aggregator(Protocol):
    """User aggregate: ``create() -> acc``, ``add(acc, value) -> acc``,
    ``merge(acc, acc) -> acc`` and ``result(acc) -> value``."""

    def create(self) -> Any: ...

    def add(self, acc: Any, value: Any) -> Any: ...

    def merge(self, a: Any, b: Any) -> Any: ...

    def result(self, acc: Any) -> Any: ...


def aggregate_by(df: DataFrame, keys: list[str], value: str, agg: Aggregator, result_name: str, result_type: str, held_keys: int = HELD_KEYS) -> DataFrame:
    """One row per key with ``agg``'s result over the key's values; null keys are a group.

    Rows are folded into one accumulator per key before the shuffle.  A task sends its
    accumulators on when it holds ``held_keys`` of them.  They arrive sorted by key, so
    the final step merges one key at a time and emits it when the next one begins:
    memory doesn't grow with the number of keys."""
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    plain = lambda part: part.astype(object).where(part.notna(), None)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        send = lambda: pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=[*keys, "_acc"])
        for batch in batches:
            for k, v in zip(plain(batch[keys]).itertuples(index=False, name=None), plain(batch[value])):
                if k not in accs and len(accs) >= held_keys:
                    yield send()
                    accs.clear()
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), v)
        yield send()

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, acc, names = None, None, [*keys, result_name]
        for batch in batches:
            done = []
            for k, blob in zip(plain(batch[keys]).itertuples(index=False, name=None), batch["_acc"]):
                part = pickle.loads(blob)
                if k == current:
                    acc = agg.merge(acc, part)
                    continue
                if current is not None:
                    done.append((*current, agg.result(acc)))
                current, acc = k, part
            yield pd.DataFrame(done, columns=names)
        yield pd.DataFrame([(*current, agg.result(acc))] if current is not None else [], columns=names)

    partials = df.select(*keys, value).mapInPandas(partial, f"{key_schema}, _acc binary")
    return partials.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(final, f"{key_schema}, {result_name} {result_type}")


def _group_slices(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """Whole groups, as (key, column arrays), from Arrow batches of rows sorted by
    ``keys``; a group that runs over a batch boundary is held back until complete."""
    held = None
    for batch in batches:
        if held is not None and len(held):
            batch = pd.concat([held, batch], ignore_index=True)
        n = len(batch)
        if n == 0:
            continue
        cols = {c: batch[c].to_numpy() for c in batch.columns}
        change = np.zeros(n, dtype=bool)
        change[0] = True
        for k in keys:
            a = cols[k]
            change[1:] |= a[1:] != a[:-1]
        starts = np.flatnonzero(change)
        for s, e in zip(starts[:-1], starts[1:]):
            yield tuple(cols[k][s] for k in keys), {c: v[s:e] for c, v in cols.items()}
        held = batch.iloc[starts[-1] :]
    if held is not None and len(held):
        cols = {c: held[c].to_numpy() for c in held.columns}
        yield tuple(cols[k][0] for k in keys), cols


def per_group(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[tuple, dict[str, np.ndarray]], Iterable[tuple]],
    schema: str,
    order: list[str] | None = None,
) -> DataFrame:
    """``fn(key, columns)`` over all rows of each group, where ``columns`` maps each
    column name to a numpy array of the group's rows (sorted by ``order``); it
    yields output rows as tuples matching ``schema``.

    Rows are hash-partitioned and sorted by the group keys, then each partition is
    streamed through in Arrow batches and cut into whole groups in numpy, so many
    small groups cost no per-group scheduling.  Use it on groups bounded by
    construction, such as one key's time window."""
    names = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        for key, cols in _group_slices(batches, keys):
            out.extend(fn(key, cols))
            if len(out) >= 8192:
                yield pd.DataFrame(out, columns=names)
                out = []
        yield pd.DataFrame(out, columns=names)

    return df.repartition(*keys).sortWithinPartitions(*keys, *(order or [])).mapInPandas(run, schema)
