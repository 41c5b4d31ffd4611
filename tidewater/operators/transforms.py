"""Row transforms and redistribution: strict union, connect-and-map of two inputs,
keyed, round-robin and seeded random repartitioning."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of two inputs whose columns match exactly in name, order and type;
    a mismatch raises instead of widening or casting."""
    sa = [(f.name, f.dataType) for f in a.schema.fields]
    sb = [(f.name, f.dataType) for f in b.schema.fields]
    if sa != sb:
        raise TypeError(f"union inputs differ: {a.schema.simpleString()} vs {b.schema.simpleString()}")
    return a.union(b)


def connect_map(
    a: DataFrame, b: DataFrame, map_a: Callable[[DataFrame], DataFrame], map_b: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Two differently typed inputs, each mapped by its own function to a common row
    type, merged without matching rows."""
    return union_all(map_a(a), map_b(b))


def _shuffle_partitions(df: DataFrame) -> int:
    """As many partitions as the session shuffles into, so the number grows with the cluster."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_by(df: DataFrame, *keys: str | Column, partitions: int | None = None) -> DataFrame:
    """Hash-partition so that all rows of a key are in one partition (a shuffle)."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows to partitions in turn, by default as many as the session shuffles into.

    Spark sorts each input partition before, so a retried task sends every row to the same place."""
    return df.repartition(partitions or _shuffle_partitions(df))


def random_shuffle(df: DataFrame, seed: int, row_key: list[str], partitions: int | None = None) -> DataFrame:
    """Spread rows over partitions at random: the target is a seeded hash of the
    row's key columns, so it is uniform yet identical when a task is retried."""
    return df.repartition(partitions or _shuffle_partitions(df), F.xxhash64(F.lit(seed), *[F.col(c) for c in row_key]))


def with_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the index of the partition each row sits in."""
    return df.withColumn(name, F.spark_partition_id())
