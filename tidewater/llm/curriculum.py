"""Mix sources to target weights that change over the course of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import written_table
from tidewater.sources.tables import read_table

TOTAL_SHARE = 1.5
MOST_REPEATS = 2
WEIGHTS = (5, 2, 1)
#: relative weight at the start and the end of training, for the sources in turn
SCHEDULES = ((2.0, 1.0), (1.0, 1.0), (1.0, 3.0))
SLICE_DOCUMENTS = 100_000


def word_count(text: str | Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, total_share: float, most_repeats: int, weights: tuple, schedules: tuple) -> DataFrame:
    """Words to take from each source, from rows (source, source_size).

    Sources in code-point order, null last, take ``weights`` and ``schedules`` in turn.
    Where a share exceeds ``most_repeats`` times the source, the excess goes to the others
    by weight until none is above: by ascending limit per weight, the level at which the
    rest would share evenly rises as long as sources fill up, so its maximum is final."""

    def in_turn(values: tuple) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))

    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumns({"weight": in_turn(weights).cast("double"), "early": in_turn([s[0] for s in schedules]), "late": in_turn([s[1] for s in schedules])})
    limit = F.col("source_size") * F.lit(float(most_repeats))
    every = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    spare = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    unfilled = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = ranked.withColumn("level", spare / unfilled)
    target = F.least(limit, F.max("level").over(every) * F.col("weight"))
    return levels.withColumn("target", target).drop("level", "rank", "weight")


def curriculum_mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
    weights: tuple = WEIGHTS,
    schedules: tuple = SCHEDULES,
    slice_documents: int = SLICE_DOCUMENTS,
    extra: Column | None = None,
) -> DataFrame:
    """Choose how many words of each document to train on, and when.

    The mix holds ``total_share`` times all words, dealt to sources by weight
    (:func:`source_targets`).  Each source's documents stand in an order drawn from their
    ids and are taken from its start, around again until the target is met; the last one
    is taken in part.  A source's weight moves from the first to the second value of its
    schedule during training.  Its integral is the source's demand up to each moment, so
    inverting it at the words taken before a document gives that document's position.

    Returns (doc_id, size, source, source_size, target, taken, position, positions):
    ``positions`` from 0 to 1 are those of each reading and ``position`` is the first,
    null for documents that aren't taken; ``extra`` follows if the caller needs a column along
    with them.  Null and empty
    texts have size 0 and are never taken; null is a source of its own; repeated rows
    count each.  A source's running sums go by slices of its order, so a source with a
    third of all documents is spread over many tasks.
    """
    along = [] if extra is None else ["extra"]
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"), *[extra.alias(c) for c in along])
    sized = written_table(sized.withColumn("draw", F.xxhash64("doc_id", F.lit("order"))), "document_sizes")
    slices = max(1, sized.count() // slice_documents)
    sized = sized.withColumn("slice", F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * slices))

    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("earlier", F.coalesce(F.sum("words").over(before), F.lit(0)))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), total_share, most_repeats, weights, schedules)
    targets = targets.withColumnRenamed("source", "its_source")
    known = sums.join(targets, F.col("source").eqNullSafe(F.col("its_source"))).drop("source", "words").withColumnRenamed("slice", "its_slice")

    placed = sized.join(known, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("slice") == F.col("its_slice")))
    within = Window.partitionBy("source", "slice").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("earlier") + F.sum("size").over(within) - F.col("size")
    goal = F.round("target").cast("long")
    rounds = [F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("start") - F.col("source_size") * r)) for r in range(most_repeats)]
    placed = placed.withColumn("start", start).withColumn("taken", sum(rounds[1:], rounds[0]).cast("long"))

    slope = F.col("late") - F.col("early")

    def moment(words: Column) -> Column:
        """When the source's demand, (early * t + slope * t^2 / 2) / ((early + late) / 2), reaches these words."""
        done = words / F.col("target")
        rising = F.sqrt(F.col("early") ** 2 + slope * (F.col("early") + F.col("late")) * done) - F.col("early")
        return F.when(slope == 0, done).otherwise(F.abs(rising / slope))

    readings = [F.when(n > 0, moment(F.col("start") + F.col("source_size") * r)) for r, n in enumerate(rounds)]
    placed = placed.withColumn("positions", F.array_compact(F.array(*readings)))
    return placed.select("doc_id", "size", "source", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"), "positions", *along)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training mix takes from each document, sorted by position."""
    return curriculum_mix(read_table(spark, data_dir, "documents")).orderBy(F.col("position").asc_nulls_last(), "doc_id")
