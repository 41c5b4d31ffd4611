"""Sequence patterns per key over rows ordered by (event time, arrival seq).

Rather than a per-key state machine, every pattern is phrased over row numbers:

* :func:`sequence` numbers each key's rows (``rn``) and counts, for each named
  condition, how many matching rows came up to and including this one
  (``n_<name>``), using the bucketed scan, so a hot key is spread over tasks;
* "the very next row" needs no numbers: the scan hands it over (:func:`next_row_pairs`);
* "the k-th row after", "the k-th next row with condition X" and "the first later row
  with condition X" then become equi-joins on (key, number), whose join keys are
  unique per row and therefore never skewed;
* time-bounded pairings ("within 2 s") join on (key, event second) over the
  handful of seconds the bound allows.

Event times are integral seconds; ``within`` bounds are whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tidewater.operators.scan import Ranges, Running, cut, running
from tidewater.session import written_table

#: So many rows of a segment are paired with the starts of loops at once.
LOOP_PIECE = 1024


def flagged(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """Add ``is_<name>`` for each condition; null counts as false."""
    return df.withColumns({f"is_{name}": F.coalesce(cond, F.lit(False)) for name, cond in conditions.items()})


def sequence(
    df: DataFrame,
    key: str,
    ts: str,
    seq: str,
    conditions: dict[str, Column],
    width: int | Ranges | None = None,
) -> DataFrame:
    """Add ``rn`` (1-based per key in (ts, seq) order) and, per condition name,
    ``is_<name>`` (null counts as false) and ``n_<name>`` (running count)."""
    specs = [Running("rn", "count", F.lit(1))]
    specs += [Running(f"n_{name}", "count", F.when(F.col(f"is_{name}"), 1)) for name in conditions]
    return running(flagged(df, conditions), [key], [ts, seq], specs, cut(df, [key], ts, width))


def _shifted(seqd: DataFrame, key: str, number: str, offset: int, cols: dict[str, str], where: Column | None = None) -> DataFrame:
    """Rows keyed so that joining on (key, number) reaches the row ``offset`` later."""
    src = seqd if where is None else seqd.where(where)
    return src.select(F.col(key), (F.col(number) - offset).alias(number), *[F.col(c).alias(a) for c, a in cols.items()])


def next_row_pairs(rows: DataFrame, key: str, a: str, seq: str = "seq", ts: str = "ts", width: int | Ranges | None = None) -> DataFrame:
    """Rows that satisfy ``a`` with the very next row of their key, from :func:`flagged` rows.

    Returns key, a_seq, a_ts and nxt_seq, nxt_ts, nxt_is_<name>, null after a key's last row.
    One scan finds all next rows, without numbering or joining them."""
    flags = [c for c in rows.columns if c.startswith("is_")]
    found = running(rows.select(key, ts, seq, *flags), [key], [ts, seq], [Running("nxt", "next", F.struct(seq, ts, *flags))], cut(rows, [key], ts, width))
    following = [F.col(f"nxt.{c}").alias(f"nxt_{c}") for c in flags]
    return found.where(F.col(f"is_{a}")).select(key, F.col(seq).alias("a_seq"), F.col(ts).alias("a_ts"), F.col(f"nxt.{seq}").alias("nxt_seq"), F.col(f"nxt.{ts}").alias("nxt_ts"), *following)


def first_later(seqd: DataFrame, key: str, a: str, b: str, seq: str = "seq") -> DataFrame:
    """Each A row paired with the first later B row of its key (A and B disjoint).

    The first B after an A row is the B whose running B count is one more than the
    count at the A row, so the pairing is an equi-join on (key, count)."""
    left = seqd.where(F.col(f"is_{a}")).select(key, (F.col(f"n_{b}") + 1).alias("_k"), F.col(seq).alias("a_seq"))
    right = seqd.where(F.col(f"is_{b}")).select(key, F.col(f"n_{b}").alias("_k"), F.col(seq).alias("b_seq"))
    return left.join(right, on=[key, "_k"]).drop("_k")


def nth_next_of(seqd: DataFrame, key: str, cond: str, steps: int, seq: str = "seq") -> DataFrame:
    """Each ``cond`` row with the seqs of the next ``steps`` ``cond`` rows of its key
    (other rows may lie between); rows without that many successors are left out.
    Returns key, start_seq, seqs (start first)."""
    rows = seqd.where(F.col(f"is_{cond}")).select(key, F.col(f"n_{cond}").alias("_i"), F.col(seq).alias("_s"))
    out = rows.select(key, "_i", F.array("_s").alias("seqs"))
    for d in range(1, steps + 1):
        nxt = rows.select(key, (F.col("_i") - d).alias("_i"), F.col("_s").alias(f"_s{d}"))
        out = out.join(nxt, on=[key, "_i"]).withColumn("seqs", F.concat("seqs", F.array(f"_s{d}"))).drop(f"_s{d}")
    return out.select(key, F.col("seqs")[0].alias("start_seq"), "seqs")


def pairs_within(
    seqd: DataFrame,
    key: str,
    a: str,
    b: str,
    within: int,
    seq: str = "seq",
    ts: str = "ts",
    include_self: bool = False,
) -> DataFrame:
    """Every (A row, B row) of a key with B at or after A in (ts, seq) order and
    ``b.ts - a.ts < within``.  A rows are fanned out to the ``within`` candidate
    seconds and joined on (key, second), so work follows the output size."""
    left = seqd.where(F.col(f"is_{a}")).select(
        key,
        F.col(ts).alias("a_ts"),
        F.col(seq).alias("a_seq"),
        F.col(f"n_{a}").alias("a_n"),
        F.explode(F.sequence(F.col(ts), F.col(ts) + within - 1)).alias("_t"),
    )
    right = seqd.where(F.col(f"is_{b}")).select(
        key, F.col(ts).alias("_t"), F.col(seq).alias("b_seq"), F.col(f"n_{b}").alias("b_n")
    )
    after = (F.col("_t") > F.col("a_ts")) | (F.col("b_seq") > F.col("a_seq"))
    if include_self:
        after = after | (F.col("b_seq") == F.col("a_seq"))
    return left.join(right, on=[key, "_t"]).where(after).select(key, "a_seq", "a_ts", "a_n", "b_seq", F.col("_t").alias("b_ts"), "b_n")


def loops_until(seqd: DataFrame, key: str, a: str, stop: str, min_len: int = 2, seq: str = "seq", width: int | None = None) -> DataFrame:
    """Runs of ``min_len`` or more A rows from each start, inside segments cut at
    ``stop`` rows (stop rows belong to no segment).  Returns key, start_seq, len,
    end_seq.

    The rows of a segment have the same count of stop rows and consecutive A counts, so
    every run is a range of counts.  A segment is cut into pieces of ``width`` A counts;
    each start is sent once to every piece that holds ends of its runs and paired with them
    there.  So runs are made where they are returned, never moved, and a long segment is
    spread over tasks."""
    width = width or LOOP_PIECE

    def piece(number: Column) -> Column:
        return F.call_function("div", number, F.lit(width).cast("bigint"))

    rows = seqd.where(F.col(f"is_{a}") & ~F.col(f"is_{stop}")).select(key, F.col(f"n_{stop}").alias("_segment"), F.col(f"n_{a}").alias("_i"), F.col(seq).alias("_seq"))
    # read three times below
    rows = written_table(rows, "loop-rows")
    segment = [key, "_segment"]
    lasts = rows.groupBy(*segment).agg(F.max("_i").alias("_last"))
    first_end = F.col("_i") + (min_len - 1)
    starts = rows.join(lasts, segment).where(first_end <= F.col("_last"))
    starts = starts.select(*segment, first_end.alias("_from"), F.col("_seq").alias("start_seq"), F.explode(F.sequence(piece(first_end), piece(F.col("_last")))).alias("_piece"))
    ends = rows.select(*segment, F.col("_i").alias("_j"), F.col("_seq").alias("end_seq"), piece(F.col("_i")).alias("_piece"))
    runs = starts.join(ends, [*segment, "_piece"]).where(F.col("_j") >= F.col("_from"))
    return runs.select(key, "start_seq", (F.col("_j") - F.col("_from") + min_len).cast("int").alias("len"), "end_seq")


def adjacent_run(seqd: DataFrame, key: str, steps: list[str], seq: str = "seq") -> DataFrame:
    """Matches of consecutive rows r, r+1, ... satisfying ``steps`` in order.
    Returns key, start_seq and seqs."""
    first = steps[0]
    out = seqd.where(F.col(f"is_{first}")).select(key, "rn", F.array(F.col(seq)).alias("seqs"))
    for d, step in enumerate(steps[1:], start=1):
        nxt = _shifted(seqd, key, "rn", d, {seq: "_s"}, where=F.col(f"is_{step}"))
        out = out.join(nxt, on=[key, "rn"]).withColumn("seqs", F.concat("seqs", F.array("_s"))).drop("_s")
    return out.select(key, F.col("seqs")[0].alias("start_seq"), "seqs")


def loop_then_first_later(seqd: DataFrame, key: str, a: str, b: str, max_loop: int = 2, seq: str = "seq") -> DataFrame:
    """Matches of 1..``max_loop`` adjacent A rows followed by the first later B row.
    Returns key, start_seq, end_seq (the B), n_rows, seqs (A seqs then B) and ``resumed``:
    whether a search that goes on from the last loop row of each match starts here.

    Such a search takes the longest loop each time, so within a run of adjacent A rows it
    starts at every ``max_loop - 1``-th row and at the run's last one."""
    parts = []
    for length in range(1, max_loop + 1):
        run = adjacent_run(seqd, key, [a] * length, seq)
        last = run.select(key, "start_seq", "seqs", F.element_at("seqs", -1).alias("_last"))
        nb = seqd.select(F.col(seq).alias("_last"), (F.col(f"n_{b}") + 1).alias("_k"))
        bs = seqd.where(F.col(f"is_{b}")).select(key, F.col(f"n_{b}").alias("_k"), F.col(seq).alias("end_seq"))
        m = last.join(nb, on="_last").join(bs, on=[key, "_k"])
        parts.append(m.select(key, "start_seq", "end_seq", F.lit(length + 1).alias("n_rows"), F.concat("seqs", F.array("end_seq")).alias("seqs")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A rows without others between them have the same difference of the two numbers
    loops = seqd.where(F.col(f"is_{a}")).select(key, (F.col("rn") - F.col(f"n_{a}")).alias("_run"), F.col(f"n_{a}").alias("_i"), F.col(seq).alias("start_seq"))
    runs = loops.groupBy(key, "_run").agg(F.min("_i").alias("_first"), F.max("_i").alias("_end"))
    resumed = (F.col("_i") == F.col("_end")) | ((F.col("_i") - F.col("_first")) % max(1, max_loop - 1) == 0)
    return out.join(loops.join(runs, [key, "_run"]).select("start_seq", resumed.alias("resumed")), "start_seq")


NO_SKIP = "no_skip"
SKIP_TO_NEXT = "skip_to_next"
SKIP_PAST_LAST_EVENT = "skip_past_last_event"
SKIP_TO_LAST = "skip_to_last"


def apply_skip_rules(matches: DataFrame, key: str) -> DataFrame:
    """After-match skip rules over :func:`loop_then_first_later` matches.

    Every match of a start row ends at the first B after its last A, and all matches
    starting between two B rows end at the later one, so the sequential skip
    decisions reduce to grouped choices:

    * ``no_skip``: every match;
    * ``skip_to_next``: one match per start row, the one completing first with the
      most rows;
    * ``skip_past_last_event``: per end row, the earliest-starting match (most rows);
      later ones start before that end and are skipped;
    * ``skip_to_last`` (go on from the last loop row): as ``skip_to_next``, for the start
      rows that such a search comes to.

    Choices are min-by aggregates, so each task pre-reduces before the shuffle.
    """
    best = F.struct(F.col("end_seq"), (-F.col("n_rows")).alias("neg_rows"), F.col("seqs"))
    per_start = matches.groupBy(key, "start_seq").agg(F.min(best).alias("_m"), F.first("resumed").alias("resumed"))
    per_start = per_start.select(key, F.col("_m.seqs").alias("seqs"), "resumed")
    earliest = F.struct(F.col("start_seq"), (-F.col("n_rows")).alias("neg_rows"), F.col("seqs"))
    per_end = matches.groupBy(key, "end_seq").agg(F.min(earliest).alias("_m")).select(key, F.col("_m.seqs").alias("seqs"))
    return (
        matches.select(F.lit(NO_SKIP).alias("rule"), key, "seqs")
        .unionByName(per_start.select(F.lit(SKIP_TO_NEXT).alias("rule"), key, "seqs"))
        .unionByName(per_end.select(F.lit(SKIP_PAST_LAST_EVENT).alias("rule"), key, "seqs"))
        .unionByName(per_start.where("resumed").select(F.lit(SKIP_TO_LAST).alias("rule"), key, "seqs"))
    )
