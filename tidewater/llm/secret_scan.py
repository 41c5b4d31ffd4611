"""Find passwords, keys and tokens in texts, by their surroundings or by how random they look."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: kind: (what to look for, group that must be long, its least number of characters)
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Strings that are tested for randomness, kind "random".
MIN_RANDOM = 20
STRINGS = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}+"
#: The first encoding that fits: pattern, symbols, and pieces a character of random strings.
#: Letters of one case or digits alone fit none: nothing tells them from words and numbers.
ENCODINGS = [
    (r"^(?:[A-Za-z]?[a-z]*|[A-Z]*|[0-9]*)$", None, None),
    (r"^(?:[0-9a-f]*|[0-9A-F]*)$", 16, 0.47),
    (r"^[A-Z2-7]*$", 32, 0.30),
    (r"^(?:[a-z0-9]*|[A-Z0-9]*)$", 36, 0.40),
    (r"", 64, 0.50),
]
#: A piece is what a reader takes in at once: a word, capitals, a number or signs.
PIECES = r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
#: Made strings, such as names, paths and counters, are at least this far from random ones:
#: symbols meet their own kind so many times as often as evenly used ones,
UNEVEN = 2.5
#: they have at most this share of the pieces,
FEWER_PIECES = 0.5
#: and neighbouring symbols are correlated this much.
CORRELATED = 0.5
FALSE_SHARE = 0.05

SPAN = "struct<start:int,rank:int,kind:string,end:int,chance:double>"
BLOCK = 256


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Sum of an array's numbers up to each place.

    Appending copies an array, so sums are built block by block to stay near linear."""
    slices = lambda all: F.transform(F.sequence(F.lit(0), F.size(all) - 1, F.lit(BLOCK)), lambda at: F.slice(all, at + 1, BLOCK))

    def sums(these: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("all"))
        step = lambda seen, x: F.struct((seen["at"] + x).alias("at"), F.array_append(seen["all"], seen["at"] + x).alias("all"))
        return F.aggregate(these, first, step, lambda seen: seen["all"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, x: total + x))
        starts = F.zip_with(sums(totals, F.lit(0)), totals, lambda end, total: end - total)
        return F.flatten(F.zip_with(blocks, starts, sums))

    return once(once(numbers, slices), joined)


def places(text: Column, pattern: str, keep: Callable[[Column], Column], kind: str, rank: int, chance: Callable[[Column], Column]) -> Column:
    """:data:`SPAN` of every match that ``keep`` accepts, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    ends = running_totals(F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.length(gap) + F.coalesce(F.length(match), F.lit(0))))
    spans = F.zip_with(found, ends, lambda match, end: F.struct(match.alias("found"), end.alias("end")))
    spans = F.filter(spans, lambda s: s["found"].isNotNull() & keep(s["found"]))
    span = lambda s: F.struct((s["end"] - F.length(s["found"])).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"), chance(s["found"]).alias("chance")).cast(SPAN)
    return F.when(F.size(found) > 0, F.transform(spans, span)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _by_encoding(string: Column, value: Callable[[tuple], object]) -> Column:
    known = F.when(string.rlike(ENCODINGS[0][0]), F.lit(None))
    return reduce(lambda c, e: c.when(string.rlike(e[0]), F.lit(value(e))), ENCODINGS[1:], known)


def chance_if_made(string: Column) -> Column:
    """How likely a made string of this length and encoding looks as random as this one.

    Three tests compare it with made strings that are as close to random as
    :data:`UNEVEN`, :data:`FEWER_PIECES` and :data:`CORRELATED` allow.  Each gives a distance
    in standard deviations, which grows with the length, and the least of them counts: a
    string must be random in every way.  Null if no encoding fits."""
    n, symbols, pieces = F.length(string).cast("double"), _by_encoding(string, lambda e: e[1]), _by_encoding(string, lambda e: e[2])
    chars = F.split(string, "")
    squares = _total(F.transform(F.array_distinct(chars), lambda c: F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0))))
    chi_squared = symbols * squares / n - n
    excess = n * (UNEVEN - 1)
    uniformity = (symbols - 1 + excess - chi_squared) / F.sqrt(2 * (symbols - 1) + 4 * excess)
    fewer = pieces * FEWER_PIECES
    runs = (F.regexp_count(string, F.lit(PIECES)) / n - fewer) / F.sqrt(fewer * (1 - fewer) / n)
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    mean = _total(codes) / n
    ends = F.ascii(string) + F.ascii(F.right(string, F.lit(1)))
    products = _total(once(codes, lambda x: F.zip_with(x, F.slice(x, F.lit(2), F.size(x)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))))
    neighbours = products - mean * (2 * n * mean - ends) + (n - 1) * mean * mean
    correlation = neighbours / F.nullif(_total(F.transform(codes, lambda x: x * x)) - n * mean * mean, F.lit(0.0))
    serial = (CORRELATED - F.coalesce(correlation, F.lit(1.0))) * F.sqrt(n / (1 - CORRELATED**2))
    least = F.when(symbols.isNotNull(), F.least(uniformity, runs, serial))
    # upper tail of the normal distribution, to within 0.0002
    return 1 / (1 + F.exp(0.07056 * F.pow(least, F.lit(3.0)) + 1.5976 * least))


def few_false(tested: Column, false_share: float) -> Column:
    """The tested spans to report so that at most this share of them is expected to be false."""
    chances = F.array_sort(F.transform(tested, lambda s: s["chance"]))
    allowed = once(chances, lambda all: F.array_max(F.filter(all, lambda p, i: p <= (i + 1) * F.lit(false_share) / F.size(all))))
    return once(allowed, lambda most: F.filter(tested, lambda s: s["chance"] <= most))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """List the places in each text that look like secrets.

    :data:`FORMS` are found by their form: values assigned to a password, secret, token or
    key, access key ids, and long hexadecimal strings.  Any other string of at least
    :data:`MIN_RANDOM` characters is found if it looks random (:func:`chance_if_made`); the
    more such strings a text has, the surer each must be, so that on average no more than
    ``false_share`` of those reported are made ones.  A string found in two ways is listed twice.

    Returns per input row: ``doc_id`` and ``secrets``, by start and then by kind: start, rank
    of the kind, kind, end (exclusive; both in code points) and chance (null for forms).
    Null and empty texts have none; repeated rows are treated alike; other columns are left
    out; an empty table gives no rows.  Everything is a SQL expression on one row, so nothing
    is shuffled.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    none = lambda match: F.lit(None)
    long = lambda pattern, group, least: lambda match: F.length(F.regexp_extract(match, pattern, group)) >= least
    forms = [places(F.col("text"), form[0], long(*form), kind, rank, none) for rank, (kind, form) in enumerate(FORMS.items())]
    tested = places(F.col("text"), STRINGS, lambda match: ~match.rlike(ENCODINGS[0][0]), "random", len(FORMS), chance_if_made)
    rows = rows.select("doc_id", F.concat(*forms).alias("forms"), tested.alias("tested"))
    secrets = F.array_sort(F.concat("forms", few_false(F.col("tested"), false_share)))
    # a generated row is computed once, whatever later filters and columns use
    return rows.select("doc_id", F.inline(F.array(F.struct(secrets.alias("secrets")))))


def listed(secrets: Column) -> Column:
    """``kind:start:end`` of each place, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each form in every document, and the places of all."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in FORMS]
    forms = F.filter("secrets", lambda s: s["rank"] < len(FORMS))
    return found.select("doc_id", *counts, F.sha2(listed(forms), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
