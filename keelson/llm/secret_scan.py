"""Secrets in text: passwords and tokens being assigned, access keys, and strings too random to be words.

Strict patterns find assignments, access keys and long hex strings.  Beyond
them, every long unbroken string goes through a battery of randomness tests
for the encoding it seems to use (hex, base32, base36 or base64): a chi-squared
test of how evenly its alphabet is used, a test of the runs of capital letters,
small letters and digits, and a test of serial correlation.

Names and paths are long strings too, and short ones can look random by
chance.  How often is known from structured strings that are put together from
common words and numbers for every encoding and length.  With it, the
Benjamini-Hochberg rule chooses per encoding and length band which strings are
reported, so that few of those reported are names.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import table_path
from keelson.llm import spans

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{23,}+",
    "random": r"[A-Za-z0-9+/_-](?<![A-Za-z0-9+/_-]{2})[A-Za-z0-9+/_-]{23,}+={0,2}",
}
NEEDS = {"assign": "[:=]", "access": "AKIA", "hex": "[0-9a-f]{24}", "random": "[A-Za-z0-9+/_-]{24}"}
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36_lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "base36_upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
FALSE_DISCOVERY_RATE = 0.05
# What structured strings are put together from: words of names and paths, and padded numbers for hex.
NAME_PARTS = """get set user account customer detail name file path order item list index table value count time date load
save read write open close update delete create find search report total price product camera phone model version config
server client request response error handler manager service factory builder format page view image video the of and for
by to with 1 2 7 10 23 100 404 2019 2025 1080""".split()
NUMBER_PARTS = "0000 00 0 1 2 15 20 25 31 99 1000 2024 ff ffff a b0 c1 de".split()
# The shortest length of each band: band b holds lengths from 2 ** (b / 2).
REFERENCE_LENGTHS = (24, 32, 46, 64, 91)
REFERENCE_STRINGS = 1000
# Only one random string in a hundred is less random than this; long names are far below.
LEAST_LOG_ODDS = math.log(0.01 / 0.99)
_STEPS = 4


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, by a logistic fit good to four digits."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _encoding(value: Column) -> Column:
    """The encoding a string seems to use; null for words, numbers and anything without both letters and digits."""
    body = F.regexp_replace(value, "=+$", "")
    return (
        F.when(~body.rlike("[0-9]") | ~body.rlike("[A-Za-z]"), None)
        .when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex")
        .when(body.rlike("^[A-Z2-7]+$"), "base32")
        .when(body.rlike("^[a-z0-9]+$"), "base36_lower")
        .when(body.rlike("^[A-Z0-9]+$"), "base36_upper")
        .when(body.rlike("[a-z]") & body.rlike("[A-Z]"), "base64")
    )


def _sign_class(character: str) -> str:
    return "0" if character.isdigit() else "a" if character.islower() else "A" if character.isupper() else "+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _p_value(encoding: str, value: Column) -> Column:
    """Probability that a string random in this encoding would do worse in one of the three tests."""
    body = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")
    return _once(F.lower(body) if encoding == "hex" else body, partial(_battery, ALPHABETS[encoding]))


def _battery(alphabet: str, body: Column) -> Column:
    size, n = len(alphabet), F.length(body)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda done, x: done + x)

    signs = F.array(*map(F.lit, alphabet))
    squares = total(F.transform(signs, lambda c: F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0))))
    free = size - 1
    even = (F.pow((squares * size / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5

    classes = "".join(map(_sign_class, alphabet))
    shares = [classes.count(c) / size for c in set(classes)]
    change = 1 - sum(x * x for x in shares)
    twice = sum(x * (1 - x) ** 2 for x in shares)  # two changes in a row
    changes = F.length(F.regexp_replace(F.translate(body, alphabet, classes), r"(.)\1*+", "$1")) - 1
    runs = (changes - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change) + 2 * (n - 2) * (twice - change * change))

    mean, spread = (size - 1) / 2, (size * size - 1) / 12
    places = F.transform(F.split(body, ""), lambda c: F.instr(F.lit(alphabet), c) - 1 - mean)
    products = _once(places, lambda at: F.zip_with(F.slice(at, 1, n - 1), F.slice(at, F.lit(2), n - 1), lambda a, b: a * b))
    serial = total(products) / spread / F.sqrt(n - 1)
    tails = [_once(even, _upper_tail), *[2 * _once(F.abs(z), _upper_tail) for z in (runs, serial)]]
    least = F.least(*tails)
    return 1 - F.pow(1 - F.least(least, F.lit(1.0)), F.lit(3.0))


def _with_part(span: Column) -> Column:
    """Add what to test of a string: in one case, signs only join parts, as in ``key-`` before a key, and the long part counts."""
    value = span["value"]
    mixed = value.rlike("[a-z]") & value.rlike("[A-Z]")
    part = F.when(mixed, value).otherwise(F.regexp_extract(value, "[A-Za-z0-9]{24,}", 0))
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value"), part.alias("part"), _once(part, _encoding).alias("encoding"))


def _band(length: Column) -> Column:
    longest = int(2 * math.log2(REFERENCE_LENGTHS[-1]))
    return F.least(F.floor(F.log2(length) * 2).cast("int"), F.lit(longest))


def _log_odds(p: Column) -> Column:
    return _once(F.greatest(F.least(p, F.lit(1 - 1e-9)), F.lit(1e-9)), lambda kept: F.ln(kept / (1 - kept)))


def _tested(span: Column) -> Column:
    value, part = span["value"], span["part"]
    encoding = span["encoding"]
    p = F.coalesce(*[F.when(encoding == name, _p_value(name, part)) for name in ALPHABETS])
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), value.alias("value"),
        encoding.alias("encoding"), _band(F.length(part)).alias("band"), F.when(encoding.isNotNull(), _log_odds(p)).alias("random"),
    )


def _is_base(kind: str, span: Column) -> Column:
    return F.length(F.regexp_extract(span["value"], ASSIGN, 2)) >= 6 if kind == "assign" else F.lit(True)


def _found(docs: DataFrame, text: str) -> DataFrame:
    found = spans.with_matches(docs, text, {f"_{k}": p for k, p in PATTERNS.items()}, {f"_{k}": n for k, n in NEEDS.items()})
    base = {f"_{k}": F.filter(f"_{k}", partial(_is_base, k)) for k in KINDS[:3]}
    return found.withColumns(base | {"_random": F.transform(F.transform("_random", _with_part), _tested)})


def structured_strings(spark: SparkSession, strings: int = REFERENCE_STRINGS) -> DataFrame:
    """(encoding, band, value): invented names and numbers of every encoding and length band."""
    lengths = F.explode(F.array(*map(F.lit, REFERENCE_LENGTHS))).alias("length")
    made = []
    for encoding in ALPHABETS:
        parts = F.array(*map(F.lit, NUMBER_PARTS if encoding == "hex" else NAME_PARTS))
        if encoding == "base64":
            parts = F.transform(parts, F.initcap)
        chosen = F.transform(F.sequence(F.lit(0), F.lit(REFERENCE_LENGTHS[-1])), lambda i: F.get(parts, F.pmod(F.xxhash64("id", "length", i), F.size(parts)).cast("int")))
        value = F.substring(F.array_join(chosen, ""), F.lit(1), F.col("length"))
        if encoding in ("base32", "base36_upper"):
            value = F.upper(value)
        if encoding == "base32":
            value = F.translate(value, "0189", "2345")
        made.append(spark.range(strings).select("id", lengths).select(F.lit(encoding).alias("encoding"), _band(F.col("length")).alias("band"), value.alias("value")))
    return reduce(DataFrame.union, made)


def _chances(spark: SparkSession) -> dict[tuple[str, int], tuple[float, float]]:
    """Per encoding and band, the log odds that a tenth of structured strings reach, and the mean excess beyond."""
    p = F.coalesce(*[F.when(F.col("encoding") == name, _p_value(name, F.col("value"))) for name in ALPHABETS])
    odds = structured_strings(spark).select("encoding", "band", _log_odds(p).alias("random"))
    groups = odds.groupBy("encoding", "band").agg(F.percentile("random", F.lit(0.9)).alias("most"), F.collect_list("random").alias("all"))
    beyond = F.filter("all", lambda x: x > F.col("most"))
    excess = F.aggregate(beyond, F.lit(0.0), lambda done, x: done + x - F.col("most")) / F.greatest(F.size(beyond), F.lit(1))
    return {(encoding, band): (most, mean) for encoding, band, most, mean in groups.select("encoding", "band", "most", excess).collect()}


def reporting_limits(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERY_RATE) -> dict[tuple[str, int], float]:
    """Per encoding and length band, the log odds of randomness from which a string is reported.

    The chance that a structured string reaches a limit falls exponentially
    beyond the best tenth of the reference strings.  The limit is the lowest
    at which this chance, times all strings of the corpus, is at most ``rate``
    of the strings that reach it, and never below ``LEAST_LOG_ODDS``.  Strings are counted in bins, so a few
    hundred counts reach the driver, however large the corpus.
    """
    strings = _found(docs.select(text), text).select(F.inline_outer("_random")).where("random is not null")
    at = F.floor(F.col("random") * _STEPS).cast("int")
    bins: dict[tuple[str, int], dict[int, int]] = {}
    for encoding, band, step, n in strings.groupBy("encoding", "band", at.alias("at")).count().collect():
        bins.setdefault((encoding, band), {})[step] = n
    if not bins:
        return {}
    chances = _chances(docs.sparkSession)
    limits = {}
    for group, counts in bins.items():
        most, mean = chances[group]
        total, reached = sum(counts.values()), 0
        for step in sorted(counts, reverse=True):
            reached += counts[step]
            edge = step / _STEPS
            if edge > max(most, LEAST_LOG_ODDS) and 0.1 * math.exp((most - edge) / max(mean, 1e-9)) * total <= rate * reached:
                limits[group] = edge
    return limits


def with_secrets(docs: DataFrame, limits: dict[tuple[str, int], float], text: str = "text") -> DataFrame:
    """Add ``base`` and ``secrets``: ordered spans (start, rank, end, kind) of the strict patterns, and of all.

    A random string that overlaps a strict span is not listed again.  A null
    or empty text has no spans.
    """
    found = _found(docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))), "_text")
    base = [F.col(f"_{k}") for k in KINDS[:3]]
    known = F.concat(*base)
    table = F.create_map(*[F.lit(x) for (encoding, band), least in limits.items() for x in (f"{encoding}{band}", least)]) if limits else None

    def is_new(s: Column) -> Column:
        if table is None:
            return F.lit(False)
        passes = F.coalesce(s["random"] >= table[F.concat(s["encoding"], s["band"].cast("string"))], F.lit(False))
        return passes & ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    def plain(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))

    more = F.transform(F.filter("_random", is_new), plain)
    result = found.withColumns({"base": spans.in_order(KINDS, base), "secrets": spans.in_order(KINDS, [*base, more])})
    return result.drop("_text", *[f"_{k}" for k in KINDS])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per kind and the list of secret spans of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = with_secrets(docs, reporting_limits(docs))
    counts = [F.size(F.filter("base", partial(_of_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    digest = F.sha2(spans.listed(F.col("base")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans.listed(F.col("secrets")).alias("spans"))


def _of_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind
