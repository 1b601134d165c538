"""Phrases whose words keep company far more often than their parts appear.

Words and pairs of words are counted first.  A longer phrase can be frequent
only if every pair in it is, so a second pass over the texts counts just the
phrases of three and four words whose pairs are all frequent.  It tells them by
a table of bits: every frequent pair sets one.  A rare pair that shares a bit
adds rows to count, but never changes a count.

Tasks count the phrases of a large stretch of text before the shuffle and send
them in parts, each a share of all possible phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.context import materialize, table_path

# Capital letters to small ones, ends of pieces to full stops, tabs to spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
_CHUNK = 1 << 24
_PART_BITS = 14
_MOST_PAIR_BITS = 27
# Below 2^31, so that its product with a 32-bit checksum fits a long.
_MIX = 1_500_450_271


def _words(text: str) -> tuple[pa.Array, np.ndarray]:
    """The distinct words, and every word as its number; a full stop ends a piece."""
    plain = text.encode("utf-8", "surrogatepass").translate(_PLAIN).replace(b".", b" . ")
    coded = pa.array(plain.split(), pa.binary()).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64)


class Phrases:
    """Distinct phrases with their checksums and counts, and the number of the phrase at each place."""

    def __init__(self, texts: pa.Array, sums: np.ndarray, at: np.ndarray, n: np.ndarray):
        self.texts, self.sums, self.at, self.n = texts, sums, at, n

    def longer(self, words: Phrases, places: np.ndarray | slice, following: np.ndarray) -> Phrases:
        """The phrases at ``places``, each with the word that follows it there."""
        found, at, n = np.unique(self.at[places] * len(words.texts) + following, return_inverse=True, return_counts=True)
        before, word = np.divmod(found, len(words.texts))
        texts = pc.binary_join_element_wise(self.texts.take(pa.array(before)), words.texts.take(pa.array(word)), b" ")
        return Phrases(texts, self.sums[before] * np.uint64(_MIX) + words.sums[word], at, n)

    def rows(self, lang: str) -> pa.RecordBatch:
        """One row for each part: its phrases in lines, with their counts where these are above one."""
        part = (self.sums * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PART_BITS)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        order = order[self.n[order] > 0]
        parts, starts = np.unique(part[order], return_index=True)
        texts, n = self.texts.take(pa.array(order)), pa.array(self.n[order])
        counted = pc.binary_join_element_wise(texts, n.cast(pa.string()).cast(pa.binary()), b"\t")
        lines = pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)).astype(np.int32)), pc.if_else(pc.greater(n, 1), counted, texts))
        columns = [pa.array([lang] * len(parts), pa.string()), pa.array(parts), pc.binary_join(lines, b"\n").cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "part", "phrases"])


def count_phrases(lang: str, text: str, frequent: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The phrases of a text: all of one and two words, or with a table of ``frequent`` pairs those of three and four.

    The empty phrase counts all words.
    """
    distinct, row = _words(text)
    stop = pc.index(distinct, b".").as_py()
    sums = np.fromiter(map(zlib.crc32, distinct.to_pylist()), np.uint64, len(distinct))
    n = np.bincount(row, minlength=len(distinct))
    n[stop] = 0
    words = Phrases(distinct, sums, row, n)
    pairs = np.flatnonzero((row[:-1] != stop) & (row[1:] != stop))
    if frequent is None:
        yield Phrases(pa.array([b""]), np.zeros(1, np.uint64), row[:0], np.array([n.sum()])).rows(lang)
        yield words.rows(lang)
        yield words.longer(words, pairs, row[pairs + 1]).rows(lang)
        return
    bit = (sums[row[pairs]] * np.uint64(_MIX) + sums[row[pairs + 1]]).astype(np.int64) % (64 * len(frequent))
    known = np.zeros(len(row) + 2, bool)
    known[pairs[(frequent[bit >> 6] >> (bit & 63)) & 1 == 1]] = True
    places = np.flatnonzero(known[:-1] & known[1:])
    three = words.longer(words, places, row[places + 1]).longer(words, slice(None), row[places + 2])
    yield three.rows(lang)
    further = np.flatnonzero(known[places + 2])
    yield three.longer(words, further, row[places[further] + 3]).rows(lang)


def _counted(docs: DataFrame, least: int, frequent: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, n): the phrases that ``count_phrases`` finds ``least`` times in all texts, and the empty one."""
    table = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if table is None else table.value
        waiting: dict[str, list[str]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size >= _CHUNK:
                    for name, texts in waiting.items():
                        yield from count_phrases(name, " . ".join(texts) + " .", known)
                    waiting, size = {}, 0
        for name, texts in waiting.items():
            yield from count_phrases(name, " . ".join(texts) + " .", known)

    parts = docs.mapInArrow(phrases, "lang string, part int, phrases string").repartition("part")
    each = parts.select("lang", "part", F.explode(F.split("phrases", "\n")).alias("line"))
    n = F.when(F.contains("line", F.lit("\t")), F.substring_index("line", "\t", -1).cast("long")).otherwise(F.lit(1))
    lines = each.select("lang", "part", F.substring_index("line", "\t", 1).alias("phrase"), n.alias("n"))
    # The part follows from the phrase; naming it keeps the rows where they are.
    summed = lines.groupBy("part", "lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.where((F.col("n") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """A table of bits, 16 MB at most, in which every pair of words sets one."""
    size = 1 << min(max((16 * pairs.count()).bit_length(), 12), _MOST_PAIR_BITS)
    first, second = (F.crc32(F.substring_index("phrase", " ", side)) for side in (1, -1))
    bit = (first * _MIX + second) % size
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    found = pairs.select(F.shiftright(bit, 6).alias("place"), one.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(size >> 6, np.int64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return table


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, words, n): all phrases of one to four words that occur ``least`` times, and all words of a language.

    The row without words holds the number of word occurrences.
    """
    short = materialize(_counted(docs, least))
    pairs = short.where(F.contains("phrase", F.lit(" ")))
    counts = short.unionByName(_counted(docs, least, _pair_table(pairs)))
    return counts.select("lang", F.array_remove(F.split("phrase", " "), "").alias("words"), "n")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def _cut_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, cut): the cut with the lowest score, the shortest first part among equals."""
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _text(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
        _text(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))).alias("rest"),
    )
    firsts = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    exact = "cast(2000000 * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + r) as bigint)"
    scored = cuts.join(firsts, ["lang", "first"]).join(rests, ["lang", "rest"])
    cut = F.struct(F.expr(exact).alias("score"), "k", "l", "r")
    return scored.groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))


def _inner_phrases(words: Column) -> Column:
    """All shorter runs of at least two words."""
    size = F.size(words)
    inner = F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: _text(F.slice(words, i, n))),
    )
    return F.flatten(inner)


def collocations(docs: DataFrame, least: int = 30, inside_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: rank, phrase, a, l, r, n and score.

    A phrase counts ``a`` >= ``least`` times.  Cut in two parts that count
    ``l`` and ``r`` times, it scores floor(2,000,000 * a / (l + r)), by its
    weakest cut.  Phrases that mostly occur inside one longer phrase, at
    least ``inside_percent`` of the time, are left out.  Phrases never cross
    punctuation or line breaks.  A null language is ``und``; null texts are empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(phrase_counts(texts, least))
    totals = found.where(F.size("words") == 0).select("lang", "n")
    counts = found.where(F.size("words") > 0).select("lang", "words", _text(F.col("words")).alias("phrase"), F.col("n").alias("a"))
    candidates = counts.where(F.size("words") > 1)
    longer = candidates.where(F.size("words") > 2).select("lang", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), "a")
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    inside = 100 * F.col("around").cast("decimal(19, 0)") >= inside_percent * F.col("a").cast("decimal(19, 0)")
    free = candidates.join(around, ["lang", "phrase"], "left").where(~F.coalesce(inside, F.lit(False))).select("lang", "words", "phrase", "a")
    scored = _cut_scores(free, counts).select("lang", "phrase", "a", "cut.*")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task ranks all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(spark.read.parquet(table_path(tables_dir, "documents")))
