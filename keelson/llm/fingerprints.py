"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once.  The top bits of the hash name a bin, and each
bin keeps its smallest hash.  An empty bin takes the value of the first
non-empty bin in its own random order of bins (optimal densification), so two
texts agree in a bin with a probability equal to their shingles' similarity.
Only the low bits of each bin are stored; the estimate takes out the
agreements that such short values have by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.context import table_path
from keelson.llm.words import with_shingles

BINS = 64
BITS = 8
_BIN_SHIFT = 58


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, _BIN_SHIFT)


def _borrowed(firsts: Column, number: Column) -> Column:
    """The value of the non-empty bin that comes first in this empty bin's order."""
    ranked = F.transform(firsts, lambda v: F.struct(F.xxhash64(number, _bin(v)).alias("rank"), v.alias("value")))
    return F.array_min(ranked)["value"]


def _stored(value: Column) -> Column:
    """The low bits of a bin's value in hex."""
    return F.lower(F.lpad(F.hex(value.bitwiseAND(F.lit((1 << BITS) - 1))), BITS // 4, "0"))


def with_fingerprint(docs: DataFrame, text: Column, name: str = "fingerprint") -> DataFrame:
    """Add the packed fingerprint of ``text`` as hex; texts without words share the fingerprint of zeros.

    The hashes of one document are sorted, so that the smallest hash of each
    bin is the one whose predecessor lies in another bin.
    """
    hashed = with_shingles(docs, text, "_hashes").withColumn("_hashes", F.sort_array("_hashes"))
    first = F.filter(
        "_hashes", lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(F.col("_hashes"), F.greatest(i - 1, F.lit(0)))))
    )
    with_firsts = hashed.withColumn("_firsts", first)
    bins = F.map_from_arrays(F.transform("_firsts", _bin), F.col("_firsts"))
    filled = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")),
        lambda b: F.coalesce(F.col("_bins")[b], _borrowed(F.col("_firsts"), b), F.lit(0).cast("long")),
    )
    packed = F.array_join(F.transform(filled, _stored), "")
    return with_firsts.withColumn("_bins", bins).withColumn(name, packed).drop("_hashes", "_firsts", "_bins")


def likeness(one: Column, other: Column) -> Column:
    """Estimated similarity, 0 to 1, of the shingles behind two fingerprints; null if either is null."""
    width = BITS // 4
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        F.lit(0),
        lambda done, b: done
        + (F.substring(one, b * width + 1, F.lit(width)) == F.substring(other, b * width + 1, F.lit(width))).cast("int"),
    )
    chance = 2.0**-BITS
    return F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0))


def _range_number(cuts: list, key: Column) -> Column:
    """How many of the sorted ``cuts`` lie below ``key``, by a look at every w-th cut and then at w cuts."""
    if not cuts:
        return F.lit(0)
    width = int(len(cuts) ** 0.5) + 1
    groups = [cuts[i : i + width] for i in range(0, len(cuts), width)]
    whole = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda c: c < key))
    inside = F.get(F.array(*[F.array(*map(F.lit, g)) for g in groups]), whole)
    return F.coalesce(whole * width + F.size(F.filter(F.coalesce(inside, F.array().cast("array<bigint>")), lambda c: c < key)), F.lit(0))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller key; after the smallest follows the largest.

    Rows are dealt into ranges of keys, so that a neighbour lies in the same
    range.  The largest row of each range also stands at the end of the range
    above it (the largest of all at the end of the lowest).  One key per
    range is gathered for that.  Null keys come after all others.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.select(F.percentile_approx(key, shares, 20 * ranges)).first()[0]
    dealt = docs.withColumn("_range", _range_number(sorted(set(cuts or [])), F.col(key)))
    largest = sorted(map(tuple, dealt.groupBy("_range").agg(F.max(key)).collect()))
    above = [r for r, _ in largest[1:]] + [r for r, _ in largest[:1]]
    guests = [(k, r) for (_, k), r in zip(largest, above) if k is not None]
    hosts = F.broadcast(spark.createDataFrame(guests, "_key bigint, _host int"))
    places = F.array(
        F.struct(F.col("_range").alias("_place"), F.lit(False).alias("_guest")),
        F.struct(F.col("_host").alias("_place"), F.lit(True).alias("_guest")),
    )
    placed = dealt.join(hosts, F.col(key) == F.col("_key"), "left").select(*docs.columns, F.inline(places)).where("_place is not null")
    order = Window.partitionBy("_place").orderBy("_guest", F.desc_nulls_last(key))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return placed.withColumns(following).where("not _guest").drop("_place", "_guest")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with how alike they look.

    The edit replaces the last half of a text by the beginning of the next
    document, so its true similarity to the text is known to be partial: a
    measure of how well fingerprints tell edits from unrelated documents.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = with_next(with_fingerprint(docs, F.col("text")), ["text", "fingerprint"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    both = near.select("*", size.cast("long").alias("n_chars"), edited.alias("edited")).drop("text", "next_text")
    return with_fingerprint(both, F.col("edited"), "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
