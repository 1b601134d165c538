"""Personal data in text: e-mail addresses, IP addresses, payment cards and phone numbers.

Strict patterns with checks (octets, check digits, digit counts) find what is
certainly personal data.  Wider generators propose further spans, which may
overlap: addresses written with "(at)", numbers with unusual separators.
Gradient-boosted trees score each proposal by features that don't tell which
way of writing was used, and a threshold per kind, calibrated on examples the
trees did not see, selects those to add.  The trees learn from checked spans
rewritten in the ways the generators look for, and from spoiled copies of them.
The trees are turned into one column expression, so the scan stays a single
pass without a shuffle.
"""

from __future__ import annotations

import random
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import materialize, table_path
from keelson.llm import spans

KINDS = ("email", "ip", "card", "phone")

# Each pattern starts only where a run can start and never gives characters
# back, so that long runs cost linear time and no recursion.  The look-behind
# follows the first character, which rules out most places at less cost.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT, _DOT = r" ?(?:@|[(\[](?i:at)[)\]]) ?", r" ?[(\[](?:\.|(?i:dot))[)\]] ?"
WIDE = {
    "email": rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:{_DOT}[A-Za-z0-9._%+-]++){{0,3}}+{_AT}[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)*+",
    "ip": rf"[0-9](?<![0-9.,:-][0-9])[0-9]{{0,2}}(?:(?:[.,:-]|{_DOT})[0-9]{{1,3}}){{3}}(?![.,:-]?[0-9])",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ ._/-][0-9])(?:[ ._/-]{0,2}[0-9]){11,18}+(?![0-9])",
    "phone": r"[(+0-9](?<![0-9+(][(+0-9])[(+]?[0-9]?(?:[ ()./-]{0,3}[0-9]){8,14}+(?![0-9])",
}
NEEDS = {"email": r"@|[(\[](?i:at)[)\]]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]"}
# How each kind is written once "(at)" and "(dot)" are signs again.  Phone
# numbers without a plus have a bracketed or three-digit area code or start
# with a zero; dates, thousands and unbroken digits are numbers like any other.
USUAL = {
    "email": r"^[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+(?:[a-z]{2,}|[A-Z]{2,})$",
    "ip": r"^[0-9]+(?:\.[0-9]+){3}$",
    "card": r"^[0-9]{4}(?:([ ._/-]{1,2})[0-9]{4}\1[0-9]{4}(?:\1[0-9]{4})?(?:\1[0-9]{1,3})?|([ ._/-]{1,2})[0-9]{6}\2[0-9]{4,5})$",
    "phone": r"^(?:(?:1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ ./-])[0-9]{3}[ .-][0-9]{4}"
    r"|(?![0-9]{2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2})\(?0[0-9]{1,4}\)?(?:[ ./-]{1,3}[0-9]{2,8}){1,5})$",
}
# Words right before a number that say what it is, however it is written.
NAMED = {
    "ip": r"(?i)\bip(?:[ -]?address)?(?: is)?[:=]? ?$",
    "phone": r"(?i)\b(?:(?:tele|mobile ?)?phone|mobile|tel|cell|fax|call|whatsapp|telefon|tel[eé]fono|t[eé]l[eé]phone|m[oó]vil|handy)"
    r"(?: (?:me|us|at|on|no|number|is))*[.:]{0,2} ?$",
}
FEATURES = ("digits", "letters", "check_digit", "octets", "usual_form", "named", "joined", "kind_number")


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, f"[{characters}]", ""))


def passes_check_digit(value: Column) -> Column:
    """Whether the digits in ``value`` pass the Luhn check."""
    digits = F.split(F.reverse(F.regexp_replace(value, "[^0-9]", "")), "")
    total = F.aggregate(
        F.transform(digits, lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2)),
        F.lit(0),
        lambda done, x: done + F.when(x > 9, x - 9).otherwise(x),
    )
    return total % 10 == 0


def _small_parts(value: Column) -> Column:
    """Whether every number in ``value`` is at most 255, leading zeros aside."""
    parts = F.split(F.regexp_replace(value, "[^0-9]+", "."), "[.]")
    return F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    if kind == "ip":
        return _small_parts(value)
    if kind == "card":
        return _count(value, "0-9").between(12, 19) & passes_check_digit(value)
    if kind == "phone":
        return _count(value, "0-9").between(9, 15)
    return F.lit(True)


def _described(kind: str, text: Column, span: Column) -> Column:
    """A proposal with its features of form and context."""
    return _described_as(span["value"], kind, text, span)


def _described_as(value: Column, kind: str, text: Column, span: Column) -> Column:
    """The same with ``value`` in place of what the text has there."""
    plain = F.regexp_replace(F.regexp_replace(value, _DOT, "."), _AT, "@")
    before = F.substring(text, F.greatest(span["start"] - 29, F.lit(1)), F.least(span["start"], F.lit(30)))
    named = before.rlike(NAMED[kind]) if kind in NAMED else F.lit(False)
    usual = plain.rlike(USUAL[kind]) | named
    if kind in ("ip", "card", "phone"):
        usual = usual & _valid(kind, F.struct(plain.alias("value")))
    features = {
        "digits": _count(plain, "0-9"),
        "letters": _count(plain, "A-Za-z"),
        "check_digit": passes_check_digit(plain),
        "octets": _small_parts(plain),
        "usual_form": usual,
        "named": named,
        "joined": before.rlike("[A-Za-z0-9_]$") | F.substring(text, span["end"] + 1, F.lit(1)).rlike("[A-Za-z0-9_]"),
        "kind_number": F.lit(KINDS.index(kind)),
    }
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), value.alias("value"),
        F.array(*[features[name].cast("double") for name in FEATURES]).alias("features"),
    )


def _found(docs: DataFrame, text: str) -> DataFrame:
    """Add ``_base_<kind>`` (checked strict spans) and ``_more_<kind>`` (described proposals)."""
    patterns = {f"_base_{k}": STRICT[k] for k in KINDS} | {f"_more_{k}": WIDE[k] for k in KINDS}
    found = spans.with_matches(docs, text, patterns, {name: NEEDS[name.split("_")[2]] for name in patterns})
    return found.withColumns(
        {f"_base_{k}": F.filter(f"_base_{k}", partial(_valid, k)) for k in KINDS}
        | {f"_more_{k}": F.transform(f"_more_{k}", partial(_described, k, F.col(text))) for k in KINDS}
    )


def _tree(node, features: Column) -> Column:
    """One fitted regression tree as an expression over the feature array."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = features[split.featureIndex()] <= float(split.threshold())
    return F.when(goes_left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Boosted trees, and for each kind of personal data the score from which a proposal is taken."""

    def __init__(self, trees: list, thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def takes(self, kind: str, span: Column) -> Column:
        if kind not in self.thresholds:
            return F.lit(False)
        margin = sum(_tree(root, span["features"]) * weight for root, weight in self.trees)
        return 1 / (1 + F.exp(-2 * margin)) >= self.thresholds[kind]


def _rewritten(kind: str, value: Column) -> tuple[Column, Column]:
    """A checked value as the wide generators would meet it, and a spoiled copy that is not personal data."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "email":
        return F.regexp_replace(value, "@", " (at) "), F.regexp_replace(value, "@.*", " (at) home")
    if kind == "ip":
        return F.regexp_replace(value, r"\.", "[.]"), F.regexp_replace(value, "^[0-9]+", "999")
    if kind == "card":
        fours = F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", "$1.")
        other = F.translate(F.right(fours, F.lit(1)), "0123456789", "1234567890")
        return fours, F.concat(F.regexp_replace(fours, "[0-9]$", ""), other)
    national = F.regexp_replace(digits, "^.*?([0-9]{3})([0-9]{3})([0-9]{3,4})$", "0$1 $2 $3")
    return national, F.regexp_replace(digits, "(?<=[0-9])(?=(?:[0-9]{3})+$)", ".")


def _example(kind: str, label: float, span: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        F.lit(label).alias("label"),
        F.xxhash64(span["value"], span["start"]).alias("pick"),
        span["features"].alias("features"),
    )


def _rewritten_example(kind: str, text: Column, label: int, span: Column) -> Column:
    return _example(kind, float(label), _described_as(_rewritten(kind, span["value"])[1 - label], kind, text, span))


def _examples(docs: DataFrame, text: str) -> DataFrame:
    """Training rows: checked spans rewritten and spoiled, and proposals that are not written like their kind.

    Other proposals outside the checked spans are what the trees will be asked about, so they teach nothing.
    """
    found = _found(docs.select(text), text)
    unlike = {k: F.filter(f"_more_{k}", lambda s: s["features"][FEATURES.index("usual_form")] == 0) for k in KINDS}
    rows = [F.transform(unlike[k], partial(_example, k, 0.0)) for k in KINDS]
    rows += [F.transform(f"_base_{k}", partial(_rewritten_example, k, F.col(text), label)) for k in KINDS for label in (0, 1)]
    return found.select(F.inline_outer(F.concat(*rows))).where("kind is not null")


def _sample_texts() -> list[tuple[str]]:
    """Invented texts with every kind of personal data, for corpora that hold few or none."""
    rng = random.Random(7)
    texts = []
    for i in range(60):
        card = f"4{rng.randrange(10**14):014d}"
        total = sum(sum(divmod(int(d) * (2 - n % 2), 10)) for n, d in enumerate(card))
        ip = ".".join(str(rng.randrange(1, 255)) for _ in range(4))
        phone = f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04d}"
        texts.append((f"From user{i}@mail{i % 7}.example.org at {ip} with {card}{-total % 10} and {phone} too",))
    return texts


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def fit_span_model(docs: DataFrame, text: str = "text", precision: float = 0.99) -> SpanModel:
    """Fit the trees on the examples of all documents and on invented texts.

    The strict checks are the teacher: a span that passes them is personal
    data in any way of writing.  Three quarters train the trees, the rest sets
    the threshold: the lowest that keeps ``precision`` among selected examples.
    """
    samples = docs.sparkSession.createDataFrame(_sample_texts(), "text string").coalesce(1)
    return _fit(_examples(docs, text).union(_examples(samples, "text")), precision)


def _fit(examples: DataFrame, precision: float) -> SpanModel:
    """Fit on every example.  Those with equal features are one row with their number as its weight."""
    alike = ["kind", "label", "apart", "features"]
    counted = examples.withColumn("apart", F.pmod("pick", F.lit(4)) == 0).groupBy(*alike).agg(F.count("*").cast("double").alias("n"))
    counted = materialize(counted.orderBy(*alike))
    named = counted.select("kind", "label", "apart", "n", *[F.col("features")[i].alias(f) for i, f in enumerate(FEATURES)])
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="vector").transform(named).cache()
    model = GBTClassifier(featuresCol="vector", weightCol="n", maxIter=6, maxDepth=4, seed=7).fit(rows.where("not apart"))
    scored = model.transform(rows.where("apart")).withColumn("score", vector_to_array("probability")[1])
    steps = [x / 20 for x in range(10, 20)]
    shares = [F.sum(F.when(F.col("score") >= s, F.col("label") * F.col("n"))) / F.sum(F.when(F.col("score") >= s, F.col("n"))) for s in steps]
    thresholds = {}
    for kind, *kept in scored.groupBy("kind").agg(*shares).collect():
        good = [step for step, share in zip(steps, kept) if share is not None and share >= precision]
        if good:
            thresholds[kind] = good[0]
    rows.unpersist()
    fitted = model._java_obj
    return SpanModel([(t.rootNode(), w) for t, w in zip(fitted.trees(), fitted.treeWeights())], thresholds)


def with_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``base`` and ``personal``: ordered spans (start, rank, end, kind) of the strict checks, and of all.

    A null or empty text has no spans.  Repeated rows are treated alike.
    """
    found = _found(docs.withColumn("_text", F.coalesce(F.col(text), F.lit(""))), "_text")
    base = [F.col(f"_base_{k}") for k in KINDS]
    chosen = {f"_more_{k}": _added(model, k) for k in KINDS}
    found = found.withColumns(chosen)
    both = [F.concat(F.col(f"_base_{k}"), F.col(f"_more_{k}")) for k in KINDS]
    result = found.withColumns({"base": spans.in_order(KINDS, base), "personal": spans.in_order(KINDS, both)})
    return result.drop("_text", *[f"_{part}_{k}" for part in ("base", "more") for k in KINDS])


def _added(model: SpanModel, kind: str) -> Column:
    """Proposals the model takes, without those that overlap a strict span of any kind."""
    known = F.concat(*[F.col(f"_base_{k}") for k in KINDS])
    new = F.filter(
        f"_more_{kind}",
        lambda s: model.takes(kind, s) & ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
    )
    return F.transform(new, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with every personal span in ``text`` replaced by its kind, as in ``[EMAIL]``."""
    found = with_personal_data(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_body")), fit_span_model(docs, text), "_body")
    clean = spans.redact(F.col("_body"), F.col("personal"))
    return found.select(*[(clean if c == text else F.col("_row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per kind and the list of personal spans of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = with_personal_data(docs, fit_span_model(docs))
    counts = [F.size(F.filter("base", partial(_is_kind, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    digest = F.sha2(spans.listed(F.col("base")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans.listed(F.col("personal")).alias("spans"))
