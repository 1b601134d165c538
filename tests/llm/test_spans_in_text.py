"""Spans of secrets and personal data against plain Python searches, and names that are no secrets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

import corpus_pipeline
from keelson.llm import near_duplicates, personal_data, secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def secret_spans(text: str) -> list[tuple]:
    """The strict spans as a plain search finds them."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_strict_secrets_equal_a_plain_search(spark):
    # Random texts from pieces of invented credentials.
    rng = random.Random(11)
    pieces = ["token", "ApiKey", "api_key", "=", ":", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "\n", "secret", "x_1", "-", "."]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(600)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["base"]] for r in secret_scan.with_secrets(table, {}).collect()}
    assert got == {i: secret_spans(t) for i, t in enumerate(texts)}


def test_names_are_not_reported_but_keys_are(spark):
    # Invented keys among ordinary names.
    names = ["getCustomerAccountDetailsById2", "ThePanasonicLumixDMC-TZ100Camera", "AbstractSingletonProxyFactoryBean2", "images/Summer_Holiday_2019/Beach_Photo_12",
             "convertUtf8StringToByteArray16", "thequickbrownfoxjumpsover13lazydogs", "INVOICE2024CUSTOMERNUMBERSUMMARY"]
    rng = random.Random(2)
    keys = ["".join(rng.choices(secret_scan.ALPHABETS[e], k=44)) for e in ("base64", "base36_lower", "base36_upper") * 20]
    table = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(names + keys)], "doc_id long, text string")
    found = {r["doc_id"] for r in secret_scan.with_secrets(table, secret_scan.reporting_limits(table)).collect() if r["secrets"]}
    assert not found & set(range(len(names)))
    assert len(found) >= 0.9 * len(keys)
    # Names alone give nothing to report either.
    alone = table.where(F.col("doc_id") < len(names))
    assert secret_scan.reporting_limits(alone) == {}


def test_very_many_spans_in_one_text(spark):
    text = " é ".join(f"{i % 256}.{i % 200}.0.1" for i in range(3000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = personal_data.with_personal_data(table, personal_data.SpanModel([], {})).collect()
    want = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text)]
    assert [(s["start"], s["end"]) for s in row["base"]] == want and len(want) == 3000


def test_large_groups_of_copies(spark):
    """Frequent fingerprints take their own way through the joins; every row still comes back once."""
    rows = [(i, "one text that very many documents share" if i % 3 else f"{i} words {i * 7} of {i * 11} its own {i * 13}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(table, max_bits=0).collect()}
    assert got == {i: 1 if i % 3 else i for i, _ in rows}


def test_thresholds_follow_every_example(spark):
    # Invented texts; many more examples that look like their addresses, the last fifth of them none.
    known = personal_data._examples(spark.createDataFrame(personal_data._sample_texts(), "text string"), "text").cache()
    address = known.where("kind = 'ip' and label = 1").select("kind", "features").limit(1)
    many = spark.range(25_000).selectExpr("double(id < 20000) as label", "id * 4 - pow(2, 62) as pick").crossJoin(address)
    many = many.select("kind", "label", F.col("pick").cast("long"), "features")
    assert "ip" in personal_data._fit(known.union(many.where("label = 1")), 0.99).thresholds
    assert "ip" not in personal_data._fit(known.union(many), 0.99).thresholds


def test_the_corpus_stage_learns_from_every_example(spark, monkeypatch):
    # Invented addresses; each gives two examples, three quarters of which train the trees.
    addresses = " ".join(f"user{i}@mail.example.org" for i in range(150))
    docs = spark.range(110).select(F.col("id").alias("doc_id"), F.lit(addresses).alias("text"))
    trained = []

    class Counted(personal_data.GBTClassifier):
        def fit(self, rows):
            trained.append(rows.agg(F.sum("n")).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counted)
    clean = corpus_pipeline.replace_personal_data(spark, docs, "")
    assert clean.where(F.col("text") == " ".join(["[EMAIL]"] * 150)).count() == 110
    examples = personal_data._examples(docs, "text").where("pmod(pick, 4) != 0").count()
    assert trained[0] > examples > 20_000
