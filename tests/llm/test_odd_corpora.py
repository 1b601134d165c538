"""Corpus operators against all comparisons in plain Python, and the whole pipeline on odd rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

from keelson.llm import decontamination, language, toxicity


def shingle_counts(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])


def best_similarity(text, item):
    """The highest weighted similarity of any window of the item's size."""
    whole, part = shingle_counts(text), Counter(shingle_counts(item))
    size, best = part.total(), 0.0
    for start in range(max(len(whole) - size, 0) + 1):
        window = Counter(whole[start : start + size])
        shared = (window & part).total()
        best = max(best, shared / ((window | part).total() or 1))
    return best


def test_lookup_finds_every_near_fingerprint_once(spark):
    rng = random.Random(4)
    items = [rng.getrandbits(64) for _ in range(40)]
    prints = {rng.getrandbits(64) for _ in range(200)}
    for print_ in items:
        for flips in (0, 3, 12, 15, 16, 20):
            prints.add(print_ ^ sum(1 << b for b in rng.sample(range(64), flips)))

    def table(values):
        return spark.createDataFrame([(7, v - (v >> 63 << 64)) for v in values], "size int, print long")

    found = [(r["print"] % 2**64, r["item_print"] % 2**64) for r in decontamination.near_fingerprints(table(prints), table(items)).collect()]
    assert sorted(found) == sorted((p, i) for p in prints for i in items if (p ^ i).bit_count() <= 15)


def test_a_tiny_share_still_draws_rows(spark):
    assert 1 <= toxicity._about(spark.range(40_000_000), 20, "id").count() <= 60


def test_rare_letters_and_long_texts(spark):
    rng = random.Random(2)
    scripts = {"han": range(0x4E00, 0x4E00 + 600), "hangul": range(0xAC00, 0xAC00 + 600), "latin": range(97, 123)}
    words = {k: ["".join(chr(rng.choice(letters)) for _ in range(3)) for _ in range(80)] for k, letters in scripts.items()}
    rows = [(i, " ".join(rng.choices(words[k], k=50)), k) for i in range(60) for k in scripts]
    schema = "doc_id long, text string, lang string"
    model = language.fit_languages(spark.createDataFrame([*rows[:120], (999, "a b " * 200_000, "long")], schema))
    assert max(map(len, model.tables)) < 64 * 2 * 8 * 45_000
    assert len(model.tables[model.languages.index("long")]) < 64 * 2 * 6_000
    found = language.with_language(spark.createDataFrame(rows[120:], schema), model)
    assert all(r["lang"] == r["lang_pred"] for r in found.collect())
