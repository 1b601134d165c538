"""Phrase mining against plain Python on texts that the tests make up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keelson.llm.collocations import _pair_table, collocations, count_phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for i in range(len(words)):
                for size in range(1, 5):
                    if i + size <= len(words):
                        counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + size]
            for p, a in candidates.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= 80 * found[p[i : i + size]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["Ab", "cd", "é", "EF", "g", "日本", "hi\x00j", "k'l", "ÀB", "mn"]
    gaps = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "?", " ; "]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words[: 3 + i % 8]) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        rows.append((text + (" New York City hall" if i % 3 else ""), rng.choice(["en", "fr", None])))
    return [*rows, *rows[:50], (None, "en"), ("", None), (" \t\n.", "de"), ("x " * 50_000, "en"), ("only", "xx")]


@pytest.mark.parametrize("tasks", [1, 60])
@pytest.mark.parametrize("least", [3, 30])
def test_equals_plain_counting(spark, texts, tasks, least):
    table = spark.createDataFrame([(i, t, lang, 0, None) for i, (t, lang) in enumerate(texts)], SCHEMA).repartition(tasks)
    found = sorted(map(tuple, collocations(table, least=least).collect()))
    assert found == plain_collocations(texts, least)
    assert any(row[2] == "new york city hall" for row in found)


def test_ranking_stops_at_the_limit(spark, texts):
    table = spark.createDataFrame([(0, t, lang, 0, None) for t, lang in texts], SCHEMA)
    found = sorted(map(tuple, collocations(table, least=5, top=4).collect()))
    assert found == plain_collocations(texts, 5, 4)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_phrases_of_rare_pairs_are_not_counted():
    rng = random.Random(3)
    text = " ".join(f"w{rng.randrange(5000)}" + " new york city hall" * (i % 9 == 0) for i in range(20_000))

    def lines(frequent):
        return [line for rows in count_phrases("en", text, frequent) for part in rows.column("phrases").to_pylist() for line in part.split("\n")]

    assert lines(np.zeros(64, np.int64)) == []
    everything = lines(np.full(64, -1))
    assert len(everything) > 40_000 and {len(line.split("\t")[0].split(" ")) for line in everything} == {3, 4}


def test_pairs_set_their_own_bits(spark):
    pairs = spark.createDataFrame([("en", p, 40) for p in ("new york", "york city", "city hall", "é 日本")], "lang string, phrase string, n long")
    text = "a new york city hall b new york a city hall é 日本 c"
    found = [line for rows in count_phrases("en", text, _pair_table(pairs)) for part in rows.column("phrases").to_pylist() for line in part.split("\n")]
    assert {"new york city", "york city hall", "new york city hall"} <= set(found) and len(found) < 8
