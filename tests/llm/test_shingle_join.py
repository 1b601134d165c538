"""Shingle-set groups against a comparison of all pairs, on texts that the tests make up."""

from __future__ import annotations

import random
import re

import numpy as np

from keelson.llm import shingle_join

SCHEMA = "doc_id long, text string, key string, node long, n int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def plain_groups(rows, percent=80):
    sets = [plain_set(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= percent * len(one | sets[j]):
                group[root(i)] = root(j)
    members = {}
    for i, (key, _) in enumerate(rows):
        members.setdefault(root(i), []).append(key)
    smallest = {r: min((k for k in keys if k is not None), default=None) for r, keys in members.items()}
    return sorted(((key, len(sets[i]), smallest[root(i)]) for i, (key, _) in enumerate(rows)), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [rng.choice("lorem ipsum dolor sit amet".split()) + str(rng.randint(0, 99))]
    return words


def made_up(seed):
    rng = random.Random(seed)
    passage = [f"shared{i}" for i in range(60)]
    rows = []
    for size in (1, 3, 5, 6, 8, 9, 12, 19, 20, 40, 68, 70, 150, 260, 330, 1100):
        base = [f"w{rng.randint(0, 5000)}" for _ in range(size)]
        chain = base
        for copy in range(12):
            # Near copies of the first text, and a chain in which each text is a copy of the one before.
            rows.append(" ".join(edited(rng, base, rng.randint(0, max(size // 12, 1)))))
            chain = edited(rng, chain, max(size // 60, copy % 2))
            rows.append("  ".join(chain).upper() + "\n")
    for i in range(60):
        own = [f"own{i}_{j}" for j in range(rng.choice([10, 14, 16, 30]))]
        rows.append(" ".join(own[:5] + passage + own[5:]))
    rows += rows[::9] + [None, "", " \t\n", "one", "One", "a b c d e"]
    ids = rng.sample(range(10_000), len(rows))
    return [*zip(ids, rows), (None, rows[0]), (None, rows[40]), (None, "quite alone"), (ids[0], rows[0]), (ids[1], rows[90])]


def test_equals_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up(seed)
        table = spark.createDataFrame([(i, t, "x", 7, None) for i, t in rows], SCHEMA).repartition(6)
        found = sorted(map(tuple, shingle_join.overlap_groups(table).collect()), key=str)
        assert found == plain_groups(rows)
    assert shingle_join.overlap_groups(table.limit(0)).count() == 0


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(3)
    for trial in range(3000):
        size = int(rng.choice([2, 4, 5, 9, 15, 16, 17, 60, 63, 64, 250, 255, 256, 700]))
        one = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        spare = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        kept = rng.permutation(one)[: int(rng.integers(0.8 * size, size + 1))]
        other = np.unique(np.concatenate([kept, spare[: int(rng.integers(0, size // 4 + 1))]]))
        common = np.sort(rng.permutation(np.concatenate([one, spare]))[: trial % 3 * size])
        both = len(np.intersect1d(one, other))
        if both and 100 * both >= 80 * (len(one) + len(other) - both):
            keys = [set(np.concatenate([shingle_join.block_keys(s, b, 80, common) for b in shingle_join.bands(len(s), 80)])) for s in (one, other)]
            assert keys[0] & keys[1]
        apart = np.bitwise_count(shingle_join.short_sketch(one) ^ shingle_join.short_sketch(other)).sum()
        assert apart <= len(one) + len(other) - 2 * both
