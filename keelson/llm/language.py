"""Language of a text by cross-parsing entropy.

A text is parsed into the longest phrases that occur in a sample of each
language; the language that needs the fewest phrases for its length wins.  A
suffix automaton of each sample finds longest matches in one step per
character.  Texts are cut into pieces that go through the automaton side by
side, so that each step is one array operation over all pieces.  The commonest
letters have a symbol each; any other letter is spelled as the octal digits of
its code point, so scripts of thousands of letters stay distinct.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import table_path
from keelson.llm.labelled import fold

UNKNOWN = "und"
SYMBOLS = 64
_GAP, _RARE, _END = 0, 1, SYMBOLS - 1
# A rare letter is seven digits of three bits each, most significant first.
_DIGIT, _SHIFTS = 2, np.arange(18, -1, -3)
_COMMON = _DIGIT + 8
_PIECE = 512
_TOGETHER = 8_000_000


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            to = moves[at][code]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and moves[at].get(code) == to:
                    moves[at][code] = copy
                    at = link[at]
        last = new
    return moves


class LanguageModel:
    """One parsing table per language over a shared alphabet."""

    def __init__(self, samples: dict[str, str]):
        letters = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        self.alphabet = [c for c, _ in letters.most_common(_END - _COMMON)]
        self.languages = sorted(samples)
        self._codes: np.ndarray | None = None
        self.tables = [self._table(samples[name]) for name in self.languages]

    def __getstate__(self):
        return self.__dict__ | {"_codes": None}

    def _table(self, sample: str) -> np.ndarray:
        """Next state by state and symbol; where the phrase ends, the inverted state of the next phrase."""
        moves = suffix_automaton(self.encoded(sample).tolist())
        start = np.array([moves[0].get(c, 0) for c in range(SYMBOLS)], dtype=np.int32)
        table = np.tile(~start, (len(moves), 1))
        for state, to in enumerate(moves):
            table[state, list(to)] = list(to.values())
        table[:, _END] = 0
        return table.ravel()

    def encoded(self, text: str) -> np.ndarray:
        """Symbols of a text: letters in lower case, each run of anything else as one gap."""
        if self._codes is None:
            place = {c: i + _COMMON for i, c in enumerate(self.alphabet)}
            every = map(chr, range(sys.maxunicode + 1))
            self._codes = np.array([place.get(c.lower(), _RARE) if c.isalpha() else _GAP for c in every], np.uint8)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self._codes[points]
        rare = codes == _RARE
        if rare.any():
            letters, which = np.unique(points[rare], return_inverse=True)
            small = np.array([ord(chr(p).lower()[0]) for p in letters])
            width = np.where(rare, len(_SHIFTS), 1)
            codes = np.repeat(codes, width)
            codes[np.repeat(rare, width)] = (_DIGIT + (small[:, None] >> _SHIFTS & 7))[which].ravel()
        return codes[(codes != _GAP) | (np.append(_RARE, codes[:-1]) != _GAP)] if len(codes) else codes

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        pieces = np.array([-(-len(t) // _PIECE) for t in texts])
        grid = np.full((pieces.sum(), _PIECE), _END, np.uint8)
        flat, at = grid.ravel(), 0
        for text, n in zip(texts, pieces):
            flat[at : at + len(text)] = text
            at += n * _PIECE
        owner = np.repeat(np.arange(len(texts)), pieces)
        steps = np.ascontiguousarray(grid.T)
        counts = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, ended = np.zeros(len(grid), np.int32), np.zeros(len(grid), np.int32)
            for symbols in steps:
                state = table[state * SYMBOLS + symbols]
                over = state >> 31
                ended -= over
                state ^= over
            counts[:, k] = np.bincount(owner, ended, minlength=len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text: the score is the runner-up's share of both phrase counts."""
        codes = [self.encoded(t or "") for t in texts]
        answers = [(UNKNOWN, 0.0)] * len(texts)
        known = [i for i, c in enumerate(codes) if c.any()] if self.languages else []
        batch, size = [], 0
        for i in known:
            batch.append(i)
            size += len(codes[i])
            if size >= _TOGETHER or i == known[-1]:
                for j, counts in zip(batch, self.phrases([codes[j] for j in batch])):
                    best = int(np.argmin(counts))
                    rest = np.delete(counts, best).min(initial=np.inf)
                    score = 1.0 if np.isinf(rest) else (rest + 1) / (counts[best] + rest + 2)
                    answers[j] = (self.languages[best], float(score))
                batch, size = [], 0
        return answers


def fit_languages(docs: DataFrame, characters: int = 40_000, key: str = "doc_id") -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``: about ``characters`` per language.

    For each language 256 texts are picked by the hash of their key, short
    ones first, in one aggregation that keeps only the picks.  A text gives at
    most an eighth of the sample.
    """
    usable = docs.where("lang is not null and text is not null and length(text) > 0")
    rank = F.struct(F.length("text") > characters // 8, F.xxhash64(key))
    slot = F.pmod(F.hash(key), F.lit(256))
    picked = usable.groupBy("lang", slot.alias("slot")).agg(F.min_by(F.left("text", F.lit(characters // 8)), rank).alias("text"))
    samples: dict[str, str] = {}
    for row in picked.orderBy("lang", "slot").toLocalIterator():
        if len(samples.get(row["lang"], "")) < characters:
            samples[row["lang"]] = samples.get(row["lang"], "") + "\n" + row["text"]
    return LanguageModel(samples)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, in place of columns of those names.

    A text that is null or has no letter is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(shared.value.predict(texts.to_list()), columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(text))
    return found.withColumns({name: F.col("_found")[name] for name in ("lang_pred", "score")}).drop("_found")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out third marked."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    apart = fold(F.col("doc_id"), 3) == 1
    found = with_language(docs.select("doc_id", "text"), fit_languages(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
