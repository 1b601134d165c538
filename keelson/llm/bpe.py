"""Byte-pair encoding of whole texts, long ones by joining encoded halves.

A long text is halved until its parts are short.  The parts are encoded in
parallel and joined pairwise: around each join a window of text is encoded
again.  A window that begins and ends right after a word replaces the tokens
of both sides exactly, because no token crosses the end of a word.  Inside one
long unbroken word the window grows until its first and last token equal
those of both sides; from there on all neighbouring tokens are as an encoding
of the whole would have them.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import table_path

# The vocabulary's own rule for splitting text before merging, and its one special token.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPECIAL = {"<|endoftext|>": 50256}
LEAF = 16_384
_TEXTS_HELD = 1_000
_SPECIALS = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")


class TreeEncoder:
    """Encodes and decodes with the ranks in ``vocabulary``, a file of base64 tokens and their ids."""

    def __init__(self, vocabulary: str, leaf: int = LEAF, threads: int = 2):
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.codec = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.leaf, self.threads = leaf, threads

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; special tokens split it first, as they never merge with their surroundings."""
        ids: list[int] = []
        for piece in _SPECIALS.split(text):
            ids += [SPECIAL[piece]] if piece in SPECIAL else self._encode_ordinary(piece)
        return ids

    def _encode_ordinary(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.codec.encode_ordinary(text)
        cuts = [*range(0, len(text), self.leaf), len(text)]
        encoded = self.codec.encode_ordinary_batch([text[a:b] for a, b in zip(cuts, cuts[1:])], num_threads=self.threads)
        nodes = list(zip(cuts, cuts[1:], encoded))
        while len(nodes) > 1:
            pairs = [self._join(text, *nodes[i : i + 2]) for i in range(0, len(nodes) - 1, 2)]
            nodes = pairs + nodes[2 * len(pairs) :]
        return nodes[0][2]

    def decode(self, ids: list[int]) -> str:
        return self.codec.decode(ids)

    def _join(self, text: str, left: tuple, right: tuple) -> tuple:
        (low, middle, first), (_, high, second) = left, right
        reach = 32
        while True:
            start, end = max(middle - reach, low), min(middle + reach, high)
            if text[start:end].isalpha() and low < start and end < high:
                joined = self._inside_word(first, second, reach)
                if joined is not None:
                    return low, high, joined
            else:
                while start > low and not (text[start - 1].isalpha() and not text[start].isalpha()):
                    start -= 1
                while end < high and not (text[end - 1].isalpha() and not text[end].isalpha()):
                    end += 1
                window = self.codec.encode_ordinary(text[start:end])
                kept = self._behind(first, len(text[start:middle].encode()))
                dropped = self._ahead(second, len(text[middle:end].encode()))
                return low, high, first[:kept] + window + second[dropped:]
            reach *= 2

    def _inside_word(self, first: list[int], second: list[int], reach: int) -> list[int] | None:
        """Both sides joined by a window of ``reach`` tokens or fewer each, or None if the sides do not agree."""
        take = max(reach // 8, 1)
        for extra in range(4):
            n = take + extra
            for m in range(take, take + 4):
                body = self.codec.decode_bytes(first[-n:] + second[:m])
                try:
                    window = self.codec.encode_ordinary(body.decode())
                except UnicodeDecodeError:
                    continue
                if body.decode().isalpha() and window[0] == first[-n] and window[-1] == second[m - 1]:
                    return first[:-n] + window + second[m:]
        return None

    def _behind(self, ids: list[int], size: int) -> int:
        at = len(ids)
        while size > 0:
            at -= 1
            size -= len(self.codec.decode_single_token_bytes(ids[at]))
        return at

    def _ahead(self, ids: list[int], size: int) -> int:
        at = 0
        while size > 0:
            size -= len(self.codec.decode_single_token_bytes(ids[at]))
            at += 1
        return at


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TreeEncoder:
    return TreeEncoder(vocabulary)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of each whole text; a null or empty text has none."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            # Ids take more memory than their text, so few texts' ids are held at once.
            for i in range(0, len(texts), _TEXTS_HELD):
                part = texts.iloc[i : i + _TEXTS_HELD]
                yield pd.Series([np.array(encoder(vocabulary).encode(t or ""), np.int32) for t in part], dtype=object)

    return docs.withColumn("ids", encode(text))


def token_digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of tokens, a digest of the ids, and a digest of the text decoded from them."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = encoder(vocabulary)
        for texts in batches:
            rows = []
            for text in texts:
                ids = codec.encode(text or "")
                packed, decoded = np.array(ids, "<u4").tobytes(), codec.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(key, digests(text).alias("_d")).select(key, "_d.*")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of every document through the byte-level vocabulary in TOKENIZER_DIR."""
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")), default_vocabulary())
