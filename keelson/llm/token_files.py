"""Token ids in bit-plane files.

Documents are written in the order of their keys.  A file row is a run of
whole documents.  Its ids are cut into blocks of a fixed size, and each block
is transposed: the lowest bytes of all ids together, then the next bytes, down
to single bits for the high bytes, which hardly vary.  Each plane is
compressed by itself with zstandard.  Every row carries the index of its
documents and of its planes, so a reader can find any document by its key and
open only the rows it needs.  Rows are stored in a Parquet table, which gives
atomic commits and works on any store that Spark can write to.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.context import shared_root, table_path

BLOCK = 16_384
ROW_IDS = 262_144
END_ID = 1
_KNOWN_WORDS = 150_000
_PLAIN = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
_RUNS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
# Byte-level vocabularies write a byte as its Latin-1 character if that is visible, and else as the next one from 256 on.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_VISIBLE = {b: 256 + i for i, b in enumerate(_UNSEEN)}
_ROW = "shard int, row_start long, n_ids long, keys array<long>, sizes array<long>, plane_sizes array<int>, planes binary"


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Planes of all blocks, joined, with the compressed size of each: two byte planes and 16 bit planes a block."""
    press = zstandard.ZstdCompressor(level=1)
    planes = []
    for i in range(0, len(ids), BLOCK):
        columns = ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)
        planes += [press.compress(columns[:, 0].tobytes()), press.compress(columns[:, 1].tobytes())]
        bits = np.unpackbits(columns[:, 2:], axis=1)
        planes += [press.compress(np.packbits(bits[:, k]).tobytes()) for k in range(16)]
    return [len(p) for p in planes], b"".join(planes)


def unpack(plane_sizes: list[int], planes: bytes, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    opened, at, press = [], 0, zstandard.ZstdDecompressor()
    for size in plane_sizes:
        opened.append(np.frombuffer(press.decompress(planes[at : at + size]), np.uint8))
        at += size
    blocks = []
    for b, i in enumerate(range(0, n_ids, BLOCK)):
        n = min(BLOCK, n_ids - i)
        low, middle, *high = opened[18 * b : 18 * b + 18]
        bits = np.stack([np.unpackbits(p, count=n) for p in high], axis=1)
        blocks.append(np.column_stack([low, middle, np.packbits(bits, axis=1)]).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class WordEncoder:
    """Ids of whole texts from a vocabulary in which no token crosses white space.

    Words repeat, so each distinct one is encoded once and kept.  When the
    store is full a new one begins; words still in use move over from the old.
    A new word of Western letters, digits and ASCII signs is cut into runs of
    each and goes straight to the vocabulary's merges; any other word, and any
    with an apostrophe or a special token, takes the library's full path.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        distinct = set(words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > _KNOWN_WORDS:
            self.older, self.known, new = self.known, {"": b""}, distinct - {""}
        others = []
        for word in new:
            if word in self.older:
                self.known[word] = self.older[word]
            elif _PLAIN.fullmatch(word) and "<|" not in word:
                self.known[word] = b"".join(map(self._run, _RUNS.findall(word.lower())))
            else:
                others.append(word)
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = _packed(found.ids)
        return b"".join(map(self.known.__getitem__, words))

    def _run(self, run: str) -> bytes:
        if run in self.known:
            return self.known[run]
        written = run if run.isascii() else run.encode().decode("latin-1").translate(_VISIBLE)
        return _packed([token.id for token in self.merges.tokenize(written)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end it with id 1 and write all in ascending order of the key.

    A null or empty text is just the end id.  Rows with a null key come first.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encoder = word_encoder(vocabulary)
        shard, keys, parts, held, written = TaskContext.get().partitionId(), [], [], 0, 0

        def row() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            plane_sizes, planes = pack(ids)
            sizes = [len(p) // 4 for p in parts]
            return pd.DataFrame([(shard, written, len(ids), keys, sizes, plane_sizes, planes)], columns=names)

        names = [column.split()[0] for column in _ROW.split(", ")]
        for batch in batches:
            for k, text in zip(batch["key"].astype(object).where(batch["key"].notna(), None), batch["text"]):
                keys.append(None if k is None else int(k))
                parts.append(encoder.encode(text or "") + end)
                held += len(parts[-1]) // 4
                if held >= ROW_IDS:
                    yield row()
                    keys, parts, held, written = [], [], 0, written + held
        if keys:
            yield row()

    # Dealing into ranges samples its input first; were the ids made before it, every text would be encoded twice.
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = texts.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInPandas(rows, _ROW).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``key``, ``start`` (ids of all documents before it), and its ``ids`` as bytes.

    Each shard's number of ids, one small row per shard, sets where the next one starts.
    """
    table = spark.read.parquet(path)
    shards = table.groupBy("shard").agg(F.sum("n_ids")).orderBy("shard").collect()
    starts, total = [], 0
    for shard, n in shards:
        starts.append((shard, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(starts, "shard int, shard_start long"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(row.plane_sizes, row.planes, row.n_ids)
                ends = np.cumsum(row.sizes)
                begins = ends - row.sizes
                yield pd.DataFrame(
                    {
                        "key": pd.array(list(row.keys), dtype="Int64"),
                        "start": row.row_start + begins,
                        "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)],
                    }
                )

    placed = table.join(offsets, "shard").withColumn("row_start", F.col("row_start") + F.col("shard_start"))
    return placed.drop("shard", "shard_start").mapInPandas(documents, "key long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, size and checksum."""
    path = f"{shared_root(spark)}/keelson/token_files/{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path, vocabulary)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(zlib.crc32).astype("int64")

    read = read_token_files(spark, path)
    return read.select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32")
    )
