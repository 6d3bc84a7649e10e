"""Token ids in directly addressable binary files.

A corpus is encoded and written in ascending document order as segments of
whole documents. Each segment splits its ids into levels of eight bits: level
0 holds the low byte of every id, level 1 the next byte of those ids that have
one, and so on. A bitmap per level tells which ids continue on the next level,
and a rank directory counts the set bits before every 512th one. The place of
any id on every level follows from the bitmaps alone, so a slice of tokens is
read without decoding what precedes it.

Segments are rows of a Parquet table: Spark commits them, a lost executor's
share is written again, and any storage that Spark reaches will do.
"""

from __future__ import annotations

import re
import sys
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from string import punctuation
from types import ModuleType

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isobar.llm.storage import shared_folder

RANK_BITS = 512
SEGMENT_TOKENS = 1 << 20
MEMO_ENTRIES = 600_000
END_ID = 0

SEGMENT_SCHEMA = (
    "shard int, segment int, shard_start long, n_tokens long, doc_id array<long>, doc_tokens array<long>, "
    "low array<binary>, more array<binary>, ranks array<binary>"
)

#: The split of byte-level BPE vocabularies: contractions, words, numbers, other signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Split ids (uint32) into byte levels, continuation bitmaps and rank directories."""
    low, more, ranks = [], [], []
    while True:
        low.append((ids & 0xFF).astype(np.uint8).tobytes())
        goes_on = ids > 0xFF
        if not goes_on.any():
            return {"low": low, "more": more, "ranks": ranks}
        bits = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BITS // 8), dtype=np.uint32)
        more.append(bits.tobytes())
        ranks.append(np.concatenate([[0], np.cumsum(blocks)[:-1]]).astype("<u4").tobytes())
        ids = ids[goes_on] >> 8


class Levels:
    """Random access to the ids of one packed segment."""

    def __init__(self, low: list[bytes], more: list[bytes], ranks: list[bytes]):
        self.low = [np.frombuffer(x, np.uint8) for x in low]
        self.more = [np.frombuffer(x, np.uint8) for x in more]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    def rank(self, level: int, at: int) -> int:
        """Set bits of the level's bitmap before position ``at``."""
        block, bits = at // RANK_BITS, self.more[level]
        if block == len(self.ranks[level]):
            block -= 1
        whole = bits[block * RANK_BITS // 8 : at // 8]
        rest = int(bits[at // 8]) & ((1 << at % 8) - 1) if at % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(whole).sum()) + rest.bit_count()

    def take(self, start: int, stop: int, level: int = 0) -> np.ndarray:
        """Ids ``start`` to ``stop`` (without it)."""
        ids = self.low[level][start:stop].astype(np.uint32)
        if level < len(self.more) and len(ids):
            first = start // 8 * 8
            bits = np.unpackbits(self.more[level][start // 8 : (stop + 7) // 8], bitorder="little")
            goes_on = bits[start - first : stop - first].astype(bool)
            below = self.rank(level, start)
            ids[goes_on] |= self.take(below, below + int(goes_on.sum()), level + 1) << np.uint32(8)
        return ids


def byte_letters() -> dict[int, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class Words(dict):
    """Ids of words and of their pieces, each found when it is first asked for.

    When the newer half of the memory is full, the older one is forgotten; what was asked for since is in the newer.
    """

    def __init__(self, vocabulary: str):
        self.older: dict[str, bytes] = {}
        tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenize = tokenizer.model.tokenize
        self.special = {token.content: i.to_bytes(4, "little") for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.pieces = regex.compile(PIECES).findall
        self.letters = "".join(map(chr, map(byte_letters().get, range(256))))

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.found(word)
        if len(self) >= MEMO_ENTRIES // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def found(self, word: str) -> bytes:
        letters = word.rstrip(punctuation)
        if letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha()):
            pieces = [letters, word[len(letters) :]] if len(letters) < len(word) else [word]
        else:
            pieces = self.pieces(word)
        if len(pieces) > 1:
            return b"".join([self[p] for p in pieces])
        letters = charmap_decode(word.encode(), "strict", self.letters)[0]
        return array("I", [t.id for t in self.tokenize(letters)]).tobytes()


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word once.

    No piece of such a vocabulary spans a space that is followed by something
    else than white space, so texts are cut there and the ids of each cut are
    remembered. Strings of special tokens count as ordinary text, or with ``special``
    as those tokens.
    """

    def __init__(self, vocabulary: str, special: bool = False):
        self.cut_before_words = re.compile(r"(?= \S)").split
        self.wide_space = re.compile(r"\s\s").search
        self.known = Words(vocabulary)
        self.special = self.known.special if special else {}
        self.apart = re.compile(f"({'|'.join(map(re.escape, sorted(self.special, key=len, reverse=True)))})").split

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(token in text for token in self.special):
            # Every second part is a special token.
            parts = self.apart(text)
            return b"".join(self.special[p] if i % 2 else self.plain(p) for i, p in enumerate(parts))
        return self.plain(text)

    def cut(self, text: str) -> list[str]:
        """The text in parts that no piece of the vocabulary spans."""
        if "\0" in text or self.wide_space(text):
            return self.cut_before_words(text)
        # Where white space stands alone, a piece ends before it: plain string methods cut there several times faster.
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def plain(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.cut(text)))


def worker_encoder(vocabulary: str) -> TextEncoder:
    """The encoder of this Python worker; it outlives the task, so its memory serves the next one."""
    kept = sys.modules.setdefault("isobar_worker_encoders", ModuleType("isobar_worker_encoders")).__dict__
    key = f"{hash(vocabulary)}"
    if key not in kept:
        kept[key] = TextEncoder(vocabulary, special=True)
    return kept[key]


def write_token_files(documents: DataFrame, vocabulary: str, text: str = "text", doc_id: str = "doc_id") -> str:
    """Encode every text, append the end id to each document and write the segments.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file with byte-level
    BPE. Strings of its special tokens become those tokens, as the library has it.
    A null text is empty and gives the end id alone. Documents are ordered
    by id, nulls first; rows that share an id are ordered by text and all kept.
    Returns the folder written.
    """
    spark = documents.sparkSession
    folder = shared_folder(spark, "tokens")
    shared = spark.sparkContext.broadcast(vocabulary)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, state = worker_encoder(shared.value), TaskContext.get().partitionId(), {"n": 0, "start": 0}
        ids: list[bytes] = []
        docs: list[int | None] = []

        def segment() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"))
            sizes = [len(x) // 4 for x in ids]
            row = {"shard": shard, "segment": state["n"], "shard_start": state["start"], "n_tokens": sum(sizes)}
            state["n"], state["start"] = state["n"] + 1, state["start"] + sum(sizes)
            return pa.RecordBatch.from_pylist([row | {"doc_id": docs[:], "doc_tokens": sizes} | packed], schema=arrow)

        held = 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = encoder.encode(value.as_py() or "") + END_ID.to_bytes(4, "little")
                if held and held + len(tokens) > 4 * SEGMENT_TOKENS:
                    yield segment()
                    ids.clear(), docs.clear()
                    held = 0
                ids.append(tokens)
                docs.append(key)
                held += len(tokens)
        if ids:
            yield segment()

    binaries = pa.list_(pa.binary())
    arrow = pa.schema(
        [("shard", pa.int32()), ("segment", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64())]
        + [("doc_id", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
        + [("low", binaries), ("more", binaries), ("ranks", binaries)]
    )
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(folder)
    return folder


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segments with ``start``, the number of tokens in the whole corpus before each."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("before"))
    return segments.join(starts, "shard").withColumn("start", F.col("before") + F.col("shard_start")).drop("before")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids`` (little-endian unsigned 32-bit integers)."""

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = Levels(row["low"], row["more"], row["ranks"])
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                for i in range(0, len(ends), 2000):
                    spans = list(zip(starts[i : i + 2000].tolist(), ends[i : i + 2000].tolist()))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(row["doc_id"][i : i + 2000], pa.int64()),
                            pa.array([row["start"] + a for a, _ in spans], pa.int64()),
                            pa.array([b - a for a, b in spans], pa.int64()),
                            pa.array([levels.take(a, b).astype("<u4").tobytes() for a, b in spans], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return read_segments(spark, folder).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Tokens ``start`` to ``stop`` (without it) of the corpus, as rows of ``start`` and ``ids``, one per segment touched."""

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = Levels(row["low"], row["more"], row["ranks"])
                a, b = max(start - row["start"], 0), min(stop - row["start"], row["n_tokens"])
                yield pa.RecordBatch.from_pydict({"start": [row["start"] + a], "ids": [levels.take(a, b).tolist()]})

    touched = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    return read_segments(spark, folder).where(touched).mapInArrow(slices, "start long, ids array<long>")
