"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. Where ranges of both end at one
byte, a group of tokens closes. Short texts are aligned many at a time. A very
long text is dealt to several tasks as chunks of bytes, each of which gives a
fragment: tokens before the chunk's first common end, closed groups, and tokens
behind its last common end. Fragments are composed in a tree; as composing is
associative, it doesn't matter how a text was cut.

Tokens of the two tokenizers whose bytes overlap are linked. How often two ids
are linked in the whole corpus tells which ids correspond.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from isobar.llm.storage import stored
from isobar.llm.token_files import TextEncoder, byte_letters

#: Characters of a text that one task aligns, and of many short texts that are aligned at a time.
CHUNK = 1 << 18
BATCH_CHARS = 1 << 21
FAN = 16
MEMO_ENTRIES = 400_000
#: A table of linked ids with up to this many rows is sent to every executor.
SMALL_TABLE = 4_000_000
SPACE = "▁"
#: Both kinds of tokenizers always end a token here: between a word and a single space before the next one.
WORD_END = re.compile(r"(?<=\S)(?= \S)")


class Pieces(dict):
    """Ids of a sentencepiece vocabulary, found once for each word with the spaces before it."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        self.cut = re.compile(r"(?<=[^ ])(?= )").split

    def __missing__(self, word: str) -> bytes:
        # The model itself puts a space before what it encodes, but not before nothing.
        found = [self.model.piece_to_id(SPACE)] if word == " " else self.model.encode(word[1:], num_threads=1)
        ids = np.array(found, "<u4").tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > MEMO_ENTRIES:
            self.clear()
        return b"".join([self[w] for w in self.cut(text)])


def piece_count(model: bytes) -> int:
    """Size of a sentencepiece vocabulary."""
    return SentencePieceProcessor(model_proto=model).get_piece_size()


def piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:5], 16)]) if is_byte else piece.replace(SPACE, " ").encode()


class Tokens(NamedTuple):
    """Ids of one tokenizer and the byte at which each token ends."""

    ids: np.ndarray
    ends: np.ndarray

    def part(self, start: int, stop: int) -> Tokens:
        """Tokens that end after byte ``start`` and not after ``stop``."""
        part = slice(*np.searchsorted(self.ends, (start, stop), "right"))
        return Tokens(self.ids[part], self.ends[part])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(np.append(self.ids, other.ids), np.append(self.ends, other.ends))


NO_TOKENS = Tokens(np.empty(0, np.int64), np.empty(0, np.int64))


@dataclass(frozen=True)
class Fragment:
    """What is known of a stretch of text: tokens before its first common end, closed groups, tokens behind the last.

    Without any common end, all tokens are in ``head`` and ``cut`` is false. ``pairs`` are
    the links of groups that closed when fragments were composed.
    """

    head: tuple[Tokens, Tokens]
    cut: bool
    text: bytes
    groups: int
    tail: tuple[Tokens, Tokens]
    pairs: np.ndarray


class Aligner:
    """Two tokenizers with the bytes of all their tokens: byte-level BPE (a) and sentencepiece (b)."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a, self.b = TextEncoder(vocabulary), Pieces(model)
        letters = {chr(letter): bytes([b]) for b, letter in byte_letters().items()}
        tokens = Tokenizer.from_str(vocabulary)
        # Special tokens are never used, so any bytes will do for them.
        names = [tokens.id_to_token(i) or "" for i in range(tokens.get_vocab_size())]
        bytes_a = [b"".join([letters.get(c, b"?") for c in name]) for name in names]
        pieces = self.b.model
        bytes_b = [piece_bytes(pieces.id_to_piece(i), pieces.is_byte(i)) for i in range(pieces.get_piece_size())]
        self.bytes = [pa.array(x, pa.large_binary()) for x in (bytes_a, bytes_b)]
        self.sizes = [np.array([len(t) for t in x]) for x in (bytes_a, bytes_b)]
        self.n_b = len(bytes_b)
        # Every token as text with the sign that may follow it: "7," or "7|" for a, "7," or "7;" for b.
        self.signs = pa.array([f"{i}{s}" for n, last in ((len(bytes_a), "|"), (self.n_b, ";")) for i in range(n) for s in ("," + last)], pa.large_string())

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens, np.ndarray, np.ndarray]:
        """Tokens of both kinds over the joined texts, where each text ends, and whether its tokens spell it."""
        source = [t.encode() for t in texts]
        stops, joined = np.cumsum([len(s) for s in source]), np.frombuffer(b"".join(source), np.uint8)
        good, found = np.ones(len(texts), bool), []
        for encoder, sizes, spelt in zip((self.a, self.b), self.sizes, self.bytes):
            parts = [encoder.encode(t) for t in texts]
            ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int64)
            said = np.frombuffer(spelt.take(pa.array(ids)).buffers()[2] or b"", np.uint8)[: sizes[ids].sum()]
            if not np.array_equal(said, joined):
                same = [b"".join(spelt.take(pa.array(np.frombuffer(p, "<u4"))).to_pylist()) == s for p, s in zip(parts, source)]
                good &= same
            found.append(parts)
        tokens = []
        for parts, sizes in zip(found, self.sizes):
            ids = [np.frombuffer(p, "<u4") if g else np.empty(0, "<u4") for p, g in zip(parts, good)]
            ids = np.concatenate(ids).astype(np.int64)
            tokens.append(Tokens(ids, np.cumsum(sizes[ids])))
        stops = np.cumsum(np.where(good, [len(s) for s in source], 0))
        return tokens[0], tokens[1], stops, good

    def links(self, a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Places of all tokens of ``a`` and ``b`` whose bytes overlap."""
        first = np.searchsorted(b.ends, a.ends - self.sizes[0][a.ids], "right")
        n = np.searchsorted(b.ends - self.sizes[1][b.ids], a.ends, "left") - first
        left = np.repeat(np.arange(len(n)), n)
        return left, np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + first[left]

    def pairs(self, a: Tokens, b: Tokens) -> np.ndarray:
        """The linked ids, as one number for both."""
        left, right = self.links(a, b)
        return a.ids[left] * self.n_b + b.ids[right]

    def groups(self, a: Tokens, b: Tokens) -> np.ndarray:
        """Common ends of both."""
        return a.ends[np.isin(a.ends, b.ends, assume_unique=True)]

    def written(self, a: Tokens, b: Tokens, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All groups as text, and where in it each token begins. Every token lies in a group."""
        group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
        before = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, "right")
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b)]
        codes[np.arange(len(a.ids)) + before[0]] = 2 * a.ids + last[0]
        codes[np.arange(len(b.ids)) + before[1]] = 2 * (len(self.sizes[0]) + b.ids) + last[1]
        text = self.signs.take(pa.array(codes))
        return np.frombuffer(text.buffers()[2] or b"", np.uint8), np.frombuffer(text.buffers()[1], np.int64)[: len(codes) + 1]

    def fragment(self, a: Tokens, b: Tokens) -> Fragment:
        """The fragment of tokens that follow each other."""
        common = self.groups(a, b)
        if not len(common):
            return Fragment((a, b), False, b"", 0, (NO_TOKENS, NO_TOKENS), np.empty(0, np.int64))
        first, last = common[0], common[-1]
        inner = a.part(first, last), b.part(first, last)
        text, starts = self.written(*inner, common[1:])
        return Fragment(
            (a.part(-1, first), b.part(-1, first)),
            True,
            text[: starts[-1]].tobytes(),
            len(common) - 1,
            (a.part(last, np.iinfo(np.int64).max), b.part(last, np.iinfo(np.int64).max)),
            self.pairs(*inner),
        )

    def compose(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two stretches that follow each other. Associative."""
        join = lambda left, right: tuple(i.then(j) for i, j in zip(left, right))
        if not x.cut:
            return replace(y, head=join(x.head, y.head))
        if not y.cut:
            return replace(x, tail=join(x.tail, y.head))
        closed = self.close(join(x.tail, y.head))
        return Fragment(x.head, True, x.text + closed.text + y.text, x.groups + closed.groups + y.groups, y.tail, np.concatenate([x.pairs, closed.pairs, y.pairs]))

    def close(self, tokens: tuple[Tokens, Tokens]) -> Fragment:
        """Tokens between two common ends as a closed group."""
        text, starts = self.written(*tokens, tokens[0].ends[-1:])
        return Fragment((NO_TOKENS, NO_TOKENS), True, text[: starts[-1]].tobytes(), 1, (NO_TOKENS, NO_TOKENS), self.pairs(*tokens))


def word_end(text: str, at: int, limit: int) -> tuple[int, int] | None:
    """The word ends around a place, if both are within ``limit`` characters."""
    after = WORD_END.search(text, at, min(len(text), at + limit))
    before = [m.start() for m in WORD_END.finditer(text, max(0, at - limit), at)]
    return (before[-1], after.start()) if after and before else None


def chunks(text: str, size: int = CHUNK) -> Iterator[tuple[str, int, int, int]]:
    """``text, offset, start, stop`` for each chunk: tokens that end after byte ``start`` and not after ``stop`` are its own.

    ``text`` begins ``offset`` bytes into the whole text. It reaches to the word ends around the
    chunk, so that its tokens are those of the whole text. Where there is no
    word end nearby, the chunk goes on to the next one.
    """
    left, left_bytes, start = 0, 0, 0
    while left < len(text):
        at = left + size
        near = word_end(text, at, size // 8) if at < len(text) else None
        if near:
            next_left, right = near
        else:
            found = WORD_END.search(text, at) if at < len(text) else None
            at = next_left = right = found.start() if found else len(text)
        stop = left_bytes + len(text[left:at].encode())
        yield text[left:right], left_bytes, start, stop
        left_bytes += len(text[left:next_left].encode())
        left, start = next_left, stop


def pack(tokens: tuple[Tokens, Tokens]) -> bytes:
    return np.concatenate([[len(tokens[0].ids)], *tokens[0], *tokens[1]]).astype("<i8").tobytes()


def unpack(packed: bytes) -> tuple[Tokens, Tokens]:
    n, values = int.from_bytes(packed[:8], "little"), np.frombuffer(packed, "<i8", offset=8)
    m = len(values) // 2 - n
    return Tokens(values[:n], values[n : 2 * n]), Tokens(values[2 * n : 2 * n + m], values[2 * n + m :])


FACTS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
FRAGMENT = "row long, doc_id long, part int, good boolean, n_a long, n_b long, cut boolean, groups long, head binary, text binary, tail binary, pairs binary"


def records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


FACTS_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))]
)
FRAGMENT_ARROW = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("good", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64())]
    + [("cut", pa.bool_()), ("groups", pa.int64())]
    + [(n, pa.binary()) for n in ("head", "text", "tail", "pairs")]
)


def align_short(aligner: Aligner, texts: list[str]) -> tuple[list[np.ndarray], list[str], pa.Array, pa.Array]:
    """Token, group and link counts of whole texts, digests of their groups, and their linked ids with the times of each."""
    a, b, stops, _ = aligner.encode([" " + t if t else "" for t in texts])
    common = aligner.groups(a, b)
    text, starts = aligner.written(a, b, common)
    left, right = aligner.links(a, b)
    bounds = [np.append(0, np.searchsorted(ends, stops, "right")) for ends in (a.ends, b.ends, common)]
    cuts = starts[bounds[0] + bounds[1]].tolist()
    digests = [sha256(text[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(cuts, cuts[1:])]
    span = len(aligner.sizes[0]) * aligner.n_b
    owner = np.searchsorted(stops, a.ends, "left")[left]
    pairs, times = np.unique(owner * span + a.ids[left] * aligner.n_b + b.ids[right], return_counts=True)
    offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * span), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (pairs % span, times.astype(np.int32))]
    return [*map(np.diff, bounds), np.bincount(owner, minlength=len(texts))], digests, *lists


def align_texts(documents: DataFrame, vocabulary: str, model: bytes, text: str = "text", doc_id: str = "doc_id", chunk: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """Align every text between two tokenizers.

    ``vocabulary`` is the content of a ``tokenizers`` file with byte-level BPE, whose ids
    are called a, and ``model`` that of a sentencepiece model, whose ids are b. Each text is
    taken with a space before it, and strings of special tokens count as text.
    A text that is null or empty, or that either tokenizer can't spell byte for
    byte, has no tokens. Rows that share an id stay apart.

    Returns ``row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256`` of every text, and
    ``row, pair, times``, where ``pair`` is a's id times the size of the other vocabulary plus b's id.
    The digest is that of all groups in the form ``a1,a2|b1;a3|b2,b3``.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, model))
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    long = F.length("text") > chunk

    def short_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(*shared.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            size = np.cumsum(batch.column(1).cast(pa.large_string()).to_pandas().str.len().to_numpy())
            cuts = [0, *(np.flatnonzero(np.diff(size // BATCH_CHARS)) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
            for start, stop in zip(cuts, cuts[1:]):
                part = batch.slice(start, stop - start)
                counts, digests, pairs, times = align_short(aligner, part.column(1).to_pylist())
                numbers = [pa.array(x, pa.int64()) for x in (np.arange(row, row + part.num_rows), *counts)]
                yield pa.RecordBatch.from_arrays([numbers[0], part.column(0), *numbers[1:], pa.array(digests, pa.string()), pairs, times], schema=FACTS_ARROW)
                row += part.num_rows

    def cut_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = -1 - (TaskContext.get().partitionId() << 33)
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part, found in enumerate(chunks(" " + value.as_py(), chunk)):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, (row, key, part, *found)))], schema=parts_arrow)
                row -= 1

    names = ["row", "doc_id", "part", "text", "offset", "start", "stop"]
    parts_arrow = pa.schema([(n, pa.string() if n == "text" else pa.int32() if n == "part" else pa.int64()) for n in names])

    def fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for row, key, part, value, offset, start, stop in zip(*[c.to_pylist() for c in batch.columns]):
                a, b, _, good = aligner.encode([value])
                own = [Tokens(t.ids, t.ends + offset).part(start, stop) for t in (a, b)]
                yield output(row, key, part, bool(good[0]), len(own[0].ids), len(own[1].ids), aligner.fragment(*own))

    def output(row: int, key: int, part: int, good: bool, n_a: int, n_b: int, f: Fragment) -> pa.RecordBatch:
        values = (row, key, part, good, n_a, n_b, f.cut, f.groups, pack(f.head), f.text, pack(f.tail), f.pairs.astype("<i8").tobytes())
        return records([values], FRAGMENT_ARROW)

    def composed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, held = Aligner(*shared.value), None
        for batch in batches:
            for row, key, part, good, n_a, n_b, cut, groups, head, text, tail, pairs in zip(*[c.to_pylist() for c in batch.columns]):
                now = Fragment(unpack(head), cut, text, groups, unpack(tail), np.frombuffer(pairs, "<i8"))
                if held and held[0] == row and held[2] == part // FAN:
                    held = (row, key, held[2], held[3] and good, held[4] + n_a, held[5] + n_b, aligner.compose(held[6], now))
                else:
                    if held:
                        yield output(*held)
                    held = (row, key, part // FAN, good, n_a, n_b, now)
        if held:
            yield output(*held)

    def finished(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The start and the end of a text are common ends, so its head closes as a group."""
        aligner = Aligner(*shared.value)
        for batch in batches:
            for row, key, _, good, n_a, n_b, _, groups, head, text, _, pairs in zip(*[c.to_pylist() for c in batch.columns]):
                if good:
                    first = aligner.close(unpack(head))
                    linked = np.append(first.pairs, np.frombuffer(pairs, "<i8"))
                    found = np.unique(linked, return_counts=True)
                    yield records([(row, key, n_a, n_b, groups + 1, len(linked), sha256((first.text + text)[:-1]).hexdigest(), *found)], FACTS_ARROW)
                else:
                    yield records([(row, key, 0, 0, 0, 0, "", [], [])], FACTS_ARROW)

    facts = rows.where(~long).mapInArrow(short_texts, FACTS)
    parts = stored(rows.where(long).mapInArrow(cut_texts, "row long, doc_id long, part int, text string, offset long, start long, stop long"), "chunks")
    most = parts.agg(F.max("part")).first()[0]
    if most is not None:
        tree = parts.repartition("row", "part").mapInArrow(fragments, FRAGMENT)
        while most > 0:
            above = tree.repartition("row", F.floor(F.col("part") / FAN)).sortWithinPartitions("row", "part")
            tree, most = above.mapInArrow(composed, FRAGMENT), most // FAN
        facts = facts.union(tree.mapInArrow(finished, FACTS))
    facts = stored(facts, "aligned")
    return facts.drop("pairs", "times"), facts.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")


def link_counts(pairs: DataFrame, n_b: int) -> DataFrame:
    """``pair, count, best``: links of two ids in the whole corpus, and whether b's id has none more frequent."""
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair") % n_b))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def with_link_counts(facts: DataFrame, pairs: DataFrame, n_b: int) -> DataFrame:
    """``facts`` with ``n_best`` and ``count_sum``: links to b's most frequent partner, and the counts of all links added up."""
    counts = stored(link_counts(pairs, n_b), "link-counts")
    counts = F.broadcast(counts) if counts.count() <= SMALL_TABLE else counts
    sums = pairs.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    told = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return facts.join(sums, "row", "left").select(*facts.columns, *told)
