"""Remove long byte strings that occur more than once in a corpus.

Every string of the judged length is filed under one anchor, the position in
it where a shorter string has the least hash, so equal strings meet under
equal anchors. Neighbouring strings with one anchor form a span. Equal spans
are repeated as a whole; where an anchor has different spans, their common
strings come from a suffix array. There, breadth-first backward extension on
the Burrows-Wheeler transform derives common prefixes by increasing length and
stops at the judged one: suffixes not told apart by then share a string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from isobar.llm.storage import stored

LENGTH = 400
BUFFER = 1 << 21
TILE = 4000
SORT_BYTES = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
PLACE = np.uint64(BUFFER - 1)


class Anchors:
    """Finds the spans of texts for one judged length."""

    def __init__(self, length: int):
        self.length, self.short = length, max(length // 8, 1)
        self.powers = np.cumprod(np.full(BUFFER, FACTOR, np.uint64))
        self.inverse = np.cumprod(np.full(BUFFER, pow(FACTOR, -1, 1 << 64), np.uint64))

    def spans(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, first string and last string (by start) of every span; ``signs`` has less than ``BUFFER`` bytes."""
        if len(signs) < self.length:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((signs + np.uint64(1)) * self.powers[: len(signs)])])
        hashes = (sums[self.short :] - sums[: -self.short]) * self.inverse[: len(sums) - self.short]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        window, reach = self.length - self.short + 1, 1
        while 2 * reach <= window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if window > reach:
            least = np.minimum(least[: reach - window], least[window - reach :])
        anchor = (least & PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        return hashes[anchor[first]], first, np.append(first[1:], len(anchor)) - 1


def sorted_suffixes(signs: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` signs (below 512)."""
    n, reach = len(signs), 7
    padded = np.append(signs.astype(np.int64), np.zeros(reach, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(reach):
        key = key << 9 | padded[i : i + n]
    order, slots, rank = np.arange(n), np.arange(n), np.zeros(n, np.int64)
    while True:
        # Only suffixes not yet told apart are sorted again, within the slots that they hold.
        by_key = np.argsort(key)
        order[slots], key = order[slots][by_key], key[by_key]
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        alone = new & np.append(new[1:], True)
        slots = slots[~alone]
        if reach >= depth or not len(slots):
            return order
        tied = order[slots]
        key = rank[tied] * (n + 1) + np.where(tied + reach < n, rank[np.minimum(tied + reach, n - 1)] + 1, 0)
        reach *= 2


class Transform:
    """Burrows-Wheeler transform as a wavelet matrix: one rank table for each bit of its signs."""

    def __init__(self, signs: np.ndarray, order: np.ndarray):
        counts = np.bincount(signs)
        letters = np.flatnonzero(counts)
        code = np.zeros(len(counts), np.int16)
        code[letters] = np.arange(len(letters))
        coded = code[signs][order - 1]
        self.bits = max(int(len(letters) - 1).bit_length(), 1)
        self.zeros = []
        for bit in reversed(range(self.bits)):
            high = (coded & 1 << bit).astype(bool)
            self.zeros.append(np.append(np.int32(0), np.cumsum(~high, dtype=np.int32)))
            coded = np.concatenate([coded[~high], coded[high]])
        # From a sign's place in the last row to the suffixes that begin with it.
        first_row = np.cumsum(counts[letters]) - counts[letters]
        starts = np.flatnonzero(np.diff(coded, prepend=-1))
        last_row = np.zeros(len(letters), np.int64)
        last_row[coded[starts]] = starts
        self.shift = first_row - last_row

    def extend(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all strings with one more sign in front."""
        sign = np.zeros(len(low), np.int64)
        for zeros in self.zeros:
            low0, high0 = zeros[low], zeros[high]
            low1, high1 = low - low0 + zeros[-1], high - high0 + zeros[-1]
            in0, in1 = low0 < high0, low1 < high1
            low, high = np.concatenate([low0[in0], low1[in1]]), np.concatenate([high0[in0], high1[in1]])
            sign = np.concatenate([sign[in0] * 2, sign[in1] * 2 + 1])
        return low + self.shift[sign], high + self.shift[sign]


def repeated_starts(spans: list[bytes], length: int) -> list[np.ndarray]:
    """For every span the starts of those strings of ``length`` bytes that occur elsewhere in the spans."""
    signs = np.concatenate([*[np.append(np.frombuffer(s, np.uint8).astype(np.int64) + 2, 1) for s in spans], [0]])
    order = sorted_suffixes(signs, length)
    transform = Transform(signs, order)
    apart = np.zeros(len(signs) + 1, bool)
    apart[[0, -1]] = True
    low, high = np.array([0]), np.array([len(signs)])
    for _ in range(length):
        low, high = transform.extend(low, high)
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
        if not len(low):
            break
    shared = np.zeros(len(signs), bool)
    shared[order] = ~apart[:-1] | ~apart[1:]
    ends = np.cumsum([len(s) + 1 for s in spans])
    return [np.flatnonzero(shared[e - len(s) - 1 : e - length]) for s, e in zip(spans, ends.tolist())]


def runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """First and last of every run of successive numbers."""
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    return [(int(x[0]), int(x[-1])) for x in np.split(starts, cuts)] if len(starts) else []


def find_spans(documents: DataFrame, length: int) -> DataFrame:
    """``doc, start, size, anchor, digest`` of every span of the binary column ``text``."""

    def spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        step = BUFFER - length

        def found(keys: list[int], texts: list[bytes], offsets: list[int]) -> pa.RecordBatch:
            joined = b"".join(texts)
            ends = np.cumsum([len(t) for t in texts])
            anchor, first, last = anchors.spans(np.frombuffer(joined, np.uint8))
            # Cut spans at the ends of texts: no string crosses them.
            text = np.searchsorted(ends, first, side="right")
            parts = [(anchor, text, first, last)]
            begins = np.concatenate([[0], ends[:-1]])
            rows = []
            view = memoryview(joined)
            for a, t, x, y in zip(*(c.tolist() for c in parts[0])):
                while t < len(texts) and x <= y:
                    stop = min(y, int(ends[t]) - length)
                    if stop >= x:
                        rows.append((keys[t], x - int(begins[t]) + offsets[t], stop - x + length, a, xxh3_64_intdigest(view[x : stop + length])))
                    t += 1
                    x = max(x, int(begins[t])) if t < len(texts) else x
            columns = list(zip(*rows)) or [()] * 5
            whole = [pa.array(c, pa.int64()) for c in columns[:3]]
            hashes = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in columns[3:]]
            return pa.RecordBatch.from_arrays([*whole, *hashes], ["doc", "start", "size", "anchor", "digest"])

        held: tuple[list[int], list[bytes], list[int]] = ([], [], [])
        size = 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = value.as_py()
                for at in range(0, max(len(text) - length + 1, 0), step):
                    part = text[at : at + step + length - 1]
                    if size + len(part) >= BUFFER:
                        yield found(*held)
                        held, size = ([], [], []), 0
                    for column, item in zip(held, (key, part, at)):
                        column.append(item)
                    size += len(part)
        if size:
            yield found(*held)

    return documents.select("doc", "text").mapInArrow(spans, "doc long, start long, size long, anchor long, digest long")


def shared_strings(spans: DataFrame, length: int) -> DataFrame:
    """``anchor, digest, start, size``: parts of single spans whose strings occur in other spans of their anchor.

    ``spans`` has ``anchor, digest, single, text``. An anchor with over ``TILE``
    spans is dealt into tiles, every pair of which is sorted in a task of its own.
    """
    counts = spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    tiles = F.ceil(F.col("n") / TILE)
    own = F.pmod("digest", tiles)
    dealt = (
        spans.join(counts, "anchor")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other"))
        .withColumn("group", F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other")))
        .select("group", "anchor", "digest", "single", "text")
    )

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A span of several tile pairs counts once among those sorted together.
        held: dict[tuple[int, int], tuple[bool, bytes]] = {}
        size = 0
        group = None
        for row in chain((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))), [None]):
            # Whole groups are sorted together, several small ones at once.
            if held and (row is None or row[0] != group and size >= SORT_BYTES):
                found = []
                for (key, (single, _)), starts in zip(held.items(), repeated_starts([t for _, t in held.values()], length)):
                    found += [(*key, a, b - a + length) for a, b in runs(starts)] if single else []
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "start", "size"])
                held, size = {}, 0
            if row:
                group, anchor, digest, single, text = row
                held[anchor, digest] = single, text
                size += len(text)

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(shared, "anchor long, digest long, start long, size long")


def remove_repeats(documents: DataFrame, length: int = LENGTH, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: every text without the bytes of strings that also start elsewhere.

    Texts count as UTF-8 bytes, null as empty. A byte goes if any string of
    ``length`` bytes over it also starts at another place of any document, its
    own included. ``removed`` lists ``start`` and ``stop`` of the removed runs and
    ``kept`` holds the remaining bytes. Repeated rows are documents of their own.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")
    spans = stored(find_spans(texts, length), "spans")
    kinds = spans.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "start", "size")).alias("place"))
    open_ = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    differing = kinds.join(open_, "anchor").select("place.*", "anchor", "digest", (F.col("n") == 1).alias("single"))
    part = F.substring("text", F.col("start").cast("int") + 1, F.col("size").cast("int"))
    cut = texts.join(differing, "doc").select("anchor", "digest", "single", part.alias("text")).dropDuplicates(["anchor", "digest"])
    shared = shared_strings(stored(cut, "differing"), length).select("anchor", "digest", F.struct("start", "size").alias("part"))
    same = kinds.where("n > 1").select("anchor", "digest", F.struct(F.lit(0).cast("long").alias("start"), F.col("place.size").alias("size")).alias("part"))
    start = F.col("start") + F.col("part.start")
    runs_ = spans.join(shared.union(same), ["anchor", "digest"]).select("doc", F.struct(start.alias("start"), (start + F.col("part.size")).alias("stop")).alias("run"))
    by_doc = runs_.groupBy("doc").agg(F.array_sort(F.collect_set("run")).alias("runs"))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, found in zip(batch.column(1), batch.column(2).to_pylist()):
                text, merged = value.as_py(), []
                for run in found or []:
                    if merged and run["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], run["stop"])
                    else:
                        merged.append(run)
                edges = [0, *[x for r in merged for x in (r["start"], r["stop"])], len(text)]
                sizes.append(len(text))
                removed.append(merged)
                kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, run_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    run_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    joined = texts.join(by_doc, "doc", "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(keep, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")
