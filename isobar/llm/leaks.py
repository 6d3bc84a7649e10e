"""Find benchmark items in documents, exactly or with a few edits.

By the q-gram lemma an item of m characters that occurs in a text with at most
e edits shares m + 1 - q(e + 1) of its q-grams with it, and all of them lie on
e + 1 neighbouring diagonals (place in the text less place in the item). Shared
q-grams are therefore counted in overlapping bands of diagonals; bands that
reach the bound are verified by an edit-distance alignment kept to the band.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
EDITS = 0.1
BASE = 0x9E3779B97F4A7C15
TABLE_BITS = 22
BLOCK_CHARS = 2_000_000
TEXT_CHARS = 1 << 20
ALIGNED_CELLS = 1 << 20
GAP = 0x110000


def plain(text: str) -> str:
    """The text in lower case with every run of white space as one space."""
    return " ".join(text.lower().split())


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def qgrams(signs: np.ndarray, q: int) -> np.ndarray:
    """Hashes of all runs of ``q`` signs, four or eight."""
    grams = signs.astype(np.uint64)
    for step in (1, 2, 4)[: q.bit_length() - 1]:
        grams = grams[:-step] * np.uint64(pow(BASE, step, 1 << 64)) + grams[step:]
    return grams * np.uint64(BASE)


@dataclass
class Items:
    """Items and the index of their runs of ``q`` signs."""

    ids: list[int]
    q: int
    signs: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]], rate: float, q: int) -> Items:
        lengths = np.array([len(t) for _, t in items])
        budgets = np.minimum((lengths * rate).astype(np.int64), lengths // q - 1)
        signs = [codes(t) for _, t in items]
        grams = [qgrams(s, q) for s in signs]
        item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        unique, first = np.unique(every[order], return_index=True)
        table = np.zeros(1 << TABLE_BITS, bool)
        table[unique >> np.uint64(64 - TABLE_BITS)] = True
        needed = lengths + 1 - q * (budgets + 1)
        return cls(
            [i for i, _ in items], q, np.concatenate(signs), lengths, budgets, needed,
            unique, np.append(first, len(every)), item[order], place[order], table,
        )

    def bands(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``item, low``: bands of diagonals that share enough runs with an item, and their lowest diagonal."""
        grams = qgrams(text, self.q)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[gram] == grams[at]
        at, gram = at[same], gram[same]
        times = self.first[gram + 1] - self.first[gram]
        entry = np.repeat(self.first[gram] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        # Each band is two budgets wide and begins in the middle of the one before.
        below = int(self.lengths.max()) + 1
        upper = (np.repeat(at, times) - self.place[entry] + below) // (self.budgets[item] + 1)
        span = len(text) + below + 1
        found, counts = np.unique(np.concatenate([item * span + upper, item * span + upper - 1]), return_counts=True)
        item, band = np.divmod(found[counts >= self.needed[found // span]], span)
        return item, band * (self.budgets[item] + 1) - below

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``item, end, edits`` of the items that occur in ``text`` within their budget."""
        item, low = self.bands(text)
        order = np.argsort(self.lengths[item], kind="stable")
        item, low = item[order], low[order]
        cells = np.cumsum(self.lengths[item] + 2 * (self.budgets[item] + 1))
        for part in np.split(np.arange(len(item)), np.flatnonzero(np.diff(cells // ALIGNED_CELLS)) + 1):
            if len(part):
                edits, end = self.align(text, item[part], low[part])
                near = edits <= self.budgets[item[part]]
                yield item[part][near], end[near], edits[near]

    def align(self, text: np.ndarray, item: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each item and a part of ``text`` in its band, and the part's end.

        All bands are aligned at once, one sign of the items after another. A band
        leaves as soon as no alignment in it can keep the budget; its edits are
        then given as one more than that.
        """
        length, budget = self.lengths[item], self.budgets[item]
        edits, end = budget + 1, np.zeros(len(item), np.int64)
        steps = np.arange(2 * int(budget.max()) + 2, dtype=np.int32)
        begin = np.cumsum(self.lengths)[item] - length
        line = text[np.clip(low[:, None] + np.arange(length.max() + len(steps)), 0, len(text) - 1)]
        row, left = np.zeros((len(item), len(steps)), np.int32), np.arange(len(item))
        for i in range(int(length.max())):
            sign = self.signs[begin[left] + i]
            match = row + (line[:, i : i + len(steps)] != sign[:, None])
            np.minimum(match[:, :-1], row[:, 1:] + 1, out=match[:, :-1])
            row = np.minimum.accumulate(match - steps, axis=1) + steps
            done = length[left] == i + 1
            if done.any():
                ended = left[done]
                # Shorter items have narrower bands; an occurrence that ends beyond belongs to another band.
                last = np.where(steps < 2 * (budget[ended, None] + 1), row[done], len(text) + i)
                least = last.argmin(axis=1)
                edits[ended] = np.minimum(last[np.arange(len(ended)), least], edits[ended])
                end[ended] = low[ended] + least + i + 1
            if done.any() or i % 8 == 7:
                stay = ~done & (row.min(axis=1) <= budget[left])
                row, line, left = row[stay], line[stay], left[stay]
                if not len(left):
                    break
        return edits, end


@dataclass
class Block:
    """A part of the benchmark: items to find with edits, and short ones to find as whole words."""

    indexes: list[Items]
    words: ahocorasick.Automaton | None

    @classmethod
    def of(cls, items: list[tuple[int, str]], rate: float) -> Block:
        short = defaultdict(list)
        for i, text in items:
            if len(text) < Q:
                short[text].append(i)
        words = ahocorasick.Automaton() if short else None
        for text, ids in short.items():
            words.add_word(text, (len(text), ids))
        if short:
            words.make_automaton()
        # With runs of eight signs, the bound would leave items of under 32 signs fewer edits than their share.
        kinds = [(Q // 2, [x for x in items if Q <= len(x[1]) < 4 * Q]), (Q, [x for x in items if len(x[1]) >= 4 * Q])]
        return cls([Items.of(some, rate, q) for q, some in kinds if some], words)


def whole_words(text: str, words: ahocorasick.Automaton) -> Iterator[int]:
    """Ids of the short items that stand in ``text`` with no letter, digit or underscore next to them."""
    joined = lambda at: 0 <= at < len(text) and (text[at].isalnum() or text[at] == "_")
    for last, (length, ids) in words.iter(text):
        if not joined(last + 1) and not joined(last - length):
            yield from ids


def find_items(texts: list[str], block: Block) -> list[tuple[int, int, int]]:
    """``text, item id, edits`` for every item that occurs in a text within its budget."""
    best: dict[tuple[int, int, int], int] = {}
    if block.words is not None:
        best |= {(n, -1, i): 0 for n, text in enumerate(texts) for i in whole_words(text, block.words)}
    for kind, items in enumerate(block.indexes):
        # No alignment within its budget spans the gap between two texts.
        gap = np.full(int(items.budgets.max()) + 1, GAP, np.uint32)
        overlap = int(items.lengths.max()) * 2
        parts = ((n, t[i : i + TEXT_CHARS + overlap]) for n, t in enumerate(texts) for i in range(0, len(t), TEXT_CHARS))
        group: list[np.ndarray] = [gap]
        numbers, starts, held = [], [], len(gap)
        for number, part in chain(parts, [(None, "")]):
            if number is not None:
                numbers.append(number)
                starts.append(held)
                group += [codes(part), gap]
                held += len(part) + len(gap)
            if numbers and (number is None or held >= TEXT_CHARS):
                for item, end, edits in items.search(np.concatenate(group)):
                    text = np.searchsorted(starts, end - 1, side="right") - 1
                    for n, k, e in zip(text.tolist(), item.tolist(), edits.tolist()):
                        key = numbers[n], kind, k
                        best[key] = min(e, best.get(key, e))
                group, numbers, starts, held = [gap], [], [], len(gap)
    return [(n, i if kind < 0 else block.indexes[kind].ids[i], e) for (n, kind, i), e in best.items()]


def blocks(benchmark: DataFrame, rate: float) -> Iterator[Block]:
    """The benchmark's items (``item_id, text``) in blocks of bounded size."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").dropna(subset=["text"]).toLocalIterator():
        item = plain(row.text)
        if item:
            block.append((row.item_id, item))
            held += len(item)
        if held >= BLOCK_CHARS:
            yield Block.of(block, rate)
            block, held = [], 0
    if block:
        yield Block.of(block, rate)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rate: float = EDITS, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``doc_id, item_id, edits`` for every benchmark item (``item_id, text``) that occurs in a document.

    Case and the kind and length of white space don't count. An item may differ
    by ``rate`` edits a character; one of under eight characters has to stand in
    the text as it is, as whole words. Items that are null or blank are void,
    null texts hold nothing, and repeated rows give repeated results. The benchmark is searched for in blocks of bounded size,
    each in one pass over the documents.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = spark.createDataFrame([], "doc_id long, item_id long, edits int")
    for block in blocks(benchmark, rate):
        shared = spark.sparkContext.broadcast(block)

        def leaks(batches: Iterable[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = find_items([plain(t.as_py() or "") for t in batch.column(1)], shared.value)
                columns = [batch.column(0).take(pa.array([n for n, _, _ in hits], pa.int64()))]
                columns += [pa.array([i for _, i, _ in hits], pa.int64()), pa.array([e for *_, e in hits], pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

        found = found.union(rows.mapInArrow(leaks, found.schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, rate: float = EDITS, text: str = "text") -> DataFrame:
    """``documents`` without the rows that hold a benchmark item, found as by ``find_leaks``."""
    for block in blocks(benchmark, rate):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterable[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.names.index(text))
                hits = {n for n, _, _ in find_items([plain(t.as_py() or "") for t in texts], shared.value)}
                yield batch.filter(pa.array([n not in hits for n in range(len(batch))], pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
