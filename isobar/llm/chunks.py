"""Find passages that documents share, whole and to the byte.

A gear hash rolls over every text, and the place of the least hash within reach
decides where the text is cut. Cuts thus depend on nearby bytes only: they move along when
text is inserted before them, and equal passages are cut alike. Chunks are
deduplicated by digest. As a passage seldom begins or ends at a cut, the kinds of chunks
that have their least hash in common are then compared string by string, which
extends each match to its true ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.storage import stored

PASSAGE = 120
LEAST_PASSAGE = 32
#: Bytes that a value of the gear hash depends on; a power of two.
GEAR_BYTES = 32
#: What each byte adds to the gear hash.
GEAR = np.random.default_rng(GEAR_BYTES).integers(0, 1 << 64, 256, np.uint64)
GRAM = 8
BLOCK = 1 << 16
PLACE = np.uint64(BLOCK - 1)
FACTOR = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(BLOCK, FACTOR, np.uint64))
INVERSE = np.cumprod(np.full(BLOCK, pow(FACTOR, -1, 1 << 64), np.uint64))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ hashes >> np.uint64(32)


def gear_hashes(signs: np.ndarray) -> np.ndarray:
    """The gear hash of every string of ``GEAR_BYTES``: shifted by one bit for each byte, then the byte's value added.

    Two windows that follow each other give the hash of one twice as long.
    """
    hashes, size = GEAR[signs], 1
    while size < GEAR_BYTES:
        hashes = (hashes[:-size] << np.uint64(size)) + hashes[size:]
        size *= 2
    return mixed(hashes)


def running_sums(signs: np.ndarray) -> np.ndarray:
    """Sums from which ``digests`` derives the hash of any string in ``signs``, at most ``BLOCK`` bytes."""
    grams = signs.astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] << np.uint64(8 * step) | grams[step:]
    return np.append(np.uint64(0), np.cumsum(mixed(grams) * POWERS[: len(grams)]))


def digests(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all strings of ``size`` bytes."""
    grams = size - GRAM + 1
    return mixed((sums[grams:] - sums[:-grams]) * INVERSE[: len(sums) - grams])


def blocks(signs: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of ``signs`` with their starts; every string of ``length`` bytes begins and ends in exactly one."""
    step = BLOCK - length + 1
    for at in range(0, len(signs) - length + 1, step):
        yield at, signs[at : at + BLOCK]


def bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a binary column and where each value begins, with the end of the last."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut(signs: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, size, anchor, digest`` of the chunks of texts that end at ``ends``."""
    window = length - GEAR_BYTES + 1
    for at, block in blocks(signs, length):
        sums = running_sums(block)
        hashes = gear_hashes(block)
        least, reach = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * reach <= window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if window > reach:
            least = np.minimum(least[: reach - window], least[window - reach :])
        anchor = (least & PLACE).astype(np.int64)
        # No string crosses the end of a text.
        for end in (ends[np.searchsorted(ends, at, "right") : np.searchsorted(ends, at + len(block))] - at).tolist():
            anchor[max(end - length + 1, 0) : end] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:], len(anchor)) - 1
        inside = anchor[first] >= 0
        first, last = first[inside], last[inside]
        digest = mixed((sums[last + length - GRAM + 1] - sums[first]) * INVERSE[first])
        yield first + at, last - first + length, hashes[anchor[first]].view(np.int64), digest.view(np.int64)


def chunks(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, row, start, size, anchor, digest`` of every chunk of ``doc_id, row, text``."""

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, offsets = bytes_of(batch.column(2))
            for start, size, anchor, digest in cut(signs, offsets[1:], length):
                text = np.searchsorted(offsets, start, "right") - 1
                own = [batch.column(i).take(pa.array(text)) for i in (0, 1)]
                columns = [*own, *map(pa.array, (start - offsets[text], size, anchor, digest))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "start", "size", "anchor", "digest"])

    rows = texts.select("doc_id", "row", "text")
    return rows.mapInArrow(found, "doc_id long, row long, start long, size long, anchor long, digest long")


def with_bytes(kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """``kinds`` (``anchor, digest, n, doc_id, row, start, size``) with their bytes as ``part``."""
    names = ["anchor", "digest", "n", "doc_id", "row", "start", "size"]

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([zlib.compress(t.as_buffer(), 1) for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), text], ["row", "text"])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs, offsets = bytes_of(pa.array([zlib.decompress(t.as_buffer()) for t in batch.column(0)], pa.large_binary()))
            view, places = memoryview(signs), batch.column(1)
            columns = dict(zip(names, places.flatten().flatten()))
            begin = offsets[places.value_parent_indices().to_numpy()] + columns["start"].to_numpy()
            stop = begin + columns["size"].to_numpy()
            part = pa.array([view[a:b].tobytes() for a, b in zip(begin.tolist(), stop.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns.values(), part], [*names, "part"])

    places = kinds.groupBy("row").agg(F.collect_list(F.struct(*names)).alias("places"))
    schema = ", ".join(f"{n} long" for n in names)
    # Whole texts are most of what this join shuffles; deflated they take a good deal less than by Spark's fast codec alone.
    small = texts.select("row", "text").mapInArrow(packed, "row long, text binary")
    return small.join(places, "row").select("text", "places").mapInArrow(parts, f"{schema}, part binary")


def shared_parts(kinds: DataFrame, length: int) -> DataFrame:
    """``anchor, digest, row, start, part_start, part_size, later, first_doc_id``: parts whose strings all occur elsewhere too.

    ``row`` and ``start`` are the first place of the kind of chunk; ``later``
    tells whether the part's strings occur in another kind before that.
    """

    def compared(rows: pa.RecordBatch) -> pa.RecordBatch:
        signs, offsets = bytes_of(rows.column(7))
        every = np.concatenate([digests(running_sums(b), length) for _, b in blocks(signs, length)] or [np.empty(0, np.uint64)])
        counts = np.diff(offsets) - length + 1
        kind = np.repeat(np.arange(len(counts)), counts)
        start = np.arange(len(kind)) - np.repeat(np.cumsum(counts) - counts, counts)
        _, first, string, times = np.unique(every[offsets[kind] + start], return_index=True, return_inverse=True, return_counts=True)
        # Kinds are in the order of their first places.
        first = kind[first][string]
        shared = (times[string] > 1) | (rows.column(2).to_numpy()[kind] > 1)
        state = np.where(shared, first, -1)
        begin = np.flatnonzero((np.diff(kind, prepend=-1) != 0) | (np.diff(state, prepend=-2) != 0))
        size = np.diff(np.append(begin, len(kind))) + length - 1
        begin, size = begin[shared[begin]], size[shared[begin]]
        own = [rows.column(i).take(pa.array(kind[begin])) for i in (0, 1, 4, 5)]
        columns = [*own, pa.array(start[begin]), pa.array(size), pa.array(first[begin] != kind[begin]), rows.column(3).take(pa.array(first[begin]))]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "row", "start", "part_start", "part_size", "later", "first_doc_id"])

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.concat_batches([held, batch]) if held else batch
            if not held:
                continue
            # The last anchor may go on in the next batch.
            anchor = held.column(0).to_numpy()
            whole = len(held) if batch is None else int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield compared(held.slice(0, whole))
                held = held.slice(whole)

    schema = "anchor long, digest long, row long, start long, part_start long, part_size long, later boolean, first_doc_id long"
    return kinds.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "row", "start").mapInArrow(parts, schema)


def shared_passages(documents: DataFrame, passage: int = PASSAGE, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, start, size, removed, first_doc_id``: the longest passages whose strings of ``passage`` bytes all occur elsewhere too.

    ``start`` and ``size`` count UTF-8 bytes. Of every string the first place
    stays, by document id, row and start; ``removed`` is how many of the passage's
    bytes belong to a string at a later place. ``first_doc_id`` is the smallest id
    that holds such a string first. Null and short texts have no passages. Every
    row is a document of its own, also if it shares its id with others or has none.
    """
    if passage < LEAST_PASSAGE:
        raise ValueError(f"a passage has at least {LEAST_PASSAGE} bytes")
    columns = F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")
    numbered = documents.select(*columns, F.monotonically_increasing_id().alias("row")).where(F.length("text") >= passage)
    texts = stored(numbered, "texts", "zstd")
    # One shuffle brings equal anchors together; a chunk with an anchor of its own shares nothing.
    often = F.count(F.lit(1)).over(Window.partitionBy("anchor")) > 1
    found = stored(chunks(texts, passage).withColumn("often", often).where("often").drop("often"), "chunks", "zstd")
    kinds = found.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "row", "start", "size")).alias("first"))
    parts = shared_parts(with_bytes(kinds.select("anchor", "digest", "n", "first.*"), texts), passage)
    parts = parts.withColumnsRenamed({"row": "first_row", "start": "first_start"})
    start = F.col("start") + F.col("part_start")
    later = F.col("later") | (F.col("row") != F.col("first_row")) | (F.col("start") != F.col("first_start"))
    places = found.join(parts, ["anchor", "digest"]).select(
        "doc_id", "row", start.alias("start"), (start + F.col("part_size")).alias("stop"), later.alias("later"), "first_doc_id"
    )
    order = Window.partitionBy("row").orderBy("start", "stop")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("stop").over(before)
    gone = F.max(F.when(F.col("later"), F.col("stop"))).over(before)
    removed = F.when(F.col("later"), F.greatest(F.lit(0), F.col("stop") - F.greatest("start", gone))).otherwise(0)
    begins = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (
        places.select("*", removed.alias("removed"), begins.alias("begins"))
        .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "run")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
            (F.max("stop") - F.min("start")).alias("size"),
            F.sum("removed").alias("removed"),
            F.min("first_doc_id").alias("first_doc_id"),
        )
        .drop("row", "run")
    )
