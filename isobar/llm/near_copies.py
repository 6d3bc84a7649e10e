"""Find near copies by 64-bit SimHash fingerprints over word shingles.

Two fingerprints that differ in at most four bits agree in at least four of
their eight bytes. An inverted index over byte positions brings such pairs
together: its entries are triples of positional bytes, chosen so that any four
shared bytes contain one of them. Within an entry, pairs are counted by their
shared bytes, and those that reach four are verified bit by bit. Only links
that join groups not yet joined leave the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from isobar.llm.components import connected_components
from isobar.llm.storage import stored

SEED = 42
BYTES = 8
MOST_BITS = 4
TILE = 4096


def index_triples() -> list[tuple[int, ...]]:
    """Twenty of the 56 triples of byte positions, such that any four positions contain one.

    The positions form three rings of 3, 3 and 2; a triple lies in one ring, or
    has two positions in a ring and one in the next.
    """
    ring = [0, 0, 0, 1, 1, 1, 2, 2]

    def covers(triple: tuple[int, ...]) -> bool:
        rings = [ring[i] for i in triple]
        return len({*rings}) == 1 or any(rings.count(r) == 2 and (r + 1) % 3 in rings for r in rings)

    return [t for t in combinations(range(BYTES), 3) if covers(t)]


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of all shingles of ``width`` words; 0 without words, the whole sequence if there are fewer."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), SEED) for s in shingles], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, width: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text_hash, fingerprint`` (as a signed integer) of every whole text; a null text has no words."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints, pa.int64())], ["doc_id", "text_hash", "fingerprint"])

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary"), F.xxhash64(text))
    return rows.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def forest(entry: np.ndarray, prints: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links between fingerprints of equal ``entry`` (sorted) that join all near ones without a circle."""
    top = np.arange(len(prints))
    left, step = top[:-1], 1
    while len(left):
        left = left[left + step < len(prints)]
        left = left[entry[left] == entry[left + step]]
        right = left + step
        differ = (prints[left] ^ prints[right]).view(np.uint64)
        # Most pairs of an entry fall to the count of shared bytes or, in groups of copies, are joined already.
        maybe = top[left] != top[right]
        shared = (differ[maybe].view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = left[maybe][(shared >= BYTES - most_bits) & (np.bitwise_count(differ[maybe]) <= most_bits)]
        for a, b in zip(near.tolist(), (near + step).tolist()):
            while top[a] != a:
                a = int(top[a])
            while top[b] != b:
                b = int(top[b])
            if a != b:
                top[max(a, b)] = min(a, b)
                yield int(prints[a]), int(prints[b])
        if len(near):
            while not np.array_equal(above := top[top], top):
                top = above
        step += 1


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all those within ``most_bits`` of each other.

    An entry with over ``TILE`` fingerprints is dealt into tiles, and every pair
    of its tiles is compared in a task of its own.
    """
    if most_bits > MOST_BITS:
        raise ValueError(f"the index finds fingerprints that differ in up to {MOST_BITS} bits")
    masks = [sum(0xFF << 8 * i for i in t) for t in index_triples()]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("triple", "bytes"))
    shared = entries.groupBy("triple", "bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    dealt = (
        entries.join(shared, ["triple", "bytes"])
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("triple", "bytes", F.least("own", "other"), F.greatest("own", "other")).alias("entry"))
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, prints = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                entry = np.concatenate([entry, batch.column(1).to_numpy()])
                prints = np.concatenate([prints, batch.column(0).to_numpy()])
            # The last entry may go on in the next batch.
            whole = len(entry) if batch is None else int(np.searchsorted(entry, entry[-1])) if len(entry) else 0
            links = list(forest(entry[:whole], prints[:whole], most_bits))
            entry, prints = entry[whole:], prints[whole:]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return dealt.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "a long, b long")


def near_copies(documents: DataFrame, width: int = 4, most_bits: int = MOST_BITS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked; the component is the smallest id reachable over links, its own
    included. Documents without words share fingerprint 0 and are linked like
    any other. Rows with a null id don't count towards a component's id.
    """
    return grouped(stored(fingerprints(documents, width, text, doc_id), "fingerprints"), most_bits).select("doc_id", "fingerprint", "component_id")


def grouped(hashed: DataFrame, most_bits: int) -> DataFrame:
    """Rows of :func:`fingerprints` with their ``component``, a fingerprint of the group, and its ``component_id``."""
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = stored(connected_components(near_links(prints.select("fingerprint"), most_bits)), "groups")
    placed = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    smallest = placed.join(named, "component").select("fingerprint", "component", "component_id")
    return hashed.join(smallest, "fingerprint")


def without_near_copies(documents: DataFrame, width: int = 4, most_bits: int = MOST_BITS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, then the least hash of its text.

    Rows that share an id are told apart by their texts, and rows without an id come after all others.
    """
    found = grouped(stored(fingerprints(documents, width, text, doc_id), "fingerprints"), most_bits)
    key = lambda name, text_hash: [F.coalesce(name, F.lit(0)).alias("id"), name.isNull().alias("unnamed"), text_hash.alias("text_hash")]
    copies = found.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "copies")
    first = copies.groupBy("component").agg(F.min(own).alias("first"))
    first = stored(first.select(*key(F.col("first.doc_id"), F.col("first.text_hash")), "first.copies"), "first-of-groups")
    rows = documents.select(F.struct("*").alias("row"), *key(F.col(doc_id).cast("long"), F.xxhash64(text)))
    names = ["id", "unnamed", "text_hash"]
    # Only rows given several times need to be told apart, so whole texts are seldom sorted for it.
    once = rows.join(first.where("copies = 1"), names, "left_semi")
    repeated = rows.join(first.where("copies > 1"), names, "left_semi").dropDuplicates(names)
    return once.union(repeated).select("row.*")
