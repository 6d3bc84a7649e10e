"""Find near copies among embeddings by lattice hashing.

Every vector is projected to eight random directions, once for each table, and
the point is decoded to the nearest one of the E8 lattice. Vectors that fall
into one cell, or into a neighbouring cell that one of them also looks into,
are compared by cosine. The links found join vectors into groups, and within a
group all links are then counted.

A cell or group with many vectors is split into tiles. Around its centre, any two
vectors within half the allowed angle are linked for certain, so a dense cluster
is counted without comparing its vectors with each other, and no pairs are
ever written out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.components import connected_components
from isobar.llm.storage import stored

TABLES = 4
PROBES = 2
SCALE = 1.5
TILE = 2048
ROWS = 512

#: What a member of a cell does: it is compared with (0), compares and is compared with (1), only compares (2).
ASKED, BOTH, ASKS = 0, 1, 2


def even_points(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: even points, or even points moved by one half."""
    whole, half = even_points(x), even_points(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    pairs = [[a * (i == k) + b * (j == k) for k in range(8)] for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [s for s in product((0.5, -0.5), repeat=8) if sum(s) % 2 == 0]
    return np.array(pairs + halves)


def cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> Iterator[tuple[int, int, np.ndarray]]:
    """``table, role, points`` of unit vectors: the cell each lies in, then the neighbouring ones nearest to it."""
    size, steps = vectors.shape[1], neighbour_steps()
    for table in range(tables):
        chance = np.random.default_rng([size, table])
        x = vectors @ chance.normal(size=(size, 8)) / scale + chance.uniform(0, 2, 8)
        home = lattice_points(x)
        yield table, BOTH, home
        nearest = np.argsort(-(x - home) @ steps.T, axis=1, kind="stable")
        for i in range(probes):
            yield table, ASKS, home + steps[nearest[:, i]]


def read_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, key, vector``: unit vectors as bytes and digests of label and vector; both null where nothing can be compared."""
    for batch in batches:
        ids, labels, vectors = batch.columns
        keys: list[bytes | None] = [None] * len(ids)
        units: list[bytes | None] = [None] * len(ids)
        lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for size in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == size)
            values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
            with np.errstate(invalid="ignore", divide="ignore"):
                values = values / np.abs(values).max(axis=1, keepdims=True)
                values = values / np.linalg.norm(values, axis=1, keepdims=True) + 0.0
            usable = np.isfinite(values).all(axis=1)
            for row, unit in zip(rows[usable].tolist(), values[usable]):
                label = labels[row].as_py()
                if label is not None:
                    units[row] = unit.tobytes()
                    keys[row] = blake2b(f"{size} {label} ".encode() + units[row], digest_size=16).digest()
        yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), labels, pa.array(units, pa.binary())], ["id", "key", "label", "vector"])


def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector's cells: ``cell, role, node, copies, vector``. The cell's name holds the label and the vector's size."""
    for batch in batches:
        node, copies, label, vector = batch.columns
        sizes = vector.cast(pa.large_binary()).to_pandas().str.len().to_numpy() // 8
        for size in np.unique(sizes):
            rows = pa.array(np.flatnonzero(sizes == size))
            units = np.frombuffer(b"".join(vector.take(rows).to_pylist()), float).reshape(-1, size)
            names = [f"{size} {x} ".encode() for x in label.take(rows).to_pylist()]
            rest = [node.take(rows), copies.take(rows), vector.take(rows)]
            for table, role, points in cells(units):
                points = np.column_stack([np.full(len(points), table), 2 * points]).astype("<i4")
                cell = pa.array([n + p.tobytes() for n, p in zip(names, points)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [cell, pa.array(np.full(len(rows), role), pa.int32()), *rest], ["cell", "role", "node", "copies", "vector"]
                )


class Tile:
    """The vectors of one tile, which others are compared with."""

    def __init__(self, least: float, join: bool):
        self.least, self.join = least, join
        self.held: list[tuple[np.ndarray, ...]] = []
        self.open = True

    def add(self, role: np.ndarray, node: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take further members, those that only ask last."""
        only = role == ASKS
        if not only.all():
            self.held.append((role[~only], node[~only], copies[~only], vectors[~only]))
        if only.any():
            yield from self.close()
            if len(self.node):
                yield from self.ask(node[only], copies[only], vectors[only])

    def close(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Compare the tile's own members once all are there."""
        if self.open:
            self.open = False
            empty = (np.empty(0, int),) * 3 + (np.empty((0, 1)),)
            self.role, self.node, self.copies, self.vectors = map(np.concatenate, zip(*self.held)) if self.held else empty
            self.top, self.quiet = np.arange(len(self.node)), self.role == ASKED
            if self.join and self.quiet.any():
                self.top[self.quiet] = np.flatnonzero(self.quiet)[0]
            asks = np.flatnonzero(self.role == BOTH)
            if len(asks) and len(self.node) > 1:
                yield from self.ask(self.node[asks], self.copies[asks], self.vectors[asks], asks)

    def ask(self, node: np.ndarray, copies: np.ndarray, vectors: np.ndarray, own: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links between nodes that join all near ones, or each node's number of links."""
        for at in range(0, len(node), ROWS):
            part = slice(at, at + ROWS)
            near = (vectors[part] @ self.vectors.T >= self.least) & (node[part, None] != self.node)
            if self.join:
                links = list(self.unite(node[part], near, None if own is None else own[part]))
                if links:
                    yield tuple(np.array(links).T)
            else:
                yield node[part], near @ self.copies
                if self.quiet.any():
                    yield self.node[self.quiet], copies[part] @ near[:, self.quiet]

    def unite(self, node: np.ndarray, near: np.ndarray, own: np.ndarray | None) -> Iterator[tuple[int, int]]:
        for row in np.flatnonzero(near.any(axis=1)):
            tops = np.unique(self.top[near[row]] if own is None else np.append(self.top[near[row]], self.top[own[row]]))
            first = node[row] if own is None else self.node[tops[0]]
            yield from ((first, self.node[t]) for t in tops if self.node[t] != first)
            if len(tops) > 1:
                self.top[np.isin(self.top, tops)] = tops[0]


def compare(members: DataFrame, least: float, join: bool) -> DataFrame:
    """Compare the members of every tile; see :func:`linked` for what returns."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, key = Tile(least, join), None
        output = lambda found: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["node", "links"])
        for batch in batches:
            cells, tiles = batch.column(0), batch.column(1).to_numpy()
            codes = cells.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (tiles[1:] != tiles[:-1])))
            ends = np.append(starts[1:], len(tiles))
            # Alone in its tile, a vector has nothing to be compared with, unless the tile goes on in another batch.
            several = (ends - starts > 1) | (starts == 0) | (ends == len(tiles))
            role, node, copies = (batch.column(i).to_numpy() for i in (2, 3, 4))
            for start, end in zip(starts[several].tolist(), ends[several].tolist()):
                now = (cells[start].as_py(), tiles[start])
                if now != key:
                    yield from map(output, tile.close())
                    tile, key = Tile(least, join), now
                vectors = np.frombuffer(b"".join(batch.column(5).slice(start, end - start).to_pylist()), float).reshape(end - start, -1)
                part = slice(start, end)
                yield from map(output, tile.add(role[part], node[part], copies[part], vectors))
        yield from map(output, tile.close())

    rows = members.select("cell", "tile", "role", "node", "copies", "vector")
    return rows.repartition("cell", "tile").sortWithinPartitions("cell", "tile", "role").mapInArrow(compared, "node long, links long")


def centres(members: DataFrame) -> DataFrame:
    """``cell, centre``: the sum of each cell's vectors, added up within tasks first."""

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for cell, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[cell] = sums.get(cell, 0) + np.frombuffer(vector, float)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(sums, pa.binary()), "vector": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    parts = members.select("cell", "vector").mapInArrow(added, "cell binary, vector binary")
    return parts.repartition("cell").mapInArrow(added, "cell binary, vector binary").withColumnRenamed("vector", "centre")


def linked(members: DataFrame, least: float, join: bool) -> DataFrame:
    """Compare all vectors that share a cell by cosine.

    ``members`` has ``cell``, ``role``, ``node``, ``copies`` and the unit ``vector``. With
    ``join`` the rows ``node, links`` are links between two nodes that join all
    near ones; else they add up to each node's number of near rows.
    """
    size = F.count(F.when(F.col("role") < ASKS, 1))
    full = stored(members.groupBy("cell").agg(size.alias("size")).where(F.col("size") > TILE), "full-cells")
    if full.isEmpty():
        return compare(members.withColumn("tile", F.lit(0)), least, join)
    around = full.join(centres(members.where(F.col("role") < ASKS).join(full, "cell", "left_semi")), "cell")
    sure = np.cos(np.arccos(least) / 2 - 1e-7)

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Members near the centre needn't ask: those around it are near each other, and the rest ask them."""
        for batch in batches:
            roles = []
            for role, vector, centre in zip(*[batch.column(i).to_pylist() for i in (1, 4, 6)]):
                middle = np.frombuffer(centre, float)
                inside = np.frombuffer(vector, float) @ middle >= sure * np.linalg.norm(middle)
                roles.append(ASKED if inside and role == BOTH else role)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(roles, pa.int32()), *batch.columns[2:6]], names)

    names = ["cell", "role", "node", "copies", "vector", "size"]
    settled = members.select(*names[:5]).join(around, "cell").mapInArrow(
        settle, "cell binary, role int, node long, copies long, vector binary, size long"
    )
    settled = stored(settled, "settled")
    inside = settled.where(F.col("role") == ASKED)
    core = inside.groupBy("cell").agg(F.min("node").alias("first"), F.sum("copies").alias("all"))
    known = inside.join(core, "cell").select("node", (F.col("first") if join else F.col("all") - F.col("copies")).alias("links"))
    tiles = F.ceil(F.col("size") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    every = F.when(F.col("role") == ASKED, F.array(own)).otherwise(F.sequence(F.lit(0), tiles - 1))
    dealt = settled.select("*", own.alias("own"), F.explode(every).alias("tile")).withColumn(
        "role", F.when((F.col("role") == BOTH) & (F.col("tile") != F.col("own")), ASKS).otherwise(F.col("role"))
    )
    rest = members.join(full, "cell", "left_anti").withColumn("tile", F.lit(0))
    columns = ["cell", "tile", "role", "node", "copies", "vector"]
    return compare(rest.select(*columns).union(dealt.select(*columns)), least, join).union(known)


def near_vectors(vectors: DataFrame, least: float = 0.93, vector: str = "embedding", label: str = "label", vec_id: str = "vec_id") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row.

    Two rows are linked if their labels are equal, their vectors have one size
    and their cosine is at least ``least``. ``component_id`` is the smallest id
    reachable over links, the row's own included, and ``kept`` tells whether it is
    the row's own. A vector that is null, empty, zero or holds null or non-finite
    values has no links, nor has one without a label. Rows without an id
    are linked like others; alone they have a null component and are kept. Rows
    that share an id count as several.

    Near the threshold the lattice finds about 96 % of single pairs, and nearly
    all closer ones; within a group every link is counted.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>"))
    read = stored(rows.mapInArrow(read_vectors, "id long, key binary, label string, vector binary"), "vectors")
    distinct = read.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    nodes = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")
    placed = nodes.select("node", "copies", "label", "vector").mapInArrow(place, "cell binary, role int, node long, copies long, vector binary")
    links = linked(stored(placed, "cells"), least, join=True).select(F.col("node").alias("a"), F.col("links").alias("b"))
    groups = stored(connected_components(links), "vector-groups")
    grouped = nodes.join(groups, "node")
    inner = grouped.select(F.col("component").cast("string").cast("binary").alias("cell"), F.lit(BOTH).alias("role"), "node", "copies", "vector")
    counts = linked(inner, least, join=False).groupBy("node").agg(F.sum("links").alias("links"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    told = grouped.select("node", "component").join(names, "component").join(counts, "node", "left")
    facts = nodes.select("node", "key", "first", "copies").join(told, "node", "left").select(
        "key",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("component_id")).alias("component_id"),
    )
    component = F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return read.select("id", "key").join(facts, "key", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )
