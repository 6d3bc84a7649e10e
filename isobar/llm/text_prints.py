"""Fingerprints whose distance tells how alike two texts are.

Every pair of neighbouring words is a term. Its hash votes on each bit of a
128-bit fingerprint, for or against by the hash's own bit, with a weight that
grows with the logarithm of the term's count. Permuted block tables find all
fingerprints within a chosen number of differing bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

BITS = 128


def text_print(text: bytes) -> str:
    """The fingerprint as 32 hex digits; all zero for a text without words."""
    words = text.lower().split()
    terms = Counter(zip(words, words[1:])) if len(words) > 1 else Counter([tuple(words)] if words else [])
    if not terms:
        return "0" * (BITS // 4)
    hashes = np.frombuffer(b"".join([xxh3_128_digest(b" ".join(t)) for t in terms]), np.uint8)
    signs = np.unpackbits(hashes.reshape(-1, BITS // 8), axis=1).astype(np.float32)
    weights = np.log1p(np.fromiter(terms.values(), np.float32, len(terms)))
    return np.packbits(weights @ signs * 2 > weights.sum()).tobytes().hex()


def add_prints(documents: DataFrame, texts: dict[str, str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns and, for each entry of ``texts``, a column of that name with the print of the text column given.

    Whole texts count; a null text has no words.
    """

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [pa.array([text_print(t.as_py() or b"") for t in c], pa.string()) for c in batch.columns[len(keep) :]]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], [*keep, *texts])

    rows = documents.select(*keep, *[F.col(c).cast("binary").alias(f"text of {name}") for name, c in texts.items()])
    schema = StructType(list(documents.select(*keep).schema.fields))
    for name in texts:
        schema = schema.add(name, "string")
    return rows.mapInArrow(prints, schema)


def halves(print_: Column) -> tuple[Column, Column]:
    """A print's 128 bits as two whole numbers."""
    half = BITS // 8
    return tuple(F.conv(F.substring(print_, at, half), 16, -10).cast("long") for at in (1, half + 1))


def distance(a: Column, b: Column) -> Column:
    """Differing bits of two prints."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(halves(a), halves(b))), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal prints, 0 for those no more alike than by chance: the cosine that the distance stands for."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (np.pi / BITS)))


def prints_within(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """``query, found, distance``: all prints within ``radius`` bits of each query, among distinct prints.

    Both inputs have a column ``fingerprint``. The digits are cut into
    ``radius`` + 2 blocks. Of two prints that near, at least two blocks are
    equal, so there is a table for every pair of blocks, keyed by their digits.
    """
    cuts = np.linspace(0, BITS // 4, radius + 3).astype(int).tolist()
    blocks = [(a + 1, b - a) for a, b in zip(cuts, cuts[1:])]

    def tables(frame: DataFrame, name: str) -> DataFrame:
        key = lambda pair: F.concat(*[F.substring(name, *block) for block in pair])
        own = frame.select(F.col("fingerprint").alias(name)).dropna().distinct()
        return own.select(name, F.posexplode(F.array(*[key(p) for p in combinations(blocks, 2)])).alias("table", "digits"))

    near = distance(F.col("query"), F.col("found"))
    pairs = tables(queries, "query").join(tables(prints, "found"), ["table", "digits"])
    return pairs.select("query", "found", near.alias("distance")).where(F.col("distance") <= radius).distinct()
