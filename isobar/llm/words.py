"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to and including its ``n``-th word, with the white space between words kept."""
    trimmed = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    pieces = F.split(trimmed, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.regexp_replace(F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), ""), r"[\x20\x09-\x0D]+$", "")
