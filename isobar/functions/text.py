"""Text helpers: postal-code normalisation, number formatting, request URLs."""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Decode bytes as UTF-8; invalid sequences become U+FFFD, NULL stays NULL.

    ``decode`` raises on malformed input in Spark 4, which would let one bad
    record stop a job; a cast followed by ``make_valid_utf8`` never does.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def normalise_postal_code(c: Column | str) -> Column:
    """Remove all white space and hyphens, then upper-case ASCII letters.

    Only ASCII letters change case, so codes with other scripts are left as
    typed apart from the removed separators.
    """
    stripped = F.regexp_replace(_col(c), r"(?U)[\s\-]", "")
    return F.translate(stripped, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def normalise_country(c: Column | str) -> Column:
    """Trim and upper-case a country code; blank becomes NULL."""
    t = F.upper(F.trim(_col(c)))
    return F.when(t != "", t)


@cache
def full_foldings() -> dict[str, str]:
    """Every character whose Unicode case folding isn't its lower case, with that folding."""
    signs = map(chr, range(sys.maxunicode + 1))
    return {c: c.casefold() for c in signs if c.casefold() != c.lower()}


def fold_text(c: Column | str) -> Column:
    """Trim surrounding white space and apply Unicode case folding."""
    text = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    foldings = F.create_map(*[F.lit(x) for pair in full_foldings().items() for x in pair])
    folded = F.array_join(F.transform(F.split(text, ""), lambda x: F.coalesce(F.try_element_at(foldings, x), F.lower(x))), "")
    return F.when(text.rlike(r"[^\x00-\x7F]"), folded).otherwise(F.lower(text))


def decimal_text(c: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double.

    The JVM's double-to-text conversion already yields the shortest digits;
    it only switches to scientific notation outside [1e-3, 1e7). There the
    point is moved by the exponent, which keeps every digit.
    """
    java = _col(c).cast("double").cast("string")
    part = lambda n: F.regexp_extract(java, r"^(-?)(\d)\.(\d+)E(-?\d+)$", n)
    digits = F.regexp_replace(F.concat(part(2), part(3)), r"(?<=.)0+$", "")
    power = F.try_to_number(part(4), F.lit("S999")).cast("int")
    whole = F.rpad(F.left(digits, power + 1), power + 1, "0")
    rest = F.substr(digits, power + 2)
    plain = F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)).otherwise(
        F.concat(whole, F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest))
    )
    return F.when(F.instr(java, "E") > 0, F.concat(part(1), plain)).otherwise(java)


def request_url(base: str, lat: Column | str, lon: Column | str, exclude: str = "daily,monthly,alerts") -> Column:
    """``base`` + ``lat=..&lon=..&exclude=..``; no credential and no unit option.

    The credential is attached by the fetcher at send time so that it never
    enters a plan, a log line or a stored table.
    """
    return F.concat(
        F.lit(base),
        F.lit("lat="),
        decimal_text(lat),
        F.lit("&lon="),
        decimal_text(lon),
        F.lit(f"&exclude={exclude}"),
    )
