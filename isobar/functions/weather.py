"""Unit and time conversions applied while flattening payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last whole second of years 1-9999, as seconds since 1970-01-01 UTC.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_fahrenheit(c: Column | str) -> Column:
    """(K - 273.15) * 9 / 5 + 32 in double precision, in this order, unrounded.

    The order of operations is kept literally: folding 9 / 5 into 1.8 changes
    the last bits of the result.
    """
    k = _col(c).cast("double")
    return (k - F.lit(273.15)) * F.lit(9) / F.lit(5) + F.lit(32)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a zone-free UTC wall time (TIMESTAMP_NTZ).

    The result does not depend on the session time zone, so two instants
    never collapse onto one key around a daylight-saving change. Seconds
    outside years 1-9999 (such as a millisecond epoch) give NULL instead of
    an overflow.
    """
    s = _col(c).cast("long")
    return F.when(
        s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )


def first_description(weather: Column | str) -> Column:
    """Description of the first element of a ``weather`` array, verbatim.

    The field is a VARIANT, which tells a text from a number: NULL unless it is
    a text, and for a NULL or empty array; later elements are ignored. ``get`` is
    used instead of ``[0]`` because it returns NULL rather than raising when
    ANSI mode is on.
    """
    description = F.get(_col(weather), 0).getField("description")
    return F.when(F.schema_of_variant(description) == "STRING", F.try_variant_get(description, "$", "string"))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_time_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-free UTC wall time (TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(c))


def instant_micros(c: Column | str) -> Column:
    """Microseconds since the epoch of an instant (TIMESTAMP); zone-free."""
    return F.unix_micros(_col(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_hour_start(c: Column | str) -> Column:
    """Start of the UTC clock hour holding an instant, as an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(c)) / 3600) * 3600)
