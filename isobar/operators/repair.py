"""Recover forecast hours that the declared body schema loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.functions.weather import MAX_EPOCH_SECONDS
from isobar.operators.latest import with_null_position
from isobar.schemas import SeriesSpec, payload_schema

AMOUNTS = ("rain", "snow")
#: The declared schema with amounts kept as they are, number or object.
TOLERANT_SCHEMA = payload_schema(any_fields=tuple(f"hourly.{a}" for a in AMOUNTS))
ORDER = ["received", "partition", "offset", "pos"]


def number(value: Column) -> Column:
    """A VARIANT as a double if it holds a JSON number; NULL for texts and all else."""
    kind = F.schema_of_variant(value)
    return F.when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), F.try_variant_get(value, "$", "double"))


def hourly_amount(value: Column) -> Column:
    """An amount given as a number, or as an object that holds the amount of one hour."""
    return F.coalesce(number(value), number(F.try_variant_get(value, "$['1h']", "variant")))


def repaired_seconds(dt: Column) -> Column:
    """Epoch seconds; a time after year 9999 is taken for milliseconds and rounded down."""
    return F.when(dt > MAX_EPOCH_SECONDS, F.floor(dt / 1000)).otherwise(dt)


def repaired_body(p: Column) -> Column:
    """A body parsed with :data:`TOLERANT_SCHEMA` in the declared shape; ``declared`` tells what each hour had before.

    ``declared`` holds whether the hour's time was valid as it was, and its amounts if they were numbers.
    """

    def hour(h: Column) -> Column:
        repaired = {a: hourly_amount(h[a]) for a in AMOUNTS}
        declared = F.struct((h.dt <= MAX_EPOCH_SECONDS).alias("time"), *[number(h[a]).alias(a) for a in AMOUNTS])
        return h.withField("dt", repaired_seconds(h.dt)).withField("declared", declared).withField("rain", repaired["rain"]).withField("snow", repaired["snow"])

    return p.withField("hourly", F.transform(p.hourly, hour))


def merge_with_changes(stored: DataFrame, incoming: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Upsert repaired rows, and tell which rows of the result the declared rows would not have given.

    ``incoming`` has the repaired values and ``declared``. Per key the last arrival wins, once among
    all rows and once among those whose time was valid as declared; both take one
    shuffle, combined within tasks before it. ``change`` is ``added`` for a key that only
    the repair gives, ``changed`` where any value differs, else NULL.
    """
    before = F.struct(*[(F.col(f"declared.{v}") if v in AMOUNTS else F.col(v)).alias(v) for v in spec.values])
    given = stored.select(*spec.columns).withColumn("declared", F.struct(F.lit(True).alias("time"), *AMOUNTS))
    columns = [*spec.columns, *ORDER, "declared"]
    rows = with_null_position(given, ORDER).select(*columns).unionByName(incoming.select(*columns))
    arrival = F.struct(*ORDER)
    won = rows.groupBy(*spec.key).agg(
        F.max_by(F.struct(*spec.values, *ORDER), arrival).alias("now"),
        F.max_by(F.when(F.col("declared.time"), before), F.when(F.col("declared.time"), arrival)).alias("before"),
    )
    same = F.struct(*[F.col(f"now.{v}") for v in spec.values]).eqNullSafe(F.col("before"))
    change = F.when(F.col("before").isNull(), "added").when(~same, "changed")
    return won.select(*spec.key, "now.*", change.alias("change"))
