"""Audits of the feed itself: duplicates, lateness, silence, shapes and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions import utf8_text
from isobar.functions.weather import instant_micros, utc_date, wall_time_seconds
from isobar.operators.parse import OK
from isobar.operators.sequence import with_previous, with_running_max_before
from isobar.operators.sketches import heavy_hitters
from isobar.plans.common import FEED_SQL, accepted_rows, hourly_table, messages, records
from isobar.schemas import DECLARED_SHAPES, RECORD_ID, WEATHER_ELEMENT_SHAPES

LOCATION = ["lat", "lon"]
ARRIVAL = ["received", "partition", "offset"]
DAY_SECONDS = 86400


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies delivered more than once under one key at different positions.

    Bodies are reduced to their SHA-256 digest before the shuffle, so the
    grouping moves 32 bytes per record instead of the body.
    """
    m = messages(spark, folder).filter(F.col("value").isNotNull())
    slim = m.select(
        *RECORD_ID,
        "timestamp",
        "key",
        F.sha2("value", 256).alias("value_sha256"),
        F.octet_length("value").alias("body_bytes"),
    ).dropDuplicates(RECORD_ID)
    groups = slim.groupBy("key", "value_sha256", "body_bytes").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.filter(F.col("n_records") >= 2).select(
        utf8_text("key").alias("key_text"), "value_sha256", "body_bytes", "n_records", "first_timestamp", "last_timestamp"
    )


def exact_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, positions stored more than once verbatim and the extra rows."""
    ids = messages(spark, folder).groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("n"))
    dup = ids.filter(F.col("n") > 1)
    return dup.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("duplicated"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
    )


def message_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, how long after its observation time each body reached the broker."""
    rows = accepted_rows(spark, folder, "current")
    lag = F.floor((instant_micros("received") - wall_time_seconds("timestamp") * 1_000_000) / 1_000_000)
    rows = rows.withColumn("lag_s", lag.cast("long"))
    return rows.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg("lag_s").alias("avg_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.min("lag_s").alias("min_lag_s"),
        F.count(F.when(F.col("lag_s") > 3600, 1)).alias("late_records"),
    )


def stale_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose body is older than a body already delivered for the same location.

    The greatest earlier observation time is a running maximum in arrival
    order, computed per (location, UTC day of arrival) and carried across
    days through one summary row per day.
    """
    rows = accepted_rows(spark, folder, "current").select(*LOCATION, *ARRIVAL, "timestamp")
    chunk = F.floor(F.unix_seconds("received") / DAY_SECONDS)
    seq = with_running_max_before(rows, LOCATION, ARRIVAL, "timestamp", chunk, "newest_before")
    stale = seq.filter(F.col("timestamp") < F.col("newest_before"))
    behind = (wall_time_seconds("newest_before") - wall_time_seconds("timestamp")).cast("long")
    return stale.select(
        "partition", "offset", *LOCATION, F.col("timestamp").alias("body_time"), "newest_before", behind.alias("behind_s")
    )


def _valid_located(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parsed records with status ok and both coordinates."""
    p = F.col("p")
    recs = records(spark, folder).filter((F.col("status") == OK) & p.lat.isNotNull() & p.lon.isNotNull())
    return recs.select(*RECORD_ID, "received", p.lat.alias("lat"), p.lon.alias("lon")).dropDuplicates(RECORD_ID)


def poll_gaps(spark: SparkSession, folder: str, min_gap_s: int = 21600) -> DataFrame:
    """Stretches longer than ``min_gap_s`` between consecutive arrivals of a location."""
    recs = _valid_located(spark, folder).select(*LOCATION, *ARRIVAL)
    chunk = F.floor(F.unix_seconds("received") / DAY_SECONDS)
    seq = with_previous(recs, LOCATION, ARRIVAL, ["received"], chunk)
    micros = instant_micros("received") - instant_micros("prev_received")
    seq = seq.filter(F.col("has_prev") & (micros > min_gap_s * 1_000_000))
    seq = seq.withColumn("gap_s", F.floor(micros / 1_000_000).cast("long"))
    return seq.select(*LOCATION, F.col("prev_received").alias("gap_start"), F.col("received").alias("gap_end"), "gap_s")


def location_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: records, last arrival, latest observation, forecast reach, last minute.

    Each record's latest accepted times are taken from its arrays with
    higher-order functions, so nothing is unnested; one aggregation per
    location then combines them map-side.
    """
    from isobar.functions import epoch_to_timestamp

    p = F.col("p")
    recs = records(spark, folder).filter(F.col("status") == OK)
    coords = p.lat.isNotNull() & p.lon.isNotNull()
    cur = F.when(coords, epoch_to_timestamp(p.current.dt))
    last_hour = F.when(coords, F.array_max(F.transform(p.hourly, lambda e: epoch_to_timestamp(e.dt))))
    last_minute = F.when(coords, F.array_max(F.transform(p.minutely, lambda e: epoch_to_timestamp(e.dt))))
    per_record = recs.select(
        *RECORD_ID,
        "received",
        p.lat.alias("lat"),
        p.lon.alias("lon"),
        cur.alias("obs"),
        last_hour.alias("hour"),
        last_minute.alias("minute"),
    ).dropDuplicates(RECORD_ID)
    return per_record.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("received").alias("last_arrival"),
        F.max("obs").alias("last_observation"),
        F.max("hour").alias("last_forecast_hour"),
        F.max("minute").alias("last_minute"),
    )


def top_locations_by_messages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k locations sending the most valid records, with their share of them."""
    recs = _valid_located(spark, folder)
    counts = recs.groupBy(*LOCATION).agg(F.count(F.lit(1)).alias("n_records"))
    total = recs.select(F.count(F.lit(1))).scalar()
    order = [F.col("n_records").desc(), F.col("lat").asc(), F.col("lon").asc()]
    ranked = counts.withColumn("share", F.col("n_records") / total).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= k).select("rank", *LOCATION, "n_records", "share")


def approx_distinct_locations_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct locations per UTC day of arrival (HyperLogLog++)."""
    recs = _valid_located(spark, folder)
    return recs.groupBy(utc_date("received").alias("day")).agg(
        F.approx_count_distinct(F.struct(*LOCATION), rsd=rsd).cast("double").alias("approx_locations")
    )


def approx_temperature_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of loaded hourly temperature per location.

    ``percentile_approx`` keeps a mergeable quantile summary per location
    (rank error about 1 / accuracy) and returns values present in the data.
    """
    t = hourly_table(spark, folder).filter(F.col("temp").isNotNull())
    agg = t.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_temps"),
        F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(*LOCATION, "n_temps", *[F.col("q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])


def approx_top_locations(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Heavy-hitter locations sending at least ``share`` of the valid records.

    At most ``1 / share`` locations can do so. Locations are reported from a tenth below the share
    on, which is far more than the estimates are off, so none is missed.
    """
    least = 0.9 * share
    # Zero has two signs, which are one place.
    recs = _valid_located(spark, folder).select(*[F.when(F.col(c) != 0, F.col(c)).otherwise(0.0).alias(c) for c in LOCATION])
    top = heavy_hitters(recs, LOCATION, int(1 / least) + 1)
    total = recs.agg(F.count(F.lit(1)).alias("total"))
    return top.join(F.broadcast(total), F.col("est") >= least * F.col("total")).select(*LOCATION, F.col("est").cast("double").alias("est_records"))


# Type names of ``schema_of_variant`` that each declared kind accepts; VOID is
# a JSON null, which is never a mismatch.
_ACCEPTED_TYPES = {
    "number": r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*|VOID)$",
    "string": r"^(STRING|VOID)$",
    "object": r"^(OBJECT.*|VOID)$",
    "array": r"^(ARRAY.*|VOID)$",
}


def _flag(x: Column, declared: str, path: str) -> Column:
    """``path`` when a present value has another kind than declared, else NULL.

    The value's type name is computed once and matched by one pattern.
    """
    ok = F.regexp_like(F.schema_of_variant(x), F.lit(_ACCEPTED_TYPES[declared]))
    return F.when(x.isNotNull() & ~ok, F.lit(path))


def _is_object(x: Column) -> Column:
    """True for a JSON object; a cast that fails at the value's own type, unlike a schema walk."""
    return F.try_variant_get(x, "$", "map<string,variant>").isNotNull()


def _object_flag(x: Column, path: str) -> Column:
    return F.when(x.isNotNull() & ~F.is_variant_null(x) & ~_is_object(x), F.lit(path))


def _fields_of(prefix: str) -> dict[str, str]:
    n = len(prefix)
    return {k[n:]: t for k, t in DECLARED_SHAPES.items() if k.startswith(prefix) and "." not in k[n:]}


def _object_flags(obj: Column, prefix: str, fields: dict[str, str]) -> list[Column]:
    return [_flag(F.try_variant_get(obj, f"$.{f}", "variant"), t, f"{prefix}{f}") for f, t in fields.items()]


def _array_flags(container: Column, name: str, path: str, fields: dict[str, str], weather: bool = False) -> Column:
    """Flags of every element of ``container.name``: the element's own kind and its fields."""
    arr = F.coalesce(F.try_variant_get(container, f"$.{name}", "array<variant>"), F.array().cast("array<variant>"))
    typed = F.transform(arr, lambda e: F.struct(e.alias("v"), _is_object(e).alias("obj")))
    none = F.array().cast("array<string>")

    def one(x: Column) -> Column:
        inner = F.array(*_object_flags(x.v, f"{path}.", fields))
        if weather:
            inner = F.concat(inner, _array_flags(x.v, "weather", f"{path}.weather", WEATHER_ELEMENT_SHAPES))
        own = F.when(~x.obj & ~F.is_variant_null(x.v), F.lit(path))
        return F.concat(F.array(own), F.when(x.obj, inner).otherwise(none))

    return F.flatten(F.transform(typed, one))


def shape_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Declared payload fields whose JSON value has another shape than declared.

    Bodies are parsed once into VARIANT values, which keep each value's JSON
    kind. Inside each record every declared value is checked with
    higher-order functions, so only the paths that mismatch leave the record;
    verbatim copies are then dropped on (identity, position) rows of those
    paths, never by shuffling bodies.
    """
    m = messages(spark, folder).select(*RECORD_ID, F.col("value").cast("string").alias("body"))
    m = m.filter(F.col("body").rlike(r"^\s*\{"))
    # As with from_json, the parse sits inside a generator so that the
    # optimizer cannot inline it into every expression that reads it.
    v = m.select(*RECORD_ID, F.explode(F.array(F.try_parse_json("body"))).alias("v")).filter(F.col("v").isNotNull())
    body = F.col("v")
    cur = F.try_variant_get(body, "$.current", "variant")
    none = F.array().cast("array<string>")
    hourly_fields = _fields_of("hourly.")
    weather_declared = hourly_fields.pop("weather")
    flags = F.concat(
        F.array(*_object_flags(body, "", _fields_of(""))),
        F.when(
            _is_object(cur),
            F.concat(
                F.array(*_object_flags(cur, "current.", {k: t for k, t in _fields_of("current.").items()})),
                _array_flags(cur, "weather", "current.weather", WEATHER_ELEMENT_SHAPES),
            ),
        ).otherwise(none),
        _array_flags(body, "hourly", "hourly", {**hourly_fields, "weather": weather_declared}, weather=True),
        _array_flags(body, "minutely", "minutely", _fields_of("minutely.")),
    )
    paths = F.filter(flags, lambda x: x.isNotNull())
    found = v.select(*RECORD_ID, F.posexplode(paths).alias("i", "field")).dropDuplicates([*RECORD_ID, "i"])
    per_path_record = found.groupBy("field", *RECORD_ID).agg(F.count(F.lit(1)).alias("n"))
    return per_path_record.groupBy("field").agg(
        F.sum("n").cast("long").alias("n_values"),
        F.count(F.lit(1)).alias("n_records"),
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.
DUPLICATE_DELIVERIES_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", value FROM weather_messages WHERE value IS NOT NULL
)
SELECT decode("key") AS key_text, sha256(value) AS value_sha256, CAST(octet_length(value) AS INTEGER) AS body_bytes,
       count(*) AS n_records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM recs GROUP BY "key", value HAVING count(*) >= 2
"""

EXACT_DUPLICATE_RECORDS_SQL = """
WITH ids AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM weather_messages GROUP BY ALL HAVING count(*) > 1
)
SELECT topic, "partition", count(*) AS duplicated, sum(n - 1) AS extra_rows FROM ids GROUP BY ALL
"""

MESSAGE_LAG_SQL = FEED_SQL + """,
lags AS (
  SELECT lat, lon, CAST(floor((epoch_us(received) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_s
  FROM current_accepted
)
SELECT lat, lon, count(*) AS n_records, avg(lag_s) AS avg_lag_s, max(lag_s) AS max_lag_s, min(lag_s) AS min_lag_s,
       count(*) FILTER (WHERE lag_s > 3600) AS late_records
FROM lags GROUP BY lat, lon
"""

STALE_PAYLOADS_SQL = FEED_SQL + """,
seq AS (
  SELECT "partition", "offset", lat, lon, "timestamp",
         max("timestamp") OVER (PARTITION BY lat, lon ORDER BY received, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM current_accepted
)
SELECT "partition", "offset", lat, lon, "timestamp" AS body_time, newest_before,
       CAST(date_diff('second', "timestamp", newest_before) AS BIGINT) AS behind_s
FROM seq WHERE "timestamp" < newest_before
"""

_VALID_LOCATED = """,
located AS (
  SELECT topic, "partition", "offset", received, lat, lon FROM parsed
  WHERE status = 'ok' AND lat IS NOT NULL AND lon IS NOT NULL
)"""

POLL_GAPS_SQL = FEED_SQL + _VALID_LOCATED + """,
seq AS (
  SELECT lat, lon, received,
         lag(received) OVER (PARTITION BY lat, lon ORDER BY received, "partition", "offset") AS prev
  FROM located
)
SELECT lat, lon, prev AS gap_start, received AS gap_end,
       CAST(floor((epoch_us(received) - epoch_us(prev)) / 1000000) AS BIGINT) AS gap_s
FROM seq WHERE prev IS NOT NULL AND epoch_us(received) - epoch_us(prev) > 21600000000
"""

LOCATION_FRESHNESS_SQL = FEED_SQL + """,
recs AS (SELECT lat, lon, count(*) AS n_records, max(received) AS last_arrival FROM parsed WHERE status = 'ok' GROUP BY ALL),
obs AS (SELECT lat, lon, max("timestamp") AS t FROM current_accepted GROUP BY ALL),
hrs AS (SELECT lat, lon, max("timestamp") AS t FROM hourly_accepted GROUP BY ALL),
mins AS (SELECT lat, lon, max("timestamp") AS t FROM minute_accepted GROUP BY ALL)
SELECT r.lat, r.lon, r.n_records, r.last_arrival, o.t AS last_observation, h.t AS last_forecast_hour, m.t AS last_minute
FROM recs r
LEFT JOIN obs o ON o.lat = r.lat AND o.lon = r.lon
LEFT JOIN hrs h ON h.lat = r.lat AND h.lon = r.lon
LEFT JOIN mins m ON m.lat = r.lat AND m.lon = r.lon
"""

TOP_LOCATIONS_BY_MESSAGES_SQL = FEED_SQL + _VALID_LOCATED + """,
counts AS (SELECT lat, lon, count(*) AS n_records FROM located GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n_records DESC, lat, lon) AS INTEGER) AS rank, lat, lon, n_records,
       n_records / (SELECT count(*) FROM located) AS share
FROM counts QUALIFY rank <= 10
"""
