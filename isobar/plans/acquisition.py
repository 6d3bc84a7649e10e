"""The producer side: resolve poll targets, build requests, fetch and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions import normalise_country, normalise_postal_code, request_url, utf8_text
from isobar.operators.geocode import gazetteer_places, resolve
from isobar.operators.parse import OK, parse_records
from isobar.plans.common import FEED_RECORDS_SQL, messages, records
from isobar.schemas import RECORD_ID
from isobar.sources.messages import read_messages, table_path
from isobar.sources.polling import register_polling
from isobar.sources.publish import start_publishing
from isobar.sources.schedule import register_schedule
from isobar.sources.tables import work_folder
from isobar.sources.transport import Transport, fetch

DEFAULT_BASE = "https://forecast.example.invalid/data/3.0/onecall?"
DEFAULT_INTERVAL_S = 90


def _gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "gazetteer"))


def _targets(spark: SparkSession, folder: str) -> DataFrame:
    t = spark.read.parquet(table_path(folder, "poll_targets"))
    return t.select(
        "*",
        normalise_postal_code("postal_code").alias("code_norm"),
        normalise_country("country_code").alias("country_norm"),
    )


def _resolved_targets(spark: SparkSession, folder: str) -> DataFrame:
    return resolve(_targets(spark, folder), _gazetteer(spark, folder), ["target_id"])


def geocode_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll target's postal code resolved to a gazetteer place, or flagged unresolved."""
    r = _resolved_targets(spark, folder)
    return r.select("target_id", "code_norm", "country_norm", "place_id", "lat", "lon", "resolved")


def unresolved_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Requested codes matching no place, with how often and since when they were requested."""
    r = _resolved_targets(spark, folder).filter(~F.col("resolved"))
    return r.groupBy("code_norm", "country_norm").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.min("requested_at").alias("first_requested"),
    )


def poll_target_validation(spark: SparkSession, folder: str, default_interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """Typing problems, repeats and resolvability of each poll request."""
    r = _resolved_targets(spark, folder)
    same = Window.partitionBy("code_norm", "country_norm").orderBy("target_id")
    r = r.withColumn("repeated", F.row_number().over(same) > 1)
    reformatted = F.coalesce(F.col("resolved") & (F.col("postal_code") != F.col("canonical_code")), F.lit(False))
    missing = F.col("country_code").isNull() | (F.trim("country_code") == "")
    return r.select(
        "target_id",
        reformatted.alias("reformatted"),
        missing.alias("country_missing"),
        "repeated",
        "resolved",
        F.coalesce(F.col("poll_interval_s"), F.lit(default_interval_s)).cast("int").alias("interval_s"),
        (F.col("resolved") & ~F.col("repeated")).alias("accepted"),
    )


def gazetteer_ambiguous_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Postal codes naming several places in one country, and the place the lookup picks."""
    g = gazetteer_places(_gazetteer(spark, folder))
    pick = F.struct(F.col("accuracy").isNull(), -F.col("accuracy"), F.col("place_id"))
    agg = g.groupBy(F.col("place_country").alias("country_code"), F.col("place_code_norm").alias("code_norm")).agg(
        F.count(F.lit(1)).alias("n_places"),
        F.min_by("place_id", pick).alias("chosen_place_id"),
        (F.max("lat") - F.min("lat")).alias("lat_spread"),
        (F.max("lon") - F.min("lon")).alias("lon_spread"),
    )
    return agg.filter(F.col("n_places") >= 2)


def locations(spark: SparkSession, folder: str, base: str = DEFAULT_BASE) -> DataFrame:
    """One row per resolved place: coordinates, broker key 'CC:CODE' and request URL."""
    r = _resolved_targets(spark, folder).filter(F.col("resolved"))
    places = r.select("place_id", "lat", "lon", "place_country", "canonical_code").dropDuplicates(["place_id"])
    return places.select(
        "place_id",
        "lat",
        "lon",
        F.concat_ws(":", "place_country", "canonical_code").alias("key_text"),
        request_url(base, "lat", "lon").alias("url"),
    )


def request_urls(spark: SparkSession, folder: str, base: str = DEFAULT_BASE) -> DataFrame:
    """The forecast request of each resolved place; the URL holds no credential."""
    return locations(spark, folder, base).select("place_id", "lat", "lon", "url")


def fetch_payloads(
    spark: SparkSession,
    folder: str,
    transport: Transport,
    rounds: int = 3,
    concurrency: int = 8,
    max_attempts: int = 3,
    timeout: float = 10.0,
) -> DataFrame:
    """One body per resolved place and poll round, fetched through ``transport``."""
    locs = locations(spark, folder)
    reqs = locs.select("place_id", "url", F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    return fetch(reqs, transport, concurrency, max_attempts, timeout)


def start_polling(
    spark: SparkSession,
    folder: str,
    transport: Transport,
    output: str,
    checkpoint: str,
    first_round: int | None = None,
    last_round: int | None = None,
    interval_s: float = DEFAULT_INTERVAL_S,
    origin: float | None = None,
    location_files: int = 8,
    available_now: bool = False,
):
    """Start the polling stream: every round, fetch all places and publish the 200 bodies.

    Locations are written once into ``output``/_locations as a few Parquet
    files (each an input partition of every round). Published messages are
    appended to ``output``/messages with their round; the checkpoint records
    the last published round, so a restart continues with the next one.
    """
    locs_path = f"{output}/_locations"
    if not _exists(spark, locs_path):
        locations(spark, folder).select("place_id", "key_text", "url").repartition(location_files).write.parquet(locs_path)
    name = register_polling(spark, transport)
    reader = spark.readStream.format(name).option("locations", locs_path)
    if first_round is not None:
        reader = reader.option("first_round", first_round)
    reader = reader.option("interval_s", interval_s)
    if last_round is not None:
        reader = reader.option("last_round", last_round)
    if origin is not None:
        reader = reader.option("origin", origin)
    polled = reader.load().filter(F.col("status") == 200)
    messages = polled.select(
        "key_text", "round", "body", F.encode("key_text", "UTF-8").alias("key"), F.encode("body", "UTF-8").alias("value")
    )
    writer = messages.writeStream.format("parquet").option("path", f"{output}/messages").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{int(interval_s)} seconds")
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def poll_stream(spark: SparkSession, folder: str, transport: Transport, rounds: int = 3) -> DataFrame:
    """Poll rounds 0..rounds-1 as a stream, stopping midway once to show resumption.

    The first run publishes the rounds before the last one and stops; the
    restart from the same checkpoint publishes only the remaining round.
    Returns the published messages: key_text, round and body.
    """
    out = work_folder(spark, "poll_stream")
    ck = f"{out}/_checkpoint"
    for last in sorted({max(rounds - 2, 0), rounds - 1}):
        q = start_polling(spark, folder, transport, out, ck, first_round=0, last_round=last, origin=0, available_now=True)
        q.awaitTermination()
    return spark.read.parquet(f"{out}/messages").select("key_text", "round", "body")


def poll_and_publish(spark: SparkSession, folder: str, transport: Transport, rounds: int = 3) -> DataFrame:
    """The producer end to end: resolve targets, poll every place and publish keyed messages.

    Returns the published messages in broker layout (key, value, topic) with
    the poll round.
    """
    polled = poll_stream(spark, folder, transport, rounds)
    return polled.select(
        F.encode("key_text", "UTF-8").alias("key"),
        F.encode("body", "UTF-8").alias("value"),
        F.lit("weather_raw").alias("topic"),
        "round",
    )


def poll_intervals(spark: SparkSession, folder: str, default_interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """``place_id, interval_s``: the shortest interval wanted for each resolved place."""
    wanted = F.col("poll_interval_s")
    usable = F.when(wanted >= 1, wanted).otherwise(default_interval_s)
    resolved = geocode_lookup(spark, folder).where("resolved").select("target_id", "place_id")
    targets = _targets(spark, folder).select("target_id", usable.alias("interval_s"))
    return resolved.join(targets, "target_id").groupBy("place_id").agg(F.min("interval_s").alias("interval_s"))


def start_scheduled_publishing(
    spark: SparkSession,
    places: str,
    transport: Transport,
    topic: str,
    checkpoint: str,
    servers: str | None = None,
    folder: str | None = None,
    interval: str | None = None,
    **schedule: int,
):
    """Poll the places of a folder (place_id, key_text, url, interval_s) when they are due and publish every response.

    ``schedule`` takes the options of :func:`isobar.sources.schedule.scheduled_source`, such as ``origin`` and
    ``until``. A poll without any response, after all attempts, publishes nothing.
    """
    reader = spark.readStream.format(register_schedule(spark, transport)).option("locations", places).options(**schedule)
    answered = reader.load().where("body is not null")
    messages = answered.select(
        F.encode("key_text", "UTF-8").alias("key"), F.encode("body", "UTF-8").alias("value"), F.col("due").alias("timestamp"), F.col("place_id").alias("number")
    )
    return start_publishing(messages, topic, checkpoint, servers, folder, interval)


def scheduled_poll_publish(
    spark: SparkSession, folder: str, transport: Transport, start: int, topic: str = "weather_data", duration_s: int = 86400, files: int = 8
) -> DataFrame:
    """Publish all polls due in the time after ``start`` (epoch seconds), with a stop in the middle, and read the topic back."""
    out = work_folder(spark, "scheduled_poll")
    places = locations(spark, folder).select("place_id", "key_text", "url").join(poll_intervals(spark, folder), "place_id")
    places.repartition(files).write.parquet(f"{out}/places")
    for until in (start + duration_s // 2, start + duration_s):
        start_scheduled_publishing(
            spark, f"{out}/places", transport, topic, f"{out}/checkpoint", folder=f"{out}/{topic}", origin=start, first=start, until=until
        ).awaitTermination()
    records = read_messages(spark, f"{out}/{topic}")
    return records.select("topic", utf8_text("key").alias("key_text"), "timestamp", utf8_text("value").alias("body"))


def _places_of_keys(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The gazetteer place that each distinct ``key_text`` ('CC:CODE') names; keys without a place are left out."""
    keys = keys.select(
        "key_text",
        normalise_postal_code(F.substring_index("key_text", ":", -1)).alias("code_norm"),
        normalise_country(F.substring_index("key_text", ":", 1)).alias("country_norm"),
    )
    return resolve(keys, _gazetteer(spark, folder), ["key_text"]).filter(F.col("resolved"))


def poll_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """How often each polled place really delivers data, next to the interval wanted for it.

    A body that a retry delivers again counts once, at its first arrival. Bodies are reduced to
    digests as they are parsed, so only keys, digests and times are grouped.
    """
    tagged = messages(spark, folder).withColumn("key", F.struct("key", F.sha2("value", 256).alias("digest")))
    p = F.col("p")
    usable = parse_records(tagged).filter((F.col("status") == OK) & F.col("key.key").isNotNull() & p.lat.isNotNull() & p.lon.isNotNull())
    deliveries = usable.groupBy("key.key", "key.digest").agg(F.min("received").alias("received"))
    keys = deliveries.groupBy(utf8_text("key").alias("key_text")).agg(
        F.count(F.lit(1)).alias("n"), F.min("received").alias("first"), F.max("received").alias("last")
    )
    named = keys.join(_places_of_keys(spark, folder, keys.select("key_text")).select("key_text", "place_id"), "key_text")
    found = named.groupBy("place_id").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    places = request_urls(spark, folder).select("place_id").join(poll_intervals(spark, folder), "place_id").join(found, "place_id", "left")
    gap = (F.unix_micros("last") - F.unix_micros("first")) / 1_000_000 / F.when(F.col("n") > 1, F.col("n") - 1)
    return places.select(
        "place_id",
        "interval_s",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_deliveries"),
        F.col("first").alias("first_delivery"),
        F.col("last").alias("last_delivery"),
        gap.alias("mean_gap_s"),
        F.coalesce(gap > F.col("interval_s"), F.lit(True)).alias("behind"),
    )


def coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose bodies echo coordinates far from their gazetteer place.

    Records are first counted per (key, echoed coordinates), combining
    map-side, so only one row per distinct pair meets the resolved places.
    """
    p = F.col("p")
    recs = records(spark, folder).filter(
        (F.col("status") == OK) & F.col("key").isNotNull() & p.lat.isNotNull() & p.lon.isNotNull()
    )
    recs = recs.select(*RECORD_ID, utf8_text("key").alias("key_text"), p.lat.alias("lat"), p.lon.alias("lon"))
    pairs = recs.dropDuplicates(RECORD_ID).groupBy("key_text", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    placed = _places_of_keys(spark, folder, pairs.select("key_text").distinct())
    placed = placed.select("key_text", "place_id", F.col("lat").alias("g_lat"), F.col("lon").alias("g_lon"))
    j = pairs.join(placed, "key_text")
    return j.groupBy("key_text", "place_id").agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_coordinates"),
        F.max(F.abs(F.col("lat") - F.col("g_lat"))).alias("max_lat_diff"),
        F.max(F.abs(F.col("lon") - F.col("g_lon"))).alias("max_lon_diff"),
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare against it.
_GEOCODE_CTE = """
WITH targets AS (
  SELECT *, upper(regexp_replace(postal_code, '[\\s\\-]', '', 'g')) AS code_norm,
         nullif(upper(trim(country_code)), '') AS country_norm
  FROM poll_targets
),
places AS (
  SELECT *, upper(regexp_replace(postal_code, '[\\s\\-]', '', 'g')) AS place_code_norm,
         upper(trim(country_code)) AS place_country_norm
  FROM gazetteer
),
chosen AS (
  SELECT t.target_id, p.place_id, p.lat, p.lon, p.postal_code AS canonical_code, p.country_code AS place_country
  FROM targets t JOIN places p
    ON p.place_code_norm = t.code_norm AND (t.country_norm IS NULL OR p.place_country_norm = t.country_norm)
  QUALIFY row_number() OVER (PARTITION BY t.target_id ORDER BY p.accuracy DESC NULLS LAST, p.place_id) = 1
),
lookup AS (
  SELECT t.*, c.place_id, c.lat, c.lon, c.canonical_code, c.place_country, c.place_id IS NOT NULL AS resolved
  FROM targets t LEFT JOIN chosen c USING (target_id)
)"""

GEOCODE_LOOKUP_SQL = _GEOCODE_CTE + """
SELECT target_id, code_norm, country_norm, place_id, lat, lon, resolved FROM lookup
"""

UNRESOLVED_CODES_SQL = _GEOCODE_CTE + """
SELECT code_norm, country_norm, count(*) AS n_targets, min(requested_at) AS first_requested
FROM lookup WHERE NOT resolved GROUP BY ALL
"""

POLL_TARGET_VALIDATION_SQL = _GEOCODE_CTE + """
SELECT target_id,
       coalesce(resolved AND postal_code <> canonical_code, false) AS reformatted,
       country_code IS NULL OR trim(country_code) = '' AS country_missing,
       row_number() OVER (PARTITION BY code_norm, country_norm ORDER BY target_id) > 1 AS repeated,
       resolved,
       CAST(coalesce(poll_interval_s, 90) AS INTEGER) AS interval_s,
       resolved AND row_number() OVER (PARTITION BY code_norm, country_norm ORDER BY target_id) = 1 AS accepted
FROM lookup
"""

GAZETTEER_AMBIGUOUS_CODES_SQL = """
WITH g AS (SELECT *, upper(regexp_replace(postal_code, '[\\s\\-]', '', 'g')) AS code_norm FROM gazetteer)
SELECT country_code, code_norm, count(*) AS n_places,
       arg_min(place_id, (accuracy IS NULL, -accuracy, place_id)) AS chosen_place_id,
       max(lat) - min(lat) AS lat_spread, max(lon) - min(lon) AS lon_spread
FROM g GROUP BY ALL HAVING count(*) >= 2
"""

REQUEST_URLS_SQL = _GEOCODE_CTE + """
SELECT DISTINCT place_id, lat, lon,
       'https://forecast.example.invalid/data/3.0/onecall?lat=' || CAST(lat AS VARCHAR) || '&lon=' || CAST(lon AS VARCHAR)
       || '&exclude=daily,monthly,alerts' AS url
FROM lookup WHERE resolved
"""

COORDINATE_DRIFT_SQL = (
    "WITH "
    + FEED_RECORDS_SQL
    + """,
keyed AS (
  SELECT decode("key") AS key_text, lat, lon FROM parsed
  WHERE status = 'ok' AND "key" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
places AS (
  SELECT *, upper(regexp_replace(postal_code, '[\\s\\-]', '', 'g')) AS place_code_norm,
         upper(trim(country_code)) AS place_country_norm
  FROM gazetteer
),
keys AS (
  SELECT DISTINCT key_text,
         upper(regexp_replace(split_part(key_text, ':', -1), '[\\s\\-]', '', 'g')) AS code_norm,
         nullif(upper(trim(split_part(key_text, ':', 1))), '') AS country_norm
  FROM keyed
),
chosen AS (
  SELECT k.key_text, p.place_id, p.lat AS g_lat, p.lon AS g_lon
  FROM keys k JOIN places p
    ON p.place_code_norm = k.code_norm AND (k.country_norm IS NULL OR p.place_country_norm = k.country_norm)
  QUALIFY row_number() OVER (PARTITION BY k.key_text ORDER BY p.accuracy DESC NULLS LAST, p.place_id) = 1
)
SELECT key_text, place_id, count(*) AS n_records, count(DISTINCT (lat, lon)) AS n_coordinates,
       max(abs(lat - g_lat)) AS max_lat_diff, max(abs(lon - g_lon)) AS max_lon_diff
FROM keyed JOIN chosen USING (key_text) GROUP BY key_text, place_id
"""
)

POLL_DELIVERY_CHECK_SQL = _GEOCODE_CTE + ",\n" + FEED_RECORDS_SQL + """,
deliveries AS (
  SELECT r."key", min(r.received) AS received FROM records r JOIN parsed p USING (topic, "partition", "offset")
  WHERE status = 'ok' AND r."key" IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL GROUP BY r."key", r.value
),
keys AS (
  SELECT DISTINCT "key", upper(regexp_replace(split_part(decode("key"), ':', -1), '[\\s\\-]', '', 'g')) AS code_norm,
         nullif(upper(trim(split_part(decode("key"), ':', 1))), '') AS country_norm
  FROM deliveries
),
named AS (
  SELECT k."key", g.place_id FROM keys k JOIN places g
    ON g.place_code_norm = k.code_norm AND (k.country_norm IS NULL OR g.place_country_norm = k.country_norm)
  QUALIFY row_number() OVER (PARTITION BY k."key" ORDER BY g.accuracy DESC NULLS LAST, g.place_id) = 1
),
found AS (
  SELECT place_id, count(*) AS n, min(received) AS first, max(received) AS last FROM deliveries JOIN named USING ("key") GROUP BY place_id
),
polled AS (
  SELECT place_id, CAST(min(CASE WHEN poll_interval_s >= 1 THEN poll_interval_s ELSE 90 END) AS INTEGER) AS interval_s
  FROM lookup WHERE resolved GROUP BY place_id
),
gaps AS (SELECT *, CASE WHEN n > 1 THEN (epoch_us(last) - epoch_us(first)) / 1000000 / (n - 1) END AS gap FROM polled LEFT JOIN found USING (place_id))
SELECT place_id, interval_s, coalesce(n, 0) AS n_deliveries, first AS first_delivery, last AS last_delivery, gap AS mean_gap_s,
       coalesce(gap > interval_s, true) AS behind
FROM gaps
"""
