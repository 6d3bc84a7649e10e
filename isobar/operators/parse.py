"""Parse broker record bodies against the declared payload schema, once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.schemas import RECORD_ID, payload_schema

MALFORMED = "malformed_json"
OK = "ok"


STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END = "_end"


def parsed_body(body: Column, schema: T.StructType) -> Column:
    """The body parsed as the first of two array elements, the second holding a hash of the body.

    An array is parsed as a whole or not at all, so text behind the body, a
    second object or a cut-off end gives no array of this shape, and no body can
    end the array itself, as it would have to contain its own hash. A field
    of the wrong shape is NULL and its siblings keep their values.
    """
    closed = F.concat(F.lit("["), body, F.lit(f', {{"{END}":'), F.xxhash64(body).cast("string"), F.lit("}]"))
    return F.from_json(closed, T.ArrayType(T.StructType([*schema.fields, T.StructField(END, T.LongType())])), STRICT)


def _lost(array: Column, body: Column, name: str) -> Column:
    """An array that is NULL although the body may hold one, perhaps under an escaped name."""
    return array.isNull() & (body.contains(f'"{name}"') | body.contains("\\u"))


def lost_elements(p: Column, body: Column) -> Column:
    """Whether an array of the parsed body ``p`` may be NULL because of a single element that is no object."""
    weather = F.coalesce(F.exists(p.hourly, lambda h: h.weather.isNull()), F.lit(False)) | (p.current.isNotNull() & p.current.weather.isNull())
    return _lost(p.hourly, body, "hourly") | _lost(p.minutely, body, "minutely") | weather


def _objects(values: Column, schema: T.StructType) -> Column:
    """Elements of an array of VARIANT, each parsed on its own; NULL where one is no object."""

    def parsed(value: Column) -> Column:
        text = F.to_json(value)
        found = F.when(text.startswith("{"), F.from_json(text, schema, STRICT))
        return _with_weather(found, value, schema)

    return F.transform(values, parsed)


def _with_weather(found: Column, value: Column, schema: T.StructType) -> Column:
    if "weather" not in schema.names:
        return found
    weather = _objects(F.try_variant_get(value, "$.weather", "array<variant>"), schema["weather"].dataType.elementType)
    return F.when(found.isNotNull(), found.withField("weather", weather))


def element_by_element(p: Column, body: Column, schema: T.StructType) -> Column:
    """``p`` with the elements of its arrays read one by one, so that each fails alone."""
    value = F.parse_json(body)
    for name in ("hourly", "minutely"):
        if name in schema.names:
            p = p.withField(name, _objects(F.try_variant_get(value, f"$.{name}", "array<variant>"), schema[name].dataType.elementType))
    current = F.try_variant_get(value, "$.current", "variant")
    return p.withField("current", _with_weather(p.current, current, schema["current"].dataType))


def parse_records(messages: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """One row per delivered record with its parse status and parsed body ``p``.

    Output columns: topic, partition, offset, received (broker timestamp),
    key, status, p. ``status`` is ``malformed_json`` when the value is NULL,
    is not valid JSON or is not a JSON object at its top level, else ``ok``;
    ``p`` is NULL for malformed records. A field whose value has the wrong
    shape is NULL inside ``p`` while its siblings keep their values; an array
    element that is no object is NULL while its neighbours keep theirs.

    The parse sits inside ``explode_outer(array(...))``. Catalyst does not
    push filters below a generator, so later predicates on parsed fields
    (key checks, unnest filters) cannot copy ``from_json`` into themselves:
    each body is parsed exactly once however the result is used. Only a body
    that lost an array to one of its elements is read again, element by element.
    Verbatim copies of one record are not removed here; callers remove them
    on the compact projected rows, which is far cheaper than shuffling bodies.
    """
    schema = schema or payload_schema()
    body = F.col("_body")
    staged = messages.select(
        *RECORD_ID, F.col("timestamp").alias("received"), "key", F.col("value").cast("string").alias("_body")
    ).withColumn("_parsed", F.explode_outer(F.array(parsed_body(body, schema))))
    parsed = F.col("_parsed")
    p = F.get(parsed, 0)
    ok = (F.size(parsed) == 2) & p.isNotNull() & (F.get(parsed, 1)[END] == F.xxhash64(body))
    found = staged.select(*RECORD_ID, "received", "key", "_body", F.when(ok, p.dropFields(END)).alias("_p"))
    p = F.col("_p")
    whole = F.when(lost_elements(p, body), element_by_element(p, body, schema)).otherwise(p)
    return found.select(*RECORD_ID, "received", "key", F.explode_outer(F.array(whole)).alias("p")).select(
        *RECORD_ID, "received", "key", F.when(F.col("p").isNotNull(), F.lit(OK)).otherwise(F.lit(MALFORMED)).alias("status"), "p"
    )


def payload_summary(records: DataFrame) -> DataFrame:
    """Coordinates, observation time and array sizes of each parsed record."""
    p = F.col("p")
    return records.select(
        *RECORD_ID,
        "status",
        p.lat.cast("double").alias("lat"),
        p.lon.cast("double").alias("lon"),
        p.current.dt.alias("current_dt"),
        F.size(p.hourly).alias("n_hourly"),
        F.size(p.minutely).alias("n_minutely"),
    )
