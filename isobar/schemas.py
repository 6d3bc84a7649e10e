"""Declared payload schema and the layouts of the stored series tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Record layout of a message broker topic (the Kafka source schema).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Identity of one broker record; verbatim copies share it.
RECORD_ID = ["topic", "partition", "offset"]
# Arrival order of records: broker time, then partition, then offset.
ARRIVAL = ["timestamp", "partition", "offset"]


def _weather_array(num: T.DataType) -> T.ArrayType:
    return T.ArrayType(
        T.StructType(
            [
                T.StructField("id", num),
                T.StructField("main", T.VariantType()),
                T.StructField("description", T.VariantType()),
            ]
        )
    )


def payload_schema(
    numeric: str = "double", float_fields: tuple[str, ...] = (), any_fields: tuple[str, ...] = ()
) -> T.StructType:
    """The declared body schema; undeclared fields are ignored when parsing.

    ``numeric`` picks the type of every measure ("double" or "float").
    ``float_fields`` names dotted paths read as 32-bit floats while the rest
    stay double, e.g. ``("lat", "lon", "current.temp", "current.humidity")``
    reproduces a deployment that parsed those fields in single precision.
    ``any_fields`` names paths kept as VARIANT, whatever their JSON value is.
    """

    def num(path: str) -> T.DataType:
        if path in any_fields:
            return T.VariantType()
        if numeric == "float" or path in float_fields:
            return T.FloatType()
        return T.DoubleType()

    current = T.StructType(
        [T.StructField("dt", T.LongType())]
        + [T.StructField(f, num(f"current.{f}")) for f in ("temp", "humidity", "feels_like", "clouds", "uvi")]
        + [T.StructField("weather", _weather_array(num("current.weather.id")))]
    )
    hourly_measures = ("temp", "feels_like", "wind_speed", "wind_gust", "clouds", "uvi", "humidity", "pop", "rain", "snow")
    hourly = T.StructType(
        [T.StructField("dt", T.LongType())]
        + [T.StructField(f, num(f"hourly.{f}")) for f in hourly_measures]
        + [T.StructField("weather", _weather_array(num("hourly.weather.id")))]
    )
    minutely = T.StructType(
        [T.StructField("dt", T.LongType()), T.StructField("precipitation", num("minutely.precipitation"))]
    )
    return T.StructType(
        [
            T.StructField("lat", num("lat")),
            T.StructField("lon", num("lon")),
            T.StructField("current", current),
            T.StructField("hourly", T.ArrayType(hourly)),
            T.StructField("minutely", T.ArrayType(minutely)),
        ]
    )


# Declared leaf and container kinds, used to audit payload shapes.
# "number" fields accept any JSON number; "string", "object" and "array" are exact.
DECLARED_SHAPES = {
    "lat": "number",
    "lon": "number",
    "current": "object",
    "current.dt": "number",
    "current.temp": "number",
    "current.humidity": "number",
    "current.feels_like": "number",
    "current.clouds": "number",
    "current.uvi": "number",
    "current.weather": "array",
    "hourly": "array",
    "hourly.dt": "number",
    "hourly.temp": "number",
    "hourly.feels_like": "number",
    "hourly.wind_speed": "number",
    "hourly.wind_gust": "number",
    "hourly.clouds": "number",
    "hourly.uvi": "number",
    "hourly.humidity": "number",
    "hourly.pop": "number",
    "hourly.rain": "number",
    "hourly.snow": "number",
    "hourly.weather": "array",
    "minutely": "array",
    "minutely.dt": "number",
    "minutely.precipitation": "number",
}
WEATHER_ELEMENT_SHAPES = {"id": "number", "main": "string", "description": "string"}


@dataclass(frozen=True)
class SeriesSpec:
    """A keyed series table: its name, value columns and column types."""

    name: str
    values: tuple[str, ...]
    strings: tuple[str, ...] = ("description",)

    key: tuple[str, ...] = ("lat", "lon", "timestamp")

    @property
    def columns(self) -> list[str]:
        return list(self.key) + list(self.values)

    def struct(self) -> T.StructType:
        fields = [
            T.StructField("lat", T.DoubleType(), False),
            T.StructField("lon", T.DoubleType(), False),
            T.StructField("timestamp", T.TimestampNTZType(), False),
        ]
        for v in self.values:
            fields.append(T.StructField(v, T.StringType() if v in self.strings else T.DoubleType()))
        return T.StructType(fields)


# Stored column order of the three series tables.
CURRENT = SeriesSpec("current", ("temp", "humidity", "description"))
HOURLY = SeriesSpec(
    "hourly",
    ("temp", "feels_like", "wind_speed", "wind_gust", "clouds", "uvi", "rain", "snow", "pop", "humidity", "description"),
)
MINUTE = SeriesSpec("minute", ("precipitation",), strings=())

SERIES = {"current": CURRENT, "hourly": HOURLY, "minute": MINUTE}

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)
