"""Feed schemas and JSON decoding and encoding of messages.

A message carries a key (the record id) and a UTF-8 JSON value. Decoding is
permissive and never drops a row: unknown fields are ignored, names are
case-sensitive, a field of the wrong type becomes null while its siblings
survive, and a null, empty, non-object or malformed value gives all nulls.
Event times are ISO text (optional fraction and zone offset, no zone meaning
UTC) or a number of epoch seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five topics, one per feed.
VEHICLE = "vehicle_data"
GPS = "gps_data"
TRAFFIC = "traffic_data"
WEATHER = "weather_data"
EMERGENCY = "emergency_data"
FEED_TOPICS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)

STORED = "stored"
FULL = "full"

# Raw message layout, as a topic source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

_S, _D, _I, _TS, _B = T.StringType(), T.DoubleType(), T.IntegerType(), T.TimestampType(), T.BooleanType()

# Stored columns of each feed, in lake order, then the published fields that
# the stored profile drops and the full profile appends.
_FEED_FIELDS = {
    VEHICLE: (
        [("id", _S), ("deviceId", _S), ("timestamp", _TS), ("location", _S), ("speed", _D),
         ("direction", _S), ("make", _S), ("model", _S), ("year", _I), ("fuelType", _S)],
        [("fuelLevel", _D), ("engineStatus", _S), ("odometer", _I)],
    ),
    GPS: (
        [("id", _S), ("deviceId", _S), ("timestamp", _TS), ("speed", _D), ("direction", _S),
         ("vehicleType", _S)],
        [("coordinates", _S)],
    ),
    TRAFFIC: (
        [("id", _S), ("deviceId", _S), ("cameraId", _S), ("location", _S), ("timestamp", _TS),
         ("snapshot", _S)],
        [("trafficLevel", _S), ("currentSpeed", _D), ("freeFlowSpeed", _D), ("confidence", _D),
         ("roadClosure", _B)],
    ),
    WEATHER: (
        [("id", _S), ("deviceId", _S), ("timestamp", _TS), ("location", _S), ("temperature", _D),
         ("weatherCondition", _S), ("precipitation", _D), ("windSpeed", _D), ("humidity", _I),
         ("airQualityIndex", _D)],
        [("pressure", _I), ("visibility", _I)],
    ),
    EMERGENCY: (
        [("id", _S), ("deviceId", _S), ("incidentId", _S), ("type", _S), ("timestamp", _TS),
         ("location", _S), ("status", _S), ("description", _S)],
        [("hasIncident", _B), ("nearbyServices", _I), ("serviceTypes", T.ArrayType(_S)),
         ("severity", _S), ("responseTime", _I)],
    ),
}

# Fields every record carries, and the key that links the five feeds of a tick.
COMMON_SCHEMA = T.StructType(
    [T.StructField("id", _S), T.StructField("deviceId", _S), T.StructField("timestamp", _TS)]
)

# Only standard JSON: no single quotes, no NaN or Infinity.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A full ISO date and time, with an optional fraction and zone.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_ISO_ZONE = r"(Z|:\d{2}.*[+-]\d{2}(:?\d{2})?)$"


def feed_schema(topic: str, profile: str = STORED) -> T.StructType:
    """Schema of a feed in the ``stored`` or ``full`` profile."""
    stored, dropped = _FEED_FIELDS[topic]
    if profile == STORED:
        fields = stored
    elif profile == FULL:
        fields = stored + dropped
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return T.StructType([T.StructField(n, t) for n, t in fields])


def payload_text(value: Column | str = "value") -> Column:
    """The message value read as UTF-8 text."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Parse the text of exactly one JSON object into a struct (see module
    docs); anything before or after the object makes it malformed."""
    times = {f.name for f in schema.fields if f.dataType == _TS}
    raw = T.StructType([T.StructField(f.name, T.VariantType() if f.name in times else f.dataType) for f in schema.fields])

    def typed(record: Column) -> Column:
        if not times:
            return record
        return F.struct(*((_time(record[f.name]) if f.name in times else record[f.name]).alias(f.name) for f in schema.fields))

    return _only_element(text, raw, typed)


def _only_element(text: Column, element: T.DataType, typed: Callable[[Column], Column]) -> Column:
    """The text parsed as the one element of a list. It is parsed once,
    however often ``typed`` refers to the element."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(element), _JSON_OPTIONS)
    # The parser stops where the list ends, so a text with a bracket after its
    # object could end the list early. An element put behind would then be missing.
    followed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(T.MapType(_S, _S)), _JSON_OPTIONS)
    whole = text.rlike(r"\}\s*$") & (~text.rlike(r"\}\s*\]") | (F.size(followed) == 2))
    return F.get(F.transform(F.array(parsed), lambda found: F.when((F.size(found) == 1) & whole, typed(F.get(found, F.lit(0))))), F.lit(0))


def _time(value: Column) -> Column:
    """An instant from full ISO text, UTC without a zone, or from a number of
    epoch seconds; null for anything else."""
    text = F.try_variant_get(value, "$", "string")
    zoned = F.when(text.rlike(_ISO_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    seconds = F.try_variant_get(value, "$", "decimal(20,6)")
    kind = F.schema_of_variant(value)
    return F.when(kind == "STRING", F.when(text.rlike(_ISO_TIME), zoned.try_cast("timestamp"))).when(
        kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.timestamp_micros((seconds * 1_000_000).cast("long"))
    )


def with_decoded(df: DataFrame, name: str, text: Column, schema: T.StructType) -> DataFrame:
    """``df`` with the parsed struct of ``text`` added as column ``name``.

    The struct is produced by a one-row generator, so the optimizer cannot
    copy the parse into every filter that later tests one of its fields:
    each value is parsed exactly once.
    """
    return df.select("*", F.inline(F.array(F.struct(decode_json(text, schema).alias(name)))))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object; false for null, empty, arrays,
    scalars, truncated or malformed text. ``{}`` is an object."""
    return F.coalesce(_only_element(text, T.MapType(_S, _S), lambda found: found.isNotNull()), F.lit(False))


def flatten(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns, next to
    the other columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def decode_feed(messages: DataFrame, topic: str, profile: str = STORED, keep: dict[str, str] | None = None) -> DataFrame:
    """Decode message values of one feed into its typed columns.

    ``keep`` maps message columns to output names (for example
    ``{"timestamp": "broker_ts"}``) to carry next to the record. Decoding
    never drops a row.
    """
    schema = feed_schema(topic, profile)
    keep = keep or {}
    carried = [F.col(c).alias(f"_msg_{c}") for c in keep]
    out = with_decoded(messages.select(*carried, "value"), "_record", payload_text("value"), schema)
    cols = [F.col("_record").getField(f.name).alias(f.name) for f in schema.fields]
    return out.select(*[F.col(f"_msg_{c}").alias(name) for c, name in keep.items()], *cols)


def decode_fields(value: Column, schema: T.StructType) -> Column:
    """Decode only the fields of ``schema`` from a binary message value."""
    return decode_json(payload_text(value), schema)


def event_time(value: Column | str = "value") -> Column:
    """The record's ``timestamp`` field decoded from a message value."""
    schema = T.StructType([T.StructField("timestamp", _TS)])
    v = F.col(value) if isinstance(value, str) else value
    return decode_fields(v, schema).getField("timestamp")


def iso_text(ts: Column) -> Column:
    """Local ISO-8601 text of a UTC instant: six fractional digits, or none
    when the microseconds are zero, and no zone suffix (as Python's
    ``isoformat`` writes a naive time). Needs a UTC session."""
    return F.regexp_replace(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.000000$", "")


def encode_record(fields: list[Column]) -> Column:
    """JSON text of a record; null fields are omitted and timestamps keep
    their microseconds (naive UTC text)."""
    options = {"ignoreNullFields": "true", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.to_json(F.struct(*fields), options)


def encode_messages(records: DataFrame, topic: Column | str, key: str = "id", value: str = "value") -> DataFrame:
    """Keyed messages ``(topic, key, value)`` from rows holding a record id
    and the record's JSON text. Key and value are UTF-8 bytes; ``topic`` is a
    topic name or a Column that routes each row."""
    t = topic if isinstance(topic, Column) else F.lit(topic)
    return records.select(
        t.alias("topic"),
        F.encode(F.col(key), "UTF-8").alias("key"),
        F.encode(F.col(value), "UTF-8").alias("value"),
    )
