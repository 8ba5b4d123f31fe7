"""Landed lookup replies: validation, extraction and the winning reply.

Weather and traffic lookups are landed as ``(id, status, body, fetched_at)``
rows, where ``id`` is the GPS fix's tick id. A reply counts only when it is
valid; any failure discards the whole reply, never single fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.codec import with_decoded
from fleetlake.functions.rules import congestion_level

# Visibility in metres when a weather reply does not report it.
DEFAULT_VISIBILITY = 10000
HTTP_OK = 200

WEATHER_BODY = T.StructType(
    [
        T.StructField("main", T.StructType([
            T.StructField("temp", T.DoubleType()),
            T.StructField("humidity", T.IntegerType()),
            T.StructField("pressure", T.IntegerType()),
        ])),
        # Only the first element counts, so later ones may have any shape.
        T.StructField("weather", T.VariantType()),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField("visibility", T.IntegerType()),
    ]
)

TRAFFIC_BODY = T.StructType(
    [
        T.StructField("flowSegmentData", T.StructType([
            T.StructField("currentSpeed", T.DoubleType()),
            T.StructField("freeFlowSpeed", T.DoubleType()),
            T.StructField("confidence", T.DoubleType()),
            T.StructField("roadClosure", T.BooleanType()),
        ])),
    ]
)


def extract_weather(responses: DataFrame) -> DataFrame:
    """Valid weather replies with their measures, one row per valid input row.

    Valid: status 200 and a JSON object body whose ``main.temp`` (number),
    ``main.humidity`` and ``main.pressure`` (integers) and ``wind.speed``
    (number) are present and non-null, and whose ``weather`` list is
    non-empty with a non-null ``main`` in its first element. Visibility
    defaults to 10000 when absent or not an integer.
    """
    ok = responses.where(F.col("status") == HTTP_OK).select("id", "fetched_at", "body")
    parsed = with_decoded(ok, "b", F.col("body"), WEATHER_BODY)
    condition = F.try_variant_get("b.weather", "$[0].main", "string")
    is_text = F.schema_of_variant(F.try_variant_get("b.weather", "$[0].main", "variant")) == "STRING"
    out = parsed.select(
        "id",
        "fetched_at",
        "body",
        F.col("b.main.temp").alias("temperature"),
        F.when(is_text, condition).alias("weather_condition"),
        F.col("b.main.humidity").alias("humidity"),
        F.col("b.main.pressure").alias("pressure"),
        F.col("b.wind.speed").alias("wind_speed"),
        F.coalesce(F.col("b.visibility"), F.lit(DEFAULT_VISIBILITY)).alias("visibility"),
    )
    return out.where(
        F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
        & F.col("pressure").isNotNull()
        & F.col("wind_speed").isNotNull()
        & F.col("weather_condition").isNotNull()
    )


def traffic_flow(responses: DataFrame) -> DataFrame:
    """Status-200 traffic replies whose body holds a ``flowSegmentData``
    object, with its speeds (null when absent or not numbers)."""
    ok = responses.where(F.col("status") == HTTP_OK).select("id", "fetched_at", "body")
    parsed = with_decoded(ok, "b", F.col("body"), TRAFFIC_BODY).withColumn("f", F.col("b.flowSegmentData"))
    return parsed.where(F.col("f").isNotNull()).select(
        "id",
        "fetched_at",
        "body",
        F.col("f.currentSpeed").alias("current_speed"),
        F.col("f.freeFlowSpeed").alias("free_flow_speed"),
        F.col("f.confidence").alias("confidence"),
        F.coalesce(F.col("f.roadClosure"), F.lit(False)).alias("road_closure"),
    )


def extract_traffic(responses: DataFrame) -> DataFrame:
    """Valid traffic replies: status 200 and non-null numeric current speed,
    free-flow speed and confidence. A missing closure flag means no closure."""
    return traffic_flow(responses).where(
        F.col("current_speed").isNotNull() & F.col("free_flow_speed").isNotNull() & F.col("confidence").isNotNull()
    )


def graded_flow(responses: DataFrame) -> DataFrame:
    """Every status-200 flow reply graded by congestion (null when a speed is
    missing); closure plays no part."""
    f = traffic_flow(responses)
    return f.select("id", "fetched_at", "current_speed", "free_flow_speed",
                    congestion_level("current_speed", "free_flow_speed").alias("traffic_level"))


def latest_valid(extracted: DataFrame, measures: list[str]) -> DataFrame:
    """The winning reply per id: latest ``fetched_at``, then greatest body.

    Uses a ``max`` over a struct, which Spark pre-aggregates map-side, so
    many retries of one tick never gather in one task before the shuffle.
    """
    best = F.max(F.struct("fetched_at", "body", *measures)).alias("w")
    return extracted.groupBy("id").agg(best).select("id", *[F.col(f"w.{m}").alias(m) for m in measures])


WEATHER_MEASURES = ["temperature", "weather_condition", "humidity", "pressure", "wind_speed", "visibility"]
TRAFFIC_MEASURES = ["current_speed", "free_flow_speed", "confidence", "road_closure"]


def best_weather(responses: DataFrame) -> DataFrame:
    return latest_valid(extract_weather(responses), WEATHER_MEASURES)


def best_traffic(responses: DataFrame) -> DataFrame:
    return latest_valid(extract_traffic(responses), TRAFFIC_MEASURES)
