"""Windowed monitors over feed streams that count every row, late or not.

A stateful streaming aggregation emits a window once the watermark passes
it and then drops rows that arrive later. These monitors must count late
rows in their own window, so each micro-batch is aggregated on its own
(``foreachBatch``) and its partial aggregates are written to a store keyed
by batch id; the result merges the partials. Partials are tiny next to the
input, a retried batch overwrites its own partials (exactly once), and no
state store grows with the stream.

Activity sessions merge the same way: sessions found within one batch and
one hour bucket are combined by an interval merge, which gives the same
sessions as sessionising all rows at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.rules import congestion_level
from fleetlake.session import check_resumable, path_exists

BATCH_COLUMN = "batch_id"


def start_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], store: str, checkpoint: str,
                   available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Run ``partial`` on every micro-batch and store its output under
    ``store/batch_id=<id>``; a replayed batch replaces its own output."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{store}/{BATCH_COLUMN}={batch_id}")

    check_resumable(stream.sparkSession, store, checkpoint)
    w = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_partials(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """All stored partials (empty when no batch has run)."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store)


# Tumbling congestion windows ------------------------------------------------

CONGESTION_PARTIAL = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("traffic_level", T.StringType()),
        T.StructField("readings", T.LongType()),
    ]
)


def congestion_partial(window: str = "5 minutes") -> Callable[[DataFrame], DataFrame]:
    """Per-batch counts of graded readings in tumbling windows."""

    def partial(batch: DataFrame) -> DataFrame:
        graded = batch.where(F.col("timestamp").isNotNull()).select(
            F.window("timestamp", window).alias("w"),
            congestion_level("currentSpeed", "freeFlowSpeed").alias("traffic_level"),
        )
        return graded.groupBy("w", "traffic_level").agg(F.count(F.lit(1)).alias("readings")).select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "traffic_level", "readings"
        )

    return partial


def merge_congestion(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "window_end", "traffic_level").agg(
        F.sum("readings").cast("long").alias("readings")
    )


# Hourly weather per condition -----------------------------------------------

WEATHER_PARTIAL = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("weatherCondition", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("temp_sum", T.DoubleType()),
        T.StructField("temp_n", T.LongType()),
        T.StructField("max_wind_speed", T.DoubleType()),
    ]
)


def weather_partial(window: str = "1 hour") -> Callable[[DataFrame], DataFrame]:
    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("timestamp").isNotNull())
        return rows.groupBy(F.window("timestamp", window).alias("w"), "weatherCondition").agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("temperature").alias("temp_sum"),
            F.count("temperature").alias("temp_n"),
            F.max("windSpeed").alias("max_wind_speed"),
        ).select(F.col("w.start").alias("window_start"), "weatherCondition", "records", "temp_sum", "temp_n",
                 "max_wind_speed")

    return partial


def merge_weather(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("window_start", "weatherCondition").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_n").alias("temp_n"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )
    return agg.select(
        "window_start",
        "weatherCondition",
        "records",
        F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("avg_temperature"),
        "max_wind_speed",
    )


# Sliding device speed windows -----------------------------------------------

SPEED_PARTIAL = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("speed_sum", T.DoubleType()),
        T.StructField("speed_n", T.LongType()),
        T.StructField("max_speed", T.DoubleType()),
    ]
)


def speed_partial(length: str = "10 minutes", every: str = "5 minutes") -> Callable[[DataFrame], DataFrame]:
    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        return rows.groupBy("deviceId", F.window("timestamp", length, every).alias("w")).agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("speed").alias("speed_sum"),
            F.count("speed").alias("speed_n"),
            F.max("speed").alias("max_speed"),
        ).select("deviceId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "records", "speed_sum", "speed_n", "max_speed")

    return partial


def merge_speed(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("deviceId", "window_start", "window_end").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("speed_n").alias("speed_n"),
        F.max("max_speed").alias("max_speed"),
    )
    return agg.select(
        "deviceId", "window_start", "window_end", "records",
        F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).alias("avg_speed"),
        "max_speed",
    )


# Activity sessions ----------------------------------------------------------

SESSION_PARTIAL = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
    ]
)


def session_partial(gap: str = "10 minutes", bucket: str = "hour") -> Callable[[DataFrame], DataFrame]:
    """Sessions within one batch and one time bucket (a ``date_trunc`` unit)
    per device. The bucket spreads a device that sends a large share of all
    rows over many tasks."""

    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
        return rows.groupBy(
            "deviceId", F.date_trunc(bucket, "timestamp").alias("_bucket"), F.session_window("timestamp", gap)
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count(F.lit(1)).alias("records"),
        ).select("deviceId", "session_start", "session_end", "records")

    return partial


def merge_sessions(partials: DataFrame, gap_s: int = 600, keys: tuple[str, ...] = ("deviceId",)) -> DataFrame:
    """Merge partial sessions of each key whose start follows the latest end
    seen so far by at most ``gap_s`` seconds."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = prev_end.isNull() | (
        F.unix_micros("session_start") - F.unix_micros(prev_end) > F.lit(gap_s * 1_000_000)
    )
    numbered = partials.withColumn("_new", starts.cast("int")).withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*keys, "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").cast("long").alias("records"),
    ).drop("_sid")
