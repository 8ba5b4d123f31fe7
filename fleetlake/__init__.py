"""fleetlake: vehicle and roadside telemetry on Spark.

Five feeds (vehicle, GPS, traffic camera, weather, emergency) are decoded
against fixed schemas and appended to a checkpointed Parquet lake with
Structured Streaming. DataFrame operators grade congestion, attach weather
and traffic observations, find emergency facilities within a radius, shape
incident records and rebuild trips.

Layout:

* ``functions`` - Column-level building blocks (decoding, rules, geometry).
* ``operators`` - DataFrame-to-DataFrame operators over tables.
* ``sources``   - Table loading, message sources and the lake layout.
* ``streaming`` - Streaming ingestion, windowed monitors and upserts.
* ``plans``     - Named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
