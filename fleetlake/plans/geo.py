"""Jobs over emergency facilities and the fixes around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.geo import (
    DEFAULT_RADIUS_M,
    coverage_gaps,
    emergency_facilities,
    nearby_services,
    radius_join,
)
from fleetlake.operators.incidents import incident_records
from fleetlake.operators.nearest import nearest_place
from fleetlake.operators.zones import stays
from fleetlake.session import use_utc
from fleetlake.sources.tables import FACILITY_NODES, POSITIONS, distinct_ticks, read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    ticks = distinct_ticks(read_table(spark, folder, POSITIONS))
    return ticks, emergency_facilities(read_table(spark, folder, FACILITY_NODES))


def facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency facilities among the map nodes."""
    use_utc(spark)
    return emergency_facilities(read_table(spark, folder, FACILITY_NODES))


# The facility test, as DuckDB SQL over ``facility_nodes``.
FACILITIES_SQL = """
SELECT node_id, lat, lon, COALESCE(tags['amenity'], 'unknown') AS amenity
FROM facility_nodes
WHERE COALESCE(contains(tags['amenity'], 'hospital') OR contains(tags['amenity'], 'police')
               OR contains(tags['amenity'], 'fire_station'), FALSE)
   OR COALESCE(contains(tags['emergency'], 'yes'), FALSE)
"""

_HAVERSINE = """2 * 6371008.8 * asin(sqrt(least(1.0,
    pow(sin((radians(f.lat) - radians(t.lat)) / 2), 2)
  + cos(radians(t.lat)) * cos(radians(f.lat)) * pow(sin((radians(f.lon) - radians(t.lon)) / 2), 2))))"""

_PAIRS = f"""
WITH f AS ({FACILITIES_SQL}),
t AS (SELECT DISTINCT tick_id, journey_id, lat, lon FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL),
d AS (SELECT t.tick_id, f.node_id, f.amenity, {_HAVERSINE} AS distance_m FROM t CROSS JOIN f)
"""


def facilities_in_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Every (fix, facility) pair within 10 km."""
    ticks, fac = _inputs(spark, folder)
    return radius_join(ticks, fac, DEFAULT_RADIUS_M).select("tick_id", "node_id", "distance_m")


# Brute-force pairs, for checking the cell join.
FACILITIES_IN_RADIUS_SQL = _PAIRS + "SELECT tick_id, node_id, distance_m FROM d WHERE distance_m <= 10000"


def nearby_services_of_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Per fix with a facility within 10 km: count and sorted amenity kinds."""
    ticks, fac = _inputs(spark, folder)
    return nearby_services(ticks, fac, DEFAULT_RADIUS_M)


NEARBY_SERVICES_SQL = _PAIRS + """
SELECT tick_id, COUNT(*) AS nearby_services, list_sort(list_distinct(list(amenity))) AS service_types
FROM d WHERE distance_m <= 10000 GROUP BY tick_id
"""


def incident_records_of_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """One emergency record per distinct fix, in its published shape."""
    ticks, fac = _inputs(spark, folder)
    return incident_records(ticks, fac, DEFAULT_RADIUS_M)


_LOCATION = """CASE WHEN t.lat IS NULL OR t.lon IS NULL THEN NULL ELSE
  '(' || CAST(ROUND(CAST(CAST(t.lat AS VARCHAR) AS DECIMAL(38,12)), 6) AS DECIMAL(20,6))::VARCHAR || ', '
  || CAST(ROUND(CAST(CAST(t.lon AS VARCHAR) AS DECIMAL(38,12)), 6) AS DECIMAL(20,6))::VARCHAR || ')' END"""

INCIDENT_RECORDS_SQL = f"""
WITH f AS ({FACILITIES_SQL}),
t AS (SELECT DISTINCT tick_id, device_id, ts, lat, lon, has_incident, incident_type, incident_status,
             severity, response_min FROM positions),
d AS (SELECT t.tick_id, f.amenity, {_HAVERSINE} AS distance_m
      FROM t CROSS JOIN f WHERE t.has_incident AND t.lat IS NOT NULL AND t.lon IS NOT NULL),
n AS (SELECT tick_id, COUNT(*) AS c, list_sort(list_distinct(list(amenity))) AS kinds
      FROM d WHERE distance_m <= 10000 GROUP BY tick_id),
h AS (SELECT t.*, n.c, n.kinds, sha256('incident:' || t.tick_id) AS digest, {_LOCATION} AS loc
      FROM t LEFT JOIN n ON n.tick_id = t.tick_id)
SELECT tick_id AS id, device_id AS "deviceId", ts AS "timestamp", loc AS location, has_incident AS "hasIncident",
       CASE WHEN has_incident THEN substr(digest, 1, 8) || '-' || substr(digest, 9, 4) || '-' || substr(digest, 13, 4)
            || '-' || substr(digest, 17, 4) || '-' || substr(digest, 21, 12) END AS "incidentId",
       CASE WHEN has_incident THEN incident_type ELSE 'None' END AS type,
       CASE WHEN has_incident THEN incident_status ELSE 'None' END AS status,
       CASE WHEN has_incident THEN incident_type || ' incident reported near ' || loc
            ELSE 'No incidents reported' END AS description,
       CASE WHEN has_incident AND c IS NOT NULL THEN CAST(c AS INTEGER) END AS "nearbyServices",
       CASE WHEN has_incident AND c IS NOT NULL THEN kinds END AS "serviceTypes",
       CASE WHEN has_incident AND c IS NULL THEN severity END AS severity,
       CASE WHEN has_incident AND c IS NULL THEN response_min END AS "responseTime"
FROM h
"""


def nearest_facility(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest facility to every fix with a position, at any distance. The
    search groups by tick id, so resent fixes need no separate dedupe."""
    use_utc(spark)
    fixes = read_table(spark, folder, POSITIONS)
    fac = emergency_facilities(read_table(spark, folder, FACILITY_NODES))
    return nearest_place(fixes, fac).select("tick_id", "node_id", "distance_m")


NEAREST_FACILITY_SQL = _PAIRS + """
SELECT tick_id, arg_min(node_id, (distance_m, node_id)) AS node_id, MIN(distance_m) AS distance_m
FROM d GROUP BY tick_id
"""


def zone_stays(spark: SparkSession, folder: str, zones: DataFrame) -> DataFrame:
    """When each vehicle entered and left each of ``zones`` (polygons, see
    ``operators.zones``), as tolls and low-emission zones need."""
    use_utc(spark)
    located = read_table(spark, folder, POSITIONS).where("ts is not null and lat is not null and lon is not null")
    return stays(distinct_ticks(located), zones)


def facility_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes with no facility within 10 km."""
    ticks, fac = _inputs(spark, folder)
    return coverage_gaps(ticks.select("tick_id", "journey_id", "lat", "lon"), fac, DEFAULT_RADIUS_M).select(
        "tick_id", "journey_id", "lat", "lon"
    )


FACILITY_COVERAGE_GAPS_SQL = _PAIRS + """
SELECT tick_id, journey_id, lat, lon FROM t
WHERE tick_id NOT IN (SELECT tick_id FROM d WHERE distance_m <= 10000)
"""


def incident_response_by_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and their mean response time by the number of facilities
    within 10 km, to relate cover to response."""
    ticks, fac = _inputs(spark, folder)
    incidents = ticks.where("has_incident and lat is not null and lon is not null").select("tick_id", "lat", "lon", "response_min")
    near = nearby_services(incidents, fac, DEFAULT_RADIUS_M).select("tick_id", "nearby_services")
    covered = incidents.join(near, "tick_id", "left")
    return covered.groupBy(F.coalesce("nearby_services", F.lit(0)).alias("facilities")).agg(
        F.count("*").alias("incidents"), F.avg("response_min").alias("avg_response_min")
    )


INCIDENT_RESPONSE_BY_COVER_SQL = _PAIRS + """,
i AS (SELECT DISTINCT tick_id, response_min FROM positions WHERE has_incident AND lat IS NOT NULL AND lon IS NOT NULL),
c AS (SELECT tick_id, COUNT(*) AS n FROM d WHERE distance_m <= 10000 GROUP BY 1)
SELECT COALESCE(n, 0) AS facilities, COUNT(*) AS incidents, AVG(response_min) AS avg_response_min
FROM i LEFT JOIN c ON c.tick_id = i.tick_id GROUP BY 1
"""
