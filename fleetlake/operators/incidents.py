"""Emergency records shaped from the incident flag and facilities nearby.

Three published shapes:

* incident with facilities nearby: ``nearbyServices`` and ``serviceTypes``;
* incident with none nearby: ``severity`` and ``responseTime``;
* no incident: ``incidentId`` null, ``type`` and ``status`` the text ``None``
  and the description ``No incidents reported``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.rules import position_text
from fleetlake.operators.geo import DEFAULT_RADIUS_M, nearby_services

NO_INCIDENT = "None"
NO_INCIDENT_TEXT = "No incidents reported"
INCIDENT_TEXT = " incident reported near "


def incident_id(tick_id) -> F.Column:
    """A stable incident id derived from the tick id, so that a retried
    task or a re-run gives the same id (UUID layout of a SHA-256 digest)."""
    h = F.sha2(F.concat(F.lit("incident:"), tick_id), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def with_nearby_services(ticks: DataFrame, facilities: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Ticks with ``nearby_services`` and ``service_types`` of the facilities
    within the radius, searched for incident ticks only (null otherwise or
    when none is near). Skips the radius join for the large majority of
    ticks."""
    incidents = ticks.where(F.col("has_incident")).select("tick_id", "lat", "lon")
    return ticks.join(nearby_services(incidents, facilities, radius_m), "tick_id", "left")


def incident_fields() -> dict[str, Column]:
    """The emergency record's fields over a tick row with nearby services."""
    inc = F.coalesce(F.col("has_incident"), F.lit(False))
    has_near = F.col("nearby_services").isNotNull()
    loc = position_text("lat", "lon", "location")
    return {
        "id": F.col("tick_id"),
        "deviceId": F.col("device_id"),
        "timestamp": F.col("ts"),
        "location": loc,
        "hasIncident": F.col("has_incident"),
        "incidentId": F.when(inc, incident_id(F.col("tick_id"))),
        "type": F.when(inc, F.col("incident_type")).otherwise(F.lit(NO_INCIDENT)),
        "status": F.when(inc, F.col("incident_status")).otherwise(F.lit(NO_INCIDENT)),
        "description": F.when(inc, F.concat(F.col("incident_type"), F.lit(INCIDENT_TEXT), loc)).otherwise(F.lit(NO_INCIDENT_TEXT)),
        "nearbyServices": F.when(inc & has_near, F.col("nearby_services").cast("int")),
        "serviceTypes": F.when(inc & has_near, F.col("service_types")),
        "severity": F.when(inc & ~has_near, F.col("severity")),
        "responseTime": F.when(inc & ~has_near, F.col("response_min")),
    }


def incident_records(ticks: DataFrame, facilities: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """One emergency record per tick.

    ``ticks`` carries ``tick_id, device_id, ts, lat, lon, has_incident,
    incident_type, incident_status, severity, response_min``.
    """
    return with_nearby_services(ticks, facilities, radius_m).select(*[c.alias(n) for n, c in incident_fields().items()])
