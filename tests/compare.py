"""Row-multiset comparison of Spark results with DuckDB SQL over the tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["feed_messages", "positions", "journeys", "journey_steps", "weather_responses", "traffic_responses",
          "facility_nodes", "vehicle_specs"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return _norm(v.item(), digits)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def sql_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    """Rows of a DuckDB query, with Python types kept (dates stay dates)."""
    out = [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, digits: int = 6) -> list[tuple]:
    return rows(pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns), digits)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a, only_b = list((ca - cb).elements()), list((cb - ca).elements())
    return f"spark-only {len(only_a)}: {only_a[:limit]}\nsql-only {len(only_b)}: {only_b[:limit]}"
