"""Comparing a Spark result with a reference result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "feed_messages", "send_log", "vehicle_readings", "gps_readings", "camera_snapshots", "weather_readings",
    "incident_reports", "observations", "journeys", "journey_steps",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64").item()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalise(df: pd.DataFrame, columns: list[str], digits: int = 17) -> list:
    """Rows as sorted tuples of comparable values (floats kept to ``digits`` significant digits)."""
    rows = [tuple(_norm(v, digits) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _coarse(v):
    if isinstance(v, float):
        return ("f", float(f"{v:.5g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    if v is None:
        return ("", 0)
    return (type(v).__name__, v)


def _sort_key(row):
    return tuple(_coarse(v) for v in row)


def _close(a, b, error: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=error, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, error) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=False) for r in sdf.collect()], columns=sdf.columns)


def diff(left: list, right: list, limit: int = 5) -> str:
    left, right = Counter(left), Counter(right)
    a, b = left - right, right - left
    out = [f"only in spark: {sum(a.values())}, only in reference: {sum(b.values())}"]
    out += [f"  spark: {r}" for r in list(a)[:limit]]
    out += [f"  ref:   {r}" for r in list(b)[:limit]]
    return "\n".join(out)
