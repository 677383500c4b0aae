"""Canonical spelling of the enumerated text fields.

Older firmware sends ``type``, ``status`` and ``weatherCondition`` in varying
case and with surrounding spaces.  Canonicalising trims the text and, when it
matches a known value ignoring case, spells it the known way; other text is
kept trimmed and NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known values of the enumerated feed fields, in their canonical spelling.
INCIDENT_TYPES = ["Accident", "Fire", "Medical", "None"]
INCIDENT_STATUSES = ["Active", "Resolved"]
WEATHER_CONDITIONS = ["Sunny", "Cloudy", "Rain", "Snow"]


def canonical(c: Column, values: list[str]) -> Column:
    trimmed = F.trim(c)
    lowered = F.lower(trimmed)
    expr = None
    for v in values:
        test = lowered == F.lit(v.lower())
        expr = F.when(test, F.lit(v)) if expr is None else expr.when(test, F.lit(v))
    return expr.otherwise(trimmed)


def incident_type(c: Column) -> Column:
    return canonical(c, INCIDENT_TYPES)


def incident_status(c: Column) -> Column:
    return canonical(c, INCIDENT_STATUSES)


def weather_condition(c: Column) -> Column:
    return canonical(c, WEATHER_CONDITIONS)


def capitalised(c: Column) -> Column:
    """Trimmed, first letter upper case and the rest lower case."""
    t = F.trim(c)
    return F.concat(F.upper(F.left(t, F.lit(1))), F.lower(F.substr(t, F.lit(2))))


def is_real_incident(type_col: Column) -> Column:
    """An incident type other than NULL and the text ``None`` (any case, spaces)."""
    return type_col.isNotNull() & (F.lower(F.trim(type_col)) != F.lit("none"))
