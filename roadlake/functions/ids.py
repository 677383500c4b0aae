"""Deterministic record identifiers.

A random UUID per record changes when a task is retried or a job rerun, which
turns a retry into a duplicate.  Deriving the id from a namespace and a unique
key gives the same id on every attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_id(namespace: str, key: Column) -> Column:
    """Lower-case hex MD5 of ``'<namespace>:<key as text>'``."""
    return F.md5(F.concat(F.lit(namespace + ":"), key.cast("string")))
