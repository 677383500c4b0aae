"""Current-state tables of devices and incidents, kept up to date by merging new rows into them.

The state of a key is a summary that can be merged in any order, so batches may
come late, overlap or repeat, and the table comes out the same.  Every merge
rewrites only the buckets of the keys that it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.operators.feeds import FEEDS
from roadlake.operators.incidents import STATE_SCHEMA, canonical_reports, merge_summaries, summaries
from roadlake.operators.reports import device_latest_state
from roadlake.sources.id_ledger import IdLedger
from roadlake.sources.keyed_table import KeyedTable


def device_table(root: str) -> KeyedTable:
    """Each vehicle's latest reading, by (timestamp, id)."""
    return KeyedTable(f"{root}/devices", "deviceId", FEEDS["vehicle"].typed)


def merge_readings(readings: DataFrame, root: str, number: int | None = None) -> None:
    """Merge a batch of vehicle readings into the device table at ``root``."""
    device_table(root).merge(readings, device_latest_state, number)


def incident_table(root: str) -> KeyedTable:
    """Each incident's summary; ``operators.incidents.incident_latest_status`` gives its current rows."""
    return KeyedTable(f"{root}/incidents", "incidentId", STATE_SCHEMA)


def merge_reports(reports: DataFrame, root: str, number: int | None = None) -> None:
    """Merge a batch of incident reports into the incident table at ``root``; a report that came before counts once."""
    table, ledger = incident_table(root), IdLedger(f"{root}/reports")
    number = table.next_number(reports.sparkSession) if number is None else number
    fresh = ledger.unseen(canonical_reports(reports).filter(F.col("incidentId").isNotNull()), number)
    # The ledger goes first: if the merge then fails, a new attempt at the same number finds the same reports fresh.
    ledger.record(fresh, number)
    table.merge(summaries(fresh), merge_summaries, number)

