"""State tables of devices and incidents: batches in any order, with replays, give the same table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import compare
from roadlake.functions.time import utc_date
from roadlake.operators import incidents as inc
from roadlake.operators.state_tables import incident_table, merge_reports
from roadlake.plans import streams
from roadlake.session import new_run_folder
from roadlake.sources.id_ledger import IdLedger
from roadlake.sources.tables import read_feed


def test_a_merge_that_failed_half_way_can_be_repeated(spark, sf001, monkeypatch):
    reports, root = read_feed(spark, sf001, "emergency"), new_run_folder(spark, "test-incidents")
    first = utc_date(F.col("timestamp")) < F.lit("2026-03-05")
    merge_reports(reports.filter(first), root, 0)
    with monkeypatch.context() as broken, pytest.raises(RuntimeError, match="made up"):
        def fail(*_):
            raise RuntimeError("made up for the test")
        broken.setattr("roadlake.sources.keyed_table.KeyedTable.merge", fail)
        merge_reports(reports, root, 1)
    merge_reports(reports, root, 1)
    merge_reports(reports, root, 1)
    found = sorted(map(tuple, inc.incident_latest_status(incident_table(root).read(spark)).collect()), key=repr)
    assert found == sorted(map(tuple, inc.incident_latest_status(inc.incident_state(reports)).collect()), key=repr)


def test_copies_months_apart_are_known(spark):
    ledger = IdLedger(new_run_folder(spark, "test-ledger"))

    def records(*rows):
        return spark.createDataFrame([(i, dt.datetime(2026, month, 1)) for i, month in rows], "id string, timestamp timestamp")

    for number, rows, fresh in [(0, [("a", 1), ("b", 2)], "ab"), (1, [("c", 6)], "c"), (2, [("a", 1), ("d", 1), ("c", 6)], "d"), (2, [("d", 1), ("b", 2)], "d")]:
        found = ledger.unseen(records(*rows), number)
        assert "".join(sorted(r.id for r in found.collect())) == fresh
        ledger.record(found, number)
