"""Incident state: merging reports in batches, in any order and with replays, gives one table."""

from pyspark.sql import functions as F

from roadlake.functions.time import utc_date
from roadlake.operators import incidents as inc
from roadlake.operators.state_tables import incident_table, merge_reports
from roadlake.session import new_run_folder
from roadlake.sources.tables import read_feed


def _rows(df):
    return sorted(map(tuple, inc.incident_latest_status(df).collect()), key=repr)


def test_batches_and_replays_give_the_same_state(spark, sf001):
    reports, root = read_feed(spark, sf001, "emergency"), new_run_folder(spark, "test-incidents")
    whole = inc.incident_state(reports)
    days = sorted(r[0] for r in reports.select(utc_date(F.col("timestamp"))).distinct().collect() if r[0])
    # Merge day by day, newest first, replaying every second day's batch.
    for i, day in enumerate(reversed(days)):
        batch = reports.filter(utc_date(F.col("timestamp")) == F.lit(day))
        for _ in range(2 if i % 2 else 1):
            merge_reports(batch, root)
    assert _rows(incident_table(root).read(spark)) == _rows(whole)
