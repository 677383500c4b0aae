"""Late routing reads and rewrites only the slices of broker time that a batch affects."""

import datetime as dt

from roadlake.session import new_run_folder
from roadlake.sources.manifests import Manifests
from roadlake.streaming.late_routing import read_routed, route_late

START = dt.datetime(2026, 3, 1)
ROWS = "id string, timestamp timestamp, broker_time timestamp, partition int, offset long"


def test_only_affected_slices_are_routed_again(spark):
    root, offset = f"{new_run_folder(spark, 'test-routing')}/t", 0

    def at(minutes):
        return None if minutes is None else START + dt.timedelta(minutes=minutes)

    def store(batch_id, *rows):
        nonlocal offset
        offset += len(rows)
        data = [(name, at(event), at(broker), 0, offset + i) for i, (name, event, broker) in enumerate(rows)]
        route_late(spark.createDataFrame(data, ROWS), batch_id, root)
        merges = {int(s): d["merge"] for s, d in Manifests(spark, f"{root}/routes").latest().items()}
        late = sorted(r.id for r in read_routed(spark, root).collect() if r.route == "late")
        return [merges[s] for s in sorted(merges)], "".join(late)

    assert store(0, ("a", 0, 0), ("b", 11, 11), ("c", 30, 31), ("x", None, 32)) == ([0, 0, 0], "")
    assert store(1, ("d", 41, 41), ("e", 35, 42)) == ([0, 0, 0, 1], "e")
    assert store(1, ("skipped", 0, 59)) == ([0, 0, 0, 1], "e")
    # Between the first two slices comes a row from the future: it makes b, but not c, late.
    assert store(2, ("f", 20, 5)) == ([2, 2, 0, 1], "be")
    assert store(3, ("g", 99, 33), ("h", 34, 34)) == ([2, 2, 3, 3], "bdeh")
    assert read_routed(spark, root).count() == 9
