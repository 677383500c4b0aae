"""Events, fastest ways, traffic forecasts and the city's condition, against plain Python and in any order of messages."""

import datetime as dt
import heapq
import math
import random

import pytest
from pyspark.sql import functions as F

import compare
from roadlake.operators.cameras import camera_reach_times, camera_route_delays
from roadlake.operators.events import assign_events
from roadlake.operators.forecasts import learn_traffic, traffic_forecast
from roadlake.plans import streams
from roadlake.session import new_run_folder
from roadlake.sources.tables import read_feed

START = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)


def km(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(v) for v in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def brute_force_events(rows):
    event = {r[0]: r[0] for r in rows}

    def find(i):
        while event[i] != i:
            i = event[i]
        return i

    for a in rows:
        for b in rows:
            near = a[3] and b[3] and None not in a[3] + b[3] and km(a[3], b[3]) <= 1 and abs(a[2] - b[2]) <= dt.timedelta(minutes=10)
            if (a[4] and a[4] == b[4]) or (near and a[5].strip().lower() == b[5].strip().lower()):
                x, y = find(a[0]), find(b[0])
                event[max(x, y)] = min(x, y)
    return {i: find(i) for i in event}


@pytest.mark.parametrize("place", [(51.5, 0.0), (10.0, 179.995), (89.99, 30.0)])
def test_events_equal_brute_force(spark, place):
    rng, rows = random.Random(5), []
    for i in range(400):
        # Half of all reports crowd two spots about one search distance apart; the others are spread out.
        crowded = i % 2 and (place[0] + 0.0085 * (i % 4 == 1) + rng.gauss(0, 0.0004), place[1] + rng.gauss(0, 0.0004))
        where = crowded or (place[0] - rng.random() / 4, place[1] + rng.random() / 4)
        where = [where[0], (where[1] + 180) % 360 - 180]
        where = {7: None, 8: [None, 1.0]}.get(i % 50, where)
        incident = rng.choice([None, None, None, f"I{rng.randrange(150)}"])
        rows.append((f"{rng.random():.12f}", f"v{i % 9}", START + dt.timedelta(seconds=rng.randrange(4000)), where, incident,
                     rng.choice(["Fire", " fire", "Accident"])))
    reports = spark.createDataFrame(rows + rows[:20] + [(None, None, None, None, "I1", "Fire"), ("x", "v", START, [0.0, 0.0], "I1", "None ")],
                                    "id string, deviceId string, timestamp timestamp, location array<double>, incidentId string, type string")
    found = {r.id: r.event_id for r in assign_events(reports).collect()}
    assert found == brute_force_events(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fastest_ways_equal_those_of_dijkstra(spark, data_dir, scale):
    snapshots = read_feed(spark, f"{data_dir}/{scale}", "traffic")
    links = {(r.from_camera, r.to_camera): r.usual_seconds for r in camera_route_delays(snapshots).collect()}
    start = max(links)[0]
    best, queue = {}, [(0.0, start)]
    while queue:
        seconds, camera = heapq.heappop(queue)
        if camera not in best:
            best[camera] = seconds
            for (a, b), more in links.items():
                if a == camera:
                    heapq.heappush(queue, (seconds + more, b))
    found = {r.cameraId: r for r in camera_reach_times(snapshots, start).collect()}
    assert {c: r.seconds for c, r in found.items()} == pytest.approx(best) and len(best) > 2
    for camera, r in found.items():
        assert (r.way[0], r.way[-1], len(set(r.way))) == (start, camera, len(r.way))
        assert sum(links[link] for link in zip(r.way, r.way[1:])) == pytest.approx(r.seconds)


def test_traffic_follows_the_hour_of_the_day(spark):
    passages = [(f"{c}-{d}-{h}-{i}", "v", START + dt.timedelta(days=d, hours=h), c)
                for c, busy in (("A", 6), ("B", 2)) for d in range(9) for h in range(24) for i in range(busy * (h < 12))]
    folder = new_run_folder(spark, "test-forecast")
    learn_traffic(spark.createDataFrame(passages, "id string, deviceId string, timestamp timestamp, cameraId string"), folder)
    found = {(r.cameraId, r.hour): r.expected_passages for r in
             traffic_forecast(spark, folder).withColumn("hour", F.unix_timestamp("hour") / 3600 - START.timestamp() / 3600).collect()}
    # The last passage is in the twelfth hour of the ninth day.
    assert set(found) == {(c, float(h)) for c in "AB" for h in range(8 * 24 + 12, 9 * 24 + 12)}
    assert found["A", 217.0] > 2 * found["A", 210.0] and found["A", 217.0] > 2 * found["B", 217.0] > 0
    errors = spark.read.parquet(f"{folder}/errors").collect()
    assert len(errors) == 5 and all(e.hours == 48 and e.mean_squared_error < e.mean_squared_error_of_mean for e in errors)


def test_no_passages_give_no_forecast(spark):
    folder = new_run_folder(spark, "test-forecast")
    learn_traffic(spark.createDataFrame([], "id string, deviceId string, timestamp timestamp, cameraId string"), folder)
    assert traffic_forecast(spark, folder).count() == 0
