"""Learning jobs: exact least squares against numpy, clusters and held-out evaluation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.operators import models
from roadlake.sources.tables import read_feed, read_table


def test_regression_matches_numpy_least_squares(spark, sf001):
    v, w = read_feed(spark, sf001, "vehicle"), read_feed(spark, sf001, "weather")
    got = {r.term: r.coefficient for r in models.speed_weather_regression(v, w).collect()}
    p = models.speed_weather_pairs(v, w).toPandas()
    x = np.column_stack([np.ones(len(p))] + [p[c].astype(float) for c in models.REGRESSORS])
    want = np.linalg.lstsq(x, p["speed"].to_numpy(dtype=float), rcond=None)[0]
    assert got["intercept"] == pytest.approx(want[0], rel=1e-6)
    for c, b in zip(models.REGRESSORS, want[1:]):
        assert got[c] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_regression_pairs_every_weather_reading_of_the_tick(spark):
    vehicle = spark.createDataFrame(
        [("v1", "d", "2024-01-01 00:00:00", 10.0), ("v2", "d", "2024-01-01 00:01:00", -1.0)],
        "id string, deviceId string, timestamp string, speed double").withColumn("timestamp", F.to_timestamp("timestamp"))
    weather = spark.createDataFrame(
        [("w1", "d", "2024-01-01 00:00:00", 1.0, 0.0, 1.0, 1), ("w2", "d", "2024-01-01 00:00:00", 2.0, 0.0, 1.0, 1),
         ("w3", "d", "2024-01-01 00:01:00", 3.0, 0.0, 1.0, 1)],
        "id string, deviceId string, timestamp string, temperature double, precipitation double, windSpeed double, "
        "humidity int").withColumn("timestamp", F.to_timestamp("timestamp"))
    assert models.speed_weather_pairs(vehicle, weather).count() == 2


def test_hotspots_cover_every_real_incident_with_a_position(spark, sf001):
    reports = read_feed(spark, sf001, "emergency")
    spots = models.incident_hotspots(reports, k=4)
    total = spots.agg(F.sum("incidents")).first()[0]
    from roadlake.functions.geo import has_position
    from roadlake.functions.text import is_real_incident
    from roadlake.operators.cleaning import clean_feed
    want = clean_feed(reports).filter(is_real_incident(F.col("type")) & F.col("incidentId").isNotNull()
                                      & has_position(F.col("location"))).select("incidentId").distinct().count()
    assert total == want and spots.count() <= 4


def test_classifier_reports_held_out_results(spark, sf001):
    out = models.incident_type_classifier(read_feed(spark, sf001, "emergency"), read_feed(spark, sf001, "vehicle"),
                                          read_feed(spark, sf001, "weather"))
    rows = out.collect()
    assert {r.type for r in rows} <= {"Accident", "Fire", "Medical", "None"}
    assert sum(r.test_reports for r in rows) == sum(r.predicted for r in rows)
    assert 0.0 <= rows[0].accuracy <= 1.0


def test_classifier_learns_every_type_that_reports_hold(spark):
    # Made-up reports: floods happen at low speeds, accidents at high ones, and five types occur once each.
    kinds = ["Flood" if i % 3 == 0 else "Accident" for i in range(300)] + [f"Rare {i}" for i in range(5)]
    data = spark.createDataFrame([(f"r{i}", f"d{i}", k, 20.0 + i % 7 if k == "Flood" else 90.0 + i % 7) for i, k in enumerate(kinds)],
                                 "id string, deviceId string, type string, speed double") \
        .withColumn("timestamp", F.timestamp_seconds(F.lit(0))).withColumn("location", F.array(F.lit(48.0), F.lit(2.0)))
    weather = data.select("id", "deviceId", "timestamp", "location", *[
        F.lit(1.0).alias(c) for c in ("temperature", "precipitation", "windSpeed", "airQualityIndex")],
        F.lit(50).alias("humidity"), F.lit("Rain").alias("weatherCondition"))
    rows = {r.type: r for r in models.incident_type_classifier(data.drop("speed"), data.drop("type"), weather).collect()}
    held_out = data.filter(models.held_out(F.col("id"), 20))
    assert {t: r.test_reports for t, r in rows.items() if r.test_reports} == \
        {r.type: r["count"] for r in held_out.groupBy("type").count().collect()}
    assert any(t.startswith("Rare") for t in rows)
    assert rows["Flood"].recall == 1.0 and rows["Accident"].recall == 1.0


def test_eta_model_beats_the_mean_on_held_out_journeys(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    out = models.eta_to_target(read_table(spark, folder, "journeys"), read_table(spark, folder, "journey_steps"))
    r = out.first()
    assert r.test_steps > 0
    assert r.rmse_seconds < r.baseline_rmse_seconds


def test_regression_by_condition_matches_numpy_and_marks_undetermined_models(spark):
    rng = np.random.default_rng(3)
    rows = []
    for condition, n in (("rain ", 40), ("Snow", 40), ("Fog", 3)):
        for i in range(n):
            t, p, w = (float(x) for x in rng.normal(size=3))
            h = 50 if condition == "Snow" else int(rng.integers(20, 90))
            rows.append((f"{condition}{i}", condition, t, p, w, h, 100 + 3 * t - 2 * p + 0.5 * w + 0.1 * h + float(rng.normal())))
    data = spark.createDataFrame(rows, "id string, weatherCondition string, temperature double, precipitation double, "
                                       "windSpeed double, humidity int, speed double") \
        .withColumn("deviceId", F.col("id")).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    got = {}
    for r in models.speed_weather_regression_by_condition(data, data.drop("speed")).collect():
        got.setdefault(r.weatherCondition, {})[r.term] = r.coefficient
    assert set(got) == {"Rain", "Snow", "Fog"} and set(got["Fog"].values()) == {None}
    for condition, used in (("Rain", 4), ("Snow", 3)):
        own = [r for r in rows if r[1].strip().lower() == condition.lower()]
        x = np.array([[1.0, *r[2:2 + used]] for r in own])
        want = np.linalg.lstsq(x, np.array([r[6] for r in own]), rcond=None)[0]
        terms = ["intercept", *models.REGRESSORS]
        assert [got[condition][t] for t in terms[:used + 1]] == pytest.approx(list(want), rel=1e-8)
        assert all(got[condition][t] is None for t in terms[used + 1:])


def test_arrivals_are_forecast_for_every_journey_under_way(spark, data_dir, tmp_path):
    from pyspark.ml import PipelineModel
    from roadlake.operators.journeys import journey_summary

    # A scale at which enough journeys arrive for some to be kept out of training.
    folder = f"{data_dir}/sf0.1"
    journeys, steps = read_table(spark, folder, "journeys"), read_table(spark, folder, "journey_steps")
    got = {r.journey_id: r for r in models.arrival_forecast(journeys, steps, str(tmp_path / "all")).collect()}
    still = {r.journey_id: r for r in journey_summary(journeys, steps).filter("arrival_seq is null").collect()}
    assert set(got) == set(still)
    assert all(r.last_seen == still[j].end_time and r.predicted_arrival >= r.last_seen for j, r in got.items())
    errors = spark.read.parquet(str(tmp_path / "all" / "errors")).first()
    assert errors.mae_seconds < errors.baseline_mae_seconds
    assert PipelineModel.load(str(tmp_path / "all" / "model")).stages

    never = steps.filter("seq = 1")
    rows = models.arrival_forecast(journeys, never, str(tmp_path / "none")).collect()
    assert rows and all(r.predicted_arrival is None for r in rows)
