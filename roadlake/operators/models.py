"""Learning from the stored feeds with Spark MLlib.

Features are assembled with DataFrame expressions and models are fitted by
MLlib's distributed estimators, so training data never passes through the
driver.  Train/test splits hash a stable key (record or journey id) rather than
drawing random numbers, so a rerun or a retried task splits the same way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import has_position, haversine_km, latitude, longitude
from roadlake.functions.text import incident_type, is_real_incident, weather_condition
from roadlake.functions.time import seconds_between
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.journeys import _with_arrival, replay_steps
from roadlake.operators.sequence import with_previous
from roadlake.operators.ticks import feed_ticks

REGRESSORS = ["temperature", "precipitation", "windSpeed", "humidity"]


def held_out(key: Column, test_percent: int = 20) -> Column:
    """True for the stable ``test_percent`` share of keys used for evaluation."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < F.lit(test_percent)


# --- speed on weather ---------------------------------------------------------------

def speed_weather_pairs(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Each vehicle reading (speed >= 0) paired with every weather reading of the same tick."""
    v = clean_feed(vehicle).filter(F.col("speed") >= 0).select("deviceId", "timestamp", "speed")
    w = clean_feed(weather).select("deviceId", "timestamp", *REGRESSORS)
    pairs = v.join(w, ["deviceId", "timestamp"])
    return pairs.dropna(subset=["speed", *REGRESSORS])


def speed_weather_regression(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Ordinary least squares of speed on the weather at the same tick, without regularisation.

    One distributed aggregation computes the sums of cross products (the Gram
    matrix of the design and its products with speed); the 5x5 normal
    equations are then solved on the driver.  Data are centred on per-column
    means first (a second small aggregation) to keep the system well
    conditioned.
    """
    import numpy as np

    pairs = speed_weather_pairs(vehicle, weather).select(
        F.col("speed").cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in REGRESSORS])
    means = pairs.agg(F.count("*").alias("n"), F.avg("y").alias("y"),
                      *[F.avg(c).alias(c) for c in REGRESSORS]).first()
    xs = [F.col(c) - F.lit(means[c]) for c in REGRESSORS]
    y = F.col("y") - F.lit(means["y"])
    sums = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(len(xs)) for j in range(i, len(xs))]
    sums += [F.sum(xs[i] * y).alias(f"xy_{i}") for i in range(len(xs))]
    row = pairs.agg(*sums).first()
    k = len(REGRESSORS)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    intercept = means["y"] - float(sum(beta[i] * means[c] for i, c in enumerate(REGRESSORS)))
    rows = [("intercept", float(intercept))] + [(c, float(b)) for c, b in zip(REGRESSORS, beta)]
    return vehicle.sparkSession.createDataFrame(rows, "term string, coefficient double")


def _solve_condition(row: dict) -> list:
    """Intercept and coefficients from one condition's means and covariances; None where they are not determined."""
    import numpy as np

    used = [i for i, c in enumerate(REGRESSORS) if row[f"varies_{c}"]]
    xx = np.array([[row[f"xx_{min(i, j)}_{max(i, j)}"] for j in used] for i in used]).reshape(len(used), len(used))
    xy = np.array([row[f"xy_{i}"] for i in used])
    scale = np.sqrt(np.diag(xx))
    if used and np.linalg.eigvalsh(xx / np.outer(scale, scale))[0] < 1e-10:
        return [None] * (len(REGRESSORS) + 1)
    beta = np.linalg.solve(xx / np.outer(scale, scale), xy / scale) / scale if used else xy
    found = dict(zip(used, map(float, beta)))
    intercept = row["y"] - sum(b * row[REGRESSORS[i]] for i, b in found.items())
    return [float(intercept), *[found.get(i) for i in range(len(REGRESSORS))]]


def speed_weather_regression_by_condition(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Least squares of speed on the weather at the same tick, one model per weather condition.

    One aggregation takes each condition's means and covariances, whose small
    systems are then solved one per row.  A measure that never changes under a
    condition is left out (NULL); if the rest still has no unique solution, all
    coefficients are NULL.
    """
    v = clean_feed(vehicle).filter(F.col("speed") >= 0).select("deviceId", "timestamp", F.col("speed").alias("y"))
    w = clean_feed(weather).select("deviceId", "timestamp", *[F.col(c).cast("double").alias(c) for c in REGRESSORS],
                                   weather_condition(F.col("weatherCondition")).alias("weatherCondition"))
    k = range(len(REGRESSORS))
    sums = v.join(w.dropna(), ["deviceId", "timestamp"]).groupBy("weatherCondition").agg(
        F.count("*").alias("pairs"), F.avg("y").alias("y"), *[F.avg(c).alias(c) for c in REGRESSORS],
        *[(F.min(c) < F.max(c)).alias(f"varies_{c}") for c in REGRESSORS],
        *[F.covar_pop(REGRESSORS[i], REGRESSORS[j]).alias(f"xx_{i}_{j}") for i in k for j in k if i <= j],
        *[F.covar_pop(REGRESSORS[i], "y").alias(f"xy_{i}") for i in k])

    def solve(batches):
        import pandas as pd

        for batch in batches:
            yield pd.DataFrame(
                [(row["weatherCondition"], term, value, row["pairs"]) for row in batch.to_dict("records")
                 for term, value in zip(["intercept", *REGRESSORS], _solve_condition(row))],
                columns=["weatherCondition", "term", "coefficient", "pairs"]).astype({"coefficient": "float64"})

    solved = sums.mapInPandas(solve, "weatherCondition string, term string, coefficient double, pairs long")
    return solved.withColumn("coefficient", F.when(~F.isnan("coefficient"), F.col("coefficient")))


# --- incident hot spots -----------------------------------------------------------------

def incident_hotspots(reports: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster real incidents' positions with k-means; each spot's centre and incident count.

    One point per incident (its first report with a position).  k-means||
    initialisation and Lloyd iterations run as Spark jobs over the points.
    """
    r = clean_feed(reports).filter(is_real_incident(F.col("type")) & F.col("incidentId").isNotNull()
                                   & has_position(F.col("location")))
    first = r.groupBy("incidentId").agg(F.min_by(F.col("location"), F.struct("timestamp", "id")).alias("loc"))
    points = first.select("incidentId", latitude(F.col("loc")).alias("lat"), longitude(F.col("loc")).alias("lon"))
    data = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="spot").fit(data)
    counts = model.transform(data).groupBy("spot").agg(F.count("*").alias("incidents"),
                                                       F.avg("lat").alias("center_lat"),
                                                       F.avg("lon").alias("center_lon"))
    return counts.select(F.col("spot").cast("int").alias("spot"), "center_lat", "center_lon", "incidents")


# --- incident type ------------------------------------------------------------------------

def incident_features(reports: DataFrame, vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per incident report: its canonical type and the tick's speed, weather and place."""
    feeds = {"vehicle": vehicle, "weather": weather, "emergency": reports}
    fields = {"vehicle": ["id", "speed", "location"],
              "weather": ["id", "temperature", "precipitation", "windSpeed", "humidity", "airQualityIndex",
                          "weatherCondition", "location"],
              "emergency": ["id", "type", "location"]}
    t = feed_ticks(feeds, fields).filter(F.col("has_emergency") & F.col("emergency.type").isNotNull())
    loc = F.coalesce(*[F.when(has_position(F.col(f"{n}.location")), F.col(f"{n}.location"))
                       for n in ("emergency", "vehicle", "weather")])
    return t.select(
        F.col("emergency.id").alias("id"),
        incident_type(F.col("emergency.type")).alias("type"),
        F.when(F.col("vehicle.speed") >= 0, F.col("vehicle.speed")).alias("speed"),
        F.col("weather.temperature").alias("temperature"), F.col("weather.precipitation").alias("precipitation"),
        F.col("weather.windSpeed").alias("windSpeed"), F.col("weather.humidity").cast("double").alias("humidity"),
        F.col("weather.airQualityIndex").alias("airQualityIndex"),
        F.coalesce(weather_condition(F.col("weather.weatherCondition")), F.lit("unknown")).alias("condition"),
        latitude(loc).alias("lat"), longitude(loc).alias("lon"),
    )


NUMERIC_FEATURES = ["speed", "temperature", "precipitation", "windSpeed", "humidity", "airQualityIndex", "lat", "lon"]


def incident_type_classifier(reports: DataFrame, vehicle: DataFrame, weather: DataFrame,
                             test_percent: int = 20, seed: int = 11) -> DataFrame:
    """Train a random forest to predict an incident report's type; per-type held-out results.

    The types are those met in the training reports; a type met only among the
    held-out ones counts as never predicted.  Missing measures are filled with
    -1 (a value no sensor reports), so a report is never dropped for a missing
    reading.  Returns, per type, the
    held-out reports, how many were predicted as that type, how many were
    right, recall, precision and the overall held-out accuracy.
    """
    data = incident_features(reports, vehicle, weather)
    data = data.fillna(-1.0, subset=NUMERIC_FEATURES).withColumn("__test", held_out(F.col("id"), test_percent))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        StringIndexer(inputCol="condition", outputCol="condition_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["condition_idx"], outputCols=["condition_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["condition_vec"], outputCol="features"),
        RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed, labelCol="label", featuresCol="features"),
    ])
    data = data.cache()
    train, test = data.filter(~F.col("__test")), data.filter(F.col("__test"))
    model = pipeline.fit(train)
    labels = model.stages[0].labels
    pred = model.transform(test).select(
        "type", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
        .alias("predicted"))
    per_true = pred.groupBy("type").agg(F.count("*").alias("test_reports"),
                                        F.sum((F.col("predicted") == F.col("type")).cast("int")).alias("correct"))
    per_pred = pred.groupBy(F.col("predicted").alias("type")).agg(F.count("*").alias("predicted"))
    accuracy = pred.select(F.avg((F.col("predicted") == F.col("type")).cast("double"))).scalar()
    out = per_true.join(per_pred, "type", "full").fillna(0, subset=["test_reports", "correct", "predicted"])
    result = out.select(
        "type", F.col("test_reports").cast("bigint"), F.col("predicted").cast("bigint"),
        F.col("correct").cast("bigint"),
        F.try_divide(F.col("correct").cast("double"), F.col("test_reports")).alias("recall"),
        F.try_divide(F.col("correct").cast("double"), F.col("predicted")).alias("precision"),
        accuracy.alias("accuracy"),
    )
    # The report has one row per type; materialise it so the cached training set can be released.
    rows = result.collect()
    data.unpersist()
    return reports.sparkSession.createDataFrame(rows, result.schema)


# --- time to target -------------------------------------------------------------------------

def steps_under_way(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Replayed steps before arrival, with what was known by then and the seconds to go (``label``).

    The label is NULL for journeys that never arrived.
    """
    track = _with_arrival(replay_steps(journeys, steps))
    arrival = track.filter("arrived").groupBy("journey_id").agg(F.min_by("timestamp", "seq").alias("arrival_time"),
                                                                F.min("seq").alias("arrival_seq"))
    t = track.join(arrival, "journey_id", "left").filter("arrival_seq is null or seq < arrival_seq")
    t = with_previous(t, "journey_id", ["latitude", "longitude", "timestamp"], tiebreak=["seq"])
    prev_lat, prev_lon, prev_ts = F.col("prev_latitude"), F.col("prev_longitude"), F.col("prev_timestamp")
    step_km = haversine_km(prev_lat, prev_lon, F.col("latitude"), F.col("longitude"))
    step_s = seconds_between(F.col("timestamp"), prev_ts)
    return t.select(
        "journey_id", "seq", "deviceId", "timestamp",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("target_lat"), F.col("target_lon"))
        .alias("km_to_target"),
        (F.col("target_lat") - F.col("latitude")).alias("dlat_to_target"),
        (F.col("target_lon") - F.col("longitude")).alias("dlon_to_target"),
        F.coalesce(step_km / F.when(step_s > 0, step_s / 3600.0), F.lit(0.0)).alias("speed_kmh"),
        seconds_between(F.col("timestamp"), F.col("start_time")).alias("elapsed_s"),
        seconds_between(F.col("arrival_time"), F.col("timestamp")).alias("label"),
    )


ETA_FEATURES = ["km_to_target", "dlat_to_target", "dlon_to_target", "speed_kmh", "elapsed_s"]


def _fit_eta(rows: DataFrame, test_percent: int, seed: int) -> tuple[PipelineModel | None, DataFrame]:
    """A model of the seconds to go, and its errors on journeys kept out of training, next to those of a constant.

    Journeys, not steps, are held out, so no journey is in both sets.  Where so
    few journeys arrived that none is left for training, all are used; without
    any, there is no model.
    """
    data = rows.filter("label is not null").withColumn("__test", held_out(F.col("journey_id"), test_percent)) \
        .select(*ETA_FEATURES, "label", "__test").cache()
    train, test = data.filter(~F.col("__test")), data.filter(F.col("__test"))
    if train.isEmpty():
        train = data
    mean_label = train.agg(F.avg("label")).first()[0]
    model, scored = None, test.withColumn("prediction", F.lit(None).cast("double"))
    if mean_label is not None:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=ETA_FEATURES, outputCol="features"),
            GBTRegressor(maxIter=20, maxDepth=5, seed=seed, labelCol="label", featuresCol="features")]).fit(train)
        scored = model.transform(test)
    err = F.col("prediction") - F.col("label")
    base_err = F.lit(mean_label).cast("double") - F.col("label")
    result = scored.agg(
        F.count("*").alias("test_steps"),
        F.sqrt(F.avg(err * err)).alias("rmse_seconds"),
        F.avg(F.abs(err)).alias("mae_seconds"),
        F.sqrt(F.avg(base_err * base_err)).alias("baseline_rmse_seconds"),
        F.avg(F.abs(base_err)).alias("baseline_mae_seconds"),
    )
    # One summary row; materialise it so the cached training set can be released.
    errors = rows.sparkSession.createDataFrame(result.collect(), result.schema)
    data.unpersist()
    return model, errors


def eta_to_target(journeys: DataFrame, steps: DataFrame, test_percent: int = 20, seed: int = 5) -> DataFrame:
    """Fit gradient-boosted trees for seconds remaining to arrival; held-out error against a mean baseline."""
    return _fit_eta(steps_under_way(journeys, steps), test_percent, seed)[1].drop("baseline_mae_seconds")


def arrival_forecast(journeys: DataFrame, steps: DataFrame, folder: str, test_percent: int = 20,
                     seed: int = 5) -> DataFrame:
    """When will each journey that is still under way reach its target?

    Learns from the journeys that arrived and predicts from the last step of
    the others.  The model is kept in ``folder``/model (a ``PipelineModel``) and
    its errors on journeys kept out of training in ``folder``/errors.  If no
    journey has arrived, there is no model and the predictions are NULL.
    """
    rows = steps_under_way(journeys, steps)
    model, errors = _fit_eta(rows, test_percent, seed)
    errors.write.parquet(f"{folder}/errors")
    last = F.max_by(F.struct("deviceId", "timestamp", *ETA_FEATURES), "seq")
    under_way = rows.filter("label is null").groupBy("journey_id").agg(last.alias("s")).select("journey_id", "s.*")
    if model is None:
        under_way = under_way.withColumn("prediction", F.lit(None).cast("double"))
    else:
        model.save(f"{folder}/model")
        under_way = model.transform(under_way)
    to_go = (F.greatest(F.col("prediction"), F.lit(0.0)) * 1_000_000).cast("long")
    arrival = F.when(F.col("prediction").isNotNull(), F.timestamp_micros(F.unix_micros("timestamp") + to_go))
    return under_way.select("journey_id", "deviceId", F.col("timestamp").alias("last_seen"),
                            arrival.alias("predicted_arrival"))
