"""Named learning jobs over a telemetry folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.operators import forecasts
from roadlake.operators import models as m
from roadlake.session import new_run_folder
from roadlake.sources.tables import JOURNEY_STEPS, JOURNEYS, read_feed, read_table


def speed_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of vehicle speed on the weather at the same tick."""
    return m.speed_weather_regression(read_feed(spark, folder, "vehicle"), read_feed(spark, folder, "weather"))


def speed_weather_regression_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Does rain or snow change how speed depends on the weather?  One least-squares model per condition."""
    return m.speed_weather_regression_by_condition(read_feed(spark, folder, "vehicle"),
                                                   read_feed(spark, folder, "weather"))


def incident_hotspots_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Hot spots of incident positions: centre and incident count per k-means cluster."""
    return m.incident_hotspots(read_feed(spark, folder, "emergency"))


def incident_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out results of a classifier predicting incident type from the tick's readings."""
    return m.incident_type_classifier(read_feed(spark, folder, "emergency"), read_feed(spark, folder, "vehicle"),
                                      read_feed(spark, folder, "weather"))


def eta_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of a model of the remaining time to a journey's target."""
    return m.eta_to_target(read_table(spark, folder, JOURNEYS), read_table(spark, folder, JOURNEY_STEPS))


def arrival_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """When will each journey that is still under way arrive?  Keeps the learned model in the working folder."""
    return m.arrival_forecast(read_table(spark, folder, JOURNEYS), read_table(spark, folder, JOURNEY_STEPS),
                              new_run_folder(spark, "arrival-forecast"))


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How many vehicles will pass each camera in every hour of the next day?  Keeps the model and its errors."""
    root = new_run_folder(spark, "traffic-forecast")
    forecasts.learn_traffic(read_feed(spark, folder, "traffic"), root)
    return forecasts.traffic_forecast(spark, root)
