"""Events: incident reports, from any vehicles, that describe one and the same thing.

Two reports belong together if they share an incident id, or if they have one
type and lie close in space and time; chains of such reports are one event.

Dense places are not compared report by report.  Space and time are cut into
grains so small that all reports of one type in a grain belong together.  Grains
are compared first, each by one of its reports.  Only where two neighbouring
grains are still apart after that do all their reports meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import earth_xyz_km, haversine_km, latitude, longitude
from roadlake.functions.text import is_real_incident
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.components import connected_components
from roadlake.sources.tables import stored

GRAINS = 4  # per search distance and per search time
CELL = 20  # grains per side of the cells in which neighbouring grains meet
AXES = ["gx", "gy", "gz", "gt"]


def _grain_pairs(grains: DataFrame) -> DataFrame:
    """Pairs of grains of one type (columns of the second with b_) that may hold reports within reach of each other."""
    reach = GRAINS + 1
    first, second = grains, grains.select(*[F.col(c).alias(f"b_{c}") for c in grains.columns])
    for axis in AXES:
        cells = F.sequence(*[F.floor((F.col(axis) + d) / CELL) for d in (-reach, reach)])
        first = first.withColumn(f"cell_{axis}", F.explode(cells))
        second = second.withColumn(f"cell_{axis}", F.floor(F.col(f"b_{axis}") / CELL))
    gap = {a: F.greatest(F.abs(F.col(a) - F.col(f"b_{a}")) - 1, F.lit(0)) for a in AXES}
    near = (gap["gx"] * gap["gx"] + gap["gy"] * gap["gy"] + gap["gz"] * gap["gz"] <= GRAINS ** 2) & (gap["gt"] <= GRAINS)
    second = second.withColumnRenamed("b_kind", "kind")
    return first.join(second, ["kind", *[f"cell_{a}" for a in AXES]]).filter((F.col("grain") < F.col("b_grain")) & near)


def assign_events(reports: DataFrame, radius_km: float = 1.0, minutes: float = 10.0) -> DataFrame:
    """The event of every report of a real incident: id, deviceId, timestamp, event_id (the smallest id of its reports).

    Reports without id, device or time are left out and copies count once.  A
    report without a position belongs to others by its incident id only.
    """
    span = int(minutes * 60_000_000)

    def match(a: str, b: str) -> Column:
        km = haversine_km(F.col(f"{a}.lat"), F.col(f"{a}.lon"), F.col(f"{b}.lat"), F.col(f"{b}.lon"))
        return (F.abs(F.col(f"{a}.at") - F.col(f"{b}.at")) <= span) & (km <= radius_km)

    real = clean_feed(reports.filter(F.col("id").isNotNull() & is_real_incident(F.col("type")))).select(
        "id", "deviceId", "timestamp", F.concat(F.lit("incident|"), "incidentId").alias("incident"),
        F.lower(F.trim("type")).alias("kind"), latitude(F.col("location")).alias("lat"),
        longitude(F.col("location")).alias("lon"), F.unix_micros("timestamp").alias("at"))
    places = [km / radius_km for km in earth_xyz_km(F.col("lat"), F.col("lon"))] + [F.col("at") / span]
    real = real.withColumns({a: F.floor(place * GRAINS) for a, place in zip(AXES, places)})
    grain = F.when(F.col("gx").isNotNull() & F.col("gy").isNotNull(), F.concat_ws("|", F.lit("grain"), "kind", *AXES))
    real = real.withColumn("grain", grain) \
        .withColumn("vertex", F.coalesce("grain", "incident", F.concat(F.lit("report|"), "id")))
    real = stored(real, "incident-reports")

    placed = real.filter("grain is not null")
    points = placed.select("grain", "kind", *AXES, F.struct("lat", "lon", "at").alias("point")).distinct()
    grains = stored(points.groupBy("grain", "kind", *AXES).agg(F.min("point").alias("point"), F.count("*").alias("points")),
                    "incident-grains")
    pairs = _grain_pairs(grains).withColumn("linked", match("point", "b_point")) \
        .filter("linked or points > 1 or b_points > 1").select("grain", "b_grain", "linked")
    pairs = stored(pairs, "incident-grain-pairs")
    links = pairs.filter("linked").selectExpr("grain as a", "b_grain as b") \
        .union(placed.filter("incident is not null").selectExpr("grain as a", "incident as b"))
    groups = stored(connected_components(links, "incident-links"), "incident-groups")

    # Two grains still apart: now each report of one meets each report of the other.
    apart = pairs.filter("not linked")
    for side in ("grain", "b_grain"):
        group = groups.select(F.col("vertex").alias(side), F.col("component").alias(f"{side}_group"))
        apart = apart.join(group, side, "left").withColumn(f"{side}_group", F.coalesce(f"{side}_group", side))
    apart = apart.filter("grain_group <> b_grain_group") \
        .join(points.select("grain", "point"), "grain") \
        .join(points.select(F.col("grain").alias("b_grain"), F.col("point").alias("b_point")), "b_grain")
    closer = apart.filter(match("point", "b_point")).selectExpr("grain_group as a", "b_grain_group as b")
    merged = connected_components(closer, "incident-links").select(F.col("vertex").alias("group"), F.col("component").alias("whole"))

    event = real.join(groups, "vertex", "left").withColumn("group", F.coalesce("component", "vertex")) \
        .join(merged, "group", "left").withColumn("group", F.coalesce("whole", "group")) \
        .select("id", "deviceId", "timestamp", "group")
    names = event.groupBy("group").agg(F.min("id").alias("event_id"))
    return event.join(names, "group").drop("group")


def incident_events(assigned: DataFrame) -> DataFrame:
    """One row per event from its reports: their number, the vehicles, and when it was first and last reported."""
    return assigned.groupBy("event_id").agg(
        F.count("*").alias("reports"), F.countDistinct("deviceId").alias("vehicles"),
        F.min("timestamp").alias("first_reported"), F.max("timestamp").alias("last_reported"))
