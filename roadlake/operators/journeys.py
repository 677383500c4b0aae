"""Journeys: rebuilding timed tracks from recorded steps, and arrival at a target.

A journey's steps record elapsed seconds and displacements since the previous
tick.  Replaying them is a running sum per journey that includes the current
step, so the first step is already one step from the start.  Degrees are added
plainly, with no geodesic correction; a NULL step counts as zero.

Running sums are window frames, which streams do not support, so these
operators are batch only.  Sums run inside blocks of ``STEP_BLOCK`` steps of one
journey and carry the totals of earlier blocks, and the first arrival is found
by an aggregation, so even an extremely long journey is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.functions.geo import DEFAULT_HEADING, DEFAULT_TARGET, arrived_at, latitude, longitude
from roadlake.operators.cleaning import clean_feed
from roadlake.operators.sequence import running_sums

# Steps per block of a journey's running sums.
STEP_BLOCK = 1024


def _require_batch(df: DataFrame, what: str) -> None:
    if df.isStreaming:
        raise ValueError(f"{what} uses running window frames and needs a batch DataFrame, not a stream")


def _keys(cols: str | list[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _block(order: str | list[str], block: int | None) -> Column:
    first = F.col(_keys(order)[0])
    return F.floor(first / F.lit(block)) if block else F.lit(0)


def with_accumulated_time(df: DataFrame, start: str, step: str, by: str | list[str], order: str | list[str],
                          name: str = "timestamp", block: int | None = STEP_BLOCK) -> DataFrame:
    """Event time rebuilt as ``start`` plus the running sum of ``step`` seconds (current row included).

    ``order`` must be unique within ``by``; a NULL step counts as zero.  With
    ``block``, the first order column must be a number and the sums run in
    blocks of that many values of it.
    """
    _require_batch(df, "with_accumulated_time")
    out = running_sums(df, _keys(by), [F.col(c) for c in _keys(order)], _block(order, block),
                       {"__elapsed": F.col(step).cast("bigint")})
    return out.withColumn(name, F.timestamp_add("SECOND", F.col("__elapsed"), F.col(start))).drop("__elapsed")


def with_accumulated_position(df: DataFrame, origin: tuple[str, str], delta: tuple[str, str],
                              by: str | list[str], order: str | list[str],
                              names: tuple[str, str] = ("latitude", "longitude"),
                              block: int | None = STEP_BLOCK) -> DataFrame:
    """Dead reckoning: ``origin`` plus the running sum of displacements per axis (current row included).

    Degrees are added plainly, without geodesic correction; a NULL displacement
    counts as zero.
    """
    _require_batch(df, "with_accumulated_position")
    out = running_sums(df, _keys(by), [F.col(c) for c in _keys(order)], _block(order, block),
                       {"__d0": F.col(delta[0]).cast("double"), "__d1": F.col(delta[1]).cast("double")})
    return out.withColumn(names[0], F.col(origin[0]) + F.col("__d0")) \
        .withColumn(names[1], F.col(origin[1]) + F.col("__d1")).drop("__d0", "__d1")


def replay_steps(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Rebuild each step's timestamp and position from its journey's start and origin.

    Steps of unknown journeys are dropped and rows repeated with the same
    ``(journey_id, seq)`` count once.  Returns ``journey_id, seq, timestamp,
    latitude, longitude`` plus the journey's ``deviceId``, target and heading.
    """
    _require_batch(steps, "replay_steps")
    s = steps.dropDuplicates(["journey_id", "seq"])
    j = journeys.select("journey_id", "deviceId", "start_time", "origin_lat", "origin_lon",
                        "target_lat", "target_lon", "heading")
    joined = s.join(j, "journey_id", "inner")
    # One pass sums time and both axes.
    sums = running_sums(joined, "journey_id", [F.col("seq")], _block("seq", STEP_BLOCK),
                        {"__elapsed": F.col("step_seconds").cast("bigint"), "__dlat": F.col("dlat").cast("double"),
                         "__dlon": F.col("dlon").cast("double")})
    placed = sums.withColumn("timestamp", F.timestamp_add("SECOND", F.col("__elapsed"), F.col("start_time"))) \
        .withColumn("latitude", F.col("origin_lat") + F.col("__dlat")) \
        .withColumn("longitude", F.col("origin_lon") + F.col("__dlon"))
    return placed.select("journey_id", "seq", "deviceId", "timestamp", "latitude", "longitude",
                         "start_time", "target_lat", "target_lon", "heading")


def accumulate_time(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Event time of each step: journey start plus the running sum of elapsed seconds."""
    return replay_steps(journeys, steps).select("journey_id", "seq", "timestamp")


def accumulate_position(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Dead reckoning: origin plus the running sum of displacements, per step."""
    return replay_steps(journeys, steps).select("journey_id", "seq", "latitude", "longitude")


def _with_arrival(track: DataFrame) -> DataFrame:
    return track.withColumn(
        "arrived", arrived_at(F.col("latitude"), F.col("longitude"), F.col("target_lat"), F.col("target_lon"),
                              F.col("heading")))


def replay_journeys(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Timed track of each journey, keeping only the steps before its first arrival.

    Steps at or after the first arrival are dropped even if the track leaves the
    target quadrant again; a journey that never arrives keeps every step.
    """
    track = _with_arrival(replay_steps(journeys, steps))
    first = track.filter("arrived").groupBy("journey_id").agg(F.min("seq").alias("__first"))
    kept = track.join(first, "journey_id", "left").filter(F.col("__first").isNull() | (F.col("seq") < F.col("__first")))
    return kept.select("journey_id", "seq", "timestamp", "latitude", "longitude")


def journey_summary(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Per journey with steps: step count, first arrival (seq and time), and where and when it ended."""
    track = _with_arrival(replay_steps(journeys, steps))
    first_arrival = F.min_by(F.struct("seq", "timestamp"), F.when(F.col("arrived"), F.col("seq")))
    last_step = F.max_by(F.struct("timestamp", "latitude", "longitude"), F.col("seq"))
    agg = track.groupBy("journey_id", "deviceId").agg(
        F.count("seq").alias("steps"),
        first_arrival.alias("__arr"),
        last_step.alias("__end"),
    )
    return agg.select(
        "journey_id", "deviceId", "steps",
        F.col("__arr.seq").alias("arrival_seq"), F.col("__arr.timestamp").alias("arrival_time"),
        F.col("__end.timestamp").alias("end_time"), F.col("__end.latitude").alias("end_lat"),
        F.col("__end.longitude").alias("end_lon"),
    )


def arrival_times(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Per device: journeys owned, journeys that arrived and mean minutes to arrival."""
    summary = journey_summary(journeys, steps).select("journey_id", "arrival_time")
    j = journeys.select("journey_id", "deviceId", "start_time").join(summary, "journey_id", "left")
    minutes = (F.unix_micros("arrival_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)
    return j.groupBy("deviceId").agg(
        F.count("journey_id").alias("journeys"),
        F.count("arrival_time").alias("arrived"),
        F.avg(minutes).alias("avg_minutes_to_arrival"),
    )


# --- stored vehicle readings -------------------------------------------------

def flag_arrival(df: DataFrame, target: tuple[float, float] = DEFAULT_TARGET, heading: str = DEFAULT_HEADING,
                 location_col: str = "location") -> DataFrame:
    """Add ``arrived``: the reading lies in the closed quadrant beyond ``target``.

    The quadrant is picked by ``heading`` (the target seen from the start); a
    NULL or short location has not arrived.  Never NULL.
    """
    loc = F.col(location_col)
    return df.withColumn("arrived", arrived_at(latitude(loc), longitude(loc), target[0], target[1], heading))


def trim_at_arrival(df: DataFrame, target: tuple[float, float] = DEFAULT_TARGET, heading: str = DEFAULT_HEADING,
                    by: str = "deviceId", include_arrival: bool = False) -> DataFrame:
    """Keep each device's readings before its first arrival, in ``(timestamp, id)`` order.

    The first arrival per device is found with an aggregation (combined on the
    map side, so a busy device costs no more than any other) and joined back;
    no window over a whole device is needed.  Rows from the first arrival on
    are dropped even if the vehicle leaves again; ``include_arrival`` keeps the
    arriving row itself.
    """
    _require_batch(df, "trim_at_arrival")
    rows = flag_arrival(clean_feed(df), target, heading)
    order = F.struct("timestamp", "id")
    first = rows.filter("arrived").groupBy(by).agg(F.min(order).alias("__first"))
    joined = rows.join(first, by, "left")
    keep = F.col("__first").isNull() | (order < F.col("__first"))
    if include_arrival:
        keep = keep | (order == F.col("__first"))
    return joined.filter(keep).drop("__first", "arrived")
