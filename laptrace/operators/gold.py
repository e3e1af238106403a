"""Gold analytics: lap pace, consistency, tyre degradation, sectors, leaderboards, usage.

All of it runs on de-duplicated silver rows. Per-session order (event_time,
then topic, partition, offset) is handled by ``previous_values``, which stays
parallel inside long sessions; physics samples are matched to laps with the
bucketed ``interval_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.operators.ordered import interval_join, previous_values, small_dimension
from laptrace.operators.silver import GRIP_NAMES, enum_label, typed_payload, valid_session

ORDER = ["event_time", "topic", "partition", "offset"]
LAP_BUCKET_MS = 60_000
STINT_BUCKET_MS = 600_000


def _hour_bucket():
    return F.floor(F.col("event_time") / 3_600_000)


def _graphics(deduped: DataFrame) -> DataFrame:
    g = deduped.where((F.col("source") == "acpmf_graphics") & valid_session())
    g = typed_payload(g, "graphics")
    return g.select("session_id", "usuario_id", *ORDER,
                    F.col("p.CompletedLaps").alias("CompletedLaps"), F.col("p.ILastTime").alias("ILastTime"),
                    F.col("p.IsValidLap").alias("IsValidLap"), F.col("p.CurrentTyreSet").alias("CurrentTyreSet"),
                    F.col("p.CurrentSectorIndex").alias("CurrentSectorIndex"),
                    F.col("p.LastSectorTime").alias("LastSectorTime"),
                    F.col("p.TyreCompound").alias("TyreCompound"), F.col("p.TrackGripStatus").alias("TrackGripStatus"),
                    F.col("p.IsInPitLane").alias("IsInPitLane"),
                    F.col("p.NormalizedCarPosition").cast("double").alias("NormalizedCarPosition"),
                    F.col("p.ICurrentTime").alias("ICurrentTime"))


def lap_ends(deduped: DataFrame) -> DataFrame:
    """Every lap end: the first row of a session where CompletedLaps rises to a new lap number."""
    g = previous_values(_graphics(deduped), ["session_id"], ORDER,
                        ["CompletedLaps", "IsValidLap", "CurrentTyreSet", "TyreCompound", "TrackGripStatus"],
                        _hour_bucket())
    ends = g.where((F.col("CompletedLaps") > F.col("prev_CompletedLaps")) & (F.col("ILastTime") > 0))
    first = F.min(F.struct(*ORDER, "usuario_id", "ILastTime", "prev_IsValidLap", "prev_CurrentTyreSet",
                           "prev_TyreCompound", "prev_TrackGripStatus"))
    return (ends.groupBy("session_id", F.col("CompletedLaps").alias("lap")).agg(first.alias("e"))
            .select("session_id", "lap", F.col("e.usuario_id").alias("usuario_id"),
                    F.col("e.ILastTime").alias("lap_ms"), F.col("e.event_time").alias("ended_ms"),
                    F.coalesce(F.col("e.prev_IsValidLap") == 1, F.lit(False)).alias("valid"),
                    F.col("e.prev_CurrentTyreSet").alias("tyre_set"),
                    F.col("e.prev_TyreCompound").alias("tyre_compound"),
                    F.col("e.prev_TrackGripStatus").alias("track_grip"),
                    F.struct(*[F.col(f"e.{c}") for c in ORDER]).alias("end_row")))


def lap_pace(laps: DataFrame) -> DataFrame:
    """Lap times with the session's best and mean over valid laps and each lap's gap to the best."""
    stats = laps.where("valid").groupBy("session_id").agg(F.min("lap_ms").alias("best_ms"),
                                                          F.avg("lap_ms").alias("mean_ms"))
    out = laps.join(stats, "session_id", "left")
    return out.select("session_id", "lap", "usuario_id", "lap_ms", "ended_ms", "valid", "best_ms", "mean_ms",
                      (F.col("lap_ms") - F.col("best_ms")).alias("gap_ms"))


def lap_consistency(laps: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of each session's valid laps."""
    v = laps.where("valid").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("valid_laps"), F.avg("lap_ms").alias("mean_ms"),
        F.stddev_samp("lap_ms").alias("stddev_ms"))
    v = v.withColumn("stddev_ms", F.when(F.col("valid_laps") >= 2, F.col("stddev_ms")))
    cv = F.when(F.col("stddev_ms").isNull() | (F.col("mean_ms") == 0), F.lit(None)) \
        .otherwise(F.col("stddev_ms") / F.col("mean_ms"))
    return v.select("session_id", "valid_laps", "mean_ms", "stddev_ms", cv.alias("cv"))


def _mean4(arr: str):
    return F.aggregate(F.col(arr), F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double")) / F.size(F.col(arr))


def tyre_degradation(deduped: DataFrame, laps: DataFrame) -> DataFrame:
    """Per session and tyre set: slopes of lap time, mean tyre pressure and core temperature per lap."""
    w = Window.partitionBy("session_id").orderBy("ended_ms", "lap")
    first_graphics = (deduped.where((F.col("source") == "acpmf_graphics") & valid_session())
                      .groupBy("session_id").agg(F.min("event_time").alias("_first_ms")))
    bounds = (laps.join(first_graphics, "session_id", "left")
              .withColumn("start_ms", F.coalesce(F.lag("ended_ms").over(w), F.col("_first_ms")))
              .where("valid"))
    phys = typed_payload(deduped.where((F.col("source") == "acpmf_physics") & valid_session()), "physics")
    phys = phys.select("session_id", "event_time", _mean4("p.WheelPressure").alias("_pressure"),
                       _mean4("p.TyreCoreTemp").alias("_core"))
    matched = interval_join(phys, bounds.select("session_id", "lap", "start_ms", "ended_ms"),
                            ["session_id"], "event_time", "start_ms", "ended_ms", LAP_BUCKET_MS)
    per_lap = matched.groupBy("session_id", "lap").agg(F.avg("_pressure").alias("pressure"),
                                                       F.avg("_core").alias("core_temp"))
    lapped = bounds.join(per_lap, ["session_id", "lap"], "left")
    return lapped.groupBy("session_id", "tyre_set").agg(
        F.count(F.lit(1)).alias("laps"),
        F.regr_slope("lap_ms", "lap").alias("lap_ms_slope"),
        F.regr_slope("pressure", "lap").alias("pressure_slope"),
        F.regr_slope("core_temp", "lap").alias("core_temp_slope"))


def sector_times(deduped: DataFrame) -> DataFrame:
    """Sector times: a sector ends where CurrentSectorIndex changes."""
    g = previous_values(_graphics(deduped), ["session_id"], ORDER,
                        ["CurrentSectorIndex", "CompletedLaps"], _hour_bucket())
    ends = g.where(F.col("prev_CurrentSectorIndex").isNotNull()
                   & (F.col("CurrentSectorIndex") != F.col("prev_CurrentSectorIndex")))
    ends = ends.select("session_id", (F.col("prev_CompletedLaps") + 1).alias("lap"),
                       F.col("prev_CurrentSectorIndex").alias("sector"), *ORDER, "LastSectorTime")
    first = F.min(F.struct(*ORDER, "LastSectorTime"))
    return (ends.groupBy("session_id", "lap", "sector").agg(first.alias("e"))
            .select("session_id", "lap", "sector", F.col("e.LastSectorTime").alias("sector_ms"),
                    F.col("e.event_time").alias("ended_ms")))


def track_leaderboard(laps: DataFrame, summary: DataFrame, top: int = 10) -> DataFrame:
    """Top drivers per track by best valid lap (ties by usuario_id)."""
    tracks = summary.where(F.col("track").isNotNull()).select("session_id", "track")
    v = laps.where("valid").join(tracks, "session_id")
    best = v.groupBy("track", "usuario_id").agg(
        F.min(F.struct("lap_ms", "ended_ms", "session_id")).alias("b"))
    best = best.select("track", "usuario_id", F.col("b.lap_ms").alias("best_lap_ms"),
                       F.col("b.session_id").alias("session_id"))
    w = Window.partitionBy("track").orderBy("best_lap_ms", "usuario_id")
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("track", F.col("rank").cast("int"), "usuario_id", "best_lap_ms", "session_id"))


def stints(deduped: DataFrame) -> DataFrame:
    """Unbroken drives outside the pit lane, numbered per session, with the start of the next one."""
    g = previous_values(_graphics(deduped), ["session_id"], ORDER, ["IsInPitLane", "event_time", "CurrentTyreSet"],
                        _hour_bucket())
    out, was_out = (F.coalesce(F.col(c) == 0, F.lit(False)) for c in ("IsInPitLane", "prev_IsInPitLane"))
    last = g.groupBy("session_id").agg(F.max(F.struct(*ORDER, "CurrentTyreSet")).alias("last"))
    # starts and stops alternate, so a start's stop is the row behind it
    turns = g.where(out != was_out).withColumn("starts", out)
    along = Window.partitionBy("session_id").orderBy(*ORDER)
    stop = F.lead(F.struct(F.col("prev_event_time").alias("event_time"), F.col("prev_CurrentTyreSet").alias("tyre_set")))
    turns = turns.withColumn("stop", stop.over(along)).withColumn("next_start_ms", F.lead("event_time", 2).over(along))
    found = turns.where("starts").withColumn("stint", F.row_number().over(along)).join(last, "session_id")
    open_end = F.col("stop").isNull()
    return found.select(
        "session_id", "stint", F.col("event_time").alias("start_ms"),
        F.when(open_end, F.col("last.event_time")).otherwise(F.col("stop.event_time")).alias("end_ms"),
        F.when(open_end, F.col("last.CurrentTyreSet")).otherwise(F.col("stop.tyre_set")).alias("tyre_set"),
        "next_start_ms")


def stint_report(deduped: DataFrame, laps: DataFrame) -> DataFrame:
    """Laps, pace, fuel used, tyre set and following pit time of every stint.

    A lap belongs to the stint before its end, the in-lap that ends in the pit lane too.
    """
    found = stints(deduped)
    spans = found.select("session_id", "stint", (F.col("start_ms") + 1).alias("from_ms"),
                         (F.col("next_start_ms") + 1).alias("to_ms"))
    driven = interval_join(laps.select("session_id", "ended_ms", "lap_ms", "valid"), spans, ["session_id"], "ended_ms",
                           "from_ms", "to_ms", STINT_BUCKET_MS)
    valid_ms = F.when(F.col("valid"), F.col("lap_ms"))
    pace = driven.groupBy("session_id", "stint").agg(F.count(F.lit(1)).alias("laps"), F.min(valid_ms).alias("best_ms"),
                                                     F.avg(valid_ms).alias("mean_ms"))
    physics = typed_payload(deduped.where((F.col("source") == "acpmf_physics") & valid_session()), "physics")
    fuel = physics.select("session_id", *ORDER, F.col("p.Fuel").cast("double").alias("fuel"))
    spans = found.select("session_id", "stint", "start_ms", (F.col("end_ms") + 1).alias("to_ms"))
    sample = F.struct(*ORDER, "fuel")
    used = (interval_join(fuel, spans, ["session_id"], "event_time", "start_ms", "to_ms", STINT_BUCKET_MS)
            .groupBy("session_id", "stint").agg((F.min(sample)["fuel"] - F.max(sample)["fuel"]).alias("fuel_used")))
    key = ["session_id", "stint"]
    return found.join(pace, key, "left").join(used, key, "left").select(
        *key, "start_ms", "end_ms", "tyre_set", F.coalesce("laps", F.lit(0)).cast("bigint").alias("laps"), "best_ms",
        "mean_ms", "fuel_used", (F.col("next_start_ms") - F.col("end_ms")).alias("pit_ms"))


def laps_by_tyre_compound(laps: DataFrame, summary: DataFrame) -> DataFrame:
    """Pace of valid laps per track, car, tyre compound and track grip as they were just before the lap ended."""
    setups = laps.where("valid").join(summary.select("session_id", "track", "car_model"), "session_id", "left")
    pace = setups.groupBy("track", "car_model", "tyre_compound", "track_grip").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("usuario_id").alias("drivers"),
        F.count(F.lit(1)).alias("laps"), F.min("lap_ms").alias("best_ms"), F.avg("lap_ms").alias("mean_ms"))
    return pace.select("track", "car_model", "tyre_compound", "track_grip",
                       enum_label(F.col("track_grip"), GRIP_NAMES).alias("grip"),
                       "sessions", "drivers", "laps", "best_ms", "mean_ms")


TRACK_PARTS = 20


def lap_time_loss(deduped: DataFrame, laps: DataFrame, summary: DataFrame, parts: int = TRACK_PARTS) -> DataFrame:
    """Time of every valid lap in equal parts of the track, beside the fastest lap of the same track and car.

    Samples lie anywhere on the track; the time at a part's end is interpolated
    between the first sample at or beyond it and the sample before that one. A
    lap starts at place 0 and time 0 and ends at place 1 with its lap time.
    """
    tracks = summary.where(F.col("track").isNotNull()).select("session_id", "track", "car_model")
    known = laps.where("valid").join(tracks, "session_id").select("session_id", "lap", "lap_ms", "ended_ms", "end_row", "track", "car_model")
    place = F.col("NormalizedCarPosition")
    points = (_graphics(deduped).where(place.between(0, 1)).withColumn("lap", F.col("CompletedLaps") + 1)
              .join(known.select("session_id", "lap", "end_row"), ["session_id", "lap"]).where(F.struct(*ORDER) < F.col("end_row"))
              .select("session_id", "lap", F.struct(*ORDER).alias("at"), place.alias("place"), F.col("ICurrentTime").cast("double").alias("ms")))
    driven = known.join(points.select("session_id", "lap").distinct(), ["session_id", "lap"])
    # the lap's end is the last point: no sample comes behind its end row
    points = points.unionByName(driven.select("session_id", "lap", F.col("end_row").alias("at"), F.lit(1.0).alias("place"), F.col("lap_ms").cast("double").alias("ms")))
    along = Window.partitionBy("session_id", "lap").orderBy("at")
    before = F.coalesce(F.lag(F.struct("place", "ms")).over(along), F.struct(F.lit(0.0).alias("place"), F.lit(0.0).alias("ms")))
    reached = F.coalesce(F.max("place").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    steps = points.withColumn("before", before).withColumn("reached", reached)
    passed = F.filter(F.array(*[F.lit(k) for k in range(1, parts + 1)]), lambda k: (k / parts > F.col("reached")) & (k / parts <= F.col("place")))
    share = (F.col("part") / parts - F.col("before.place")) / (F.col("place") - F.col("before.place"))
    ends = steps.withColumn("part", F.explode(passed)).select(
        "session_id", "lap", "part", (F.col("before.ms") + share * (F.col("ms") - F.col("before.ms"))).alias("end_ms"))
    start = F.coalesce(F.lag("end_ms").over(Window.partitionBy("session_id", "lap").orderBy("part")), F.lit(0.0))
    timed = ends.withColumn("part_ms", F.col("end_ms") - start).drop("end_ms")
    fastest = driven.groupBy("track", "car_model").agg(F.min(F.struct("lap_ms", "ended_ms", "session_id", "lap")).alias("best"))
    own, best = driven.alias("own"), fastest.alias("best")
    pairs = own.join(best, (F.col("own.track") == F.col("best.track")) & F.col("own.car_model").eqNullSafe(F.col("best.car_model"))).select(
        "own.session_id", "own.lap", F.col("best.best.session_id").alias("best_session"), F.col("best.best.lap").alias("best_lap"))
    reference = timed.select(F.col("session_id").alias("best_session"), F.col("lap").alias("best_lap"), "part", F.col("part_ms").alias("reference_ms"))
    return (timed.join(pairs, ["session_id", "lap"]).join(reference, ["best_session", "best_lap", "part"])
            .select("session_id", "lap", "part", "part_ms", "reference_ms"))


def car_track_usage(summary: DataFrame, cars: DataFrame) -> DataFrame:
    """Sessions, drivers and laps per track and car model, with the catalogue's car class."""
    s = summary.where(F.col("track").isNotNull())
    agg = s.groupBy("track", "car_model").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("usuario_id").alias("drivers"),
        F.sum(F.coalesce(F.col("laps"), F.lit(0))).cast("bigint").alias("laps"))
    classes = small_dimension(cars.select("car_model", "car_class"))
    return agg.join(classes, agg["car_model"].eqNullSafe(classes["car_model"]) & classes["car_model"].isNotNull(),
                    "left").select("track", agg["car_model"], "car_class", "sessions", "drivers", "laps")
