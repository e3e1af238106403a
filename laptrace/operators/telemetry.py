"""Physics samples joined with the graphics stream, and what follows from both: braking zones and incidents.

All of it runs on de-duplicated silver rows. Sessions are scanned hour by hour,
with the last values carried over, so a long session is no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.operators.ordered import last_known, previous_values
from laptrace.operators.silver import PENALTY_NAMES, enum_label, typed_payload, valid_session

ROW = ["topic", "partition", "offset"]
ORDER = ["event_time", *ROW]
DAMAGE_PARTS = ["front", "rear", "left", "right", "centre"]  # what CarDamage holds, in its order


def _hour() -> Column:
    return F.floor(F.col("event_time") / 3_600_000)


def _rows(deduped: DataFrame, kind: str, fields: dict[str, str]) -> DataFrame:
    """Rows of one kind that belong to a session, with these payload fields under their new names."""
    own = typed_payload(deduped.where((F.col("source") == f"acpmf_{kind}") & valid_session()), kind)
    return own.select("session_id", "usuario_id", *ORDER, *[F.col(f"p.{field}").alias(name) for name, field in fields.items()])


def _with_lap(physics: DataFrame, deduped: DataFrame) -> DataFrame:
    """Physics rows with lap, place and lap time of their session's latest graphics row by then."""
    seen = _rows(deduped, "graphics", {"lap": "CompletedLaps", "position": "NormalizedCarPosition", "lap_time_ms": "ICurrentTime"})
    seen = seen.select("session_id", *ORDER, F.struct((F.col("lap") + 1).alias("lap"), "position", "lap_time_ms").alias("seen"))
    # graphics rows come before physics rows of the same time
    both = physics.withColumn("turn", F.lit(1)).unionByName(seen.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    order = ["event_time", "turn", "partition", "offset", "topic"]
    return (last_known(both, ["session_id"], order, F.col("seen"), "known", _hour()).where("turn = 1")
            .select(*physics.columns, "known.*"))


def lap_telemetry(deduped: DataFrame) -> DataFrame:
    """Every physics row of a session with its lap, place on the track and lap time, and the driver's inputs.

    The three are null before the session's first graphics row. Values are as sent.
    """
    inputs = {"speed_kmh": "SpeedKmh", "gas": "Gas", "brake": "Brake", "steer": "SteerAngle", "gear": "Gear"}
    return _with_lap(_rows(deduped, "physics", inputs), deduped).select(
        *ROW, "session_id", "usuario_id", "event_time", "lap", "position", "lap_time_ms", *inputs)


def braking_zones(telemetry: DataFrame) -> DataFrame:
    """Unbroken series of samples with the brake on: where and when each starts, its length, speeds and pressure.

    A zone belongs to the lap of its first sample, also when it crosses the line.
    """
    rows = telemetry.where(F.col("lap").isNotNull()).withColumn("on", F.coalesce(F.nanvl("brake", F.lit(0.0)) > 0, F.lit(False)))
    rows = previous_values(rows, ["session_id"], ORDER, ["on"], _hour())
    first = F.struct(*ORDER, "lap", "usuario_id", "position", "speed_kmh")
    starts = F.when(F.col("on") & ~F.coalesce("prev_on", F.lit(False)), first)
    rows = last_known(rows, ["session_id"], ORDER, starts, "first", _hour()).where("on")
    zones = rows.groupBy("session_id", *[F.col(f"first.{c}").alias(c) for c in ORDER]).agg(
        F.min("first").alias("first"), F.max(rows["event_time"]).alias("ended_ms"),
        F.min(F.when(~F.isnan("speed_kmh"), F.col("speed_kmh"))).alias("min_kmh"), F.max("brake").alias("max_brake"))
    number = F.row_number().over(Window.partitionBy("session_id", "first.lap").orderBy(*ORDER))
    return zones.select(
        "session_id", "first.lap", number.alias("zone"), "first.usuario_id", F.col("first.position").alias("start_position"),
        F.col("event_time").alias("started_ms"), (F.col("ended_ms") - F.col("event_time")).alias("duration_ms"),
        F.col("first.speed_kmh").alias("entry_kmh"), "min_kmh", "max_brake")


def penalties(deduped: DataFrame) -> DataFrame:
    """Graphics rows that show another penalty than the row before."""
    rows = _rows(deduped, "graphics", {"penalty": "Penalty", "completed": "CompletedLaps", "position": "NormalizedCarPosition"})
    rows = previous_values(rows, ["session_id"], ORDER, ["penalty", "event_time"], _hour())
    new = F.col("prev_event_time").isNotNull() & (F.col("penalty") != 0) & ~F.col("penalty").eqNullSafe(F.col("prev_penalty"))
    return rows.where(new).select(
        *ROW, "session_id", "usuario_id", "event_time", F.lit("penalty").alias("kind"),
        enum_label(F.col("penalty"), PENALTY_NAMES).alias("detail"), (F.col("completed") + 1).alias("lap"), "position",
        F.lit(None).cast("double").alias("damage"))


def hits(deduped: DataFrame) -> DataFrame:
    """Physics rows with more damage to a part of the car than the row before; missing and NaN damage is none."""
    rows = _rows(deduped, "physics", {"sent": "CarDamage"})
    parts = [F.coalesce(F.nanvl(F.get("sent", F.lit(i)).cast("double"), F.lit(0.0)), F.lit(0.0)) for i in range(len(DAMAGE_PARTS))]
    rows = previous_values(rows.withColumn("now", F.array(*parts)).drop("sent"), ["session_id"], ORDER, ["now"], _hour())
    rises = F.zip_with("now", "prev_now", lambda now, before: F.greatest(now - before, F.lit(0.0)))
    rows = rows.withColumn("rises", rises).where(F.exists("rises", lambda rise: rise > 0))
    most = F.array_position("rises", F.array_max("rises")).cast("int")
    found = rows.select("session_id", "usuario_id", *ORDER, F.element_at(F.array(*map(F.lit, DAMAGE_PARTS)), most).alias("detail"),
                        F.aggregate("rises", F.lit(0.0), lambda total, rise: total + rise).alias("damage"))
    return _with_lap(found, deduped).select(
        *ROW, "session_id", "usuario_id", "event_time", F.lit("hit").alias("kind"), "detail", "lap", "position", "damage")


def incident_log(deduped: DataFrame) -> DataFrame:
    """Every new penalty and every hit that damaged a car, with driver, lap and place on the track."""
    return penalties(deduped).unionByName(hits(deduped))
