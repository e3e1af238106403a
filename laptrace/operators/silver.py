"""Silver telemetry: typed payloads, de-duplication, enum names, per-wheel rows, car catalogue.

Payload JSON is parsed on the JVM with ``from_json`` into the struct of its
kind (from the page layouts), so no Python runs here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.functions.columns import utrim
from laptrace.functions.layouts import Field, kept_fields
from laptrace.functions.pagecodec import MAP_TYPES
from laptrace.operators.ordered import small_dimension

KINDS = ("physics", "graphics", "static")
FAMILIES = ("ints", "floats", "texts", "int_arrays", "float_arrays", "float_grids")
WHEELS = ("FL", "FR", "RL", "RR")


def _spark_type(f: Field) -> T.DataType:
    if f.base == "w":
        return T.StringType()
    t: T.DataType = T.IntegerType() if f.base == "i" else T.FloatType()
    for _ in f.shape:
        t = T.ArrayType(t)
    return t


def payload_schema(kind: str) -> T.StructType:
    """Struct of a kind's payload fields, in payload order."""
    return T.StructType([T.StructField(f.name, _spark_type(f)) for f in kept_fields(kind)])


_JSON_OPTIONS = {"allowNonNumericNumbers": "true"}


def typed_payload(df: DataFrame, kind: str, alias: str = "p") -> DataFrame:
    """Parse ``payload`` of rows of one kind into struct column ``alias``."""
    return df.withColumn(alias, F.from_json("payload", payload_schema(kind), _JSON_OPTIONS))


def valid_session() -> Column:
    return F.col("session_id").isNotNull() & ~F.col("session_id").isin("", "no_session")


def _family_map(kind: str, family: str) -> Column:
    fields = [f for f in kept_fields(kind) if f.family == family]
    empty = F.create_map().cast(MAP_TYPES[family])
    if not fields:
        return empty
    pairs = []
    for f in fields:
        pairs += [F.lit(f.name), F.col(f"_p_{kind}")[f.name]]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def flatten_payload(defaulted: DataFrame) -> DataFrame:
    """Envelope plus the payload in typed name-to-value maps (empty maps for other kinds)."""
    df = defaulted
    for kind in KINDS:
        df = df.withColumn(f"_p_{kind}", F.when(F.col("kind") == kind,
                                                 F.from_json("payload", payload_schema(kind), _JSON_OPTIONS)))
    maps = []
    for fam in FAMILIES:
        expr = F.create_map().cast(MAP_TYPES[fam])
        for kind in KINDS:
            expr = F.when(F.col("kind") == kind, _family_map(kind, fam)).otherwise(expr)
        maps.append(expr.alias(fam))
    return df.select("topic", "partition", "offset", "event_id", "event_time", "ingestion_time", "session_id",
                     "usuario_id", "username", "source", "kind", *maps)


DEDUP_KEY = ["source", "usuario_id", "session_id", "event_id", "_payload_key"]


def dedup_silver(defaulted: DataFrame) -> DataFrame:
    """The earliest copy per (source, user, session, event id, payload), with its copy count.

    Equal payloads have equal JSON text (the decoder writes it deterministically),
    so the payload enters the key as a SHA-256 digest to keep the shuffle narrow.
    """
    rows = defaulted.withColumn("_payload_key", F.sha2(F.col("payload"), 256))
    first = F.min(F.struct("event_time", "topic", "partition", "offset"))
    return (rows.groupBy(*DEDUP_KEY)
            .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("f.topic").alias("topic"), F.col("f.partition").alias("partition"),
                    F.col("f.offset").alias("offset"), "source", "usuario_id", "session_id", "event_id",
                    F.col("f.event_time").alias("event_time"), "copies"))


def deduplicated_rows(defaulted: DataFrame) -> DataFrame:
    """Full decoded rows kept by ``dedup_silver``, with their copy count.

    One shuffle by the duplicate key; each window holds one event's copies.
    """
    rows = defaulted.withColumn("_payload_key", F.sha2(F.col("payload"), 256))
    by_key = Window.partitionBy(*DEDUP_KEY)
    first = by_key.orderBy("event_time", "topic", "partition", "offset")
    return (rows.withColumn("_rn", F.row_number().over(first))
            .withColumn("copies", F.count(F.lit(1)).over(by_key))
            .where(F.col("_rn") == 1).drop("_rn", "_payload_key"))


# Enum names, in code order, lower snake case without prefix.
STATUS_NAMES = ["off", "replay", "live", "pause"]
SESSION_TYPE_NAMES = ["unknown", "practice", "qualify", "race", "hotlap", "time_attack", "drift", "drag",
                      "hotstint", "hotstint_superpole"]  # codes -1 .. 8
FLAG_NAMES = ["no", "blue", "yellow", "black", "white", "checkered", "penalty", "green", "orange"]
GRIP_NAMES = ["green", "fast", "optimum", "greasy", "damp", "wet", "flooded"]
RAIN_NAMES = ["none", "drizzle", "light", "medium", "heavy", "thunderstorm"]
PENALTY_NAMES = [
    "none",
    "drive_through_cutting", "stop_and_go_10_cutting", "stop_and_go_20_cutting", "stop_and_go_30_cutting",
    "disqualified_cutting", "remove_best_lap_time_cutting",
    "drive_through_pit_speeding", "stop_and_go_10_pit_speeding", "stop_and_go_20_pit_speeding",
    "stop_and_go_30_pit_speeding", "disqualified_pit_speeding", "remove_best_lap_time_pit_speeding",
    "disqualified_ignored_mandatory_pit", "post_race_time", "disqualified_trolling", "disqualified_pit_entry",
    "disqualified_pit_exit", "disqualified_wrong_way", "drive_through_ignored_driver_stint",
    "disqualified_ignored_driver_stint", "disqualified_exceeded_driver_stint_limit",
]


def enum_label(code: Column, names: list[str], first_code: int = 0) -> Column:
    pairs = []
    for i, name in enumerate(names):
        pairs += [F.lit(first_code + i), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), code)


def label_enums(graphics: DataFrame) -> DataFrame:
    """Names of the status, session type, flag, penalty, grip and rain codes; unknown codes give null."""
    p = typed_payload(graphics, "graphics")
    return p.select(
        "topic", "partition", "offset",
        enum_label(F.col("p.Status"), STATUS_NAMES).alias("status"),
        enum_label(F.col("p.Session"), SESSION_TYPE_NAMES, -1).alias("session_type"),
        enum_label(F.col("p.Flag"), FLAG_NAMES).alias("flag"),
        enum_label(F.col("p.Penalty"), PENALTY_NAMES).alias("penalty"),
        enum_label(F.col("p.TrackGripStatus"), GRIP_NAMES).alias("grip"),
        enum_label(F.col("p.RainIntensity"), RAIN_NAMES).alias("rain"))


WHEEL_ARRAYS = ["WheelSlip", "WheelPressure", "WheelAngularSpeed", "TyreCoreTemp", "SuspensionTravel", "BrakeTemp",
                "SlipRatio", "SlipAngle", "BrakePressure", "PadLife", "DiscLife"]


def unpivot_arrays(physics: DataFrame) -> DataFrame:
    """One row per physics message and wheel (FL, FR, RL, RR) with that wheel's values."""
    p = typed_payload(physics, "physics")
    wheels = F.array(*[F.struct(F.lit(i).alias("wheel_index"), F.lit(w).alias("wheel")) for i, w in enumerate(WHEELS)])
    rows = p.select("topic", "partition", "offset", "p", F.explode(wheels).alias("w"))
    idx = F.col("w.wheel_index") + 1
    return rows.select(
        "topic", "partition", "offset", F.col("w.wheel_index").alias("wheel_index"), F.col("w.wheel").alias("wheel"),
        *[F.try_element_at(F.col(f"p.{name}"), idx).alias(name) for name in WHEEL_ARRAYS],
        F.try_element_at(F.col("p.TyreContactPoint"), idx).alias("contact_point"))


def latest_static(statics: DataFrame) -> DataFrame:
    """Per session: CarModel and Track of its latest static message."""
    p = typed_payload(statics.where(valid_session()), "static")
    last = F.max(F.struct("event_time", "topic", "partition", "offset", F.col("p.CarModel").alias("car_model"),
                          F.col("p.Track").alias("track")))
    return p.groupBy("session_id").agg(last.alias("l")).select(
        "session_id", F.col("l.car_model").alias("car_model"), F.col("l.track").alias("track"))


def enrich_car(statics: DataFrame, cars: DataFrame) -> DataFrame:
    """Catalogue attributes of the car driven in each session (null when not catalogued)."""
    catalogue = small_dimension(cars.select(
        "car_model", utrim("display_name").alias("display_name"), "model_year", "car_class", "model_id", "max_rpm",
        "steer_lock_deg", "bias_offset", "brake_coef"))
    return latest_static(statics).join(catalogue, "car_model", "left").select(
        "session_id", "car_model", "display_name", "model_year", "car_class", "model_id", "max_rpm",
        "steer_lock_deg", "bias_offset", "brake_coef")


def session_summary(deduped: DataFrame, statics: DataFrame | None = None) -> DataFrame:
    """One row per telemetry session: driver, span, samples by kind, laps, track and car.

    Track and car come from the session's latest static row, found in the same
    aggregation unless separate ``statics`` rows are given.
    """
    rows = deduped.where(valid_session())
    laps = F.when(F.col("source") == "acpmf_graphics",
                  F.get_json_object("payload", "$.CompletedLaps").try_cast("int"))
    latest_static_payload = F.max(F.when(F.col("kind") == "static",
                                         F.struct("event_time", "topic", "partition", "offset", "payload")))
    agg = rows.groupBy("session_id").agg(
        F.min(F.struct("event_time", "topic", "partition", "offset", "usuario_id")).alias("first"),
        F.count_distinct("usuario_id").alias("drivers"),
        F.min("event_time").alias("first_event_ms"), F.max("event_time").alias("last_event_ms"),
        F.count_if(F.col("source") == "acpmf_physics").alias("physics_rows"),
        F.count_if(F.col("source") == "acpmf_graphics").alias("graphics_rows"),
        F.count_if(F.col("source") == "acpmf_static").alias("static_rows"),
        F.max(laps).alias("laps"),
        latest_static_payload.alias("_static"))
    if statics is None:
        static_fields = F.from_json(F.col("_static.payload"), payload_schema("static"), _JSON_OPTIONS)
        out = (agg.withColumn("_s", static_fields)
               .withColumn("track", F.col("_s.Track")).withColumn("car_model", F.col("_s.CarModel")))
    else:
        out = agg.join(latest_static(statics), "session_id", "left")
    return out.select("session_id", F.col("first.usuario_id").alias("usuario_id"), "drivers", "first_event_ms",
                      "last_event_ms", "physics_rows", "graphics_rows", "static_rows", "laps", "track", "car_model")


def mixed_user_sessions(defaulted: DataFrame) -> DataFrame:
    """Sessions spanning two or more drivers, with the time of the first switch."""
    rows = defaulted.where(valid_session() & (F.col("usuario_id") != "unknown"))
    per = rows.groupBy("session_id").agg(
        F.sort_array(F.collect_set("usuario_id")).alias("users"), F.count(F.lit(1)).alias("rows"),
        F.min(F.struct("event_time", "topic", "partition", "offset", "usuario_id"))["usuario_id"].alias("_first_user"))
    per = per.where(F.size("users") >= 2)
    switch = (rows.join(per.select("session_id", "_first_user"), "session_id")
              .where(F.col("usuario_id") != F.col("_first_user"))
              .groupBy("session_id").agg(F.min("event_time").alias("switch_ms")))
    return per.join(switch, "session_id", "left").select("session_id", "users", "rows", "switch_ms")
