"""Value rules of telemetry payloads: what a field may hold, and which fields break that.

The rules are plain data; another one is another entry. Every float of a payload
must be finite besides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.functions.layouts import Field, kept_fields
from laptrace.operators import silver

#: least and greatest value of a field
RANGES = {"Gas": (0, 1), "Brake": (0, 1), "Clutch": (0, 1), "NormalizedCarPosition": (0, 1), "SteerAngle": (-1, 1)}
#: names of a field's codes, and the first code
CODES = {
    "Status": (silver.STATUS_NAMES, 0), "Session": (silver.SESSION_TYPE_NAMES, -1), "Flag": (silver.FLAG_NAMES, 0),
    "Penalty": (silver.PENALTY_NAMES, 0), "TrackGripStatus": (silver.GRIP_NAMES, 0), "RainIntensity": (silver.RAIN_NAMES, 0),
    "RainIntensityIn10Min": (silver.RAIN_NAMES, 0), "RainIntensityIn30Min": (silver.RAIN_NAMES, 0),
}


def _not_finite(value: Column, depth: int) -> Column:
    if depth:
        return F.exists(value, lambda x: _not_finite(x, depth - 1))
    return F.isnan(value) | (F.abs(value) == float("inf"))


def _reason(field: Field, value: Column) -> Column:
    """The rule that a field's value breaks; null for none, also where the payload lacks the field."""
    reason = F.lit(None).cast("string")
    if field.name in CODES:
        names, first = CODES[field.name]
        reason = F.when(~value.between(first, first + len(names) - 1), "unknown_code")
    if field.name in RANGES:
        reason = F.when(~value.between(*RANGES[field.name]), "out_of_range")
    return F.when(_not_finite(value, len(field.shape)), "not_finite").otherwise(reason) if field.base == "f" else reason


def judged(decoded: DataFrame) -> DataFrame:
    """Decoded messages with ``broken``: the fields that break a rule, each with its reason; empty for clean ones."""
    broken = F.array().cast("array<struct<field:string,reason:string>>")
    for kind in silver.KINDS:
        fields = [f for f in kept_fields(kind) if f.base == "f" or f.name in CODES]
        parsed = silver.typed_payload(decoded, kind, f"_{kind}")
        decoded = parsed.withColumn(f"_{kind}", F.when(F.col("kind") == kind, F.col(f"_{kind}")))
        verdicts = F.array(*[F.struct(F.lit(f.name).alias("field"), _reason(f, F.col(f"_{kind}")[f.name]).alias("reason")) for f in fields])
        broken = F.when(F.col("kind") == kind, F.filter(verdicts, lambda v: v["reason"].isNotNull())).otherwise(broken)
    return decoded.withColumn("broken", broken).drop(*[f"_{kind}" for kind in silver.KINDS])


def write_gated(decoded: DataFrame, path: str) -> None:
    """Write every message once: below ``state=clean`` or ``state=quarantined``, a folder per topic."""
    state = F.when(F.size("broken") == 0, "clean").otherwise("quarantined")
    judged(decoded).withColumn("state", state).write.mode("append").partitionBy("state", "topic").parquet(path)


def broken_fields(spark: SparkSession, path: str) -> DataFrame:
    """One row per quarantined message and field that breaks a rule."""
    rows = spark.read.parquet(path).where("state = 'quarantined'")
    return rows.select("topic", "partition", "offset", F.explode("broken").alias("b")).select("topic", "partition", "offset", "b.field", "b.reason")
