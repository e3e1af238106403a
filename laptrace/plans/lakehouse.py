"""Silver and gold queries over decoded telemetry."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.operators import gold, quarantine, ratings, silver, telemetry
from laptrace.plans.topics import decoded_messages, defaulted_messages
from laptrace.session import scratch_dir
from laptrace.sources.tables import read_table


def _cars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_models")


def _deduped(spark: SparkSession, root: str) -> DataFrame:
    return silver.deduplicated_rows(defaulted_messages(spark, root))


def flatten_payload(spark: SparkSession, root: str) -> DataFrame:
    return silver.flatten_payload(defaulted_messages(spark, root))


def dedup_silver(spark: SparkSession, root: str) -> DataFrame:
    return silver.dedup_silver(defaulted_messages(spark, root))


def label_enums(spark: SparkSession, root: str) -> DataFrame:
    return silver.label_enums(defaulted_messages(spark, root).where(F.col("kind") == "graphics"))


def unpivot_arrays(spark: SparkSession, root: str) -> DataFrame:
    return silver.unpivot_arrays(defaulted_messages(spark, root).where(F.col("kind") == "physics"))


def enrich_car(spark: SparkSession, root: str) -> DataFrame:
    statics = defaulted_messages(spark, root).where(F.col("kind") == "static")
    return silver.enrich_car(statics, _cars(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return silver.session_summary(_deduped(spark, root))


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def mixed_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return silver.mixed_user_sessions(defaulted_messages(spark, root))


def _laps(spark: SparkSession, root: str) -> DataFrame:
    return gold.lap_ends(_deduped(spark, root))


def lap_pace(spark: SparkSession, root: str) -> DataFrame:
    return gold.lap_pace(_laps(spark, root))


def lap_consistency(spark: SparkSession, root: str) -> DataFrame:
    return gold.lap_consistency(_laps(spark, root))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    d = _deduped(spark, root)
    return gold.tyre_degradation(d, gold.lap_ends(d))


def sector_times(spark: SparkSession, root: str) -> DataFrame:
    return gold.sector_times(_deduped(spark, root))


def track_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    d = _deduped(spark, root)
    return gold.track_leaderboard(gold.lap_ends(d), silver.session_summary(d))


def stint_report(spark: SparkSession, root: str) -> DataFrame:
    """Each session's stints between pit visits with laps, pace, fuel used, tyre set and pit time."""
    d = _deduped(spark, root)
    return gold.stint_report(d, gold.lap_ends(d))


def session_laps_by_tyre_compound(spark: SparkSession, root: str) -> DataFrame:
    """Lap pace by tyre compound and track grip on each track and car."""
    d = _deduped(spark, root)
    return gold.laps_by_tyre_compound(gold.lap_ends(d), silver.session_summary(d))


def lap_time_loss(spark: SparkSession, root: str) -> DataFrame:
    """Where on the track each valid lap loses time against the fastest lap of the same track and car."""
    d = _deduped(spark, root)
    return gold.lap_time_loss(d, gold.lap_ends(d), silver.session_summary(d))


def lap_telemetry(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every physics sample with its lap, place and lap time as a silver table; returns its rows."""
    path = output or scratch_dir(spark, "lap-telemetry")
    telemetry.lap_telemetry(_deduped(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def braking_zones(spark: SparkSession, root: str) -> DataFrame:
    """Where on each lap a driver brakes, how hard and for how long, and the speed lost."""
    return telemetry.braking_zones(telemetry.lap_telemetry(_deduped(spark, root)))


def driver_ratings(spark: SparkSession, root: str, weight: float = 1.0) -> DataFrame:
    """Each driver's pace with the effects of track and car taken out."""
    d = _deduped(spark, root).checkpoint(eager=True)
    return ratings.driver_ratings(gold.lap_ends(d), silver.session_summary(d), weight)


def incident_log(spark: SparkSession, root: str) -> DataFrame:
    """Penalties and damaging hits with driver, lap and place on the track."""
    return telemetry.incident_log(_deduped(spark, root))


def quarantine_telemetry(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Part decoded telemetry into clean and quarantined tables; returns the fields that break a rule."""
    path = output or scratch_dir(spark, "gated")
    quarantine.write_gated(decoded_messages(spark, root), path)
    return quarantine.broken_fields(spark, path)


def car_track_usage(spark: SparkSession, root: str) -> DataFrame:
    return gold.car_track_usage(_summary(spark, root), _cars(spark, root))


def _write_tables(spark: SparkSession, base: str, tables: dict[str, DataFrame]) -> DataFrame:
    summary = None
    for name, df in tables.items():
        path = os.path.join(base, name)
        df.write.mode("overwrite").parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        summary = row if summary is None else summary.unionByName(row)
    return summary


def build_silver(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Silver job: one flattened, de-duplicated, labelled table per topic.

    Each table holds the kept copy of every message with its typed payload
    maps, copy count and, for graphics, the enum names.
    """
    base = output or scratch_dir(spark, "silver")
    defaulted = defaulted_messages(spark, root).checkpoint(eager=True)
    kept = silver.dedup_silver(defaulted).select("topic", "partition", "offset", "copies")
    flat = silver.flatten_payload(defaulted).join(kept, ["topic", "partition", "offset"])
    labels = silver.label_enums(defaulted.where(F.col("kind") == "graphics"))
    flat = flat.join(labels, ["topic", "partition", "offset"], "left")
    topics = [r.topic for r in defaulted.select("topic").distinct().collect()]
    tables = {f"silver_{t.replace('.', '_')}": flat.where(F.col("topic") == t) for t in sorted(topics)}
    return _write_tables(spark, base, tables)


def build_gold(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Gold job: lap pace, lap consistency and tyre degradation tables."""
    base = output or scratch_dir(spark, "gold")
    deduped = _deduped(spark, root).checkpoint(eager=True)
    laps = gold.lap_ends(deduped).checkpoint(eager=True)
    return _write_tables(spark, base, {
        "lap_pace": gold.lap_pace(laps),
        "lap_consistency": gold.lap_consistency(laps),
        "tyre_degradation": gold.tyre_degradation(deduped, laps),
    })
