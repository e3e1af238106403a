"""Merged bronze files: every row once for readers, also after a run that stopped halfway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from laptrace.operators import bronze

TABLE = "bronze/acc_physics"


def _append(spark, base, numbers, users=("7", "007", "unknown")):
    """Append made-up rows to the bronze table, a file per user."""
    rows = [(f"e{n}", n, user) for n in numbers for user in users]
    df = spark.createDataFrame(rows, "event_id string, event_time long, usuario_id string").coalesce(1)
    have = {"usuario_id", "event_id", "event_time"}
    fixed = {"session_id": "a/b=c", "year": 2026, "month": 1, "day": 5, "hour": 3, "payload": "{}"}
    fields = bronze.LINEAGE_SCHEMA.fields + bronze.BRONZE_SCHEMA.fields
    df = df.select(*[F.col(f.name) if f.name in have else F.lit(fixed.get(f.name)).cast(f.dataType).alias(f.name) for f in fields])
    bronze.write_bronze_table(df, os.path.join(base, TABLE), True)


def _rows(spark, base):
    return sorted(map(str, bronze.read_bronze(spark, base, [TABLE]).collect()))


def _files(report):
    return {r.usuario_id: (r.rows, r.files_before, r.files_after) for r in report.collect()}


def test_files_near_the_target_are_not_multiplied(spark, tmp_path):
    base = str(tmp_path)
    for n in range(5):
        _append(spark, base, [n], users=("7",))
    size = max(os.path.getsize(f) for f in (tmp_path / TABLE).rglob("*.parquet"))
    before = _rows(spark, base)
    rows, was, now = _files(bronze.compact_bronze(spark, base, target_bytes=2 * size))["7"]
    assert (rows, was) == (5, 5) and now <= 3
    assert _rows(spark, base) == before
    assert _files(bronze.compact_bronze(spark, base, target_bytes=1))["7"] == (5, now, now)
