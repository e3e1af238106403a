"""Explicit schemas of the stored tables and a reader for each.

Reading with a declared schema keeps types stable across dumps (no inference),
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
])

PAGE_CAPTURES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("capture_ms", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("page", T.BinaryType()),
])

CACHED_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

USER_SNAPSHOTS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("observed_ms", T.LongType()),
    T.StructField("users", T.ArrayType(CACHED_USER)),
    T.StructField("active_user_id", T.StringType()),
])

DELIVERY_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("messages", T.LongType()),
])

SPOOL = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("created_at", T.TimestampType()),
])

SPOOL_ACKS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("acked_at", T.TimestampType()),
])

WAL_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

AUTH_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("password_bytes", T.IntegerType()),
    T.StructField("password_ok", T.BooleanType()),
    T.StructField("machine_uid", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("token_hash", T.StringType()),
    T.StructField("issued_token_hash", T.StringType()),
])

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("schema_str", T.StringType()),
])

CAR_MODELS = T.StructType([
    T.StructField("car_model", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("car_class", T.StringType()),
    T.StructField("model_id", T.IntegerType()),
    T.StructField("display_pages", T.ArrayType(T.IntegerType())),
    T.StructField("brake_coef", T.DoubleType()),
    T.StructField("bias_offset", T.DoubleType()),
    T.StructField("steer_lock_deg", T.IntegerType()),
    T.StructField("max_rpm", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "topic_messages": TOPIC_MESSAGES,
    "page_captures": PAGE_CAPTURES,
    "salvaged_captures": PAGE_CAPTURES,
    "user_snapshots": USER_SNAPSHOTS,
    "delivery_log": DELIVERY_LOG,
    "spool": SPOOL,
    "spool_acks": SPOOL_ACKS,
    "wal_files": WAL_FILES,
    "auth_log": AUTH_LOG,
    "schema_registry": SCHEMA_REGISTRY,
    "car_models": CAR_MODELS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Read Parquet files of table ``name`` arriving in ``folder`` as a stream.

    ``file_glob`` picks files by name, e.g. ``topic_messages*.parquet`` when
    several tables share one folder. A match may also be a folder of Parquet files,
    as Spark writes tables.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(folder, file_glob) if file_glob else folder)
