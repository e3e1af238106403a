"""Producer-side queries: rig page dumps and user caches to keyed, framed messages.

Every function takes a Spark session and a folder of Parquet tables and returns
a DataFrame; nothing is collected. Jobs that write return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.functions.columns import window_start_ms
from laptrace.operators import capture_health, envelope, identity, messages, pages, sessions
from laptrace.operators.encode import encode_captures, kind_topic
from laptrace.session import scratch_dir
from laptrace.sources import topic_store
from laptrace.sources.tables import read_table


def _captures(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_captures")


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_snapshots")


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """Stored page dumps as one snapshot table, one row per poll."""
    return pages.read_captures(_captures(spark, root)).accepted


def capture_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Capture health per rig run, over live and salvaged page dumps together."""
    salvaged = read_table(spark, root, "salvaged_captures")
    return capture_health.capture_gaps(_captures(spark, root).unionByName(salvaged))


def decode_physics(spark: SparkSession, root: str) -> DataFrame:
    return pages.decode_physics(_captures(spark, root)).accepted


def decode_graphics(spark: SparkSession, root: str) -> DataFrame:
    return pages.decode_graphics(_captures(spark, root)).accepted


def decode_static(spark: SparkSession, root: str) -> DataFrame:
    return pages.decode_static(_captures(spark, root)).accepted


def project_physics(spark: SparkSession, root: str) -> DataFrame:
    return pages.project_physics(pages.decode_physics(_captures(spark, root)).accepted)


def project_graphics(spark: SparkSession, root: str) -> DataFrame:
    return pages.project_graphics(pages.decode_graphics(_captures(spark, root)).accepted)


def project_static(spark: SparkSession, root: str) -> DataFrame:
    """Kept static fields; only those columns are decoded."""
    decoded = pages.decode_columns(_captures(spark, root), "static", kept_only=True).accepted
    return pages.project_static(decoded)


def sessionize(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize(_captures(spark, root))


def attach_session(spark: SparkSession, root: str) -> DataFrame:
    return sessions.attach_session(_captures(spark, root))


def resolve_active_user(spark: SparkSession, root: str) -> DataFrame:
    return identity.resolve_active_user(_snapshots(spark, root))


def active_user_changes(spark: SparkSession, root: str) -> DataFrame:
    return identity.active_user_changes(_snapshots(spark, root))


def attach_identity(spark: SparkSession, root: str) -> DataFrame:
    caps = pages.read_captures(_captures(spark, root)).accepted
    return identity.attach_identity(caps, identity.active_user_changes(_snapshots(spark, root)))


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    return identity.upsert_users(_snapshots(spark, root))


def build_envelope(spark: SparkSession, root: str) -> DataFrame:
    return envelope.build_envelope(_captures(spark, root), _snapshots(spark, root))


def _topic_rows(spark: SparkSession, root: str, with_pages: bool = False) -> DataFrame:
    """Stamped captures of topics that have a registered ``-value`` schema."""
    registry = messages.Registry.load(read_table(spark, root, "schema_registry"))
    stamped = envelope.stamped_captures(_captures(spark, root), _snapshots(spark, root), with_pages=with_pages)
    topic = kind_topic(F.col("kind"))
    return stamped.withColumn("topic", topic).where(topic.isin(*registry.latest_value_ids().keys()))


def session_window_counts(spark: SparkSession, root: str, window_seconds: int = 300) -> DataFrame:
    """Samples per run, session, driver, topic and 5-minute window, with the bronze partition.

    Counting needs no encoding: the groups come from the stamped captures,
    which is all the message rows depend on.
    """
    rows = _topic_rows(spark, root)
    start = F.timestamp_millis(window_start_ms("capture_ms", window_seconds * 1000))
    grouped = (rows.groupBy("run_id", "session_no", "usuario_id", "topic", start.alias("window_start"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return grouped.select(
        "run_id", "session_no", "usuario_id", "topic", "window_start", "rows",
        messages.topic_table_path(F.col("topic")).alias("table"),
        F.year("window_start").alias("year"), F.month("window_start").alias("month"),
        F.dayofmonth("window_start").alias("day"), F.hour("window_start").alias("hour"))


def capture_messages(spark: SparkSession, root: str) -> DataFrame:
    """Encoded and framed messages with their envelope, before publishing."""
    registry = messages.Registry.load(read_table(spark, root, "schema_registry"))
    events = envelope.envelope_columns(_topic_rows(spark, root, with_pages=True))
    encoded = encode_captures(events, registry)
    return encoded.withColumn("key", F.concat_ws(":", "usuario_id", "event_id"))


def capture_to_topics(spark: SparkSession, root: str, output: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Producer batch job: write keyed, framed Avro messages to the three topics and return them.

    Captures whose page has not its kind's length go to ``output/rejected_pages``.
    """
    base = output or scratch_dir(spark, "captures")
    sessions.rejected_captures(_captures(spark, root)).write.mode("append").parquet(os.path.join(base, "rejected_pages"))
    rows = capture_messages(spark, root).select("topic", "key", "value", "run_id", "seq", "session_no")
    published = topic_store.publish(rows, os.path.join(base, "topics"), kafka_servers)
    return published.select("run_id", "seq", "topic", "session_no", "key", "value")


# ---------------------------------------------------------------- DuckDB SQL stating what the queries above return (used by tests)

UPSERT_USERS_SQL = """
WITH listed AS (
  SELECT run_id, observed_ms, unnest(users) AS u FROM user_snapshots WHERE users IS NOT NULL),
ranked AS (
  SELECT u.id AS id, u.email AS email, u.display_name AS display_name, u.created_at AS created_at,
         observed_ms AS seen_ms,
         row_number() OVER (PARTITION BY u.id ORDER BY observed_ms DESC, run_id DESC) AS rn
  FROM listed WHERE u IS NOT NULL)
SELECT id, email, display_name, created_at, seen_ms FROM ranked WHERE rn = 1
"""

RESOLVE_ACTIVE_USER_SQL = """
WITH snaps AS (SELECT DISTINCT ON (run_id, observed_ms) * FROM user_snapshots),
flagged AS (
  SELECT *,
         CASE WHEN users IS NULL THEN 'unreadable'
              WHEN active_user_id IS NULL OR active_user_id = '' THEN 'no_active_user'
              WHEN NOT list_contains(list_transform(users, lambda x: x.id), active_user_id) THEN 'unknown_active_user'
         END AS error
  FROM snaps),
listed AS (
  SELECT run_id, observed_ms, active_user_id, error,
         unnest(CASE WHEN users IS NULL OR len(users) = 0
                     THEN [NULL::STRUCT(id VARCHAR, email VARCHAR, display_name VARCHAR, created_at TIMESTAMPTZ)]
                     ELSE users END) AS u
  FROM flagged)
SELECT run_id, observed_ms, u.id AS user_id, u.email AS email, u.display_name AS display_name,
       coalesce(u.id = active_user_id, false) AS is_active, error
FROM listed
"""

ACTIVE_USER_CHANGES_SQL = """
WITH snaps AS (SELECT DISTINCT ON (run_id, observed_ms) * FROM user_snapshots WHERE users IS NOT NULL),
flagged AS (
  SELECT run_id, observed_ms, active_user_id, users,
         CASE WHEN active_user_id IS NULL OR active_user_id = '' THEN 'no_active_user'
              WHEN NOT list_contains(list_transform(users, lambda x: x.id), active_user_id) THEN 'unknown_active_user'
         END AS error,
         row_number() OVER (PARTITION BY run_id ORDER BY observed_ms) AS rn,
         lag(active_user_id) OVER (PARTITION BY run_id ORDER BY observed_ms) AS prev
  FROM snaps)
SELECT run_id, observed_ms, active_user_id AS usuario_id,
       list_filter(users, lambda x: x.id = active_user_id)[1].display_name AS username
FROM flagged
WHERE error IS NULL AND (rn = 1 OR prev IS DISTINCT FROM active_user_id)
"""
