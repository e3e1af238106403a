"""Stamping captures into telemetry events: session, user, ids, times, source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.functions.columns import name_uuid
from laptrace.operators.identity import active_user_changes, attach_identity
from laptrace.operators.sessions import DEFAULT_CHUNK_ROWS, accepted_captures, accepted_pages, assign_sessions


def stamped_captures(captures: DataFrame, snapshots: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                     with_pages: bool = False) -> DataFrame:
    """Accepted captures with session_no and the user active at capture time.

    Columns: run_id, seq, capture_ms, kind, packet_id, session_no, usuario_id,
    username, and ``page`` when ``with_pages``. Captures without a user are
    dropped. Sessions and users are computed on narrow rows; pages join back
    on (run_id, seq), the key their de-duplication is already partitioned by.
    """
    narrow = accepted_captures(captures)
    sessions = assign_sessions(narrow, chunk_rows)
    users = attach_identity(narrow.select("run_id", "seq", "capture_ms"), active_user_changes(snapshots))
    stamped = sessions.join(users, ["run_id", "seq"])
    if with_pages:
        stamped = stamped.join(accepted_pages(captures), ["run_id", "seq"])
    return stamped


def envelope_columns(stamped: DataFrame) -> DataFrame:
    """Add the event envelope to stamped captures.

    event_id is the decimal packet id for physics and graphics and a
    name-based UUID of (run_id, seq) for static; both times are capture_ms (one
    clock reading); session_id is a name-based UUID of (run_id, session_no),
    so re-runs and task retries agree.
    """
    event_id = F.when(F.col("kind") == "static", name_uuid(F.lit("static-event"), "run_id", "seq")) \
        .otherwise(F.col("packet_id").cast("string"))
    return stamped.select(
        "*",
        event_id.alias("event_id"),
        F.col("capture_ms").alias("event_time"),
        F.col("capture_ms").alias("ingestion_time"),
        name_uuid(F.lit("session"), "run_id", "session_no").alias("session_id"),
        F.concat(F.lit("acpmf_"), F.col("kind")).alias("source"),
    )


def build_envelope(captures: DataFrame, snapshots: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One envelope row per capture that has both a session and a user."""
    env = envelope_columns(stamped_captures(captures, snapshots, chunk_rows))
    return env.select("run_id", "seq", "event_id", "event_time", "ingestion_time", "session_no",
                      "session_id", "usuario_id", "username", "source")
