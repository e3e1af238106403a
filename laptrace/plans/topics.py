"""Consumer-side and broker queries: topic dumps to decoded envelopes, bronze and reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.operators import bronze, messages, metrics
from laptrace.operators.encode import encode_events as _encode_events
from laptrace.session import checkpoint_root, scratch_dir
from laptrace.sources import paths, topic_store
from laptrace.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


def _registry(spark: SparkSession, root: str) -> messages.Registry:
    return messages.Registry.load(read_table(spark, root, "schema_registry"))


def decoded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages with envelope fields as written (no defaults yet)."""
    return messages.decode_messages(_messages(spark, root), _registry(spark, root)).accepted


def defaulted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decoded messages after the envelope defaults (unknown, no_session)."""
    return bronze.default_envelope(decoded_messages(spark, root))


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    return messages.read_topics(_messages(spark, root))


def route_topics(spark: SparkSession, root: str) -> DataFrame:
    return messages.route_topics(_messages(spark, root))


def unframe_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.unframe_messages(_messages(spark, root)).accepted.select(
        "topic", "partition", "offset", "schema_id", "key", "body")


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode_events(_messages(spark, root), _registry(spark, root)).accepted


def resolve_schema_version(spark: SparkSession, root: str) -> DataFrame:
    unframed = messages.unframe_messages(_messages(spark, root)).accepted
    return messages.resolve_schema_version(unframed, _registry(spark, root))


def schemas_seen(spark: SparkSession, root: str) -> DataFrame:
    return messages.schemas_seen(decoded_messages(spark, root))


def default_envelope(spark: SparkSession, root: str) -> DataFrame:
    return defaulted_messages(spark, root).select(
        "topic", "partition", "offset", "event_id", "event_time", "ingestion_time", "session_id",
        "usuario_id", "username", "source")


def payload_to_json(spark: SparkSession, root: str) -> DataFrame:
    return decoded_messages(spark, root).select("topic", "partition", "offset", "event_id", "event_time", "payload")


def partition_columns(spark: SparkSession, root: str, window_seconds: int = bronze.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return bronze.partition_columns(decoded_messages(spark, root), window_seconds)


def bronze_frame(spark: SparkSession, root: str, window_seconds: int = bronze.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Bronze rows of every decoded message, not yet written."""
    return bronze.bronze_rows(decoded_messages(spark, root), window_seconds)


def topics_to_bronze(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Consumer batch job: land decoded messages in one partitioned table per topic.

    Rejects are counted by topic and reason in ``output/rejected``. Writes under ``output`` (a fresh folder under the checkpoint root when not
    given) and returns the rows read back from the landed tables.
    """
    base = output or scratch_dir(spark, "bronze")
    registry = _registry(spark, root)
    tables = bronze.land_topics(_messages(spark, root), registry, base)
    landed = bronze.read_bronze(spark, base, tables)
    return landed.select("topic", "partition", "offset", "table", "event_id", "event_time", "ingestion_time",
                         "session_id", "usuario_id", "username", "source", "payload", "year", "month", "day", "hour")


def write_bronze(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Land bronze and report the partition directories written, with their rows."""
    return bronze.partition_report(topics_to_bronze(spark, root, output))


def rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rejected topic messages counted per topic and reason."""
    split = messages.decode_messages(_messages(spark, root), _registry(spark, root))
    return split.rejected.groupBy("topic", "reason").count()


def conform_bronze(spark: SparkSession, root: str) -> DataFrame:
    return bronze.conform_bronze(read_table(spark, root, "wal_files"))


def backfill_windows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Append saved window records to the bronze tables under ``output`` that lack them, and return these.

    Without bronze tables there, the topics are landed first.
    """
    base = output or scratch_dir(spark, "bronze")
    checkpoint_root(spark)
    if not bronze.tables_in(spark, base):
        bronze.land_topics(_messages(spark, root), _registry(spark, root), base)
    out = bronze.append_backfill(read_table(spark, root, "wal_files"), base)
    return out.select(*bronze.BACKFILL_KEY, "table", "year", "month", "day", "hour")


def profile_schema(spark: SparkSession, root: str) -> DataFrame:
    return bronze.profile_schema(read_table(spark, root, "wal_files"))


def encode_events(spark: SparkSession, root: str) -> DataFrame:
    registry = _registry(spark, root)
    return _encode_events(messages.decode_typed(_messages(spark, root), registry), registry).accepted


def frame_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.frame_messages(read_table(spark, root, "spool"), _registry(spark, root)).accepted


def filter_publishable(spark: SparkSession, root: str) -> DataFrame:
    return messages.filter_publishable(read_table(spark, root, "spool"), _registry(spark, root))


def pending_backlog(spark: SparkSession, root: str) -> DataFrame:
    return messages.pending_backlog(read_table(spark, root, "spool"), read_table(spark, root, "spool_acks"))


def backlog_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pending spool entries per topic: how many, and the oldest one's creation time."""
    return messages.backlog_summary(pending_backlog(spark, root))


def window_file_health(spark: SparkSession, root: str) -> DataFrame:
    """Saved window files in total and those skipped as torn or incomplete."""
    return bronze.count_unusable_files(read_table(spark, root, "wal_files"))


def republish_backlog(spark: SparkSession, root: str, output: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Retry worker job: frame pending spool entries, publish them and acknowledge them.

    Under ``output`` lie the topics, the acknowledgements, which the next run
    reads beside the table's own, and the rejected entries with their reasons.
    """
    base = output or scratch_dir(spark, "republish")
    acks, own = read_table(spark, root, "spool_acks").select("id"), os.path.join(base, "acks")
    if paths.exists(spark, own):
        acks = acks.union(spark.read.schema("id string").parquet(own))
    split = messages.republish_backlog(read_table(spark, root, "spool"), acks, _registry(spark, root))
    split.rejected.write.mode("overwrite").parquet(os.path.join(base, "rejected"))
    published = topic_store.publish(split.accepted, os.path.join(base, "topics"), kafka_servers)
    published.select("id", F.current_timestamp().alias("acked_at")).write.mode("append").parquet(own)
    return published.select("id", "topic", "key", "value", "created_at")


# ---------------------------------------------------------------- reports

def _status(spark: SparkSession, root: str):
    msgs = _messages(spark, root)
    unframed = messages.unframe_messages(msgs)
    decoded_all = messages.decode_all(unframed.accepted, _registry(spark, root))
    return msgs, unframed, decoded_all


def topic_metrics(spark: SparkSession, root: str) -> DataFrame:
    _, unframed, decoded_all = _status(spark, root)
    return metrics.topic_metrics(metrics.message_status(unframed.rejected, decoded_all))


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    return metrics.partition_offsets(decoded_messages(spark, root))


def window_batches(spark: SparkSession, root: str, window_seconds: int = bronze.DEFAULT_WINDOW_SECONDS) -> DataFrame:
    registry = _registry(spark, root)
    return metrics.window_batches(defaulted_messages(spark, root),
                                  messages.schema_version_of(registry, F.col("schema_id")), window_seconds)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return metrics.late_rows(defaulted_messages(spark, root))


def ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.ingest_latency(decoded_messages(spark, root))


def approx_ingest_latency(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_ingest_latency(decoded_messages(spark, root))


def approx_active_drivers(spark: SparkSession, root: str) -> DataFrame:
    return metrics.approx_active_drivers(defaulted_messages(spark, root))


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.redelivery_report(_messages(spark, root))


def ingest_health_report(spark: SparkSession, root: str) -> DataFrame:
    msgs, unframed, decoded_all = _status(spark, root)
    status = metrics.message_status(unframed.rejected, decoded_all)
    decoded = decoded_all.where(F.col("reason").isNull())
    return metrics.ingest_health_report(msgs, status, decoded)


def publish_batches(spark: SparkSession, root: str) -> DataFrame:
    return metrics.publish_batches(read_table(spark, root, "delivery_log"))


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.delivery_metrics(read_table(spark, root, "delivery_log"))


def delivery_outages(spark: SparkSession, root: str) -> DataFrame:
    """Broker outages as each rig saw them, with failed and lost messages."""
    return metrics.delivery_outages(read_table(spark, root, "delivery_log"))


# ---------------------------------------------------------------- DuckDB SQL stating what the queries above return (used by tests)

ROUTE_TOPICS_SQL = """
SELECT DISTINCT topic,
       CASE topic WHEN 'acc.physics.v1' THEN 'bronze/acc_physics'
                  WHEN 'acc.graphics.v1' THEN 'bronze/acc_graphics'
                  WHEN 'acc.static.v1' THEN 'bronze/acc_statics'
                  ELSE 'bronze/' || replace(topic, '.', '_') END AS table_path
FROM topic_messages
"""

READ_TOPICS_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN key IS NULL OR octet_length(key) = 0 THEN NULL ELSE decode(key) END AS key,
       value, "timestamp"
FROM topic_messages
WHERE topic IN ('acc.physics.v1', 'acc.graphics.v1', 'acc.static.v1')
"""

REDELIVERY_REPORT_SQL = """
WITH per_value AS (
  SELECT topic, value, count(*) AS n FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, value)
SELECT topic, sum(n)::BIGINT AS messages, count(*)::BIGINT AS distinct_values,
       (sum(n) - count(*))::BIGINT AS copies, (max(n) - 1)::BIGINT AS max_copies
FROM per_value GROUP BY topic
"""

PUBLISH_BATCHES_SQL = """
SELECT run_id, topic, make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS second,
       sum(messages)::BIGINT AS messages, count(*)::BIGINT AS rows
FROM delivery_log WHERE action = 'enqueue'
GROUP BY run_id, topic, second
"""

PENDING_BACKLOG_SQL = """
SELECT s.id, s.topic, s.key, s.created_at, octet_length(s.payload)::INTEGER AS payload_bytes
FROM spool s
WHERE NOT EXISTS (SELECT 1 FROM spool_acks a WHERE a.id = s.id)
"""

FILTER_PUBLISHABLE_SQL = """
SELECT s.id, s.topic,
       CASE WHEN s.topic IS NULL OR s.topic = '' THEN 'empty_topic'
            WHEN s.key IS NULL OR s.key = '' THEN 'empty_key'
            WHEN s.payload IS NULL OR octet_length(s.payload) = 0 THEN 'empty_payload'
            WHEN NOT EXISTS (SELECT 1 FROM schema_registry r WHERE r.subject = s.topic || '-value')
                 THEN 'no_schema_id' END AS reason
FROM spool s
"""

DELIVERY_METRICS_SQL = """
WITH r AS (
  SELECT run_id, action, messages, (epoch_us(ts) // 30000000) * 30000000 AS w FROM delivery_log),
span AS (SELECT run_id, min(w) AS a, max(w) AS b FROM r GROUP BY run_id),
grid AS (SELECT run_id, unnest(range(a, b + 1, 30000000)) AS w FROM span),
per AS (
  SELECT run_id, w,
         sum(CASE WHEN action = 'enqueue' THEN messages ELSE 0 END) AS enq,
         sum(CASE WHEN action IN ('publish_ok', 'publish_error', 'retry_ok', 'retry_error')
                  THEN messages ELSE 0 END) AS deq,
         sum(CASE WHEN action = 'publish_error' THEN 1 ELSE 0 END) AS perr,
         sum(CASE WHEN action = 'buffer_error' THEN messages ELSE 0 END) AS berr,
         sum(CASE WHEN action = 'retry_ok' THEN messages ELSE 0 END) AS rok,
         sum(CASE WHEN action = 'retry_error' THEN 1 ELSE 0 END) AS rerr,
         sum(CASE WHEN action = 'publish_ok' THEN messages ELSE 0 END) AS pok
  FROM r GROUP BY run_id, w),
run AS (
  SELECT g.run_id, g.w,
         sum(coalesce(enq, 0)) OVER win AS enqueued, sum(coalesce(deq, 0)) OVER win AS dequeued,
         sum(coalesce(perr, 0)) OVER win AS publish_errors, sum(coalesce(berr, 0)) OVER win AS buffer_errors,
         sum(coalesce(rok, 0)) OVER win AS retry_ok, sum(coalesce(rerr, 0)) OVER win AS retry_errors,
         sum(coalesce(pok, 0)) OVER win AS published
  FROM grid g LEFT JOIN per p ON p.run_id = g.run_id AND p.w = g.w
  WINDOW win AS (PARTITION BY g.run_id ORDER BY g.w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, make_timestamp(w + 30000000) AS window_end,
       enqueued::BIGINT AS enqueued, dequeued::BIGINT AS dequeued, publish_errors::BIGINT AS publish_errors,
       buffer_errors::BIGINT AS buffer_errors, retry_ok::BIGINT AS retry_ok, retry_errors::BIGINT AS retry_errors,
       (enqueued - published - buffer_errors - retry_ok)::BIGINT AS backlog
FROM run
"""
