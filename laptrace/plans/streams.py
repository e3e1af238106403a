"""Streaming and publishing queries.

Each function runs its stream over everything present in the table folder
(``availableNow``), stops it, and returns what the stream wrote, read back as a
batch DataFrame. Sinks and checkpoints live in a fresh folder under the
session's checkpoint root, so a run can be resumed by pointing at the same
folders again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from laptrace.operators import messages
from laptrace.plans.capture import capture_messages
from laptrace.session import scratch_dir
from laptrace.sources import topic_store
from laptrace.sources.tables import read_table, stream_table
from laptrace.streaming import ingest, timing, windows
from laptrace.streaming.publish import start_publish_stream, stop_runs, stop_stream
from laptrace.streaming.sessions import sessionize_stream


def _registry(spark: SparkSession, root: str) -> messages.Registry:
    return messages.Registry.load(read_table(spark, root, "schema_registry"))


def _topic_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, "topic_messages", max_files, file_glob="topic_messages*.parquet")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def publish_messages(spark: SparkSession, root: str, store: str | None = None, kafka_servers: str | None = None) -> DataFrame:
    """Publish the producer's framed messages to their topics and read them back.

    Rows lacking a topic, key or value stay in the store with a reason. Kafka,
    where servers are named, acknowledges from all replicas.
    """
    msgs = capture_messages(spark, root).select("topic", "key", "value", "run_id", "seq", "session_no")
    published = topic_store.publish(msgs, store or scratch_dir(spark, "topics"), kafka_servers)
    return published.select("run_id", "seq", "topic", "key", "value", "partition")


def stream_bronze(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Continuous topic-to-bronze ingest, run until the available input is written."""
    base = output or scratch_dir(spark, "stream-bronze")
    _await(ingest.start_bronze_streams(_topic_stream(spark, root), _registry(spark, root),
                                       os.path.join(base, "tables"), os.path.join(base, "checkpoints")))
    landed = ingest.read_stream_bronze(spark, os.path.join(base, "tables"))
    return landed.select("topic", "partition", "offset", "table", "event_id", "event_time", "session_id",
                         "usuario_id", "year", "month", "day", "hour")


def stream_windows(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Five-minute buckets on the topic stream, emitted as they end and, on stop, as far as they got."""
    base = output or scratch_dir(spark, "stream-windows")
    sink, stops, checkpoint = (os.path.join(base, name) for name in ("emitted", "stops", "checkpoint"))

    def count() -> None:
        windows.start_window_stream(_topic_stream(spark, root), windows.stop_stream(spark, stops), _registry(spark, root),
                                    sink, checkpoint).awaitTermination()

    count()
    windows.stop_buckets(spark, checkpoint, stops)
    count()
    return spark.read.parquet(sink)


def stream_sessionize(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Sessionize the capture stream with per-run state carried across micro-batches."""
    base = output or scratch_dir(spark, "stream-sessions")
    caps = stream_table(spark, root, "page_captures", file_glob="page_captures*.parquet")
    q = (sessionize_stream(caps).writeStream.format("parquet").option("path", os.path.join(base, "out"))
         .option("checkpointLocation", os.path.join(base, "checkpoint")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(os.path.join(base, "out"))


def stream_topic_metrics(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Topic metrics and last offsets kept up to date on the topic stream."""
    base = output or scratch_dir(spark, "stream-metrics")
    report = os.path.join(base, "report")
    ingest.start_topic_metrics_stream(_topic_stream(spark, root), _registry(spark, root), report,
                                      os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(report).select("topic", "decoded", "bytes", "errors", "partitions", "last_offset")


def stream_dedup_silver(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Drop redelivered and repeated telemetry rows on the stream within a 7-hour delay."""
    base = output or scratch_dir(spark, "stream-dedup")
    sink = os.path.join(base, "out")
    ingest.start_dedup_stream(_topic_stream(spark, root), _registry(spark, root), sink,
                              os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(sink)


def live_timing(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Driver, position, laps and last lap of every telemetry session, from the topic stream."""
    base = output or scratch_dir(spark, "live-timing")
    board = os.path.join(base, "board")
    timing.start_timing_stream(_topic_stream(spark, root), _registry(spark, root), board, os.path.join(base, "checkpoint")).awaitTermination()
    return timing.read_board(spark, board)


def stream_publish(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Continuous capture-to-topic flow that follows user switches without a restart."""
    base = output or scratch_dir(spark, "stream-publish")
    store, stops = os.path.join(base, "topics"), os.path.join(base, "stops")

    def publish() -> None:
        caps = stream_table(spark, root, "page_captures", file_glob="page_captures*.parquet")
        users = stream_table(spark, root, "user_snapshots", file_glob="user_snapshots*.parquet")
        start_publish_stream(caps, users, stop_stream(spark, stops), _registry(spark, root), store,
                             os.path.join(base, "checkpoint")).awaitTermination()

    publish()
    stop_runs(read_table(spark, root, "page_captures"), stops)
    publish()
    return topic_store.read_store(spark, store).select("run_id", "seq", "topic", "session_no", "key", "value")
