"""Structured Streaming jobs on the topic stream.

* ``start_bronze_streams``: continuous topic -> bronze ingest, one exactly-once
  file sink per topic table and one for other topics, each with its checkpoint. No watermark: late rows
  are always written.
* ``start_topic_metrics_stream``: per (topic, partition) running counters in
  complete mode; every micro-batch rewrites the per-topic report.
* ``start_dedup_stream``: silver de-duplication bounded by a delay between
  copies (``dropDuplicatesWithinWatermark``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laptrace.operators import bronze, messages, metrics
from laptrace.operators.messages import Registry
from laptrace.sources import paths


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _table_dir(table: str) -> str:
    return table.replace("/", "_")


OTHER_TOPICS = "other_topics"


def start_bronze_streams(stream: DataFrame, registry: Registry, base: str, checkpoints: str,
                         topics=messages.TOPICS, available_now: bool = True,
                         interval: str = "1 second") -> list[StreamingQuery]:
    """One append-only, partitioned file sink per topic table, and one for all other topics; resumes from its checkpoint."""
    queries = []
    cols = [f.name for f in bronze.LINEAGE_SCHEMA.fields] + [f.name for f in bronze.BRONZE_SCHEMA.fields]
    for topic in topics:
        rows = bronze.bronze_rows(messages.decode_messages(stream.where(F.col("topic") == topic), registry).accepted)
        table_name = messages.table_of_topic(topic)
        writer = (rows.select(*cols).writeStream.format("parquet")
                  .partitionBy(*bronze.PARTITION_COLUMNS)
                  .option("path", os.path.join(base, table_name))
                  .option("checkpointLocation", os.path.join(checkpoints, _table_dir(table_name)))
                  .outputMode("append"))
        queries.append(_trigger(writer, available_now, interval).start())
    # topics without a table of their own share a sink, parted by table
    named = F.coalesce(F.col("topic").isin(*topics), F.lit(False))
    rows = bronze.bronze_rows(messages.decode_messages(stream.where(~named), registry).accepted)
    writer = (rows.select(*cols, messages.topic_table_path(F.col("topic")).alias("table")).writeStream.format("parquet")
              .partitionBy("table", *bronze.PARTITION_COLUMNS)
              .option("path", os.path.join(base, OTHER_TOPICS))
              .option("checkpointLocation", os.path.join(checkpoints, OTHER_TOPICS))
              .outputMode("append"))
    queries.append(_trigger(writer, available_now, interval).start())
    return queries


def read_stream_bronze(spark: SparkSession, base: str, topics=messages.TOPICS) -> DataFrame:
    tables = []
    for topic in topics:
        name = messages.table_of_topic(topic)
        if paths.exists(spark, os.path.join(base, name)):
            tables.append(name)
    landed = bronze.read_bronze(spark, base, tables)
    others = os.path.join(base, OTHER_TOPICS)
    return landed.unionByName(spark.read.schema(landed.schema).parquet(others)) if paths.exists(spark, others) else landed


def start_topic_metrics_stream(stream: DataFrame, registry: Registry, report: str, checkpoint: str,
                               available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Running per-partition counters; each micro-batch rewrites the per-topic report."""
    unframed = messages.unframe_messages(stream)
    status = metrics.message_status(unframed.rejected, messages.decode_all(unframed.accepted, registry))
    per_partition = status.groupBy("topic", "partition").agg(
        F.count_if("ok").alias("decoded"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("value_len"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(~F.col("ok")).alias("errors"),
        F.max(F.when(F.col("ok"), F.col("offset"))).alias("last_offset"))

    def write_report(batch: DataFrame, batch_id: int) -> None:
        per_topic = batch.groupBy("topic").agg(
            F.sum("decoded").cast("bigint").alias("decoded"), F.sum("bytes").cast("bigint").alias("bytes"),
            F.sum("errors").cast("bigint").alias("errors"),
            F.count_if(F.col("decoded") > 0).cast("int").alias("partitions"),
            F.max("last_offset").alias("last_offset"))
        per_topic.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(report)

    writer = (per_partition.writeStream.outputMode("complete").foreachBatch(write_report)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_dedup_stream(stream: DataFrame, registry: Registry, sink: str, checkpoint: str, delay: str = "7 hours",
                       available_now: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Keep one row per (source, user, session, event id, payload) arriving within ``delay`` of its first copy."""
    decoded = bronze.default_envelope(messages.decode_messages(stream, registry).accepted)
    # the delay runs from a row's arrival: rows of rigs that were offline are new, not too late
    rows = (decoded.withColumn("_arrived", F.current_timestamp())
            .withColumn("_payload_key", F.sha2("payload", 256))
            .withWatermark("_arrived", delay)
            .dropDuplicatesWithinWatermark(["source", "usuario_id", "session_id", "event_id", "_payload_key"]))
    out = rows.select("source", "usuario_id", "session_id", "event_id", "payload", "event_time")
    writer = (out.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now, interval).start()
