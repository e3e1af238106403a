"""Live timing board: where each telemetry session stands, kept up to date on the topic stream.

Spark's state holds one small row per session, its message with the latest event
time, so late messages and any order of arrival give the same board. Each
micro-batch writes the sessions that changed under its own number; a repeated
batch replaces what it wrote before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laptrace.operators import messages, silver

ORDER = ["event_time", "topic", "partition", "offset"]
FIELDS = "Position int, CompletedLaps int, ILastTime int, IBestTime int, IsInPitLane int, Flag int"


def latest_timing(decoded: DataFrame) -> DataFrame:
    """session_id and ``last``, the timing of its latest graphics message."""
    rows = decoded.where((F.col("kind") == "graphics") & silver.valid_session())
    return rows.withColumn("p", F.from_json("payload", FIELDS)).groupBy("session_id").agg(
        F.max(F.struct(*ORDER, "usuario_id", "username", "p")).alias("last"))


def start_timing_stream(stream: DataFrame, registry: messages.Registry, board: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 second") -> StreamingQuery:
    """Write the sessions that each micro-batch changed below ``board``."""
    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(board, f"batch={batch_id}"))

    timing = latest_timing(messages.decode_messages(stream, registry).accepted)
    writer = timing.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as it stands: one row per session."""
    last = spark.read.parquet(board).groupBy("session_id").agg(F.max("last").alias("last"))
    user = F.when(F.col("last.usuario_id") == "", "unknown").otherwise(F.col("last.usuario_id"))
    return last.select(
        "session_id", user.alias("usuario_id"), "last.username", "last.event_time", F.col("last.p.Position").alias("position"),
        F.col("last.p.CompletedLaps").alias("completed_laps"), F.col("last.p.ILastTime").alias("last_lap_ms"),
        F.col("last.p.IBestTime").alias("best_lap_ms"), (F.col("last.p.IsInPitLane") != 0).alias("in_pit_lane"),
        silver.enum_label(F.col("last.p.Flag"), silver.FLAG_NAMES).alias("flag"))
