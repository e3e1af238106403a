"""Five-minute buckets on the topic stream.

Each bucket is one key with its own state and an event-time timer. It goes out
once, ``delay`` after event time has passed its end, and its state is gone. Rows that
come later still are never dropped: they go out at once as a further row with the
same key. On stop, ``stop_buckets`` asks for every bucket that is still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from laptrace.functions.columns import window_start_ms
from laptrace.operators import bronze, messages
from laptrace.streaming.publish import ROCKS_DB, STATE_STORE

KEY = ["topic", "usuario_id", "session_id", "start_ms"]
STOPS = "topic string, usuario_id string, session_id string, start_ms bigint"
BUCKET = "records bigint, schema_versions array<int>"
EMITTED = f"{STOPS}, {BUCKET}"
STOP = -1  # in place of a schema version


class BucketCounter(StatefulProcessor):
    """Counts the rows of one bucket and collects their schema versions."""

    def __init__(self, length_ms: int):
        self.length_ms = length_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bucket = handle.getValueState("bucket", BUCKET)

    def _emit(self, key: tuple, records: int, versions: set[int]) -> pd.DataFrame:
        rows = [(*key, records, sorted(versions))] if records else []
        return pd.DataFrame(rows, columns=[*KEY, "records", "schema_versions"])

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        is_open = self.bucket.exists()
        records, versions = self.bucket.get() if is_open else (0, ())
        versions, stopped = set(versions), False
        for frame in rows:
            counted = frame["version"] != STOP
            stopped |= not counted.all()
            records += int(counted.sum())
            versions |= set(frame["version"][counted].tolist())
        end = key[3] + self.length_ms
        if stopped or timerValues.getCurrentWatermarkInMs() >= end:
            if is_open:
                self.bucket.clear()
                self.handle.deleteTimer(end)
            yield self._emit(key, records, versions)
            return
        self.bucket.update((records, sorted(versions)))
        if not is_open:
            self.handle.registerTimer(end)
        yield self._emit(key, 0, set())

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        records, versions = self.bucket.get() if self.bucket.exists() else (0, ())
        self.bucket.clear()
        yield self._emit(key, records, set(versions))


def start_window_stream(stream: DataFrame, stops: DataFrame, registry: messages.Registry, sink: str, checkpoint: str,
                        window_seconds: int = 300, delay: str = "10 minutes", available_now: bool = True,
                        interval: str = "5 seconds") -> StreamingQuery:
    """Write each bucket to ``sink`` once event time, less ``delay``, has passed its end.

    ``stops`` is a stream of bucket keys that go out at once (see ``stop_buckets``).
    """
    spark, length = stream.sparkSession, int(window_seconds) * 1000
    decoded = bronze.default_envelope(messages.decode_messages(stream, registry).accepted)
    timed = decoded.withColumn("_at", F.timestamp_millis("event_time")).withWatermark("_at", delay)
    # without the watermarked column, Spark keeps the rows that are behind the watermark
    rows = timed.select("topic", "usuario_id", "session_id", window_start_ms("event_time", length).alias("start_ms"),
                        messages.schema_version_of(registry, F.col("schema_id")).alias("version"))
    rows = rows.unionByName(stops.withColumn("version", F.lit(STOP)))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # timers need it; the started query keeps its own copy
    try:
        buckets = rows.groupBy(*KEY).transformWithStateInPandas(BucketCounter(length), EMITTED, "Append", "EventTime")
        out = buckets.select("topic", "usuario_id", "session_id", F.timestamp_millis("start_ms").alias("window_start"),
                             F.timestamp_millis(F.col("start_ms") + length).alias("window_end"), "records", "schema_versions")
        writer = (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
                  .outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stop_buckets(spark: SparkSession, checkpoint: str, folder: str) -> None:
    """Ask for every bucket that the stopped stream of ``checkpoint`` holds open.

    ``folder`` is what the stops stream reads; the buckets go out when the stream runs next.
    """
    held = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "bucket").load()
    held.select("key.*").write.mode("append").parquet(folder)


def stop_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of stop requests in ``folder``, which is made when it is missing."""
    spark.createDataFrame([], STOPS).write.mode("append").parquet(folder)
    return spark.readStream.schema(STOPS).parquet(folder)
