"""Continuous capture-to-topic publishing.

Captures and user caches are two streams into one state per rig run. A capture
waits there until the captures before it and a later read of the run's user
cache have arrived, so sessions and users come out as over the whole tables,
in whatever order files arrive. What never arrives holds a run up for at most
``wait_ms`` of the rig's clock. On stop, ``stop_runs`` releases what waits.

State per run: the next ``seq``, the last physics packet id, where sessions
began, which captures are missing, the users read lately, and waiting captures.
Encoded messages go to an exactly-once sink; nothing published is read again.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from laptrace.functions.columns import le_int32
from laptrace.operators import envelope, identity, messages
from laptrace.operators.encode import encode_captures, kind_topic
from laptrace.operators.sessions import length_ok
from laptrace.sources import topic_store

WAIT_MS = 60_000
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

WAITING = "seq bigint, capture_ms bigint, kind string, packet_id int, page binary"
INPUT = ["run_id", "role", "seq", "capture_ms", "kind", "packet_id", "page", "usuario_id", "username", "usable"]
STAMPED = f"run_id string, {WAITING}, session_no bigint, usuario_id string, username string"
RUN_STATE = ("next_seq bigint, last_pid int, newest_ms bigint, read_ms bigint, begins array<bigint>, missing array<bigint>, "
             "read_at array<bigint>, read_id array<string>, read_name array<string>, read_usable array<boolean>")


def take_missing(missing: list[int], seq: int) -> bool:
    """Remove seq from the ranges [start, end, start, end, ...); False if it is in none."""
    at = bisect_right(missing, seq)
    if at % 2 == 0:
        return False
    left, right = missing[at - 1], missing[at]
    missing[at - 1:at + 1] = [x for a, b in ((left, seq), (seq + 1, right)) if a < b for x in (a, b)]
    return True


def user_changes(reads: list[tuple]) -> list[tuple]:
    """The reads (ms, id, name, usable), in time order, that found another active id than the one before."""
    return reads[:1] + [read for before, read in zip(reads, reads[1:]) if read[1] != before[1]]


class RunPublisher(StatefulProcessor):
    """Stamps one run's captures with session and user, in capture order."""

    def __init__(self, wait_ms: int, disorder_ms: int):
        self.wait_ms, self.disorder_ms = wait_ms, disorder_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.run = handle.getValueState("run", RUN_STATE)
        self.waiting = handle.getListState("waiting", WAITING)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = {row[0]: tuple(row) for row in self.waiting.get()}
        next_seq, last_pid, newest, read, begins, missing, *reads = self.run.get() if self.run.exists() else (0, 0, -1, -1, *[()] * 6)
        begins, missing, reads, stopped = list(begins), list(missing), {r[0]: r for r in zip(*reads)}, False
        for frame in rows:
            frame = frame.astype(object).where(frame.notna(), None)
            for role, *capture, user, name, usable in frame[INPUT[1:]].itertuples(index=False, name=None):
                if role == "capture" and (capture[0] >= next_seq or bisect_right(missing, capture[0]) % 2):
                    held.setdefault(capture[0], tuple(capture))
                    newest = max(newest, capture[1])
                elif role == "user":
                    reads.setdefault(capture[1], (capture[1], user, name, usable))
                    read = max(read, capture[1])
                stopped |= role == "stop"
        changes = user_changes([reads[ms] for ms in sorted(reads)])
        usable = [change for change in changes if change[3]]
        times, out = [change[0] for change in usable], []
        for seq in sorted(held):
            _, ms, kind, packet_id, _ = row = held[seq]
            if not stopped and newest < ms + self.wait_ms and (seq > next_seq or read < ms + self.disorder_ms):
                break
            if not take_missing(missing, seq):
                if seq > next_seq:
                    missing += [next_seq, seq]
                next_seq = seq + 1
                if kind == "physics":
                    if packet_id < last_pid:
                        begins.append(seq)
                    last_pid = packet_id
            del held[seq]
            at = bisect_right(times, ms)
            if kind and at:
                out.append((key[0], *row, bisect_right(begins, seq), *usable[at - 1][1:3]))
        # older reads are not overtaken any more: only those that changed the user count
        kept = [r for ms, r in sorted(reads.items()) if ms >= read - self.wait_ms or r in changes]
        self.run.update((next_seq, last_pid, newest, read, begins, missing, *(list(c) for c in (zip(*kept) if kept else [()] * 4))))
        if held:
            self.waiting.put([held[seq] for seq in sorted(held)])
        else:
            self.waiting.clear()
        yield pd.DataFrame(out, columns=["run_id", *INPUT[2:7], "session_no", "usuario_id", "username"])


def _inputs(captures: DataFrame, snapshots: DataFrame, stops: DataFrame) -> DataFrame:
    """Captures, readable user caches and stop requests as rows of one shape."""
    kind = F.when(length_ok(), F.col("kind"))  # other pages only take their place in the order
    caps = captures.select("run_id", F.lit("capture").alias("role"), "seq", "capture_ms", kind.alias("kind"),
                           F.when(length_ok(), le_int32("page", 0)).alias("packet_id"), F.when(length_ok(), F.col("page")).alias("page"))
    users = snapshots.where(F.col("users").isNotNull()).select(
        "run_id", F.lit("user").alias("role"), F.col("observed_ms").alias("capture_ms"), F.col("active_user_id").alias("usuario_id"),
        identity.active_name().alias("username"), identity.snapshot_error().isNull().alias("usable"))
    rows = caps.unionByName(users, allowMissingColumns=True).unionByName(stops.select("run_id", F.lit("stop").alias("role")), allowMissingColumns=True)
    # pandas has no whole numbers with nulls
    filled = {"seq": -1, "capture_ms": -1, "packet_id": 0, "usable": False}
    return rows.select(*[F.coalesce(c, F.lit(filled[c])).alias(c) if c in filled else c for c in INPUT])


def start_publish_stream(captures: DataFrame, snapshots: DataFrame, stops: DataFrame, registry: messages.Registry,
                         store: str, checkpoint: str, available_now: bool = True, interval: str = "1 second",
                         wait_ms: int = WAIT_MS, disorder_ms: int = 0,
                         kafka_servers: str | None = None) -> StreamingQuery:
    """Publish captures under their session and user as messages of their topic.

    ``captures`` and ``snapshots`` are streams; ``stops`` is a stream of run_id
    whose waiting captures go out at once. Reads of one user cache may overtake
    each other by ``disorder_ms`` of the rig's clock. Messages go to the Parquet topic
    store, or to Kafka with all replicas acknowledging where servers are named.
    """
    spark = captures.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # list state needs it; the started query keeps its own copy
    try:
        stamped = _inputs(captures, snapshots, stops).groupBy("run_id").transformWithStateInPandas(
            RunPublisher(wait_ms, disorder_ms), STAMPED, "Append", "None")
        topic = kind_topic(F.col("kind"))
        stamped = stamped.withColumn("topic", topic).where(topic.isin(*registry.latest_value_ids().keys()))
        encoded = encode_captures(envelope.envelope_columns(stamped), registry)
        out = encoded.withColumn("key", F.concat_ws(":", "usuario_id", "event_id"))
        if kafka_servers:
            writer = (out.select("topic", "key", "value").writeStream.format("kafka")
                      .option("kafka.bootstrap.servers", kafka_servers).option("kafka.acks", "all"))
        else:
            writer = topic_store.store_rows(out).writeStream.format("parquet").option("path", store).partitionBy("topic")
        writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def stop_runs(runs: DataFrame, folder: str) -> None:
    """Ask for the waiting captures of these runs: ``folder`` is what the stops stream reads."""
    runs.select("run_id").distinct().write.mode("append").parquet(folder)


def stop_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of stop requests in ``folder``, which is made when it is missing."""
    stop_runs(spark.createDataFrame([], "run_id string"), folder)
    return spark.readStream.schema("run_id string").parquet(folder)
