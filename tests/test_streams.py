"""Streams equal their batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laptrace.operators import sessions
from laptrace.plans import topics
from laptrace.sources import topic_store
from laptrace.sources.tables import read_table, stream_table
from laptrace.streaming import ingest, windows
from laptrace.streaming.sessions import sessionize_stream


def _split_table(spark, root, name, parts, order=None):
    """Write a table as several Parquet files in a new folder; returns the file paths in order."""
    out = tempfile.mkdtemp(prefix=f"{name}-parts-")
    df = read_table(spark, root, name)
    if order:
        df = df.repartitionByRange(parts, *order)
    else:
        df = df.repartition(parts)
    df.write.parquet(os.path.join(out, "all"))
    files = sorted(f for f in os.listdir(os.path.join(out, "all")) if f.endswith(".parquet"))
    return out, [os.path.join(out, "all", f) for f in files]


def test_stream_bronze_resumes_without_loss_or_duplicates(spark, sf001):
    staged, files = _split_table(spark, sf001, "topic_messages", 4)
    source = os.path.join(staged, "source")
    os.makedirs(source)
    base = tempfile.mkdtemp(prefix="stream-bronze-")
    registry = topics._registry(spark, sf001)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"topic_messages-{i}.parquet"))
        if i in (1, len(files) - 1):
            stream = stream_table(spark, source, "topic_messages", max_files_per_trigger=1)
            for q in ingest.start_bronze_streams(stream, registry, os.path.join(base, "tables"),
                                                 os.path.join(base, "ckpt")):
                q.awaitTermination()
    landed = ingest.read_stream_bronze(spark, os.path.join(base, "tables"))
    key = ["topic", "partition", "offset", "event_id", "session_id", "usuario_id", "year", "month", "day", "hour"]
    got = sorted(map(tuple, landed.select(*key).collect()))
    want = sorted(map(tuple, topics.bronze_frame(spark, sf001).select(*key).collect()))
    assert got == want


def test_stream_sessionize_equals_batch(spark, sf001):
    staged, files = _split_table(spark, sf001, "page_captures", 3, order=["seq"])
    source = os.path.join(staged, "source")
    os.makedirs(source)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"page_captures-{i}.parquet"))
    out = tempfile.mkdtemp(prefix="stream-sessions-")
    caps = stream_table(spark, source, "page_captures", max_files_per_trigger=1)
    q = (sessionize_stream(caps).writeStream.format("parquet").option("path", os.path.join(out, "o"))
         .option("checkpointLocation", os.path.join(out, "c")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.run_id, r.seq): (r.session_no, r.late) for r in spark.read.parquet(os.path.join(out, "o")).collect()}
    batch = sessions.session_rows(read_table(spark, sf001, "page_captures")).collect()
    assert got == {(r.run_id, r.seq): (r.session_no, False) for r in batch}


def test_stream_windows_and_dedup_match_batch(spark, sf001):
    from laptrace.plans import streams

    got = streams.stream_windows(spark, sf001)
    merged = got.groupBy("topic", "usuario_id", "session_id", "window_start").agg(
        F.sum("records").alias("records"), F.sort_array(F.array_distinct(F.flatten(F.collect_list("schema_versions")))).alias("v"))
    want = topics.window_batches(spark, sf001)
    assert sorted(map(tuple, merged.collect())) == sorted(
        map(tuple, want.select("topic", "usuario_id", "session_id", "window_start", "records", "schema_versions").collect()))

    dedup = streams.stream_dedup_silver(spark, sf001)
    from laptrace.plans import lakehouse
    batch = lakehouse.dedup_silver(spark, sf001)
    assert dedup.count() == batch.count()
    assert dedup.select("source", "usuario_id", "session_id", "event_id").distinct().count() == \
        batch.select("source", "usuario_id", "session_id", "event_id").distinct().count()


def test_stream_topic_metrics_match_batch(spark, sf001):
    from laptrace.plans import streams

    got = {r.topic: tuple(r)[1:] for r in streams.stream_topic_metrics(spark, sf001).collect()}
    tm = {r.topic: tuple(r)[1:] for r in topics.topic_metrics(spark, sf001).collect()}
    po = {}
    for r in topics.partition_offsets(spark, sf001).collect():
        po[r.topic] = max(po.get(r.topic, -1), r.last_offset)
    assert got == {t: v + (po.get(t),) for t, v in tm.items()}


@pytest.mark.parametrize("order", [["seq"], ["page"]], ids=["in order", "shuffled"])
def test_stream_publish_equals_batch(spark, sf001, order):
    """Captures and user caches in several files, also in no order and twice, with a restart between: as the batch job."""
    from laptrace.plans import capture
    from laptrace.streaming.publish import start_publish_stream, stop_runs, stop_stream

    source, base = tempfile.mkdtemp(prefix="stream-source-"), tempfile.mkdtemp(prefix="stream-publish-")
    for table, by in (("page_captures", order), ("user_snapshots", ["observed_ms"] if order == ["seq"] else ["users"])):
        _, files = _split_table(spark, sf001, table, 3, order=by)
        for i, f in enumerate([*files, files[0]]):
            shutil.copy(f, os.path.join(source, f"{table}-{i}.parquet"))

    def publish(stop):
        if stop:
            stop_runs(read_table(spark, sf001, "page_captures"), os.path.join(base, "stops"))
        streams = [stream_table(spark, source, t, 1, f"{t}*.parquet") for t in ("page_captures", "user_snapshots")]
        start_publish_stream(*streams, stop_stream(spark, os.path.join(base, "stops")), topics._registry(spark, sf001), os.path.join(base, "topics"),
                             os.path.join(base, "ckpt"), wait_ms=10**9, disorder_ms=0 if order == ["seq"] else 10**9).awaitTermination()
        return topic_store.read_store(spark, os.path.join(base, "topics"))

    columns = "run_id", "seq", "topic", "session_no", "key", "value"
    early = publish(False).count()
    got = publish(True).select(*columns).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, capture.capture_to_topics(spark, sf001).select(*columns).collect()))
    assert (early > 0) == (order == ["seq"])


def test_missing_captures_are_taken_once():
    from laptrace.streaming.publish import take_missing

    missing = [2, 5, 9, 10]
    assert [take_missing(missing, s) for s in (1, 3, 3, 9, 5, 2, 4, 4)] == [False, True, False, True, False, True, True, False]
    assert missing == []


def test_stream_windows_across_batches(spark, sf001):
    staged, files = _split_table(spark, sf001, "topic_messages", 4)
    source = os.path.join(staged, "source")
    os.makedirs(source)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(source, f"topic_messages-{i}.parquet"))
    base = tempfile.mkdtemp(prefix="stream-windows-")
    sink, stops, checkpoint = (os.path.join(base, name) for name in ("out", "stops", "checkpoint"))

    def run():
        stream = stream_table(spark, source, "topic_messages", max_files_per_trigger=1)
        windows.start_window_stream(stream, windows.stop_stream(spark, stops), topics._registry(spark, sf001), sink,
                                    checkpoint, delay="0 seconds").awaitTermination()
        return spark.read.parquet(sink).count()

    emitted = run()
    windows.stop_buckets(spark, checkpoint, stops)
    assert 0 < emitted < run()
    drained = run()
    windows.stop_buckets(spark, checkpoint, stops)
    assert drained == run()  # a drained bucket does not come again
    got = spark.read.parquet(sink)
    merged = got.groupBy("topic", "usuario_id", "session_id", "window_start").agg(
        F.sum("records").alias("records"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("schema_versions")))).alias("v"))
    want = topics.window_batches(spark, sf001).select(
        "topic", "usuario_id", "session_id", "window_start", "records", "schema_versions")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_processed_ranges_remember_every_seq():
    import random

    import numpy as np

    from laptrace.streaming.sessions import _processed, _with_seqs

    rng, starts, ends, seen = random.Random(1), np.array([], np.int64), np.array([], np.int64), set()
    for _ in range(30):
        new = np.array(sorted(set(rng.sample(range(300), 12)) - seen), np.int64)
        starts, ends = _with_seqs(starts, ends, new)
        seen |= set(new.tolist())
        assert set(np.flatnonzero(_processed(starts, ends, np.arange(300))).tolist()) == seen
        assert (starts[1:] > ends[:-1]).all()


def test_a_file_delivered_twice_adds_nothing(spark, sf001):
    from laptrace.operators import sessions
    from laptrace.streaming.sessions import sessionize_stream

    staged, files = _split_table(spark, sf001, "page_captures", 2, order=["seq"])
    source, out = os.path.join(staged, "source"), tempfile.mkdtemp(prefix="stream-twice-")
    os.makedirs(source)
    for i, f in enumerate([files[0], files[0], files[1]]):
        shutil.copy(f, os.path.join(source, f"page_captures-{i}.parquet"))
    caps = stream_table(spark, source, "page_captures", max_files_per_trigger=1)
    (sessionize_stream(caps).writeStream.format("parquet").option("path", f"{out}/o").option("checkpointLocation", f"{out}/c")
     .trigger(availableNow=True).start().awaitTermination())
    got = sorted((r.run_id, r.seq, r.session_no, r.late) for r in spark.read.parquet(f"{out}/o").collect())
    batch = sessions.session_rows(read_table(spark, sf001, "page_captures")).collect()
    assert got == sorted((r.run_id, r.seq, r.session_no, False) for r in batch)


def test_stream_bronze_lands_every_topic(spark, sf001):
    source, base = tempfile.mkdtemp(prefix="stream-topics-"), tempfile.mkdtemp(prefix="stream-landed-")
    rows = read_table(spark, sf001, "topic_messages").where("topic = 'acc.static.v1'")
    renamed = rows.unionByName(rows.withColumn("topic", F.lit("acc.pit.v1")))
    renamed.coalesce(1).write.parquet(os.path.join(base, "staged"))
    part = next(f for f in os.listdir(os.path.join(base, "staged")) if f.endswith(".parquet"))
    shutil.copy(os.path.join(base, "staged", part), os.path.join(source, "topic_messages-0.parquet"))
    registry = topics._registry(spark, sf001)
    for query in ingest.start_bronze_streams(stream_table(spark, source, "topic_messages"), registry, base, os.path.join(base, "ckpt")):
        query.awaitTermination()
    counts = {r.table: r["count"] for r in ingest.read_stream_bronze(spark, base).groupBy("table").count().collect()}
    assert set(counts) == {"bronze/acc_statics", "bronze/acc_pit_v1"} and len(set(counts.values())) == 1


@pytest.mark.parametrize("name", ["live_timing", "stream_dedup_silver", "stream_sessionize", "stream_topic_metrics"])
def test_streams_read_tables_kept_as_folders(spark, sf001, tmp_path, name):
    """A table may be one Parquet file or a folder of them."""
    from laptrace.plans import streams

    for table in ("topic_messages", "page_captures", "schema_registry"):
        read_table(spark, sf001, table).repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    query = getattr(streams, name)
    found, expected = (Counter(query(spark, root).drop("event_time").collect()) for root in (str(tmp_path), sf001))
    assert found == expected and found
