"""Publishing jobs: every message once on its topic, rejects with a reason, acknowledgements that the next run reads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from laptrace.operators import sessions
from laptrace.plans import capture, streams, topics
from laptrace.sources import topic_store
from laptrace.sources.tables import read_table


def test_store_keeps_rejects_apart(spark):
    """Made-up messages, some without topic, key or value."""
    store = os.path.join(tempfile.mkdtemp(), "store")
    rows = [("t.a", "k", b"v", 1), ("t.b", "k", b"\0", 2), (None, "k", b"v", 3), ("", "k", b"v", 4), ("t.a", "", b"v", 5), ("t.a", None, b"v", 6), ("t.a", "k", b"", 7), ("t.b", "k", None, 8)]
    messages = spark.createDataFrame(rows, "topic string, key string, value binary, seq bigint")
    assert sorted((r.topic, r.seq) for r in topic_store.publish(messages, store).collect()) == [("t.a", 1), ("t.b", 2)]
    topic_store.publish(messages.where("seq = 1"), store)
    assert topic_store.read_store(spark, store).count() == 3
    reasons = {r.seq: r.rejected for r in topic_store.read_rejected(spark, store).collect()}
    assert reasons == {3: "no_topic", 4: "no_topic", 5: "no_key", 6: "no_key", 7: "no_value", 8: "no_value"}


def test_captures_are_published_or_rejected(spark, odd):
    base = tempfile.mkdtemp()
    sent = capture.capture_to_topics(spark, odd, base)
    assert sorted(map(tuple, streams.publish_messages(spark, odd).select("run_id", "seq", "topic", "key", "value").collect())) == \
        sorted(map(tuple, sent.select("run_id", "seq", "topic", "key", "value").collect()))
    rejected = spark.read.parquet(os.path.join(base, "rejected_pages"))
    captures = read_table(spark, odd, "page_captures")
    every = captures.select("run_id", "seq").distinct()
    accepted = sessions.accepted_captures(captures)
    assert rejected.count() + accepted.count() == every.count() and rejected.where("reason is null").count() == 0
    assert sent.join(rejected, ["run_id", "seq"]).count() == 0 < rejected.count()


def test_acknowledged_entries_are_not_republished(spark, sf001):
    base = os.path.join(tempfile.mkdtemp(), "retries")
    first = topics.republish_backlog(spark, sf001, base)
    pending = topics.pending_backlog(spark, sf001)
    rejected = spark.read.parquet(os.path.join(base, "rejected")).where(F.col("reason").isNotNull())
    assert first.count() and first.count() + rejected.count() == pending.count()
    assert topics.republish_backlog(spark, sf001, base).count() == 0
    assert topic_store.read_store(spark, os.path.join(base, "topics")).count() == first.count()
