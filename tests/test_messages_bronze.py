"""Decode accounting, encode round trips, bronze landing and repeatable backfills."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from laptrace.operators import bronze, messages
from laptrace.plans import capture, topics
from laptrace.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_accounts_for_every_row(spark, request, folder):
    root = request.getfixturevalue(folder)
    msgs = read_table(spark, root, "topic_messages")
    split = messages.decode_messages(msgs, topics._registry(spark, root))
    assert split.accepted.count() + split.rejected.count() == msgs.count()
    reasons = {r.reason for r in split.rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "too_short", "bad_magic", "unknown_schema", "corrupt"}


def test_physics_event_id_is_the_packet_counter(spark, sf001):
    dec = topics.decoded_messages(spark, sf001).where(F.col("kind") == "physics")
    rows = dec.select("event_id", "payload").collect()
    assert rows and all(json.loads(r.payload)["PacketID"] == int(r.event_id) for r in rows)


def test_reencoding_under_the_writer_version_gives_the_same_bytes(spark, sf001):
    registry = topics._registry(spark, sf001)
    latest = registry.latest_value_ids()
    decoded = topics.decoded_messages(spark, sf001)
    enc = topics.encode_events(spark, sf001)
    msgs = read_table(spark, sf001, "topic_messages").select("topic", "partition", "offset", "value")
    joined = enc.join(msgs, ["topic", "partition", "offset"]).join(
        decoded.select("topic", "partition", "offset", F.col("schema_id").alias("writer")), ["topic", "partition", "offset"])
    same_version = joined.where(F.col("writer") == messages.literal_map(latest, F.col("topic"))).collect()
    assert same_version
    assert all(bytes(r.body) == bytes(r.value)[5:] for r in same_version)


def test_produced_messages_decode_back(spark, sf001):
    produced = capture.capture_messages(spark, sf001)
    registry = topics._registry(spark, sf001)
    framed = produced.select("topic", F.lit(0).alias("partition"), F.col("seq").alias("offset"),
                             F.encode("key", "UTF-8").alias("key"), "value", F.current_timestamp().alias("timestamp"))
    dec = messages.decode_messages(framed, registry)
    assert dec.rejected.count() == 0
    back = {(r.offset, r.event_id, r.usuario_id, r.session_id, r.source) for r in dec.accepted.collect()}
    want = {(r.seq, r.event_id, r.usuario_id, r.session_id, r.source) for r in produced.collect()}
    assert back == want


def test_bronze_lands_and_reads_back(spark, sf001):
    base = tempfile.mkdtemp(prefix="bronze-test-")
    rows = topics.bronze_frame(spark, sf001)
    tables = bronze.land_bronze(rows, base)
    assert set(tables) == {"bronze/acc_physics", "bronze/acc_graphics", "bronze/acc_statics"}
    back = bronze.read_bronze(spark, base, tables)
    cols = [c for c in rows.columns]
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, rows.select(*cols).collect()))
    assert os.path.isdir(os.path.join(base, "bronze/acc_physics"))
    dirs = [d for d in os.listdir(os.path.join(base, "bronze/acc_physics")) if d.startswith("usuario_id=")]
    assert dirs
    bronze.land_bronze(rows.limit(0), base)
    assert bronze.read_bronze(spark, base, tables).count() == rows.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_backfill_is_repeatable(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = read_table(spark, root, "wal_files")
    existing = bronze.default_envelope(topics.decoded_messages(spark, root))
    first = bronze.backfill_windows(files, existing)
    landed = existing.select(*bronze.BACKFILL_KEY).unionByName(first.select(*bronze.BACKFILL_KEY))
    assert bronze.backfill_windows(files, landed).count() == 0
    keys = first.select(*bronze.BACKFILL_KEY)
    assert keys.count() == keys.distinct().count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_conform_bronze_matches_json_parsing(spark, request, folder):
    root = request.getfixturevalue(folder)
    files = read_table(spark, root, "wal_files").collect()
    expected = []
    for f in files:
        try:
            body = json.loads(f.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            continue
        for rec in body["records"]:
            expected.append((str(rec.get("event_id")), rec.get("event_time"), rec.get("source")))
    got = [(r.event_id, r.event_time, r.source) for r in bronze.conform_bronze(read_table(spark, root, "wal_files")).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_conformed_payload_is_the_record_payload(spark, sf001):
    files = read_table(spark, sf001, "wal_files").collect()
    expected = []
    for f in files:
        try:
            body = json.loads(f.body)
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("records"), list):
            expected += [json.dumps(r.get("payload"), sort_keys=True) for r in body["records"]]
    got = [json.dumps(json.loads(r.payload) if r.payload is not None else None, sort_keys=True)
           for r in bronze.conform_bronze(read_table(spark, sf001, "wal_files")).select("payload").collect()]
    assert sorted(got) == sorted(expected)


def test_landing_reports_rejects_and_leaves_no_empty_table(spark, sf001):
    """Made-up topics: one holds broken messages only, two share one bronze table."""
    base = tempfile.mkdtemp(prefix="bronze-landing-")
    rows = read_table(spark, sf001, "topic_messages")
    static = rows.where("topic = 'acc.static.v1'")
    broken = static.withColumn("topic", F.lit("acc.pit.v1")).withColumn("value", F.unhex(F.lit("00FF")))
    shared = [static.withColumn("topic", F.lit(t)) for t in ("rig.a", "rig_a")]
    every = rows.unionByName(broken).unionByName(shared[0]).unionByName(shared[1])
    registry = topics._registry(spark, sf001)
    tables = bronze.land_topics(every, registry, base)
    assert tables == ["bronze/acc_graphics", "bronze/acc_physics", "bronze/acc_statics", "bronze/rig_a"] == bronze.tables_in(spark, base)
    split = messages.decode_messages(every, registry)
    assert bronze.read_bronze(spark, base, tables).count() == split.accepted.count()
    report = spark.read.parquet(os.path.join(base, bronze.REJECTED))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, split.rejected.groupBy("topic", "reason").count().collect()))


def test_backfill_appends_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="bronze-backfill-")
    first = topics.backfill_windows(spark, sf001, base).collect()
    tables = bronze.tables_in(spark, base)
    landed = bronze.read_bronze(spark, base, tables)
    assert first and landed.count() == topics.decoded_messages(spark, sf001).count() + len(first)
    columns = [*bronze.BACKFILL_KEY, "table", "year", "month", "day", "hour"]
    added = landed.where("offset is null").select(*columns)
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, first))
    assert topics.backfill_windows(spark, sf001, base).count() == 0
    assert bronze.read_bronze(spark, base, tables).count() == landed.count()
    skipped = spark.read.parquet(os.path.join(base, bronze.SKIPPED)).collect()
    assert len(skipped) == 2 and skipped[0] == skipped[1] and 0 <= skipped[0].skipped_files < skipped[0].files
