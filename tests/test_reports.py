"""Report queries against plain Python over the same decoded rows."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from laptrace.operators import bronze
from laptrace.plans import topics


def _ms(ts: datetime) -> int:
    return int(ts.replace(tzinfo=timezone.utc).timestamp() * 1000)


def _quantile(values, p):
    values = sorted(values)
    return values[max(0, math.ceil(p * len(values)) - 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_delay_quantiles(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = topics.decoded_messages(spark, root).select("source", "event_time", "timestamp").collect()
    groups = defaultdict(list)
    for r in rows:
        hour = datetime.fromtimestamp(r.event_time // 3_600_000 * 3600, tz=timezone.utc).replace(tzinfo=None)
        groups[(r.source, hour)].append(_ms(r.timestamp) - r.event_time)
    expected = {k: (len(v), _quantile(v, 0.5), _quantile(v, 0.95), _quantile(v, 0.99), max(v)) for k, v in groups.items()}
    got = {(r.source, r.hour_start): (r.rows, r.p50_ms, r.p95_ms, r.p99_ms, r.max_ms)
           for r in topics.ingest_latency(spark, root).collect()}
    assert got == expected
    approx = {(r.source, r.hour_start): r for r in topics.approx_ingest_latency(spark, root).collect()}
    for key, values in groups.items():
        values = sorted(values)
        for p, v in ((0.5, approx[key].p50_ms), (0.95, approx[key].p95_ms), (0.99, approx[key].p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - p * len(values)) for r in ranks) <= max(0.01 * len(values), 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_window_buckets_and_late_rows(spark, request, folder):
    root = request.getfixturevalue(folder)
    registry = topics._registry(spark, root)
    versions = {sid: v for sid, (_, v) in registry.resolve().items()}
    rows = topics.defaulted_messages(spark, root).select(
        "topic", "usuario_id", "session_id", "event_time", "timestamp", "schema_id").collect()
    buckets = defaultdict(lambda: [0, set()])
    late = defaultdict(list)
    for r in rows:
        start = r.event_time - r.event_time % 300_000
        key = (r.topic, r.usuario_id, r.session_id, datetime.fromtimestamp(start / 1000, tz=timezone.utc).replace(tzinfo=None))
        buckets[key][0] += 1
        buckets[key][1].add(versions.get(r.schema_id, 0))
        if _ms(r.timestamp) >= start + 300_000:
            late[key].append(_ms(r.timestamp) - start - 300_000)
    got = {(r.topic, r.usuario_id, r.session_id, r.window_start): (r.records, list(r.schema_versions))
           for r in topics.window_batches(spark, root).collect()}
    assert got == {k: (v[0], sorted(v[1])) for k, v in buckets.items()}
    got_late = {(r.topic, r.usuario_id, r.session_id, r.window_start): (r.late_rows, r.max_late_ms)
                for r in topics.late_rows(spark, root).collect()}
    assert got_late == {k: (len(v), max(v)) for k, v in late.items()}


def test_profile_schema_names_types_by_the_first_value(spark):
    # made-up window files; the second holds later values of the same fields
    payload = """{"whole": 3, "huge": 123456789012345678901, "part": 1.0, "bare": NaN, "exp": 1e3, "text": "7", "Text": true, "none": null,
                  "inner": {"a": 1}, "floats": [0.5, 1], "empty": [], "deep": [["x"]], "off": false}"""
    bodies = [("b.wal", 2, '{"whole": "later", "new": 1}'), ("a.wal", 1, payload), ("torn.wal", 0, None)]
    rows = [(name, at, body and '{"topic": "t", "usuario_id": "u", "session_id": "s", "start": "2026-03-02T00:00:00+00:00", "end": "2026-03-02T00:05:00+00:00", '
             '"schema_versions": [1], "records": [{"source": "acc", "payload": ' + body + '}]}') for name, at, body in bodies]
    files = spark.createDataFrame(rows, "file_name string, at int, body string").selectExpr("file_name", "timestamp_seconds(at) as written_at", "body")
    got = {r.field: (r.inferred_type, r.present) for r in bronze.profile_schema(files).collect()}
    assert got == {"whole": ("int64", 2), "huge": ("int64", 1), "part": ("double", 1), "bare": ("double", 1), "exp": ("double", 1), "text": ("string", 1),
                   "Text": ("bool", 1), "none": ("string", 1), "inner": ("struct", 1), "floats": ("list<double>", 1), "empty": ("list<int64>", 1),
                   "deep": ("list<list<string>>", 1), "off": ("bool", 1), "new": ("int64", 1)}


@pytest.mark.parametrize("width", [1, 7, 1024])
def test_exact_quantiles_any_bucket_width(spark, width):
    import random

    from laptrace.operators.metrics import exact_quantiles

    rng = random.Random(width)
    # made-up values: three groups, one much larger, with repeats and negatives
    rows = [("g1", rng.randint(-50, 50)) for _ in range(7)] + [("g2", rng.randint(0, 5000)) for _ in range(400)]
    rows += [("g3", 42)] * 5
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: (r.p10, r.p50, r.p99) for r in exact_quantiles(
        df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}, bucket_width=width).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    assert got == {g: (_quantile(v, 0.1), _quantile(v, 0.5), _quantile(v, 0.99)) for g, v in groups.items()}


def test_delivery_outages(spark):
    from laptrace.operators.metrics import delivery_outages

    log = [(1, "publish_ok", 5), (2, "buffer_error", 9), (3, "publish_error", 1), (3, "buffer_error", 2), (4, "retry_ok", 7), (4, "publish_error", 3),
           (5, "publish_ok", 4), (5, "buffer_error", 6), (6, "publish_ok", 1), (7, "publish_error", 8)]
    rows = spark.createDataFrame([("r", "t", *x) for x in log] + [("q", "t", 1, "buffer_error", 1)], "run_id string, topic string, at int, action string, messages long")
    got = delivery_outages(rows.selectExpr("run_id", "topic", "timestamp_seconds(at) as ts", "action", "messages"))
    found = got.selectExpr("run_id", "unix_seconds(started_at)", "unix_seconds(ended_at)", "failed_batches", "failed_messages", "lost_messages").collect()
    assert sorted(map(tuple, found)) == [("r", 3, 5, 2, 4, 8), ("r", 7, None, 1, 8, 0)]
