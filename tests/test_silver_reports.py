"""Quarantine, live timing and lap time loss against plain Python over the decoded messages."""

from __future__ import annotations

import json
import math
import os
import shutil
import tempfile
from collections import defaultdict

import pytest

from laptrace.operators import gold, quarantine, silver
from laptrace.plans import lakehouse, topics
from laptrace.sources.tables import read_table, stream_table
from laptrace.streaming import timing
from tests.conftest import data_dir


def numbers(value):
    if isinstance(value, list):
        return [x for v in value for x in numbers(v)]
    return [float(value)] if value in ("NaN", "Infinity", "-Infinity") or isinstance(value, float) else []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_message_is_clean_or_quarantined(spark, request, folder):
    root, path = request.getfixturevalue(folder), os.path.join(tempfile.mkdtemp(), "gated")
    names = {f: range(first, first + len(n)) for f, (n, first) in quarantine.CODES.items()}
    want, clean = set(), set()
    for r in topics.decoded_messages(spark, root).select("topic", "partition", "offset", "payload").collect():
        key, broken = (r.topic, r.partition, r.offset), set()
        for field, value in json.loads(r.payload).items():
            low, high = quarantine.RANGES.get(field, (-math.inf, math.inf))
            if any(not math.isfinite(x) for x in numbers(value)):
                broken.add((*key, field, "not_finite"))
            elif field in names and value not in names[field]:
                broken.add((*key, field, "unknown_code"))
            elif field in quarantine.RANGES and not low <= value <= high:
                broken.add((*key, field, "out_of_range"))
        want |= broken
        if not broken:
            clean.add(key)
    got = lakehouse.quarantine_telemetry(spark, root, path).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want and want
    kept = spark.read.parquet(path).where("state = 'clean'").select("topic", "partition", "offset").collect()
    assert len(kept) == len(clean) and set(map(tuple, kept)) == clean


def test_live_timing_in_any_order_of_arrival(spark, sf001):
    latest = {}
    for r in topics.decoded_messages(spark, sf001).where("kind = 'graphics' and session_id not in ('', 'no_session')").collect():
        at = (r.event_time, r.topic, r.partition, r.offset)
        latest[r.session_id] = max(latest.get(r.session_id, ((-1,), None)), (at, r), key=lambda x: x[0])
    want = set()
    for session, (_, r) in latest.items():
        p = json.loads(r.payload)
        flag = silver.FLAG_NAMES[p["Flag"]] if 0 <= p["Flag"] < len(silver.FLAG_NAMES) else None
        want.add((session, r.usuario_id or "unknown", r.username, r.event_time, p["Position"], p["CompletedLaps"], p["ILastTime"], p["IBestTime"], p["IsInPitLane"] != 0, flag))
    base, source = tempfile.mkdtemp(prefix="timing-"), tempfile.mkdtemp(prefix="timing-source-")
    read_table(spark, sf001, "topic_messages").repartition(3, "offset").write.parquet(os.path.join(base, "parts"))
    files = [f for f in sorted(os.listdir(os.path.join(base, "parts"))) if f.endswith(".parquet")]
    for i, f in enumerate(files):  # the last file comes after a restart
        shutil.copy(os.path.join(base, "parts", f), os.path.join(source, f"topic_messages-{i}.parquet"))
        if i >= len(files) - 2:
            stream = stream_table(spark, source, "topic_messages", max_files_per_trigger=1)
            timing.start_timing_stream(stream, topics._registry(spark, sf001), os.path.join(base, "board"), os.path.join(base, "ckpt")).awaitTermination()
    got = timing.read_board(spark, os.path.join(base, "board")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_lap_time_loss_matches_plain_interpolation(spark):
    root = os.path.join(data_dir(), "sf0.1")
    deduped = silver.deduplicated_rows(topics.defaulted_messages(spark, root)).checkpoint()
    laps, summary = gold.lap_ends(deduped).checkpoint(), {r.session_id: r for r in silver.session_summary(deduped).collect()}
    samples = defaultdict(list)
    for r in deduped.where("kind = 'graphics'").collect():
        samples[r.session_id].append(((r.event_time, r.topic, r.partition, r.offset), json.loads(r.payload)))
    parts, cars = {}, defaultdict(list)
    for lap in laps.where("valid").collect():
        if summary[lap.session_id].track is None:
            continue
        points = [(float(p["NormalizedCarPosition"]), p["ICurrentTime"]) for at, p in sorted(samples[lap.session_id], key=lambda s: s[0])
                  if at < tuple(lap.end_row) and p["CompletedLaps"] == lap.lap - 1 and 0 <= float(p["NormalizedCarPosition"]) <= 1]
        if not points:
            continue
        points, times = [(0.0, 0), *points, (1.0, lap.lap_ms)], [0.0]
        for k in range(1, 21):
            i = next(i for i, (x, _) in enumerate(points) if x >= k / 20)
            (a, s), (b, t) = points[i - 1], points[i]
            times.append(s + (k / 20 - a) / (b - a) * (t - s))
        parts[lap.session_id, lap.lap] = [b - a for a, b in zip(times, times[1:])]
        car = summary[lap.session_id].track, summary[lap.session_id].car_model
        cars[car].append((lap.lap_ms, lap.ended_ms, lap.session_id, lap.lap))
    want = {}
    for own in cars.values():
        best = parts[min(own)[2:]]
        want |= {(s, n, k + 1): (parts[s, n][k], best[k]) for _, _, s, n in own for k in range(20)}
    got = {(r.session_id, r.lap, r.part): (r.part_ms, r.reference_ms) for r in lakehouse.lap_time_loss(spark, root).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k], abs=0.01) for k in want)
