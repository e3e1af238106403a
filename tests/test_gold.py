"""Lap and sector detection against a straightforward per-session scan."""

from __future__ import annotations

import itertools
import json
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from laptrace.operators import gold, silver
from laptrace.plans.topics import defaulted_messages
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def graphics_scan(spark):
    root = os.path.join(data_dir(), "sf0.1")
    deduped = silver.deduplicated_rows(defaulted_messages(spark, root)).checkpoint(eager=True)
    rows = (deduped.where((F.col("source") == "acpmf_graphics") & silver.valid_session())
            .select("session_id", "usuario_id", "event_time", "topic", "partition", "offset", "payload").collect())
    by_session = defaultdict(list)
    for r in rows:
        by_session[r.session_id].append(r)
    for v in by_session.values():
        v.sort(key=lambda r: (r.event_time, r.topic, r.partition, r.offset))
    return deduped, by_session


def test_lap_pace_matches_scan(graphics_scan):
    deduped, by_session = graphics_scan
    expected = {}
    for sid, rows in by_session.items():
        prev = None
        for r in rows:
            p = json.loads(r.payload)
            if prev is not None and p["CompletedLaps"] > prev["CompletedLaps"] and p["ILastTime"] > 0:
                key = (sid, p["CompletedLaps"])
                if key not in expected:
                    expected[key] = (r.usuario_id, p["ILastTime"], r.event_time, prev["IsValidLap"] == 1)
            prev = p
    laps = gold.lap_ends(deduped)
    got = {(r.session_id, r.lap): (r.usuario_id, r.lap_ms, r.ended_ms, r.valid) for r in laps.collect()}
    assert got == expected
    assert got, "sf0.1 should hold completed laps"
    pace = gold.lap_pace(laps).collect()
    valid = defaultdict(list)
    for (sid, _), v in expected.items():
        if v[3]:
            valid[sid].append(v[1])
    for r in pace:
        if valid[r.session_id]:
            assert r.best_ms == min(valid[r.session_id])
            assert r.gap_ms == r.lap_ms - r.best_ms
            assert r.mean_ms == pytest.approx(sum(valid[r.session_id]) / len(valid[r.session_id]))
        else:
            assert r.best_ms is None and r.mean_ms is None


def test_sector_times_match_scan(graphics_scan):
    deduped, by_session = graphics_scan
    expected = {}
    for sid, rows in by_session.items():
        prev = None
        for r in rows:
            p = json.loads(r.payload)
            if prev is not None and p["CurrentSectorIndex"] != prev["CurrentSectorIndex"]:
                key = (sid, prev["CompletedLaps"] + 1, prev["CurrentSectorIndex"])
                if key not in expected:
                    expected[key] = (p["LastSectorTime"], r.event_time)
            prev = p
    got = {(r.session_id, r.lap, r.sector): (r.sector_ms, r.ended_ms) for r in gold.sector_times(deduped).collect()}
    assert got == expected


def test_session_summary_matches_scan(spark, graphics_scan):
    deduped, _ = graphics_scan
    rows = (deduped.where(silver.valid_session())
            .select("session_id", "usuario_id", "event_time", "topic", "partition", "offset", "source", "payload")
            .collect())
    per = defaultdict(list)
    for r in rows:
        per[r.session_id].append(r)
    expected = {}
    for sid, rs in per.items():
        rs.sort(key=lambda r: (r.event_time, r.topic, r.partition, r.offset))
        graphics = [json.loads(r.payload)["CompletedLaps"] for r in rs if r.source == "acpmf_graphics"]
        statics = [r for r in rs if r.source == "acpmf_static"]
        last_static = json.loads(statics[-1].payload) if statics else None
        expected[sid] = (rs[0].usuario_id, len({r.usuario_id for r in rs}), rs[0].event_time, rs[-1].event_time,
                         sum(r.source == "acpmf_physics" for r in rs), len(graphics), len(statics),
                         max(graphics) if graphics else None,
                         last_static["Track"] if last_static else None,
                         last_static["CarModel"] if last_static else None)
    got = {r.session_id: tuple(r)[1:] for r in silver.session_summary(deduped).collect()}
    assert got == expected


def test_laps_by_tyre_compound(spark):
    laps = spark.createDataFrame(
        [("s1", "u1", 90, True, "dry", 2), ("s1", "u1", 100, True, "dry", 2), ("s1", "u1", 80, False, "dry", 2),
         ("s2", "u2", 95, True, "dry", 2), ("s2", "u2", 120, True, "wet", 5), ("s3", "u2", 70, True, None, 99)],
        "session_id string, usuario_id string, lap_ms int, valid boolean, tyre_compound string, track_grip int")
    summary = spark.createDataFrame([("s1", "monza", "m4"), ("s2", "monza", "m4"), ("s3", None, None)],
                                    "session_id string, track string, car_model string")
    got = {tuple(r) for r in gold.laps_by_tyre_compound(laps, summary).collect()}
    assert got == {("monza", "m4", "dry", 2, "optimum", 2, 2, 3, 90, 95.0),
                   ("monza", "m4", "wet", 5, "wet", 1, 1, 1, 120, 120.0),
                   (None, None, None, 99, None, 1, 1, 1, 70, 70.0)}


def test_lap_ends_carry_the_setup_before_them(graphics_scan):
    deduped, by_session = graphics_scan
    for r in gold.lap_ends(deduped).collect():
        rows = by_session[r.session_id]
        options = [json.loads(a.payload) for a, b in zip(rows, rows[1:]) if b.event_time == r.ended_ms]
        assert (r.tyre_compound, r.track_grip) in [(p["TyreCompound"], p["TrackGripStatus"]) for p in options]


def test_stints_match_scan(spark):
    """Made-up sessions: one starts in the pit lane, one ends there, one never leaves it."""
    rng = random.Random(3)
    rows = []
    for session, pits in {"a": "1001100010", "b": "0001110011", "c": "111", "d": "0", "": "010"}.items():
        laps = 0
        for i, pit in enumerate(pits):
            laps += i % 2
            own = {"IsInPitLane": int(pit), "CurrentTyreSet": i // 3, "CompletedLaps": laps, "ILastTime": 90 + i, "IsValidLap": i % 3 and 1}
            rows.append((session, "u", 3_000_000 * i, "t", 0, len(rows), "acpmf_graphics", "graphics", json.dumps(own)))
            for _ in range(rng.randint(0, 2)):
                own = {"Fuel": float(rng.randint(1, 60))}
                rows.append((session, "u", 3_000_000 * i + rng.choice([0, 5]), "t", 0, len(rows), "acpmf_physics", "physics", json.dumps(own)))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "session_id string, usuario_id string, event_time long, topic string, partition int,"
                               " offset long, source string, kind string, payload string")
    laps = gold.lap_ends(df)
    ends = laps.collect()
    expected = set()
    for session in "abcd":
        own = sorted((r for r in rows if r[0] == session), key=lambda r: (r[2], r[5]))
        screens = [(r[2], json.loads(r[8])) for r in own if r[7] == "graphics"]
        runs = [list(g) for out, g in itertools.groupby(screens, lambda s: s[1]["IsInPitLane"] == 0) if out]
        for n, run in enumerate(runs):
            start, end = run[0][0], run[-1][0]
            following = runs[n + 1][0][0] if n + 1 < len(runs) else None
            mine = [e for e in ends if e.session_id == session and e.ended_ms > start and (following is None or e.ended_ms <= following)]
            valid = [e.lap_ms for e in mine if e.valid]
            fuel = [json.loads(r[8])["Fuel"] for r in own if r[7] == "physics" and start <= r[2] <= end]
            expected.add((session, n + 1, start, end, run[-1][1]["CurrentTyreSet"], len(mine), min(valid, default=None),
                          sum(valid) / len(valid) if valid else None, fuel[0] - fuel[-1] if fuel else None,
                          following - end if following is not None else None))
    got = [tuple(r) for r in gold.stint_report(df, laps).collect()]
    assert set(got) == expected and len(got) == len(expected) == 6
