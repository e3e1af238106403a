"""Laps of physics samples, braking zones and incidents against a plain scan of each session."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict

import pytest

from laptrace.operators import telemetry
from laptrace.operators.silver import PENALTY_NAMES

HOUR = 3_600_000
NAN = float("nan")


def _made_up_rows():
    """Telemetry invented for the test: sessions over several hours, with ties in time, gaps and NaN."""
    rnd, rows = random.Random(3), []
    for session in ("s1", "s2", "s3", "no_session"):
        lap, damage, penalty = 0, [0.0] * 5, 0
        for n in range(150):
            at = rnd.choice([n * HOUR // 30, n // 2 * HOUR // 15, n * HOUR // 10 if n > 120 else n * HOUR // 30])
            if rnd.random() < 0.6:
                if rnd.random() < 0.2:
                    damage = [max(0.0, d + rnd.choice([0, 0, 1.5, 2.0, -1.0])) for d in damage]
                sent = [NAN if rnd.random() < 0.03 else d for d in damage]
                payload = {"SpeedKmh": rnd.choice([NAN, 90.0, 120.5, 200.0]), "Gas": 0.5, "SteerAngle": -0.25, "Gear": 3,
                           "Brake": rnd.choice([0.0, 0.0, NAN, 0.25, 0.5, 1.0, 0.75]), "CarDamage": sent if rnd.random() < 0.95 else None}
                kind = "physics"
            else:
                lap, penalty = lap + (rnd.random() < 0.1), rnd.choice([penalty, penalty, 0, 1, 14, 99])
                payload = {"CompletedLaps": lap, "NormalizedCarPosition": rnd.choice([0.25, 0.5, 0.75]), "ICurrentTime": n, "Penalty": penalty}
                kind = "graphics"
            rows.append((f"telemetry.{kind}", rnd.randrange(3), n, f"acpmf_{kind}", session, rnd.choice("ab"), at, json.dumps(payload)))
    rnd.shuffle(rows)
    return rows


def _same(value):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in value)


@pytest.fixture(scope="module")
def scanned(spark):
    rows = _made_up_rows()
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, source string, session_id string, "
                                     "usuario_id string, event_time long, payload string").checkpoint()
    sessions = defaultdict(lambda: {"physics": [], "graphics": []})
    for topic, part, offset, source, session, user, at, payload in rows:
        if session != "no_session":
            sessions[session][source[6:]].append(((at, topic, part, offset), user, json.loads(payload)))
    for kinds in sessions.values():
        for own in kinds.values():
            own.sort(key=lambda row: row[0])
    return df, sessions


def _lap(graphics, at):
    by_then = [(row[0][0], row[0][2], row[0][3], row[2]) for row in graphics if row[0][0] <= at]
    if not by_then:
        return None, None, None
    p = max(by_then, key=lambda row: row[:3])[3]
    return p["CompletedLaps"] + 1, p["NormalizedCarPosition"], p["ICurrentTime"]


def test_samples_take_the_latest_graphics_row(scanned):
    df, sessions = scanned
    want = [_same((*at[1:], session, user, at[0], *_lap(kinds["graphics"], at[0]), p["SpeedKmh"], p["Gas"], p["Brake"], p["SteerAngle"], p["Gear"]))
            for session, kinds in sessions.items() for at, user, p in kinds["physics"]]
    got = [_same(r) for r in telemetry.lap_telemetry(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_braking_zones_match_scan(scanned):
    df, sessions = scanned
    want = []
    for session, kinds in sessions.items():
        zones, zone = [], None
        for at, user, p in kinds["physics"]:
            lap, position, _ = _lap(kinds["graphics"], at[0])
            if lap is None:
                continue
            if not p["Brake"] > 0:
                zone = None
                continue
            if zone is None:
                zone = {"lap": lap, "user": user, "position": position, "start": at[0], "rows": []}
                zones.append(zone)
            zone["rows"].append((at[0], p["SpeedKmh"], p["Brake"]))
        numbers = defaultdict(int)
        for z in zones:
            numbers[z["lap"]] += 1
            speeds = [s for _, s, _ in z["rows"] if not math.isnan(s)]
            want.append(_same((session, z["lap"], numbers[z["lap"]], z["user"], z["position"], z["start"], z["rows"][-1][0] - z["start"],
                               z["rows"][0][1], min(speeds, default=None), max(b for _, _, b in z["rows"]))))
    got = [_same(r) for r in telemetry.braking_zones(telemetry.lap_telemetry(df)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and want


def test_incidents_match_scan(scanned):
    df, sessions = scanned
    want = []
    for session, kinds in sessions.items():
        for (_, _, old), (at, user, p) in zip(kinds["graphics"], kinds["graphics"][1:]):
            if p["Penalty"] not in (0, old["Penalty"]):
                name = PENALTY_NAMES[p["Penalty"]] if p["Penalty"] < len(PENALTY_NAMES) else None
                want.append((*at[1:], session, user, at[0], "penalty", name, p["CompletedLaps"] + 1, p["NormalizedCarPosition"], None))
        damage = [[0.0 if math.isnan(d) else d for d in p["CarDamage"] or [0.0] * 5] for _, _, p in kinds["physics"]]
        for old, new, (at, user, _) in zip(damage, damage[1:], kinds["physics"][1:]):
            rises = [max(b - a, 0.0) for a, b in zip(old, new)]
            if any(rises):
                part = telemetry.DAMAGE_PARTS[rises.index(max(rises))]
                want.append((*at[1:], session, user, at[0], "hit", part, *_lap(kinds["graphics"], at[0])[:2], sum(rises)))
    got = [tuple(r) for r in telemetry.incident_log(df).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {row[6] for row in want} == {"penalty", "hit"}
