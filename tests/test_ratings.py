"""Driver ratings against one dense least-squares problem over all laps."""

from __future__ import annotations

import random

import numpy as np
import pytest

from laptrace.operators.ratings import driver_ratings

LAPS = "session_id string, usuario_id string, lap_ms int, valid boolean"
SESSIONS = "session_id string, track string, car_model string"


def _season(track_factor=1.0):
    """Made-up laps of drivers in two groups that share no track."""
    rnd, laps, sessions = random.Random(5), [], []
    for s in range(60):
        group = s % 2
        track, car = f"t{group}{rnd.randrange(3)}", rnd.choice(["a", "b", "", None])
        sessions.append((f"s{s}", track, car))
        for _ in range(rnd.randrange(1, 9)):
            ms = 90_000 * rnd.uniform(0.9, 1.2) * (track_factor if track == "t01" else 1)
            laps.append((f"s{s}", f"d{group}{rnd.randrange(8)}", round(ms), rnd.random() < 0.9))
    sessions += [("none", None, "a"), ("blank", "", "a")]
    laps += [("none", "d00", 1000, True), ("blank", "d00", 1000, True), ("s0", "unknown", 1000, True)]
    return laps, sessions


def _dense(laps, sessions, weight):
    where = {s: (track, car) for s, track, car in sessions if track}
    rows = [(*where[s], user, ms) for s, user, ms, valid in laps if valid and s in where and user != "unknown"]
    names = [sorted({(i, str(r[i]), r[i] is None) for r in rows}) for i in range(3)]
    place = {name: n for n, name in enumerate(names[0] + names[1] + names[2])}
    x = np.zeros((len(rows), len(place)))
    for n, r in enumerate(rows):
        for i in range(3):
            x[n, place[(i, str(r[i]), r[i] is None)]] = 1
    held = np.diag([0.0 if name[0] == 0 else weight**0.5 for name in place])
    found = np.linalg.lstsq(np.vstack([x, held]), np.r_[np.log([r[3] for r in rows]), np.zeros(len(place))], rcond=None)[0]
    return {name[1]: (sum(r[2] == name[1] for r in rows), np.exp(found[n])) for name, n in place.items() if name[0] == 2}


def _rated(spark, season, weight):
    laps, sessions = season
    rows = driver_ratings(spark.createDataFrame(laps, LAPS), spark.createDataFrame(sessions, SESSIONS), weight).collect()
    return {r.usuario_id: (r.laps, r.pace_factor) for r in rows}


@pytest.mark.parametrize("weight", [1.0, 0.01])
def test_ratings_are_the_least_squares_minimum(spark, weight):
    got, want = _rated(spark, _season(), weight), _dense(*_season(), weight)
    assert {d: n for d, (n, _) in got.items()} == {d: n for d, (n, _) in want.items()}
    assert all(got[d][1] == pytest.approx(want[d][1], abs=1e-7) for d in want)
    assert np.prod([f for _, f in got.values()]) == pytest.approx(1)


def test_a_longer_track_changes_no_rating(spark):
    before, after = _rated(spark, _season(), 1.0), _rated(spark, _season(1.5), 1.0)
    assert all(before[d][1] == pytest.approx(after[d][1], abs=1e-4) for d in before)  # lap times are whole ms


def test_no_laps_no_ratings(spark):
    assert _rated(spark, ([], []), 1.0) == {}
