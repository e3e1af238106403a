"""Sessions and identity against short sequential models of the rig's trackers."""

from __future__ import annotations

import struct
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from laptrace.operators import identity, sessions
from laptrace.sources.tables import PAGE_CAPTURES, USER_SNAPSHOTS, read_table

SIZES = {"physics": 800, "graphics": 1588, "static": 820}


def _page(kind, pid):
    page = bytearray(SIZES[kind])
    struct.pack_into("<i", page, 0, pid)
    return bytes(page)


def sequential_sessions(rows):
    """rows: (run_id, seq, kind, packet_id) of accepted captures -> {(run, seq): session_no}."""
    out = {}
    by_run = defaultdict(list)
    for r in rows:
        by_run[r[0]].append(r)
    for run, rs in by_run.items():
        last, session = 0, 0
        for _, seq, kind, pid in sorted(rs, key=lambda r: r[1]):
            if kind == "physics":
                if pid < last:
                    session += 1
                last = pid
            out[(run, seq)] = session
    return out


def test_packet_id_drops_start_sessions(spark):
    ids = [5, 5, 9, 2, 3, 0]
    rows = [("run", i, 1000 + i, "physics", _page("physics", p)) for i, p in enumerate(ids)]
    # made-up graphics rows whose own counter falls; they never start a session
    rows += [("run", 10 + i, 2000 + i, "graphics", _page("graphics", 100 - i)) for i in range(3)]
    df = spark.createDataFrame(rows, PAGE_CAPTURES)
    got = {r.seq: r.session_no for r in sessions.sessionize(df).collect()}
    assert [got[i] for i in range(6)] == [0, 0, 0, 1, 1, 2]
    attached = {r.seq: r.session_no for r in sessions.attach_session(df).collect()}
    assert attached == {10: 2, 11: 2, 12: 2}


@pytest.mark.parametrize("chunk_rows", [3, 7, 1 << 20])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chunked_scan_matches_sequential_model(spark, request, folder, chunk_rows):
    root = request.getfixturevalue(folder)
    caps = read_table(spark, root, "page_captures")
    narrow = sessions.accepted_captures(caps).select("run_id", "seq", "kind", "packet_id").collect()
    expected = sequential_sessions([tuple(r) for r in narrow])
    got = {(r.run_id, r.seq): r.session_no for r in sessions.session_rows(caps, chunk_rows).collect()}
    assert got == expected


def test_user_cache_cases(spark):
    # made-up users and cache reads for the test
    t = datetime(2026, 1, 1)
    alice = ("user-1", "alice@example.com", "Alice", t)
    bob = ("user-2", "bob@example.com", "Bob", t)
    rows = [
        ("run", 1, [alice], "user-1"),              # activate
        ("run", 2, [alice, bob], "user-2"),         # switch
        ("run", 3, [alice, bob], "user-2"),         # no switch
        ("run", 4, [alice, bob], "nonexistent"),    # unknown id
        ("run", 5, None, None),                     # unreadable read
        ("run", 6, [alice, bob], "user-2"),         # back to a known id after the unknown one
        ("run", 7, [], None),                       # empty cache
    ]
    df = spark.createDataFrame(rows, USER_SNAPSHOTS)
    changes = [(r.observed_ms, r.usuario_id) for r in identity.active_user_changes(df).orderBy("observed_ms").collect()]
    assert changes == [(1, "user-1"), (2, "user-2"), (6, "user-2")]
    resolved = identity.resolve_active_user(df)
    errors = {r.observed_ms: r.error for r in resolved.select("observed_ms", "error").distinct().collect()}
    assert errors == {1: None, 2: None, 3: None, 4: "unknown_active_user", 5: "unreadable", 6: None,
                      7: "no_active_user"}
    empty = resolved.where(F.col("observed_ms") == 7).collect()
    assert len(empty) == 1 and empty[0].user_id is None and empty[0].is_active is False


def test_upsert_keeps_latest_whole_row(spark):
    t = datetime(2026, 1, 1)
    rows = [("a", 1, [("user-1", "old@example.com", "Old", t)], "user-1"),
            ("b", 2, [("user-1", "new@example.com", "New", t)], "user-1")]
    out = identity.upsert_users(spark.createDataFrame(rows, USER_SNAPSHOTS)).collect()
    assert [(r.id, r.email, r.display_name, r.seen_ms) for r in out] == [("user-1", "new@example.com", "New", 2)]


def test_empty_active_id_still_becomes_previous(spark):
    t = datetime(2026, 1, 1)
    a = ("A", "a@x", "A", t)
    rows = [("run", 1, [a], "A"), ("run", 2, [a], ""), ("run", 3, [a], "A")]
    out = identity.active_user_changes(spark.createDataFrame(rows, USER_SNAPSHOTS)).collect()
    assert sorted(r.observed_ms for r in out) == [1, 3]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attach_identity_matches_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    caps = read_table(spark, root, "page_captures").dropDuplicates(["run_id", "seq"])
    changes = identity.active_user_changes(read_table(spark, root, "user_snapshots")).collect()
    by_run = defaultdict(list)
    for c in changes:
        by_run[c.run_id].append((c.observed_ms, c.usuario_id, c.username))
    expected = {}
    for r in caps.select("run_id", "seq", "capture_ms").collect():
        best = None
        for obs, uid, name in by_run.get(r.run_id, []):
            if obs <= r.capture_ms and (best is None or obs > best[0]):
                best = (obs, uid, name)
        if best:
            expected[(r.run_id, r.seq)] = (best[1], best[2])
    got = {(r.run_id, r.seq): (r.usuario_id, r.username)
           for r in identity.attach_identity(caps, identity.active_user_changes(
               read_table(spark, root, "user_snapshots")), bucket_ms=7_000).collect()}
    assert got == expected


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["physics", "graphics", "static"]), st.integers(-3, 12)),
                min_size=1, max_size=40),
       st.integers(1, 9))
def test_sessions_property(spark, events, chunk_rows):
    # made-up captures of two runs: kinds and packet ids drawn at random
    rows = []
    for i, (kind, pid) in enumerate(events):
        run = "a" if i % 3 else "b"
        rows.append((run, i, 1000 + i, kind, _page(kind, pid)))
    df = spark.createDataFrame(rows, PAGE_CAPTURES)
    expected = sequential_sessions([(r[0], r[1], r[3], struct.unpack_from("<i", r[4])[0]) for r in rows])
    got = {(r.run_id, r.seq): r.session_no for r in sessions.session_rows(df, chunk_rows).collect()}
    assert got == expected


def test_a_clock_years_ahead_costs_one_bucket(spark):
    from laptrace.operators.identity import attach_identity

    far = 253_370_764_800_000  # the year 9999
    captures = spark.createDataFrame([("r", 0, 5), ("r", 1, 60_000), ("r", 2, 60_001), ("r", 3, far), ("q", 0, 1)], "run_id string, seq long, capture_ms long")
    changes = spark.createDataFrame([("r", 10, "a", "A"), ("r", 60_001, "b", "B"), ("r", far + 1, "c", "C")],
                                    "run_id string, observed_ms long, usuario_id string, username string")
    assert sorted(map(tuple, attach_identity(captures, changes).collect())) == [("r", 1, "a", "A"), ("r", 2, "b", "B"), ("r", 3, "b", "B")]
