"""The account rebuild against a sequential model of the service, request by request."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from laptrace.operators import accounts as A
from laptrace.plans import accounts as jobs
from laptrace.sources.tables import AUTH_LOG, read_table

SESSION_TTL = timedelta(hours=720)
TOKEN_TTL = timedelta(hours=168)


def _trim(s):
    return None if s is None else s.strip()


def _validate(r):
    op = r["op"]
    email = _trim(r["email"])
    email = email.lower() if email is not None else None
    name = _trim(r["display_name"])
    machine = _trim(r["machine_uid"])
    token = _trim(r["token_hash"])
    email_bad = not email or "@" not in email
    name_bad = name is None or not 1 <= len(name.encode()) <= 120
    machine_bad = machine is None or not 1 <= len(machine.encode()) <= 255
    pw = r["password_bytes"]
    if op == "register":
        failed = "email" if email_bad else "display_name" if name_bad else "password" if (pw is None or pw < 8) else None
    elif op == "login":
        failed = "email" if email_bad else "password" if (pw is None or pw <= 0) else "machine_id" if machine_bad else None
    else:
        failed = "machine_id" if machine_bad else "refresh_token" if not token else None
    return email, name, machine, token, failed


def sequential_model(rows):
    users, sessions, tokens = {}, {}, {}
    out = {"register": {}, "login": {}, "refresh": {}, "logout": {}, "lookup": {}}

    def revoke(sid, ts, reason):
        s = sessions[sid]
        if s["revoked_at"] is not None:
            return False
        s["revoked_at"], s["reason"] = ts, reason
        for t in tokens.values():
            if t["session"] == sid and t["revoked_at"] is None:
                t["revoked_at"], t["reason"] = ts, reason
        return True

    for r in sorted(rows, key=lambda r: (r["ts"], r["seq"])):
        email, name, machine, token, failed = _validate(r)
        op, ts, seq = r["op"], r["ts"], r["seq"]
        if op == "register":
            outcome = "invalid input" if failed else "user already exists" if email in users else "created"
            if outcome == "created":
                users[email] = seq
            out["register"][seq] = outcome
        elif op == "login":
            if failed:
                outcome = "invalid input"
            elif email not in users or r["password_ok"] is not True:
                outcome = "invalid credentials"
            else:
                outcome = "ok"
                for sid, s in list(sessions.items()):
                    if s["email"] == email:
                        revoke(sid, ts, A.USER_REASON)
                for sid, s in list(sessions.items()):
                    if s["machine"] == machine:
                        revoke(sid, ts, A.MACHINE_REASON)
                sessions[r["session_id"]] = {"email": email, "machine": machine, "expires": ts + SESSION_TTL,
                                             "revoked_at": None, "reason": None}
                if r["issued_token_hash"]:
                    # a token without a hash cannot be presented later, so it is not kept
                    tokens[r["issued_token_hash"]] = {"session": r["session_id"], "expires": ts + TOKEN_TTL,
                                                      "revoked_at": None, "reason": None, "replaced_by": None}
            out["login"][seq] = outcome
        else:
            tok = tokens.get(token)
            sess = sessions[tok["session"]] if tok else None
            if tok:
                out["lookup"][seq] = (tok["session"], tok["revoked_at"], sess["revoked_at"])
            if failed:
                outcome = "invalid input"
            elif op == "refresh" and (tok is None or tok["revoked_at"] is not None or ts > tok["expires"]
                                      or sess["revoked_at"] is not None or ts > sess["expires"]):
                outcome = "invalid refresh token"
            elif op == "logout" and tok is None:
                outcome = "invalid refresh token"
            elif machine != sess["machine"]:
                outcome = "machine id does not match session"
            else:
                outcome = "ok"
            ended = False
            if outcome == "ok" and op == "refresh":
                new = r["issued_token_hash"] or None
                tok["revoked_at"], tok["reason"], tok["replaced_by"] = ts, A.ROTATION_REASON, new
                if new:
                    tokens[new] = {"session": tok["session"], "expires": ts + TOKEN_TTL,
                                   "revoked_at": None, "reason": None, "replaced_by": None}
            if outcome == "ok" and op == "logout":
                ended = revoke(tok["session"], ts, A.LOGOUT_REASON)
            out[op][seq] = (outcome, ended) if op == "logout" else outcome
    out["sessions"] = {sid: (s["revoked_at"], s["reason"]) for sid, s in sessions.items()}
    out["tokens"] = {h: (t["session"], t["revoked_at"], t["reason"], t["replaced_by"]) for h, t in tokens.items()}
    return out


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def rebuilt(spark, request):
    root = request.getfixturevalue(request.param)
    log = read_table(spark, root, "auth_log")
    rows = [r.asDict() for r in log.collect()]
    return A.AccountState(log), sequential_model(rows)


def test_registrations_and_logins(rebuilt):
    state, model = rebuilt
    reg = {r.seq: r.outcome for r in A.register_users(state.nlog).collect()}
    assert reg == model["register"]
    logins = {r.seq: r.outcome for r in state.logins.collect()}
    assert logins == model["login"]


def test_refresh_and_logout_verdicts(rebuilt):
    state, model = rebuilt
    assert {r.seq: r.outcome for r in state.refreshes().collect()} == model["refresh"]
    assert {r.seq: (r.outcome, r.ended) for r in state.logouts().collect()} == model["logout"]


def test_lookups(rebuilt):
    state, model = rebuilt
    got = {r.seq: (r.session_id, r.token_revoked_at, r.session_revoked_at) for r in state.lookups().collect()}
    assert got == model["lookup"]


def test_sessions_and_tokens(rebuilt):
    state, model = rebuilt
    sessions = {r.session_id: (r.revoked_at, r.revoked_reason) for r in state.sessions().collect()}
    assert sessions == model["sessions"]
    toks = {r.token_hash: (r.session_id, r.revoked_at, r.revoked_reason, r.replaced_by)
            for r in state.refresh_tokens().collect()}
    assert toks == model["tokens"]


def test_rebuilt_tables_break_no_constraint(rebuilt):
    state, _ = rebuilt
    assert A.audit_constraints(state.users(), state.machines(), state.sessions(), state.refresh_tokens()).count() == 0


def test_lineage_roots_are_login_tokens(rebuilt):
    state, model = rebuilt
    toks = model["tokens"]
    parent = {t[3]: h for h, t in toks.items() if t[3]}
    expected = {}
    for h in toks:
        depth, cur = 0, h
        while cur in parent:
            cur, depth = parent[cur], depth + 1
        expected[h] = (cur, depth)
    got = {r.token_hash: (r.root_token_hash, r.depth) for r in A.token_lineage(state.refresh_tokens()).collect()}
    assert got == expected


def _log(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {f.name: None for f in AUTH_LOG.fields}
        base.update(r)
        base["seq"] = r.get("seq", i + 1)
        full.append(base)
    return spark.createDataFrame(full, AUTH_LOG)


def test_edge_cases(spark):
    t0 = datetime(2026, 1, 5)
    h = timedelta(hours=1)
    # made-up requests: hashes and ids are placeholders, not real credentials
    rows = [
        {"ts": t0, "op": "register", "email": " Ann@X.example ", "display_name": "Ann", "password_bytes": 9},
        {"ts": t0 + h, "op": "register", "email": "ann@x.example", "display_name": "Ann 2", "password_bytes": 9},
        {"ts": t0 + h, "op": "register", "email": "bo@x.example", "display_name": "é" * 61, "password_bytes": 9},
        {"ts": t0 + 2 * h, "op": "login", "email": "ann@x.example", "password_bytes": 9, "password_ok": True,
         "machine_uid": "m1", "device_name": "pc", "session_id": "s1", "issued_token_hash": "t1"},
        {"ts": t0 + 3 * h, "op": "login", "email": "ann@x.example", "password_bytes": 9, "password_ok": True,
         "machine_uid": "m1", "device_name": "", "session_id": "s2", "issued_token_hash": "t2"},
        {"ts": t0 + 3 * h + 168 * h, "op": "refresh", "machine_uid": "m1", "token_hash": "t2",
         "issued_token_hash": "t3"},
        {"ts": t0 + 3 * h + 168 * h, "op": "refresh", "machine_uid": "m1", "token_hash": "t2",
         "issued_token_hash": "t4"},
        {"ts": t0 + 200 * h, "op": "logout", "machine_uid": "m1", "token_hash": "t2"},
        {"ts": t0 + 201 * h, "op": "logout", "machine_uid": "m1", "token_hash": "t3"},
    ]
    state = A.AccountState(_log(spark, rows))
    reg = {r.seq: r.outcome for r in A.register_users(state.nlog).collect()}
    assert reg == {1: "created", 2: "user already exists", 3: "invalid input"}
    machines = state.machines().collect()
    assert [(m.machine_uid, m.device_name, m.logins) for m in machines] == [("m1", "pc", 2)]
    sessions = {r.session_id: r.revoked_reason for r in state.sessions().collect()}
    assert sessions == {"s1": A.USER_REASON, "s2": A.LOGOUT_REASON}
    refresh = {r.seq: r.outcome for r in state.refreshes().collect()}
    assert refresh == {6: "ok", 7: "invalid refresh token"}
    logouts = {r.seq: (r.outcome, r.ended) for r in state.logouts().collect()}
    assert logouts == {8: ("ok", True), 9: ("ok", False)}


from hypothesis import given, settings
from hypothesis import strategies as st

_EMAILS = ["a@x.example", "b@x.example", "c@x.example"]
_MACHINES = ["m1", "m2"]


@st.composite
def _request_logs(draw):
    # made-up request log: emails, machines and token hashes are placeholders
    n = draw(st.integers(3, 25))
    t0 = datetime(2026, 1, 5)
    rows, issued = [], []
    for i in range(n):
        seq = i + 1
        ts = t0 + timedelta(hours=draw(st.integers(0, 400)))
        op = draw(st.sampled_from(["register", "login", "login", "refresh", "refresh", "logout"]))
        r = {"seq": seq, "ts": ts, "op": op}
        if op == "register":
            r.update(email=draw(st.sampled_from(_EMAILS)), display_name="N", password_bytes=draw(st.sampled_from([4, 9])))
        elif op == "login":
            r.update(email=draw(st.sampled_from(_EMAILS)), password_bytes=9, password_ok=draw(st.booleans()),
                     machine_uid=draw(st.sampled_from(_MACHINES)), device_name="pc", session_id=f"s{seq}",
                     issued_token_hash=f"t{seq}")
            issued.append(f"t{seq}")
        else:
            token = draw(st.sampled_from(issued + ["unknown"])) if issued else "unknown"
            r.update(machine_uid=draw(st.sampled_from(_MACHINES)), token_hash=token)
            if op == "refresh":
                r["issued_token_hash"] = f"t{seq}"
                issued.append(f"t{seq}")
        rows.append(r)
    return rows


@settings(max_examples=6, deadline=None)
@given(_request_logs())
def test_random_logs_match_sequential_model(spark, rows):
    state = A.AccountState(_log(spark, rows))
    model = sequential_model([{**{f.name: None for f in AUTH_LOG.fields}, **r} for r in rows])
    assert {r.seq: r.outcome for r in state.logins.collect()} == model["login"]
    assert {r.seq: r.outcome for r in state.refreshes().collect()} == model["refresh"]
    assert {r.seq: (r.outcome, r.ended) for r in state.logouts().collect()} == model["logout"]
    assert {r.session_id: (r.revoked_at, r.revoked_reason) for r in state.sessions().collect()} == model["sessions"]
    assert {r.token_hash: (r.session_id, r.revoked_at, r.revoked_reason, r.replaced_by)
            for r in state.refresh_tokens().collect()} == model["tokens"]


def _small_worlds(seed, worlds):
    """Made-up request logs of many separate groups of users, so one run covers many orders of events."""
    rnd, rows, t0 = random.Random(seed), [], datetime(2026, 1, 5)
    for w in range(worlds):
        issued = []
        span = rnd.choice([3, 200, 900])
        for ts in sorted(t0 + timedelta(hours=rnd.randint(0, span)) for _ in range(rnd.randint(4, 30))):
            seq = len(rows) + 1
            r = {f.name: None for f in AUTH_LOG.fields}
            r |= {"seq": seq, "ts": ts, "op": rnd.choice(["register", "login", "login"] + ["refresh"] * 5 + ["logout"])}
            if r["op"] in ("register", "login"):
                r |= {"email": f"{rnd.choice('ab')}{w}@x.example", "display_name": "N", "password_bytes": 9}
            if r["op"] != "register":
                r["machine_uid"] = f"m{w}-{rnd.choice([1, 1, 1, 2])}"
            if r["op"] in ("login", "refresh"):
                r["issued_token_hash"] = rnd.choice([f"t{seq}"] * 9 + [None])
            if r["op"] == "login":
                r |= {"password_ok": rnd.random() < 0.9, "device_name": "pc", "session_id": f"s{seq}"}
            if r["op"] in ("refresh", "logout"):
                r["token_hash"] = rnd.choice(issued[-3:] + ["unknown"]) if issued else None
            if r["issued_token_hash"]:
                issued.append(r["issued_token_hash"])
            rows.append(r)
    return rows


def test_many_small_logs_match_sequential_model(spark):
    rows = _small_worlds(7, 400)
    state, model = A.AccountState(spark.createDataFrame(rows, AUTH_LOG)), sequential_model(rows)
    refreshes = {r.seq: r.outcome for r in state.refreshes().collect()}
    assert refreshes == model["refresh"]
    assert set(refreshes.values()) == {"ok", A.INVALID_INPUT, A.INVALID_TOKEN, A.MACHINE_MISMATCH}
    assert {r.seq: (r.outcome, r.ended) for r in state.logouts().collect()} == model["logout"]
    assert {r.seq: (r.session_id, r.token_revoked_at, r.session_revoked_at)
            for r in state.lookups().collect()} == model["lookup"]
    assert {r.session_id: (r.revoked_at, r.revoked_reason) for r in state.sessions().collect()} == model["sessions"]
    assert {r.token_hash: (r.session_id, r.revoked_at, r.revoked_reason, r.replaced_by)
            for r in state.refresh_tokens().collect()} == model["tokens"]


def test_audit_finds_every_kind_of_breach(spark):
    t0 = datetime(2026, 1, 5)
    users = spark.createDataFrame([("a@x", t0), ("a@x", t0), ("b@x", None)], "email string, created_at timestamp")
    machines = spark.createDataFrame([("m1", t0)], "machine_uid string, created_at timestamp")
    sessions = spark.createDataFrame(
        [("s1", "a@x", "m1", t0, None), ("s2", "a@x", "m2", t0, None), ("s3", "c@x", "m1", t0, t0)],
        "session_id string, email string, machine_uid string, created_at timestamp, revoked_at timestamp")
    # made-up token names
    tokens = spark.createDataFrame(
        [("t1", "s1", "a@x", t0, "t9"), ("t2", "s7", None, t0, None)],
        "token_hash string, session_id string, email string, created_at timestamp, replaced_by string")
    found = {(r.table, r.rule, r.value, r.rows) for r in A.audit_constraints(users, machines, sessions, tokens).collect()}
    assert found == {
        ("users", "unique email", "a@x", 2), ("users", "not null created_at", "b@x", 1),
        ("sessions", "sessions.email in users", "c@x", 1),
        ("sessions", "sessions.machine_uid in machines", "m2", 1),
        ("sessions", "one live session per email", "a@x", 2),
        ("refresh_tokens", "not null email", "t2", 1),
        ("refresh_tokens", "refresh_tokens.session_id in sessions", "s7", 1),
        ("refresh_tokens", "refresh_tokens.replaced_by in refresh_tokens", "t9", 1),
    }


def test_jobs_write_their_tables(spark, tiny, tmp_path):
    for job, table in ((jobs.login_sessions, "sessions"), (jobs.token_rotation, "refresh_tokens")):
        shown = job(spark, tiny, str(tmp_path))
        assert shown.count() == spark.read.parquet(os.path.join(tmp_path, table)).count() > 0
    registered = jobs.register_users(spark, tiny, str(tmp_path))
    written = spark.read.parquet(os.path.join(tmp_path, "users"))
    assert written.count() == registered.where("outcome = 'created'").count() > 0
