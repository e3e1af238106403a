"""Account tables rebuilt from the account service's request log.

The service handles one request at a time; here the whole log is judged by
batch jobs. Requests take effect in order of (ts, seq).

* Validation, registrations, login matching, machines and the login-driven
  session ends are aggregates and joins over the log.
* A refresh token is rotated by the first request that may rotate it: later ones
  find it revoked. Whether a request may do so depends on the request that issued
  the token, not on the rest of the session, so rotations are one grouped minimum.
* Accepted rotations link tokens into chains. Pointer jumping over those links (a
  logarithmic number of self-joins) finds the login token, hence the session.
* A session ends at its first logout or at the later login that takes its user or
  machine, whichever comes first. Every verdict follows from comparing a request's
  position with those of the token's issue, its rotation and the session's end.

No step gathers the requests of a session, user or machine in one place.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.functions.columns import utrim
from laptrace.operators.ordered import previous_values

SESSION_TTL = timedelta(hours=720)
TOKEN_TTL = timedelta(hours=168)
USER_REASON = "user logged in from another machine"
MACHINE_REASON = "machine assigned to another user"
LOGOUT_REASON = "logout"
ROTATION_REASON = "refresh token rotation"

INVALID_INPUT = "invalid input"
INVALID_CREDENTIALS = "invalid credentials"
INVALID_TOKEN = "invalid refresh token"
MACHINE_MISMATCH = "machine id does not match session"
USER_EXISTS = "user already exists"


def _position() -> Column:
    """Where a request stands in the order in which requests take effect."""
    return F.struct("ts", "seq")


# ---------------------------------------------------------------- validation

def normalised_log(log: DataFrame) -> DataFrame:
    """The log with its normalised fields, first failing check and trimmed presented token."""
    op = F.col("op")
    email_norm = F.lower(utrim("email"))
    name_norm = utrim("display_name")
    machine_norm = utrim("machine_uid")
    token = utrim("token_hash")

    email_bad = email_norm.isNull() | (email_norm == "") | ~email_norm.contains("@")
    name_len = F.octet_length(name_norm)
    name_bad = name_norm.isNull() | (name_len < 1) | (name_len > 120)
    machine_len = F.octet_length(machine_norm)
    machine_bad = machine_norm.isNull() | (machine_len < 1) | (machine_len > 255)
    token_bad = token.isNull() | (token == "")
    pw = F.col("password_bytes")

    failed = (F.when(op == "register",
                     F.when(email_bad, "email").when(name_bad, "display_name")
                     .when(pw.isNull() | (pw < 8), "password"))
              .when(op == "login",
                    F.when(email_bad, "email").when(pw.isNull() | (pw <= 0), "password")
                    .when(machine_bad, "machine_id"))
              .when(op.isin("refresh", "logout"),
                    F.when(machine_bad, "machine_id").when(token_bad, "refresh_token")))
    uses_email = op.isin("register", "login")
    uses_machine = op.isin("login", "refresh", "logout")
    return log.withColumns({
        "email_norm": F.when(uses_email, email_norm),
        "display_name_norm": F.when(op == "register", name_norm),
        "machine_uid_norm": F.when(uses_machine, machine_norm),
        "failed": failed,
        "token_norm": token,
    })


def validate_accounts(log: DataFrame) -> DataFrame:
    """Normalised fields and the first failing check of every request."""
    return normalised_log(log).select("seq", "op", "email_norm", "display_name_norm", "machine_uid_norm", "failed")


# ---------------------------------------------------------------- users, logins, machines

def register_users(nlog: DataFrame) -> DataFrame:
    """Registration outcomes; the first valid registration of an email creates the user."""
    regs = nlog.where(F.col("op") == "register")
    first = (regs.where(F.col("failed").isNull()).groupBy("email_norm").agg(F.min(_position()).alias("_first"))
             .select(F.col("_first.seq").alias("seq"), F.lit(True).alias("_created")))
    regs = regs.join(first, "seq", "left")
    outcome = (F.when(F.col("failed").isNotNull(), INVALID_INPUT).when(F.col("_created"), "created")
               .otherwise(USER_EXISTS))
    return regs.select(
        "seq", "ts", F.col("email_norm").alias("email"), F.col("display_name_norm").alias("display_name"),
        outcome.alias("outcome"),
        F.when(outcome == "created", F.col("ts")).alias("created_at"))


def users_table(registrations: DataFrame) -> DataFrame:
    created = registrations.where(F.col("outcome") == "created")
    return created.select(F.col("seq").alias("user_seq"), "email", "display_name", "created_at",
                          F.col("created_at").alias("updated_at"))


def match_logins(nlog: DataFrame, registrations: DataFrame) -> DataFrame:
    """Login outcomes: the user must exist before the login and the password must match."""
    logins = nlog.where(F.col("op") == "login")
    users = registrations.where(F.col("outcome") == "created").select(
        F.col("email").alias("email_norm"), F.col("ts").alias("_uts"), F.col("seq").alias("_useq"))
    j = logins.join(users, "email_norm", "left")
    before = F.col("_uts").isNotNull() & (
        (F.col("_uts") < F.col("ts")) | ((F.col("_uts") == F.col("ts")) & (F.col("_useq") < F.col("seq"))))
    valid = F.col("failed").isNull()
    user_found = F.when(valid, before)
    outcome = (F.when(~valid, INVALID_INPUT)
               .when(~before | ~F.coalesce(F.col("password_ok"), F.lit(False)), INVALID_CREDENTIALS)
               .otherwise("ok"))
    return j.select("seq", "ts", F.col("email_norm").alias("email"), user_found.alias("user_found"),
                    outcome.alias("outcome"), "machine_uid_norm", "device_name", "session_id",
                    "issued_token_hash")


def upsert_machines(logins: DataFrame) -> DataFrame:
    """Machines from ok logins: first sighting, latest sighting, last non-empty device name."""
    ok = logins.where(F.col("outcome") == "ok").withColumn("_dev", utrim("device_name"))
    named = F.when(F.col("_dev").isNotNull() & (F.col("_dev") != ""), F.struct("ts", "seq"))
    return ok.groupBy(F.col("machine_uid_norm").alias("machine_uid")).agg(
        F.coalesce(F.max_by("_dev", named), F.lit("")).alias("device_name"),
        F.min("ts").alias("created_at"),
        F.max("ts").alias("last_seen_at"),
        F.count(F.lit(1)).alias("logins"))


def session_starts(logins: DataFrame) -> DataFrame:
    """One row per ok login: its session and the later login that ends it, if any.

    A later ok login first revokes the user's live sessions, then the
    machine's; when one login does both, the user reason wins.
    """
    s = logins.where(F.col("outcome") == "ok").withColumns({
        "_back_ts": -F.unix_micros("ts"), "_back_seq": -F.col("seq"), "_at": _position()})
    day = F.floor(F.col("_back_ts") / 86_400_000_000)
    for key, name in (("email", "_next_user"), ("machine_uid_norm", "_next_machine")):
        s = previous_values(s, [key], ["_back_ts", "_back_seq"], ["_at"], day).withColumnRenamed("prev__at", name)
    user_first = F.col("_next_machine").isNull() | (
        F.col("_next_user").isNotNull() & (F.col("_next_user") <= F.col("_next_machine")))
    ext = F.when(user_first, F.col("_next_user")).otherwise(F.col("_next_machine"))
    reason = F.when(ext.isNull(), F.lit(None)).when(user_first, F.lit(USER_REASON)).otherwise(F.lit(MACHINE_REASON))
    return s.select(
        F.col("seq").alias("session_key"), "session_id", "email",
        F.col("machine_uid_norm").alias("machine_uid"),
        F.col("ts").alias("created_at"),
        (F.col("ts") + F.lit(SESSION_TTL)).alias("expires_at"),
        F.col("issued_token_hash").alias("login_token"),
        ext.alias("taken_at"), reason.alias("taken_reason"))


# ---------------------------------------------------------------- token chains

def resolve_chains(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow ``child -> parent`` links to the end: (child, root, depth).

    Pointer jumping doubles the distance covered each round, so a chain of
    length L needs about log2(L) rounds; lineage is cut with ``checkpoint()``
    every round. ``max_rounds`` of 64 covers any chain that fits in memory.
    """
    cur = links.select("child", "parent", F.lit(1).cast("bigint").alias("depth")).checkpoint(eager=True)
    for _ in range(max_rounds):
        ahead = cur.select(F.col("child").alias("parent"), F.col("parent").alias("_p"), F.col("depth").alias("_d"))
        cur = cur.join(ahead, "parent", "left").select(
            "child", F.coalesce("_p", "parent").alias("parent"),
            (F.col("depth") + F.coalesce("_d", F.lit(0))).alias("depth"),
            F.col("_p").isNotNull().alias("moved")).checkpoint(eager=True)
        if cur.where("moved").isEmpty():
            return cur.select("child", F.col("parent").alias("root"), "depth")
    raise RuntimeError("token chains did not resolve within the round limit")


def issued_tokens(nlog: DataFrame, starts: DataFrame) -> DataFrame:
    """Every token that a request would issue, with that request's position and machine.

    Token hashes are unique; should one repeat, its first issue counts. A null
    or empty hash issues no token, since nobody could present it.
    """
    by_login = starts.select(F.col("login_token").alias("token"), F.struct(
        F.col("created_at").alias("ts"), F.col("session_key").alias("seq"),
        F.col("machine_uid").alias("machine")).alias("issue"))
    by_refresh = nlog.where((F.col("op") == "refresh") & F.col("failed").isNull()).select(
        F.col("issued_token_hash").alias("token"),
        F.struct("ts", "seq", F.col("machine_uid_norm").alias("machine")).alias("issue"))
    return by_login.unionByName(by_refresh).where(F.col("token") != "").groupBy("token").agg(F.min("issue").alias("issue"))


def presented_tokens(nlog: DataFrame, issued: DataFrame) -> DataFrame:
    """Refreshes and logouts, with the earlier request that would have issued their token (if any)."""
    asked = nlog.where(F.col("op").isin("refresh", "logout")).select(
        "seq", "ts", "op", "failed", "machine_uid_norm", F.col("token_norm").alias("token"),
        F.when(F.col("issued_token_hash") != "", F.col("issued_token_hash")).alias("successor"))
    earlier = F.struct("issue.ts", "issue.seq") < _position()
    return asked.join(issued, "token", "left").withColumn("issue", F.when(earlier, F.col("issue")))


def rotations(presented: DataFrame) -> DataFrame:
    """The request that rotates each token, were its session still alive: (token, rotation).

    It is the first valid refresh before the token expires that comes from the
    machine which got the token. On a chain that starts at a login, that machine
    is the session's, so no look at the session is needed.
    """
    able = presented.where(
        (F.col("op") == "refresh") & F.col("failed").isNull() & F.col("issue").isNotNull()
        & (F.col("ts") <= F.col("issue.ts") + F.lit(TOKEN_TTL)) & (F.col("machine_uid_norm") == F.col("issue.machine")))
    return able.groupBy("token").agg(F.min(F.struct("ts", "seq", "successor")).alias("rotation"))


def session_tokens(issued: DataFrame, rotated: DataFrame, starts: DataFrame) -> DataFrame:
    """Tokens on an unbroken chain of rotations from a login, with their session and own rotation."""
    links = (rotated.where(F.col("rotation.successor").isNotNull())
             .groupBy(F.col("rotation.successor").alias("child")).agg(F.min_by("token", "rotation").alias("parent")))
    roots = starts.where(F.col("login_token") != "").select(
        F.col("login_token").alias("root"), "session_key", "expires_at")
    chained = resolve_chains(links).join(roots, "root").select(F.col("child").alias("token"), "session_key", "expires_at")
    alive = F.col("issue.ts") <= F.col("expires_at")
    rotation = F.when(F.col("rotation.ts") <= F.col("expires_at"), F.col("rotation"))
    return (chained.unionByName(roots.withColumnRenamed("root", "token"))
            .join(issued, "token").where(alive).join(rotated, "token", "left")
            .select("token", "session_key", "issue", rotation.alias("rotation")))


# ---------------------------------------------------------------- the rebuilt state

class AccountState:
    """Every derived account table; what several reports share is computed once per log."""

    def __init__(self, log: DataFrame):
        self.nlog = normalised_log(log)
        self.registrations = register_users(self.nlog)

    @cached_property
    def logins(self) -> DataFrame:
        return match_logins(self.nlog, self.registrations).checkpoint(eager=True)

    @cached_property
    def _starts(self) -> DataFrame:
        return session_starts(self.logins).checkpoint(eager=True)

    @cached_property
    def _tokens_and_requests(self) -> tuple[DataFrame, DataFrame]:
        """Tokens that exist while their session lives, and requests with the token they present."""
        issued = issued_tokens(self.nlog, self._starts).checkpoint(eager=True)
        presented = presented_tokens(self.nlog, issued).checkpoint(eager=True)
        tokens = session_tokens(issued, rotations(presented), self._starts).checkpoint(eager=True)
        known = tokens.select("token", "session_key", "rotation")
        return tokens, presented.join(known, "token", "left")

    @cached_property
    def _ends(self) -> DataFrame:
        """Login sessions with the position and reason of their end.

        Up to a session's end its tokens are as if it never ended, so the first
        logout with such a token is the first that counts.
        """
        requests = self._tokens_and_requests[1]
        logouts = requests.where(
            (F.col("op") == "logout") & F.col("failed").isNull() & F.col("session_key").isNotNull()
            & F.col("issue").isNotNull() & (F.col("machine_uid_norm") == F.col("issue.machine")))
        first = logouts.groupBy("session_key").agg(F.min(_position()).alias("_logout"))
        by_logout = F.col("_logout").isNotNull() & (F.col("taken_at").isNull() | (F.col("_logout") < F.col("taken_at")))
        return self._starts.join(first, "session_key", "left").select(
            "session_key", "session_id", "email", "machine_uid", "created_at", "expires_at",
            F.when(by_logout, F.col("_logout")).otherwise(F.col("taken_at")).alias("end"),
            F.when(by_logout, F.lit(LOGOUT_REASON)).otherwise(F.col("taken_reason")).alias("revoked_reason"),
        ).checkpoint(eager=True)

    # tables ------------------------------------------------------------
    def users(self) -> DataFrame:
        return users_table(self.registrations).drop("user_seq")

    def machines(self) -> DataFrame:
        return upsert_machines(self.logins)

    def sessions(self) -> DataFrame:
        return self._ends.select("session_id", "email", "machine_uid", "created_at", "expires_at",
                                 F.col("end.ts").alias("revoked_at"), "revoked_reason")

    def refresh_tokens(self) -> DataFrame:
        end = F.col("end")
        tokens = self._tokens_and_requests[0].join(self._ends.drop("created_at", "expires_at"), "session_key")
        rotated = F.col("rotation").isNotNull() & (end.isNull() | (F.struct("rotation.ts", "rotation.seq") < end))
        return tokens.where(end.isNull() | (F.struct("issue.ts", "issue.seq") < end)).select(
            F.col("token").alias("token_hash"), "session_id", "email", F.col("issue.ts").alias("created_at"),
            (F.col("issue.ts") + F.lit(TOKEN_TTL)).alias("expires_at"),
            F.when(rotated, F.col("rotation.ts")).otherwise(end["ts"]).alias("revoked_at"),
            F.when(rotated, F.lit(ROTATION_REASON)).otherwise(F.col("revoked_reason")).alias("revoked_reason"),
            F.when(rotated, F.col("rotation.successor")).alias("replaced_by"))

    # request verdicts --------------------------------------------------
    def _judged(self) -> DataFrame:
        """Refreshes and logouts with the state of token and session just before them, and their outcome."""
        r = self._tokens_and_requests[1].join(
            self._ends.select("session_key", "session_id", "email", "machine_uid", "expires_at", "end"),
            "session_key", "left")
        end, at = F.col("end"), _position()
        found = (F.col("session_key").isNotNull() & F.col("issue").isNotNull()
                 & (end.isNull() | (F.struct("issue.ts", "issue.seq") < end)))
        rotated_at = F.struct("rotation.ts", "rotation.seq")
        rotated = F.col("rotation").isNotNull() & (rotated_at < at) & (end.isNull() | (rotated_at < end))
        r = r.withColumns({"found": found, "rotated": F.coalesce(found & rotated, F.lit(False))}).withColumns({
            "token_expires_at": F.col("issue.ts") + F.lit(TOKEN_TTL),
            "session_revoked_at": F.when(end < at, end["ts"]),
        }).withColumn("token_revoked_at", F.when(F.col("rotated"), F.col("rotation.ts"))
                      .otherwise(F.col("session_revoked_at")))
        # a session's end revokes all its tokens, so the token's state covers it
        unusable = ((F.col("op") == "refresh")
                    & (F.col("token_revoked_at").isNotNull() | (F.col("ts") > F.col("token_expires_at"))
                       | (F.col("ts") > F.col("expires_at"))))
        outcome = (F.when(F.col("failed").isNotNull(), INVALID_INPUT)
                   .when(~F.col("found") | unusable, INVALID_TOKEN)
                   .when(F.col("machine_uid_norm") != F.col("machine_uid"), MACHINE_MISMATCH)
                   .otherwise("ok"))
        return r.withColumns({
            "outcome": outcome,
            "session_id": F.when(F.col("found"), F.col("session_id")),
            "ended": F.coalesce((F.col("op") == "logout") & (end == at), F.lit(False)),
        })

    def refreshes(self) -> DataFrame:
        return self._judged().where(F.col("op") == "refresh")

    def logouts(self) -> DataFrame:
        return self._judged().where(F.col("op") == "logout")

    def lookups(self) -> DataFrame:
        return self._judged().where("found").select(
            "seq", F.col("token").alias("token_hash"), "session_id", "email", "machine_uid", "token_expires_at",
            "token_revoked_at", F.col("expires_at").alias("session_expires_at"), "session_revoked_at")


# ---------------------------------------------------------------- reports

def cascade_revocation(tokens: DataFrame) -> DataFrame:
    """Tokens revoked because their session ended (not by rotation)."""
    return tokens.where(F.col("revoked_at").isNotNull() & (F.col("revoked_reason") != ROTATION_REASON)).select(
        "token_hash", "session_id", "revoked_at", "revoked_reason")


def token_lineage(tokens: DataFrame) -> DataFrame:
    """Each token's login token (chain root) and its depth in the rotation chain."""
    links = tokens.where(F.col("replaced_by").isNotNull()).select(
        F.col("replaced_by").alias("child"), F.col("token_hash").alias("parent"))
    chains = resolve_chains(links)
    return (tokens.select("token_hash", "session_id")
            .join(chains, tokens["token_hash"] == chains["child"], "left")
            .select("token_hash", "session_id", F.coalesce("root", "token_hash").alias("root_token_hash"),
                    F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth")))


def token_reuse(state: AccountState) -> DataFrame:
    """Valid refreshes that presented a token already rotated away."""
    return state.refreshes().where(F.col("rotated") & (F.col("outcome") != INVALID_INPUT)).select(
        "seq", "ts", "session_id", "email", F.col("machine_uid_norm").alias("machine_uid"),
        F.col("token").alias("token_hash"), F.col("rotation.ts").alias("rotated_at"))


def login_history(state: AccountState) -> DataFrame:
    """Per account: login attempts by outcome, machines, first and last login, session ends."""
    logins = state.logins.where(F.col("email").isNotNull() & (F.col("email") != "") & F.col("email").contains("@"))
    per = logins.groupBy("email").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == "ok").alias("ok"),
        F.count_if(F.col("outcome") == INVALID_CREDENTIALS).alias("bad_credentials"),
        F.count_if(F.col("outcome") == INVALID_INPUT).alias("invalid_input"),
        F.count_distinct(F.when(F.col("outcome") == "ok", F.col("machine_uid_norm"))).alias("machines"),
        F.min(F.when(F.col("outcome") == "ok", F.col("ts"))).alias("first_login"),
        F.max(F.when(F.col("outcome") == "ok", F.col("ts"))).alias("last_login"))
    ends = state.sessions().groupBy("email").agg(
        F.count_if(F.col("revoked_reason") == USER_REASON).alias("replaced_by_login"),
        F.count_if(F.col("revoked_reason") == MACHINE_REASON).alias("taken_over"),
        F.count_if(F.col("revoked_reason") == LOGOUT_REASON).alias("logged_out"),
        F.count_if(F.col("revoked_at").isNull()).alias("open"))
    out = per.join(ends, "email", "left")
    return out.select("email", "attempts", "ok", "bad_credentials", "invalid_input",
                      F.col("machines").cast("bigint"), "first_login", "last_login",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("replaced_by_login", "taken_over", "logged_out", "open")])


def shared_machines(state: AccountState) -> DataFrame:
    """Machines with ok logins by two or more accounts, and how often a user was displaced."""
    ok = state.logins.where(F.col("outcome") == "ok")
    users = ok.groupBy(F.col("machine_uid_norm").alias("machine_uid")).agg(
        F.sort_array(F.collect_set("email")).alias("emails"))
    users = users.withColumn("users", F.size("emails").cast("bigint")).where(F.col("users") >= 2)
    takeovers = state.sessions().groupBy("machine_uid").agg(
        F.count_if(F.col("revoked_reason") == MACHINE_REASON).alias("takeovers"))
    return users.join(takeovers, "machine_uid", "left").select(
        "machine_uid", "users", "emails", F.coalesce("takeovers", F.lit(0)).cast("bigint").alias("takeovers"))


def audit_constraints(users: DataFrame, machines: DataFrame, sessions: DataFrame, tokens: DataFrame) -> DataFrame:
    """Breaches of key, unique, not-null, foreign-key and one-live-session rules."""
    def dupes(df, table, col):
        return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(table).alias("table"), F.lit(f"unique {col}").alias("rule"),
                        F.col(col).cast("string").alias("value"), "rows"))

    def nulls(df, table, col, key):
        return (df.where(F.col(col).isNull()).groupBy(F.col(key).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table"), F.lit(f"not null {col}").alias("rule"), "value", "rows"))

    def orphans(df, table, col, parent, pcol, rule):
        keys = parent.select(F.col(pcol).alias("_k")).distinct()
        missing = df.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")
        return (missing.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table"), F.lit(rule).alias("rule"), "value", "rows"))

    def live(col, rule):
        return (sessions.where(F.col("revoked_at").isNull()).groupBy(F.col(col).cast("string").alias("value"))
                .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
                .select(F.lit("sessions").alias("table"), F.lit(rule).alias("rule"), "value", "rows"))

    parts = [
        dupes(users, "users", "email"), dupes(machines, "machines", "machine_uid"),
        dupes(sessions, "sessions", "session_id"), dupes(tokens, "refresh_tokens", "token_hash"),
        nulls(users, "users", "email", "email"), nulls(users, "users", "created_at", "email"),
        nulls(machines, "machines", "machine_uid", "machine_uid"), nulls(machines, "machines", "created_at", "machine_uid"),
        nulls(sessions, "sessions", "session_id", "session_id"), nulls(sessions, "sessions", "email", "session_id"),
        nulls(sessions, "sessions", "machine_uid", "session_id"), nulls(sessions, "sessions", "created_at", "session_id"),
        nulls(tokens, "refresh_tokens", "token_hash", "token_hash"),
        nulls(tokens, "refresh_tokens", "session_id", "token_hash"),
        nulls(tokens, "refresh_tokens", "email", "token_hash"),
        nulls(tokens, "refresh_tokens", "created_at", "token_hash"),
        orphans(sessions, "sessions", "email", users, "email", "sessions.email in users"),
        orphans(sessions, "sessions", "machine_uid", machines, "machine_uid", "sessions.machine_uid in machines"),
        orphans(tokens, "refresh_tokens", "session_id", sessions, "session_id", "refresh_tokens.session_id in sessions"),
        orphans(tokens, "refresh_tokens", "replaced_by", tokens, "token_hash", "refresh_tokens.replaced_by in refresh_tokens"),
        live("email", "one live session per email"),
        live("machine_uid", "one live session per machine_uid"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
