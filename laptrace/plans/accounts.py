"""Account queries: the request log turned into users, machines, sessions and tokens."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.operators import accounts as A
from laptrace.session import scratch_dir
from laptrace.sources.tables import read_table


def _state(spark: SparkSession, root: str) -> A.AccountState:
    return A.AccountState(read_table(spark, root, "auth_log"))


def _written(spark: SparkSession, table: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write an account table under ``output`` (by default a new shared folder) and read it back."""
    path = os.path.join(output or scratch_dir(spark, "accounts"), name)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def validate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return A.validate_accounts(read_table(spark, root, "auth_log"))


def register_users(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The outcome of every registration; accounts created go to the ``users`` table."""
    registrations = A.register_users(A.normalised_log(read_table(spark, root, "auth_log")))
    _written(spark, A.users_table(registrations).drop("user_seq"), "users", output)
    return registrations.select("seq", "email", "display_name", "outcome", "created_at")


def match_logins(spark: SparkSession, root: str) -> DataFrame:
    nlog = A.normalised_log(read_table(spark, root, "auth_log"))
    return A.match_logins(nlog, A.register_users(nlog)).select("seq", "email", "user_found", "outcome")


def upsert_machines(spark: SparkSession, root: str) -> DataFrame:
    nlog = A.normalised_log(read_table(spark, root, "auth_log"))
    return A.upsert_machines(A.match_logins(nlog, A.register_users(nlog)))


def login_sessions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the ``sessions`` table and return its rows."""
    return _written(spark, _state(spark, root).sessions(), "sessions", output)


def token_rotation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the ``refresh_tokens`` table and return its rows."""
    return _written(spark, _state(spark, root).refresh_tokens(), "refresh_tokens", output)


def classify_refresh(spark: SparkSession, root: str) -> DataFrame:
    return _state(spark, root).refreshes().select("seq", "session_id", "outcome")


def apply_logouts(spark: SparkSession, root: str) -> DataFrame:
    return _state(spark, root).logouts().select("seq", "session_id", "outcome", "ended")


def lookup_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _state(spark, root).lookups()


def cascade_revocation(spark: SparkSession, root: str) -> DataFrame:
    return A.cascade_revocation(_state(spark, root).refresh_tokens())


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    s = _state(spark, root)
    return A.audit_constraints(s.users(), s.machines(), s.sessions(), s.refresh_tokens())


def login_history(spark: SparkSession, root: str) -> DataFrame:
    return A.login_history(_state(spark, root))


def shared_machines(spark: SparkSession, root: str) -> DataFrame:
    return A.shared_machines(_state(spark, root))


def token_reuse(spark: SparkSession, root: str) -> DataFrame:
    return A.token_reuse(_state(spark, root))


def token_lineage(spark: SparkSession, root: str) -> DataFrame:
    return A.token_lineage(_state(spark, root).refresh_tokens())


def rebuild_accounts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Account service job: write users, machines, sessions and refresh_tokens tables.

    Returns one row per written table with its row count and location.
    """
    base = output or scratch_dir(spark, "accounts")
    s = _state(spark, root)
    tables = {"users": s.users(), "machines": s.machines(), "sessions": s.sessions(),
              "refresh_tokens": s.refresh_tokens()}
    return reduce(DataFrame.unionByName, [
        _written(spark, table, name, base).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(os.path.join(base, name)).alias("path"))
        for name, table in tables.items()])


# ---------------------------------------------------------------- DuckDB SQL stating what the queries above return (used by tests)

VALIDATE_ACCOUNTS_SQL = r"""
WITH n AS (
  SELECT seq, op,
         lower(regexp_replace(email, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g')) AS e,
         regexp_replace(display_name, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS d,
         regexp_replace(machine_uid, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS m,
         regexp_replace(token_hash, '^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$', '', 'g') AS t,
         password_bytes AS pw
  FROM auth_log),
c AS (
  SELECT *,
         (e IS NULL OR e = '' OR NOT contains(e, '@')) AS e_bad,
         (d IS NULL OR strlen(d) < 1 OR strlen(d) > 120) AS d_bad,
         (m IS NULL OR strlen(m) < 1 OR strlen(m) > 255) AS m_bad,
         (t IS NULL OR t = '') AS t_bad
  FROM n)
SELECT seq, op,
       CASE WHEN op IN ('register', 'login') THEN e END AS email_norm,
       CASE WHEN op = 'register' THEN d END AS display_name_norm,
       CASE WHEN op IN ('login', 'refresh', 'logout') THEN m END AS machine_uid_norm,
       CASE op
         WHEN 'register' THEN CASE WHEN e_bad THEN 'email' WHEN d_bad THEN 'display_name'
                                   WHEN pw IS NULL OR pw < 8 THEN 'password' END
         WHEN 'login' THEN CASE WHEN e_bad THEN 'email' WHEN pw IS NULL OR pw <= 0 THEN 'password'
                                WHEN m_bad THEN 'machine_id' END
         WHEN 'refresh' THEN CASE WHEN m_bad THEN 'machine_id' WHEN t_bad THEN 'refresh_token' END
         WHEN 'logout' THEN CASE WHEN m_bad THEN 'machine_id' WHEN t_bad THEN 'refresh_token' END
       END AS failed
FROM c
"""
