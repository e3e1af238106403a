"""Queries whose result plain SQL states, compared with DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest

from laptrace.plans import accounts, capture, topics
from tests.conftest import duck

CASES = {
    "route_topics": (topics.route_topics, topics.ROUTE_TOPICS_SQL),
    "read_topics": (topics.read_topics, topics.READ_TOPICS_SQL),
    "redelivery_report": (topics.redelivery_report, topics.REDELIVERY_REPORT_SQL),
    "publish_batches": (topics.publish_batches, topics.PUBLISH_BATCHES_SQL),
    "pending_backlog": (topics.pending_backlog, topics.PENDING_BACKLOG_SQL),
    "filter_publishable": (topics.filter_publishable, topics.FILTER_PUBLISHABLE_SQL),
    "delivery_metrics": (topics.delivery_metrics, topics.DELIVERY_METRICS_SQL),
    "upsert_users": (capture.upsert_users, capture.UPSERT_USERS_SQL),
    "resolve_active_user": (capture.resolve_active_user, capture.RESOLVE_ACTIVE_USER_SQL),
    "active_user_changes": (capture.active_user_changes, capture.ACTIVE_USER_CHANGES_SQL),
    "validate_accounts": (accounts.validate_accounts, accounts.VALIDATE_ACCOUNTS_SQL),
}


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    query, sql = CASES[name]
    df = query(spark, root)
    expected = duck(root).execute(sql)
    cols = [d[0] for d in expected.description]
    assert cols == df.columns
    assert _rows(df.collect()) == _rows(expected.fetchall())
