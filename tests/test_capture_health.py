"""Capture health against a plain scan of each run."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from laptrace.operators import capture_health
from laptrace.sources.tables import PAGE_CAPTURES


def scan(rows):
    runs = defaultdict(dict)
    for run, seq, ms, kind, page in rows:
        runs[run][seq] = (ms, kind, page)
    found = set()
    for run, own in runs.items():
        seqs = sorted(own)
        lost = [b - a - 1 for a, b in zip([-1, *seqs], seqs)]
        steps = [own[a][0] - own[b][0] for a, b in zip(seqs, seqs[1:])]
        pages, same = {}, 0
        for s in seqs:
            _, kind, page = own[s]
            same += page is not None and pages.get(kind) == page
            pages[kind] = page
        found.add((run, len(seqs), seqs[-1], sum(lost), sum(n > 0 for n in lost), max(lost),
                   sum(n > 0 for n in steps), max([0, *steps]), same))
    return found


@pytest.mark.parametrize("stretch", [1, 7, 50_000])
def test_random_runs_match_scan(spark, stretch):
    rng = random.Random(8)
    rows = [("first", s, 10 * s, "physics", b"") for s in (2, 3, 6)] + [("single", 0, 5, "static", None)]
    for run in "abc":
        rows += [(run, s, 10 * s - rng.choice([0, 0, 25]), rng.choice(["physics", "graphics", "other"]), rng.choice([b"x", b"y", None]))
                 for s in sorted(rng.sample(range(120), 60)) if not 40 < s < 60]
    rows += rng.sample(rows, 20)  # copies
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, PAGE_CAPTURES)
    got = [tuple(r) for r in capture_health.capture_gaps(df, stretch).collect()]
    assert set(got) == scan(rows) and len(got) == 5
    assert ("first", 3, 6, 4, 2, 2, 0, 0, 2) in got
    assert capture_health.capture_gaps(df.limit(0)).count() == 0
