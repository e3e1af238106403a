"""Sessionize captures on a stream, carrying each run's state across micro-batches.

State per run: the last physics packet id, the current session number, the
greatest seq processed and the ranges of seqs processed so far, which stay few
as a run's seqs close up. Within a micro-batch a run's rows are taken in seq
order. A row whose seq was processed is an exact repeat and is skipped; a row whose seq is below the
greatest seq of earlier batches is late: it is returned flagged, with the
current session, and changes nothing. Repeats are detected per run, so a
watermark advanced by other rigs never drops a run's rows. Idle expiry runs on
ingest time: each micro-batch stamps its rows, the watermark follows that
stamp, and a run that received nothing for the idle timeout is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from laptrace.operators.sessions import accepted_captures

OUTPUT_SCHEMA = "run_id string, seq bigint, kind string, session_no bigint, late boolean"
STATE_SCHEMA = "last_pid int, session_no bigint, max_seq bigint, starts array<bigint>, ends array<bigint>"


def _processed(starts: np.ndarray, ends: np.ndarray, seqs: np.ndarray) -> np.ndarray:
    """Whether each seq lies in one of the ranges [start, end)."""
    at = np.searchsorted(starts, seqs, "right") - 1
    return (at >= 0) & (seqs < np.append(ends, 0)[at])


def _with_seqs(starts: np.ndarray, ends: np.ndarray, seqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with further seqs, touching ranges joined."""
    starts, ends = np.append(starts, seqs), np.append(ends, seqs + 1)
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.append(True, starts[1:] > ends[:-1])
    return starts[first], ends[np.append(np.flatnonzero(first)[1:] - 1, len(ends) - 1)]


def _sessionize_run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    last_pid, session_no, max_seq, starts, ends = state.get if state.exists else (0, 0, -1, [], [])
    starts, ends = np.array(starts, np.int64), np.array(ends, np.int64)
    frames = [b for b in batches if len(b)]
    if not frames:
        return
    pdf = pd.concat(frames, ignore_index=True).sort_values("seq", kind="mergesort")
    arrived = int(pdf["_ingest_ms"].max())
    pdf = pdf.drop_duplicates("seq")
    pdf = pdf[~_processed(starts, ends, pdf["seq"].to_numpy())]
    late = pdf[pdf["seq"] < max_seq]
    fresh = pdf[pdf["seq"] > max_seq]
    out = []
    if len(late):
        out.append(pd.DataFrame({"run_id": key[0], "seq": late["seq"].to_numpy(), "kind": late["kind"].to_numpy(),
                                 "session_no": session_no, "late": True}))
    if len(fresh):
        is_phys = (fresh["kind"] == "physics").to_numpy()
        pids = fresh["packet_id"].to_numpy(dtype="float64")
        phys_pids = pids[is_phys]
        prev = np.concatenate([[last_pid], phys_pids[:-1]]) if len(phys_pids) else np.array([])
        resets = (phys_pids < prev).astype(np.int64)
        step = np.zeros(len(fresh), dtype=np.int64)
        step[np.flatnonzero(is_phys)] = resets
        sessions = session_no + np.cumsum(step)
        out.append(pd.DataFrame({"run_id": key[0], "seq": fresh["seq"].to_numpy(), "kind": fresh["kind"].to_numpy(),
                                 "session_no": sessions, "late": False}))
        if len(phys_pids):
            last_pid = int(phys_pids[-1])
        session_no = int(sessions[-1])
        max_seq = int(fresh["seq"].iloc[-1])
    if len(pdf):
        starts, ends = _with_seqs(starts, ends, pdf["seq"].to_numpy())
    state.update((int(last_pid), int(session_no), int(max_seq), starts.tolist(), ends.tolist()))
    state.setTimeoutTimestamp(arrived + IDLE_TIMEOUT_MS)
    if out:
        yield pd.concat(out, ignore_index=True)


#: a run is one producer process, which may rest for days and then go on with its session
IDLE_TIMEOUT_MS = 30 * 24 * 60 * 60 * 1000


def sessionize_stream(captures: DataFrame) -> DataFrame:
    """Streaming sessionization of page captures (all kinds), with a late flag."""
    rows = (accepted_captures(captures, distinct=False)
            .withColumn("_ingest_ts", F.current_timestamp())
            .withColumn("_ingest_ms", F.unix_millis("_ingest_ts"))
            .withWatermark("_ingest_ts", "0 seconds")
            .select("run_id", "seq", "kind", "packet_id", "_ingest_ms", "_ingest_ts"))
    return rows.groupBy("run_id").applyInPandasWithState(
        _sessionize_run, OUTPUT_SCHEMA, STATE_SCHEMA, "append", "EventTimeTimeout")
