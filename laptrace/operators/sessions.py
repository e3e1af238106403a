"""Telemetry sessions: a run's physics packet counter dropping starts a new one.

Per run in capture order (``seq``), ``session_no`` starts at 0 and rises by one
at every physics row whose PacketID is strictly lower than the previous physics
row's (the value before the first row is 0). Graphics and static rows take the
session of the latest earlier physics row of their run, or 0.

The counter is a running sum over a run, and one run can hold a large share of
all captures. Instead of one window over a whole run (one task), the scan is
split into fixed ``seq`` chunks: each chunk is scanned on its own, a small
table of per-chunk carries (last packet id, resets so far) is prefix-summed per
run, and the carries are joined back. Work per task stays bounded no matter
how large one run grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.functions.columns import le_int32
from laptrace.functions.layouts import PAGE_SIZES

DEFAULT_CHUNK_ROWS = 1 << 20


def length_ok() -> Column:
    """Whether a capture's page has its kind's exact length."""
    return F.coalesce(*[
        F.when(F.col("kind") == k, F.octet_length("page") == n) for k, n in PAGE_SIZES.items()
    ], F.lit(False))


def accepted_captures(captures: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct captures whose page has its kind's exact length, with the packet id.

    Only narrow columns (run_id, seq, capture_ms, kind, packet_id) are kept, so
    de-duplication and the session scan never move page bytes. The physics
    packet id is read from page bytes 0-3 on the JVM. ``distinct=False`` skips
    de-duplication for callers that already removed repeats.
    """
    extra = [c for c in captures.columns if c.startswith("_")]
    rows = (captures.where(length_ok())
            .select("run_id", "seq", "capture_ms", "kind", le_int32("page", 0).alias("packet_id"), *extra))
    return rows.dropDuplicates(["run_id", "seq"]) if distinct else rows


def rejected_captures(captures: DataFrame) -> DataFrame:
    """Distinct captures that no decoder takes, with the reason."""
    reason = F.when(F.col("kind").isin(*PAGE_SIZES), "wrong_length").otherwise("unknown_kind")
    return (captures.where(~length_ok()).select("run_id", "seq", "kind", F.octet_length("page").alias("page_bytes"), reason.alias("reason"))
            .dropDuplicates(["run_id", "seq"]))


def accepted_pages(captures: DataFrame) -> DataFrame:
    """(run_id, seq, page) of distinct captures with a page of the right length."""
    return captures.where(length_ok()).select("run_id", "seq", "page").dropDuplicates(["run_id", "seq"])


def assign_sessions(rows: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``session_no`` to rows of (run_id, seq, kind, packet_id, ...).

    Only physics rows' packet ids count; other kinds follow the physics rows.
    """
    is_phys = F.col("kind") == "physics"
    pid = F.when(is_phys, F.col("packet_id"))
    c = rows.withColumn("_pid", pid).withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk_rows)))

    w = Window.partitionBy("run_id", "_chunk").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = c.withColumn("_prev", F.last("_pid", ignorenulls=True).over(before))
    local_reset = (F.col("_pid").isNotNull() & F.col("_prev").isNotNull()
                   & (F.col("_pid") < F.col("_prev"))).cast("int")
    first_phys = (F.col("_pid").isNotNull() & F.col("_prev").isNull()).cast("int")
    c = (c.withColumn("_local", F.sum(local_reset).over(upto))
          .withColumn("_seen", F.max(first_phys).over(upto))
          .withColumn("_reset", local_reset))

    phys = F.when(F.col("_pid").isNotNull(), F.struct("seq", "_pid"))
    chunks = (c.groupBy("run_id", "_chunk")
              .agg(F.min(phys)["_pid"].alias("_first"),
                   F.max(phys)["_pid"].alias("_last"),
                   F.sum("_reset").alias("_resets")))
    wc = Window.partitionBy("run_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.coalesce(F.last("_last", ignorenulls=True).over(wc), F.lit(0))
    chunks = chunks.withColumn("_boundary", F.coalesce((F.col("_first") < prev_last).cast("int"), F.lit(0)))
    chunks = chunks.withColumn(
        "_base", F.coalesce(F.sum(F.col("_resets") + F.col("_boundary")).over(wc), F.lit(0)))

    out = c.join(chunks.select("run_id", "_chunk", "_base", "_boundary"), ["run_id", "_chunk"])
    session_no = (F.col("_base") + F.col("_boundary") * F.coalesce(F.col("_seen"), F.lit(0))
                  + F.coalesce(F.col("_local"), F.lit(0))).cast("bigint")
    return out.withColumn("session_no", session_no).drop(
        "_pid", "_chunk", "_prev", "_local", "_seen", "_reset", "_base", "_boundary")


def sessionize(captures: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Physics captures with their telemetry session number."""
    rows = accepted_captures(captures).where(F.col("kind") == "physics").select("run_id", "seq", "kind", "packet_id")
    return assign_sessions(rows, chunk_rows).select("run_id", "seq", "packet_id", "session_no")


def attach_session(captures: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Graphics and static captures with the session of the latest earlier physics row."""
    rows = accepted_captures(captures).select("run_id", "seq", "kind", "packet_id")
    return (assign_sessions(rows, chunk_rows)
            .where(F.col("kind") != "physics")
            .select("run_id", "seq", "kind", "session_no"))


def session_rows(captures: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every accepted capture (all kinds) with capture_ms, kind, packet_id and session_no."""
    return assign_sessions(accepted_captures(captures), chunk_rows)
