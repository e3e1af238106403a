"""Pipeline health: consumer and producer counters, windows, delays and redeliveries.

All reports are grouped aggregations with map-side partial aggregation. Exact
quantiles are computed from two-level histograms (so no task ever sorts a
whole group); approximate ones use Spark's ``percentile_approx`` and
``approx_count_distinct`` sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.functions.columns import window_start_ms
from laptrace.operators.bronze import DEFAULT_WINDOW_SECONDS


def message_status(unframe_rejected: DataFrame, decoded_all: DataFrame) -> DataFrame:
    """Every topic row once: topic, partition, offset, value_len and ``ok``."""
    bad_header = unframe_rejected.select("topic", "partition", "offset", F.lit(None).cast("int").alias("value_len"),
                                         F.lit(False).alias("ok"))
    body = decoded_all.select("topic", "partition", "offset", "value_len", F.col("reason").isNull().alias("ok"))
    return bad_header.unionByName(body)


def topic_metrics(status: DataFrame) -> DataFrame:
    """Per topic: decoded messages, their bytes, errors and partitions with decoded rows."""
    return status.groupBy("topic").agg(
        F.count_if("ok").alias("decoded"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("value_len"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(~F.col("ok")).alias("errors"),
        F.count_distinct(F.when(F.col("ok"), F.col("partition"))).cast("int").alias("partitions"),
    )


def partition_offsets(decoded: DataFrame) -> DataFrame:
    """Last decoded offset per topic and partition."""
    return decoded.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"))


def broker_delay_ms(df: DataFrame) -> Column:
    return F.unix_millis(F.col("timestamp")) - F.col("event_time")


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    bucket_width: int = 1024) -> DataFrame:
    """Per group, the smallest value v with at least share p of the group's values <= v.

    Exact, and parallel even for one huge group: values are counted per
    (group, value) with partial aggregation, then per coarse bucket of
    ``bucket_width`` values. Cumulative counts run over the small bucket table;
    only the bucket holding each target rank is ordered value by value, so no
    task sorts more than one bucket's distinct values.
    """
    hist = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_b", F.floor(F.col(value) / F.lit(bucket_width))))
    buckets = hist.groupBy(*keys, "_b").agg(F.sum("_n").alias("_bn"))
    order = Window.partitionBy(*keys).orderBy("_b")
    buckets = (buckets
               .withColumn("_before", F.coalesce(F.sum("_bn").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_total", F.sum("_bn").over(Window.partitionBy(*keys))))
    hit = {name: (F.col("_before") < F.lit(p) * F.col("_total"))
           & (F.col("_before") + F.col("_bn") >= F.lit(p) * F.col("_total")) for name, p in probs.items()}
    targets = buckets.select(*keys, "_b", "_before", "_total",
                             *[c.alias(f"_hit_{name}") for name, c in hit.items()])
    any_hit = None
    for name in probs:
        any_hit = F.col(f"_hit_{name}") if any_hit is None else (any_hit | F.col(f"_hit_{name}"))
    targets = targets.where(any_hit)
    inside = hist.join(targets, [*keys, "_b"])
    within = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_cum", F.col("_before") + F.sum("_n").over(within))
    aggs = [F.min(F.when(F.col(f"_hit_{name}") & (F.col("_cum") >= F.lit(p) * F.col("_total")), F.col(value)))
            .alias(name) for name, p in probs.items()]
    return inside.groupBy(*keys).agg(*aggs)


def ingest_latency(decoded: DataFrame) -> DataFrame:
    """Rows per source and UTC hour of event_time, with exact delay quantiles to the broker."""
    rows = decoded.select("source", F.date_trunc("hour", F.timestamp_millis("event_time")).alias("hour_start"),
                          broker_delay_ms(decoded).alias("delay_ms"))
    counts = rows.groupBy("source", "hour_start").agg(F.count(F.lit(1)).alias("rows"), F.max("delay_ms").alias("max_ms"))
    q = exact_quantiles(rows, ["source", "hour_start"], "delay_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    return counts.join(q, ["source", "hour_start"]).select(
        "source", "hour_start", "rows", "p50_ms", "p95_ms", "p99_ms", "max_ms")


def approx_ingest_latency(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Like ``ingest_latency`` with sketch quantiles (rank error about 1/accuracy)."""
    rows = decoded.select("source", F.date_trunc("hour", F.timestamp_millis("event_time")).alias("hour_start"),
                          broker_delay_ms(decoded).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("source", "hour_start")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("delay_ms").alias("max_ms"))
            .select("source", "hour_start", "rows",
                    F.col("q")[0].cast("bigint").alias("p50_ms"), F.col("q")[1].cast("bigint").alias("p95_ms"),
                    F.col("q")[2].cast("bigint").alias("p99_ms"), "max_ms"))


def approx_active_drivers(defaulted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows, and sketch estimates of distinct drivers and sessions, per topic and hour."""
    hour = F.date_trunc("hour", F.timestamp_millis("event_time")).alias("hour_start")
    return defaulted.groupBy("topic", hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("usuario_id", rsd).cast("double").alias("drivers"),
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions"),
    )


def with_window(df: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    length = int(window_seconds) * 1000
    start = window_start_ms("event_time", length)
    return (df.withColumn("window_start", F.timestamp_millis(start))
            .withColumn("window_end", F.timestamp_millis(start + F.lit(length))))


def window_batches(defaulted: DataFrame, version: Column, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Tumbling buckets per topic, user and session: records and sorted schema versions."""
    rows = with_window(defaulted.withColumn("_version", version), window_seconds)
    return (rows.groupBy("topic", "usuario_id", "session_id", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("records"), F.sort_array(F.collect_set("_version")).alias("schema_versions"))
            .select("topic", "usuario_id", "session_id", "window_start", "window_end", "records", "schema_versions"))


def late_rows(defaulted: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Buckets that received rows at or after their end, with the worst lateness."""
    rows = with_window(defaulted, window_seconds)
    late_ms = F.unix_millis("timestamp") - F.unix_millis("window_end")
    return (rows.where(late_ms >= 0)
            .groupBy("topic", "usuario_id", "session_id", "window_start")
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max(late_ms).alias("max_late_ms")))


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic: byte-identical values at other offsets.

    Values are grouped by length and SHA-256 digest, so the shuffle carries 40
    bytes per message instead of the message itself.
    """
    digest = F.struct(F.octet_length("value").alias("n"), F.sha2("value", 256).alias("h"))
    per_value = (messages.where(F.col("value").isNotNull())
                 .groupBy("topic", digest.alias("_v")).agg(F.count(F.lit(1)).alias("n")))
    return per_value.groupBy("topic").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_values"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        (F.max("n") - 1).cast("bigint").alias("max_copies"),
    )


REPEAT_KEY = ["source", "usuario_id", "session_id", "event_id", "event_time", "payload"]


def ingest_health_report(messages: DataFrame, status: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per topic: read, decoded and rejected messages, bytes, partitions, repeats and delay."""
    base = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"),
                                         F.count_distinct("partition").cast("int").alias("partitions"))
    dec = status.groupBy("topic").agg(
        F.count_if("ok").alias("decoded"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("value_len"))), F.lit(0)).cast("bigint").alias("bytes"))
    keyed = decoded.withColumn("payload", F.sha2("payload", 256))
    repeats = (keyed.groupBy("topic", *REPEAT_KEY).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("topic").agg(F.sum(F.col("_n") - 1).cast("bigint").alias("repeats")))
    delays = decoded.select("topic", broker_delay_ms(decoded).alias("delay_ms"))
    q = exact_quantiles(delays, ["topic"], "delay_ms", {"delay_p50_ms": 0.5, "delay_p95_ms": 0.95})
    out = (base.join(dec, "topic", "left").join(repeats, "topic", "left").join(q, "topic", "left"))
    return out.select(
        "topic", "messages", F.coalesce("decoded", F.lit(0)).alias("decoded"),
        (F.col("messages") - F.coalesce("decoded", F.lit(0))).alias("rejected"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), "partitions",
        F.coalesce("repeats", F.lit(0)).cast("bigint").alias("repeats"),
        F.col("delay_p50_ms").cast("bigint"), F.col("delay_p95_ms").cast("bigint"))


# ---------------------------------------------------------------- producer side

def publish_batches(log: DataFrame) -> DataFrame:
    """Messages enqueued per run, topic and one-second flush interval."""
    rows = log.where(F.col("action") == "enqueue")
    second = F.timestamp_millis(window_start_ms(F.unix_millis("ts"), 1000))
    return (rows.groupBy("run_id", "topic", second.alias("second"))
            .agg(F.sum("messages").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("rows")))


def _delivery_sums() -> dict[str, Column]:
    return {
        "enqueued": F.when(F.col("action") == "enqueue", F.col("messages")),
        "dequeued": F.when(F.col("action").isin("publish_ok", "publish_error", "retry_ok", "retry_error"), F.col("messages")),
        "publish_errors": F.when(F.col("action") == "publish_error", F.lit(1)),
        "buffer_errors": F.when(F.col("action") == "buffer_error", F.col("messages")),
        "retry_ok": F.when(F.col("action") == "retry_ok", F.col("messages")),
        "retry_errors": F.when(F.col("action") == "retry_error", F.lit(1)),
        "_published": F.when(F.col("action") == "publish_ok", F.col("messages")),
    }


def delivery_metrics(log: DataFrame, interval_seconds: int = 30) -> DataFrame:
    """Running delivery totals per run at the end of every interval, empty ones included."""
    length = interval_seconds * 1000
    rows = log.withColumn("_start", window_start_ms(F.unix_millis("ts"), length))
    sums = _delivery_sums()
    per_window = rows.groupBy("run_id", "_start").agg(
        *[F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name) for name, expr in sums.items()])
    spans = rows.groupBy("run_id").agg(F.min("_start").alias("_a"), F.max("_start").alias("_b"))
    grid = spans.select("run_id", F.explode(F.sequence("_a", "_b", F.lit(length).cast("bigint"))).alias("_start"))
    filled = grid.join(per_window, ["run_id", "_start"], "left")
    w = Window.partitionBy("run_id").orderBy("_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {name: F.sum(F.coalesce(F.col(name), F.lit(0))).over(w).cast("bigint") for name in sums}
    out = filled.select("run_id", F.timestamp_millis(F.col("_start") + F.lit(length)).alias("window_end"),
                        *[expr.alias(name) for name, expr in running.items()])
    backlog = F.col("enqueued") - F.col("_published") - F.col("buffer_errors") - F.col("retry_ok")
    return out.select("run_id", "window_end", "enqueued", "dequeued", "publish_errors", "buffer_errors",
                      "retry_ok", "retry_errors", backlog.cast("bigint").alias("backlog"))


def delivery_outages(log: DataFrame) -> DataFrame:
    """Broker outages per run and topic: from a first failed publish to the next successful one.

    Rows between two successful publishes belong together; the success that ends
    them closes the outage. Messages the full buffer refused after the first
    failure are lost. Retries are not looked at.
    """
    rank = F.when(F.col("action") == "publish_error", 0).when(F.col("action") == "buffer_error", 1).otherwise(2)

    def before(*keys: str):
        return Window.partitionBy(*keys).orderBy("ts", rank).rowsBetween(Window.unboundedPreceding, -1)

    failed, lost, ok = (F.col("action") == a for a in ("publish_error", "buffer_error", "publish_ok"))
    rows = (log.where(F.col("action").isin("publish_ok", "publish_error", "buffer_error"))
            .withColumn("_stretch", F.count_if(ok).over(before("run_id", "topic")))
            .withColumn("_failing", failed | (F.count_if(failed).over(before("run_id", "topic", "_stretch")) > 0)))
    found = rows.where("_failing").groupBy("run_id", "topic", "_stretch").agg(
        F.min("ts").alias("started_at"), F.max(F.when(ok, F.col("ts"))).alias("ended_at"),
        F.count_if(failed).alias("failed_batches"), F.sum(F.when(failed, F.col("messages"))).alias("failed_messages"),
        F.coalesce(F.sum(F.when(lost, F.col("messages"))), F.lit(0)).cast("bigint").alias("lost_messages"))
    return found.drop("_stretch")
