"""Bronze landing: envelope defaults, partition columns, writes and backfills.

Bronze keeps every decoded message (redeliveries, repeated packets and late
rows included) with the payload as one JSON string, in one table per topic,
partitioned by usuario_id, session_id, year, month, day and hour of the
message's epoch-aligned window start.
"""

from __future__ import annotations

import os
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laptrace.functions.columns import window_start_ms
from laptrace.operators.compaction import TARGET_BYTES, compact, live_rows
from laptrace.operators.messages import Registry, decode_messages, table_of_topic, topic_table_path
from laptrace.sources import paths

DEFAULT_WINDOW_SECONDS = 300
PARTITION_COLUMNS = ["usuario_id", "session_id", "year", "month", "day", "hour"]

# The twelve bronze columns, in table order.
BRONZE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("ingestion_time", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("usuario_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
])

# Optional lineage columns kept in landed files so rows trace back to the broker.
LINEAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])


def default_envelope(decoded: DataFrame) -> DataFrame:
    """Empty user becomes ``unknown``, empty session ``no_session`` (exact test)."""
    return (decoded
            .withColumn("usuario_id", F.when(F.col("usuario_id") == "", F.lit("unknown")).otherwise(F.col("usuario_id")))
            .withColumn("session_id", F.when(F.col("session_id") == "", F.lit("no_session")).otherwise(F.col("session_id"))))


def window_columns(df: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """window_start (timestamp) and its UTC year, month, day and hour."""
    if int(window_seconds) <= 0:
        raise ValueError("window length must be a positive number of seconds")
    start = F.timestamp_millis(window_start_ms("event_time", int(window_seconds) * 1000))
    return (df.withColumn("window_start", start)
            .withColumn("year", F.year("window_start"))
            .withColumn("month", F.month("window_start"))
            .withColumn("day", F.dayofmonth("window_start"))
            .withColumn("hour", F.hour("window_start")))


def partition_columns(decoded: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    return window_columns(decoded, window_seconds).select(
        "topic", "partition", "offset", "window_start", "year", "month", "day", "hour")


def bronze_rows(decoded: DataFrame, window_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Decoded messages as bronze rows, with table and broker lineage."""
    rows = window_columns(default_envelope(decoded), window_seconds)
    return rows.select("topic", "partition", "offset", topic_table_path(F.col("topic")).alias("table"),
                       "event_id", "event_time", "ingestion_time", "session_id", "usuario_id", "username",
                       "source", "payload", "year", "month", "day", "hour")


def write_bronze_table(rows: DataFrame, path: str, lineage: bool = True, max_records_per_file: int = 1_000_000) -> None:
    """Append bronze rows of one table, partitioned by user, session and window hour.

    Rows are clustered by partition directory with the REBALANCE hint, so
    adaptive execution gives each directory few files, splits a heavy user's
    hot directory over several tasks and merges small ones;
    ``maxRecordsPerFile`` bounds file size.
    """
    cols = [f.name for f in (LINEAGE_SCHEMA.fields if lineage else [])] + [f.name for f in BRONZE_SCHEMA.fields]
    (rows.select(*cols).hint("rebalance", *PARTITION_COLUMNS)
     .write.mode("append")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*PARTITION_COLUMNS)
     .parquet(path))


def land_bronze(rows: DataFrame, base: str, lineage: bool = True, max_records_per_file: int = 1_000_000) -> list[str]:
    """Append bronze rows to ``base/<table>``; tables with no rows are not written.

    ``rows`` is staged once with ``checkpoint()`` because it is split by table;
    ``land_topics`` avoids the staging copy when rows come from topics.
    """
    staged = rows.checkpoint(eager=True)
    tables = [r.table for r in staged.select("table").distinct().collect()]
    for table in sorted(tables):
        write_bronze_table(staged.where(F.col("table") == table), os.path.join(base, table), lineage,
                           max_records_per_file)
    return sorted(tables)


REJECTED = "rejected"  # beside the tables: what each landing rejected, by topic and reason
SKIPPED = "skipped_files"  # and which share of the saved window files a backfill could not use


def land_topics(messages_df: DataFrame, registry: Registry, base: str, window_seconds: int = DEFAULT_WINDOW_SECONDS,
                lineage: bool = True) -> list[str]:
    """Decode the messages and append them to their bronze tables; returns the tables written.

    Every table's topics are filtered at the scan (a pushed-down predicate),
    decoded and written in one job, and the jobs run concurrently: each message
    is decoded once and nothing is staged. Rejects are counted by reason in the
    same pass and appended to ``base/rejected``. A table without a decodable
    message is not made.
    """
    spark = messages_df.sparkSession
    tables = defaultdict(list)
    for row in messages_df.select("topic").distinct().where(F.col("topic").isNotNull()).collect():
        tables[table_of_topic(row.topic)].append(row.topic)

    def land(table: str) -> tuple[int, list[tuple]]:
        path, seen = os.path.join(base, table), {t: (Observation(), Observation()) for t in tables[table]}
        before = paths.exists(spark, path)
        decoded = [decode_messages(messages_df.where(F.col("topic") == t), registry, seen[t]).accepted for t in seen]
        write_bronze_table(bronze_rows(reduce(DataFrame.unionByName, decoded), window_seconds), path, lineage)
        rows, counts = 0, []
        for topic, (headers, bodies) in seen.items():
            try:
                rows += bodies.get["accepted"]
                counts += [(topic, reason, n) for o in (headers, bodies) for reason, n in o.get.items() if reason != "accepted" and n]
            except Py4JJavaError:  # Spark drops the counters with the plan of a result that turns out empty
                rejected = decode_messages(messages_df.where(F.col("topic") == topic), registry).rejected
                counts += [tuple(r) for r in rejected.groupBy("topic", "reason").count().collect()]
        if not rows and not before:
            paths.remove_unfilled(spark, path)
        return rows, counts

    if not tables:
        return []
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        landed = dict(zip(tables, pool.map(land, tables)))
    rejected = [count for _, counts in landed.values() for count in counts]
    if rejected:
        report = spark.createDataFrame(rejected, "topic string, reason string, messages bigint")
        report.coalesce(1).write.mode("append").parquet(os.path.join(base, REJECTED))
    return sorted(table for table, (rows, _) in landed.items() if rows)


def tables_in(spark: SparkSession, base: str) -> list[str]:
    """The bronze tables landed under ``base``."""
    return [f"bronze/{name}" for name in sorted(paths.child_dirs(spark, os.path.join(base, "bronze")))]


def read_bronze(spark: SparkSession, base: str, tables: list[str], lineage: bool = True) -> DataFrame:
    """Read landed bronze tables back with the declared schema (no type inference)."""
    schema = T.StructType((LINEAGE_SCHEMA.fields if lineage else []) + BRONZE_SCHEMA.fields)
    out = None
    for table in tables:
        df = live_rows(spark, os.path.join(base, table), schema).drop("_file", "_size").withColumn("table", F.lit(table))
        out = df if out is None else out.unionByName(df)
    if out is None:
        out = spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("table", T.StringType())]))
    return out


def compact_bronze(spark: SparkSession, base: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of all bronze tables under ``base``; a row per partition directory.

    No row changes or moves to another directory, and readers see every row once
    throughout. Directories merged before stay as they are until rows are appended.
    """
    schema = T.StructType(LINEAGE_SCHEMA.fields + BRONZE_SCHEMA.fields)

    def merge(table: str) -> DataFrame:
        return compact(spark, os.path.join(base, table), schema, PARTITION_COLUMNS, target_bytes).select(F.lit(table).alias("table"), "*")

    with ThreadPoolExecutor(max_workers=8) as pool:
        done = list(pool.map(merge, tables_in(spark, base)))
    empty = "table string, usuario_id string, session_id string, year int, month int, day int, hour int, rows bigint, files_before bigint, files_after bigint"
    return reduce(DataFrame.unionByName, done) if done else spark.createDataFrame([], empty)


def partition_report(landed: DataFrame) -> DataFrame:
    """Rows per written partition directory."""
    return landed.groupBy("table", *PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- saved windows

_RECORD = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ingestion_time", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("usuario_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])

WINDOW_FILE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("usuario_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("start", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("records", T.ArrayType(_RECORD)),
    T.StructField("schema_versions", T.ArrayType(T.StringType())),
])


def _as_bigint(text: F.Column) -> F.Column:
    return text.try_cast("bigint")


def parse_window_files(files: DataFrame) -> DataFrame:
    """Parse saved window bodies; ``usable`` marks files with the fields a backfill needs.

    Torn or empty bodies parse to null and are never used.
    """
    parsed = files.withColumn("w", F.from_json("body", WINDOW_FILE, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}))
    has_records = F.col("w.records").isNotNull()
    usable = (has_records & F.col("w.topic").isNotNull() & F.col("w.usuario_id").isNotNull()
              & F.col("w.session_id").isNotNull() & F.col("w.start").isNotNull())
    return parsed.withColumn("has_records", F.coalesce(has_records, F.lit(False))) \
                 .withColumn("usable", F.coalesce(usable, F.lit(False))) \
                 .withColumn("start_ts", F.try_to_timestamp(F.col("w.start")))


def window_records(parsed: DataFrame) -> DataFrame:
    """One row per record of every parsed window file, in file order."""
    return parsed.where("has_records").select(
        "file_name", "written_at", F.col("w.topic").alias("file_topic"),
        F.col("w.usuario_id").alias("file_usuario_id"), F.col("w.session_id").alias("file_session_id"),
        "start_ts", "usable", F.posexplode("w.records").alias("pos", "r"))


def conform_bronze(files: DataFrame) -> DataFrame:
    """Force saved window records to the twelve bronze columns.

    Unknown keys vanish, missing keys and values that do not convert are null;
    the calendar columns come from the file's window start.
    """
    recs = window_records(parse_window_files(files))
    return recs.select(
        F.col("r.event_id").alias("event_id"),
        _as_bigint(F.col("r.event_time")).alias("event_time"),
        _as_bigint(F.col("r.ingestion_time")).alias("ingestion_time"),
        F.col("r.session_id").alias("session_id"),
        F.col("r.usuario_id").alias("usuario_id"),
        F.col("r.username").alias("username"),
        F.col("r.source").alias("source"),
        F.col("r.payload").alias("payload"),
        F.year("start_ts").alias("year"), F.month("start_ts").alias("month"),
        F.dayofmonth("start_ts").alias("day"), F.hour("start_ts").alias("hour"),
    )


BACKFILL_KEY = ["source", "usuario_id", "session_id", "event_id", "event_time"]


def backfill_candidates(files: DataFrame) -> DataFrame:
    """Records of usable window files, keyed by the file's topic, user and session."""
    recs = window_records(parse_window_files(files)).where("usable")
    user = F.when(F.col("file_usuario_id") == "", F.lit("unknown")).otherwise(F.col("file_usuario_id"))
    session = F.when(F.col("file_session_id") == "", F.lit("no_session")).otherwise(F.col("file_session_id"))
    return recs.select(
        F.col("r.source").alias("source"), user.alias("usuario_id"), session.alias("session_id"),
        F.col("r.event_id").alias("event_id"), _as_bigint(F.col("r.event_time")).alias("event_time"),
        F.col("file_topic").alias("topic"), topic_table_path(F.col("file_topic")).alias("table"),
        F.year("start_ts").alias("year"), F.month("start_ts").alias("month"),
        F.dayofmonth("start_ts").alias("day"), F.hour("start_ts").alias("hour"),
        F.col("r.username").alias("username"),
        _as_bigint(F.col("r.ingestion_time")).alias("ingestion_time"),
        F.col("r.payload").alias("payload"),
        F.struct("written_at", "file_name", "pos").alias("_order"),
    )


def backfill_windows(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Window-file records not yet in bronze, one per key (the earliest file wins).

    ``bronze`` needs the key columns source, usuario_id, session_id, event_id
    and event_time. Re-running against bronze that already holds the result
    yields nothing.
    """
    cands = backfill_candidates(files)
    first = F.min(F.struct("_order", *[c for c in cands.columns if c not in BACKFILL_KEY and c != "_order"]))
    dedup = cands.groupBy(*BACKFILL_KEY).agg(first.alias("f")).select(*BACKFILL_KEY, "f.*").drop("_order")
    existing = bronze.select(*BACKFILL_KEY)
    return dedup.join(existing, BACKFILL_KEY, "left_anti")


def append_backfill(files: DataFrame, base: str) -> DataFrame:
    """Append saved window records that bronze under ``base`` lacks, and return them.

    A record is known by its backfill key, so a second run, or one after a stop
    halfway, adds only what is missing. The numbers of files and of unusable ones
    are appended to ``base/skipped_files``.
    """
    spark = files.sparkSession
    new = backfill_windows(files, read_bronze(spark, base, tables_in(spark, base))).checkpoint()
    rows = new.withColumn("partition", F.lit(None).cast("int")).withColumn("offset", F.lit(None).cast("bigint"))
    for row in new.select("table").distinct().collect():
        write_bronze_table(rows.where(F.col("table") == row.table), os.path.join(base, row.table))
    count_unusable_files(files).write.mode("append").parquet(os.path.join(base, SKIPPED))
    return new


def count_unusable_files(files: DataFrame) -> DataFrame:
    parsed = parse_window_files(files)
    return parsed.agg(F.count_if(~F.col("usable")).alias("skipped_files"), F.count(F.lit(1)).alias("files"))


# ---------------------------------------------------------------- payload drift

NESTED_LISTS = 4  # lists within lists that a type name spells out


def _type_name(value: Column, depth: int = NESTED_LISTS) -> Column:
    """The report's name for the type of a JSON value, from Spark's name for it."""
    kind = F.schema_of_variant(value)
    # whole numbers beyond 64 bits come as decimals without fraction digits, fractions as shorter ones
    names = F.create_map(*[F.lit(x) for x in ("BIGINT", "int64", "BOOLEAN", "bool", "STRING", "string", "VOID", "string")])
    name = (F.when(kind.startswith("OBJECT"), "struct")
            .when(kind.rlike(r"^DECIMAL\((19|[23]\d),0\)"), "int64")
            .otherwise(F.coalesce(F.try_element_at(names, kind), F.lit("double"))))
    if not depth:
        return name
    first = F.try_variant_get(value, "$[0]", "variant")
    inner = F.when(first.isNull(), "int64").otherwise(_type_name(first, depth - 1))
    return F.when(kind.startswith("ARRAY"), F.concat(F.lit("list<"), inner, F.lit(">"))).otherwise(name)


def profile_schema(files: DataFrame) -> DataFrame:
    """Union of payload keys per window-file topic, each typed by its first value.

    Records are ordered by written_at, file_name and position in the file; a
    key's type comes from its first occurrence, and ``present`` counts the
    records holding it.
    """
    # payloads are read as typed values: as text, a bare NaN and the word would look alike
    body = F.from_json("body", "topic string, records array<struct<payload:map<string,variant>>>", {"allowNonNumericNumbers": "true"})
    recs = files.select("written_at", "file_name", body.alias("w")).select(
        F.col("w.topic").alias("topic"), "written_at", "file_name", F.posexplode("w.records").alias("pos", "r"))
    keyed = recs.select("topic", F.struct("written_at", "file_name", "pos").alias("_o"),
                        F.explode("r.payload").alias("field", "value"))
    typed = keyed.select("topic", "field", "_o", F.coalesce(_type_name(F.col("value")), F.lit("string")).alias("inferred_type"))
    return typed.groupBy("topic", "field").agg(F.min_by("inferred_type", "_o").alias("inferred_type"),
                                               F.count(F.lit(1)).alias("present"))
