"""Broker messages: wire framing, schema registry lookups, Avro decode and encode.

Wire format: byte 0x00, the schema id as 4 big-endian bytes, then the Avro
body. Header checks and framing are JVM expressions. The registry is a small
configuration table: it is read once, its size checked, and applied as literal
maps inside expressions, so no join or broadcast of it is needed. Avro bodies
are decoded in ``mapInArrow`` tasks, field by field over a whole batch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from laptrace.functions import avro, avro_columns
from laptrace.functions.columns import be_uint32, be_uint32_bytes
from laptrace.functions.layouts import avro_type, kept_fields, payload_arrow_struct, payload_struct_ddl
from laptrace.operators.common import Split, slices

TOPICS = ("acc.physics.v1", "acc.graphics.v1", "acc.static.v1")
KIND_OF_TOPIC = {"acc.physics.v1": "physics", "acc.graphics.v1": "graphics", "acc.static.v1": "static"}
MAX_REGISTRY_ENTRIES = 100_000

ENVELOPE_STRINGS = ("event_id", "session_id", "usuario_id", "username", "source")
ENVELOPE_TIMES = ("event_time", "ingestion_time")


@dataclass(frozen=True)
class Registry:
    """The schema registry as plain data: a few hundred entries at most."""

    entries: tuple  # (schema_id, version, subject, schema_str)

    @classmethod
    def load(cls, registry: DataFrame) -> "Registry":
        rows = registry.select("schema_id", "version", "subject", "schema_str").limit(MAX_REGISTRY_ENTRIES + 1).collect()
        if len(rows) > MAX_REGISTRY_ENTRIES:
            raise ValueError(f"schema registry holds more than {MAX_REGISTRY_ENTRIES} entries")
        return cls(tuple((r.schema_id, r.version, r.subject, r.schema_str) for r in rows))

    def schemas(self) -> dict[int, str]:
        """schema_id -> schema text (all rows of one id hold the same schema)."""
        out: dict[int, str] = {}
        for sid, _, _, text in sorted(self.entries, key=lambda e: (e[0], e[2], e[1])):
            out.setdefault(sid, text)
        return out

    def latest_value_ids(self) -> dict[str, int]:
        """subject ``<topic>-value`` -> schema id of its highest version, keyed by topic."""
        best: dict[str, tuple[int, int]] = {}
        for sid, version, subject, _ in self.entries:
            if subject.endswith("-value"):
                topic = subject[: -len("-value")]
                if topic not in best or version > best[topic][0]:
                    best[topic] = (version, sid)
        return {t: sid for t, (_, sid) in best.items()}

    def value_subjects(self) -> set[str]:
        return {e[2] for e in self.entries}

    def resolve(self) -> dict[int, tuple[str, int]]:
        """schema_id -> (first ``-value`` subject by code point, lowest version in it)."""
        out: dict[int, tuple[str, int]] = {}
        for sid, version, subject, _ in self.entries:
            if not subject.endswith("-value"):
                continue
            cur = out.get(sid)
            if cur is None or (subject, version) < cur:
                out[sid] = (subject, version)
        return out


def literal_map(mapping: dict, key: Column) -> Column:
    """Look ``key`` up in a small driver-side dict, as a JVM expression."""
    if not mapping:
        return F.lit(None)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), key)


BRONZE_TABLES = {"acc.physics.v1": "bronze/acc_physics", "acc.graphics.v1": "bronze/acc_graphics",
                 "acc.static.v1": "bronze/acc_statics"}


def table_of_topic(topic: str) -> str:
    """Bronze table of one topic name (the same rule as ``topic_table_path``)."""
    return BRONZE_TABLES.get(topic, "bronze/" + topic.replace(".", "_"))


def topic_table_path(topic: Column) -> Column:
    """Bronze table of a topic; other topics map dots to underscores."""
    return (F.when(topic == "acc.physics.v1", F.lit("bronze/acc_physics"))
            .when(topic == "acc.graphics.v1", F.lit("bronze/acc_graphics"))
            .when(topic == "acc.static.v1", F.lit("bronze/acc_statics"))
            .otherwise(F.concat(F.lit("bronze/"), F.translate(topic, ".", "_"))))


def route_topics(messages: DataFrame) -> DataFrame:
    """One row per distinct topic with its bronze table path."""
    return messages.select("topic").distinct().select("topic", topic_table_path(F.col("topic")).alias("table_path"))


def read_topics(messages: DataFrame, topics=TOPICS) -> DataFrame:
    """The three telemetry topics as read from the earliest offset; values untouched."""
    key = F.when(F.col("key").isNull() | (F.octet_length("key") == 0), F.lit(None)).otherwise(F.make_valid_utf8(F.col("key").cast("string")))
    return (messages.where(F.col("topic").isin(*topics))
            .select("topic", "partition", "offset", key.alias("key"), "value", "timestamp"))


HEADER_REASONS, BODY_REASONS = ("null_value", "too_short", "bad_magic"), ("unknown_schema", "corrupt")


def _observed(tagged: DataFrame, observation: Observation | None, reasons: tuple[str, ...]) -> DataFrame:
    """Count the rows of each reason, and those without one, while the result is made."""
    if observation is None:
        return tagged
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in reasons]
    return tagged.observe(observation, F.count_if(F.col("reason").isNull()).alias("accepted"), *counts)


def unframe_messages(messages: DataFrame, observation: Observation | None = None) -> Split:
    """Check the wire header and split each value into schema id and body."""
    value = F.col("value")
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(F.octet_length(value) < 5, F.lit("too_short"))
              .when(F.hex(F.substring(value, 1, 1)) != "00", F.lit("bad_magic")))
    key = F.when(F.col("key").isNull() | (F.octet_length("key") == 0), F.lit(None)).otherwise(F.make_valid_utf8(F.col("key").cast("string")))
    tagged = _observed(messages.withColumn("reason", reason), observation, HEADER_REASONS)
    accepted = tagged.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset",
        be_uint32(value, 1).alias("schema_id"),
        key.alias("key"),
        F.expr("substring(value, 6, octet_length(value) - 5)").alias("body"),
        "timestamp",
        F.octet_length(value).alias("value_len"),
    )
    rejected = tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    return Split(accepted, rejected)


# ---------------------------------------------------------------- decoding

PAYLOAD_KINDS = ("physics", "graphics", "static")
_DECODED_COLS = ["topic", "partition", "offset", "timestamp", "schema_id", "value_len", "reason", "kind",
                 "has_session", "event_id", "event_time", "ingestion_time", "session_id", "usuario_id", "username",
                 "source", "payload"]
_DECODED_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, schema_id bigint, value_len int, "
    "reason string, kind string, has_session boolean, event_id string, event_time bigint, ingestion_time bigint, "
    "session_id string, usuario_id string, username string, source string, payload_text string, "
    + ", ".join(f"p_{k} {payload_struct_ddl(k)}" for k in PAYLOAD_KINDS)
)


def payload_kind(schema) -> str | None:
    if not isinstance(schema, dict):
        return None
    for f in schema.get("fields", []):
        if f.get("name") == "payload" and isinstance(f.get("type"), dict):
            name = f["type"].get("name", "")
            if name.startswith("acc_") and name.endswith("_payload"):
                return name[len("acc_"): -len("_payload")]
    return None


def fits_layout(schema, kind: str | None) -> bool:
    """Whether every payload field of a writer schema is a known field of its kind, same type."""
    if kind not in PAYLOAD_KINDS:
        return False
    known = {f.name: json.dumps(avro_type(f), sort_keys=True) for f in kept_fields(kind)}
    for f in schema.get("fields", []):
        if f.get("name") == "payload":
            for pf in f["type"].get("fields", []):
                if known.get(pf.get("name")) != json.dumps(pf.get("type"), sort_keys=True):
                    return False
            return True
    return False


class _Schema:
    """What the decoder knows about one writer schema."""

    def __init__(self, text: str):
        self.parsed = avro.parse(text)
        fields = {f["name"]: f["type"] for f in self.parsed.get("fields", [])} if isinstance(self.parsed, dict) else {}
        self.kind = payload_kind(self.parsed)
        self.has_session = "session_id" in fields
        self.fits = fits_layout(self.parsed, self.kind)
        expected = dict.fromkeys(ENVELOPE_STRINGS, "string") | dict.fromkeys(ENVELOPE_TIMES, "long")
        self.in_columns = self.fits and avro_columns.reads(self.parsed) and all(fields.get(f, t) == t for f, t in expected.items())
        self.reader = None if self.in_columns else avro.compile_reader(self.parsed)


def _read_columns(schema: _Schema, bodies: pa.Array) -> dict[str, pa.Array]:
    """Decoded columns of bodies under a schema whose payload is a known page kind."""
    cursor = avro_columns.Bodies(bodies)
    rows = np.arange(len(bodies))
    found = {f["name"]: cursor.read(f["type"], rows) for f in schema.parsed["fields"]}
    good = cursor.whole()
    payload, kept = found["payload"], payload_arrow_struct(schema.kind)
    fields = {f.name: payload.field(i) for i, f in enumerate(payload.type)}
    columns = [fields.get(f.name, pa.nulls(len(rows), f.type)).cast(f.type) for f in kept]
    out = {f: found.get(f, pa.array([""] * len(rows))) for f in ENVELOPE_STRINGS}
    out |= {f: found.get(f, pa.array(np.zeros(len(rows), np.int64))) for f in ENVELOPE_TIMES}
    out[f"p_{schema.kind}"] = pa.StructArray.from_arrays(columns, fields=list(kept))
    out |= {"kind": pa.repeat(schema.kind, len(rows)), "has_session": pa.repeat(schema.has_session, len(rows))}
    if not good.all():
        places = pa.array(rows, mask=~good)
        out = {name: column.take(places) for name, column in out.items()}
        out["reason"] = pa.array(["corrupt"] * len(rows), mask=good)
    return out


def _read_rows(schema: _Schema, bodies: pa.Array) -> dict[str, pa.Array]:
    """Decoded columns of bodies under any other schema, with the payload as JSON text unless it is a known page kind."""
    rows = []
    for body in bodies.to_pylist():
        try:
            value = avro.decode(schema.reader, body)
        except (avro.AvroError, ValueError, IndexError):
            rows.append({"reason": "corrupt"})
            continue
        rec = value if isinstance(value, dict) else {}
        row = {f: v if isinstance(v := rec.get(f, ""), str) else str(v) for f in ENVELOPE_STRINGS}
        row |= {f: v if isinstance(v := rec.get(f, 0), int) else 0 for f in ENVELOPE_TIMES}
        payload = rec.get("payload", {})
        if schema.fits and isinstance(payload, dict):
            row[f"p_{schema.kind}"] = payload
        else:
            row["payload_text"] = json.dumps(payload if isinstance(payload, dict) else {}, ensure_ascii=False,
                                             separators=(",", ":"), allow_nan=True, check_circular=False)
        rows.append(row | {"kind": schema.kind, "has_session": schema.has_session})
    return {name: pa.array([row.get(name) for row in rows], kind) for name, kind in _decoded_types().items()}


def _decoded_types() -> dict[str, pa.DataType]:
    return ({"reason": pa.string(), "kind": pa.string(), "has_session": pa.bool_(), "event_id": pa.string(), "event_time": pa.int64(),
             "ingestion_time": pa.int64(), "session_id": pa.string(), "usuario_id": pa.string(), "username": pa.string(),
             "source": pa.string(), "payload_text": pa.string()} | {f"p_{k}": payload_arrow_struct(k) for k in PAYLOAD_KINDS})


def _decoder(schemas: dict[int, str]):
    """Decode batches of bodies, the messages of each writer schema together."""
    def run(batches):
        known: dict[int, _Schema] = {}
        types = _decoded_types()
        for batch in slices(batches):
            ids = batch.column("schema_id").to_numpy()
            for sid in np.unique(ids).tolist():
                own = batch.take(pa.array(np.flatnonzero(ids == sid)))
                if sid not in schemas:
                    found = {"reason": pa.repeat("unknown_schema", len(own))}
                else:
                    if sid not in known:
                        known[sid] = _Schema(schemas[sid])
                    read = _read_columns if known[sid].in_columns else _read_rows
                    found = read(known[sid], own.column("body"))
                columns = [found[n].cast(t) if n in found else pa.nulls(len(own), t) for n, t in types.items()]
                yield pa.RecordBatch.from_arrays(own.columns[:6] + columns, names=[*own.schema.names[:6], *types])
    return run


def decode_all(unframed: DataFrame, registry: Registry, typed: bool = False) -> DataFrame:
    """Every unframed message with its envelope, or a ``reason`` when it does not decode.

    Payloads of known page kinds leave Python as typed Arrow structs and become
    JSON text on the JVM (``to_json``); only payloads of unknown shape are
    written as JSON in Python. ``typed`` keeps the structs too, a column per kind.
    """
    cols = unframed.select("topic", "partition", "offset", "timestamp", "schema_id", "value_len", "body")
    raw = cols.mapInArrow(_decoder(registry.schemas()), _DECODED_SCHEMA)
    payload = F.coalesce(F.col("payload_text"), *[F.to_json(F.col(f"p_{k}")) for k in PAYLOAD_KINDS])
    return raw.withColumn("payload", payload).select(*_DECODED_COLS, *([f"p_{k}" for k in PAYLOAD_KINDS] if typed else []))


def decode_messages(messages: DataFrame, registry: Registry,
                    observations: tuple[Observation, Observation] = (None, None)) -> Split:
    """Raw topic rows -> decoded envelopes; rejects carry null_value, too_short,
    bad_magic, unknown_schema or corrupt.

    The observations, one for headers and one for bodies, count the accepted rows
    and the rejects by reason when the accepted rows are written.
    """
    unframed = unframe_messages(messages, observations[0])
    decoded = _observed(decode_all(unframed.accepted, registry), observations[1], BODY_REASONS)
    accepted = decoded.where(F.col("reason").isNull()).drop("reason")
    rejected = decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    return Split(accepted, unframed.rejected.unionByName(rejected))


def decode_typed(messages: DataFrame, registry: Registry) -> DataFrame:
    """Decoded envelopes with their payload also as a typed struct, in ``p_`` and its kind."""
    return decode_all(unframe_messages(messages).accepted, registry, typed=True).where(F.col("reason").isNull()).drop("reason")


def decode_events(messages: DataFrame, registry: Registry) -> Split:
    """Envelopes as written, each message read with its own writer schema."""
    split = decode_messages(messages, registry)
    return Split(split.accepted.select("topic", "partition", "offset", "schema_id", "event_id", "event_time",
                                       "ingestion_time", "session_id", "usuario_id", "username", "source",
                                       "payload"), split.rejected)


def resolve_schema_version(unframed: DataFrame, registry: Registry) -> DataFrame:
    """Each schema id seen on the wire with its first ``-value`` subject and lowest version there."""
    resolved = registry.resolve()
    subjects = {sid: s for sid, (s, _) in resolved.items()}
    versions = {sid: v for sid, (_, v) in resolved.items()}
    ids = unframed.select("schema_id").distinct()
    return ids.select(
        "schema_id",
        F.coalesce(literal_map(subjects, F.col("schema_id")), F.lit("")).alias("subject"),
        F.coalesce(literal_map(versions, F.col("schema_id")), F.lit(0)).cast("int").alias("version"),
    )


def schema_version_of(registry: Registry, schema_id: Column) -> Column:
    versions = {sid: v for sid, (_, v) in registry.resolve().items()}
    return F.coalesce(literal_map(versions, schema_id), F.lit(0)).cast("int")


def schemas_seen(decoded: DataFrame) -> DataFrame:
    """Distinct decoded schema ids, the topic and time of each one's first message."""
    first = F.min(F.struct("timestamp", "partition", "offset", "topic"))
    return (decoded.groupBy("schema_id")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("messages"))
            .select("schema_id", F.col("f.topic").alias("first_topic"), F.col("f.timestamp").alias("first_seen"),
                    "messages"))


# ---------------------------------------------------------------- publishing

def frame_value(schema_id: Column, body: Column) -> Column:
    """0x00, 4-byte big-endian schema id, body."""
    return F.concat(F.unhex(F.lit("00")), be_uint32_bytes(schema_id), body)


def filter_publishable(spool: DataFrame, registry: Registry) -> DataFrame:
    """Every spooled row with the first failing publish rule, or null when publishable."""
    subjects = registry.value_subjects()
    has_subject = F.concat(F.col("topic"), F.lit("-value")).isin(*subjects) if subjects else F.lit(False)
    reason = (F.when(F.col("topic").isNull() | (F.col("topic") == ""), F.lit("empty_topic"))
              .when(F.col("key").isNull() | (F.col("key") == ""), F.lit("empty_key"))
              .when(F.col("payload").isNull() | (F.octet_length("payload") == 0), F.lit("empty_payload"))
              .when(~has_subject, F.lit("no_schema_id")))
    return spool.select("id", "topic", reason.alias("reason"))


def frame_messages(spool: DataFrame, registry: Registry) -> Split:
    """Frame spooled Avro bodies with their topic's latest ``-value`` schema id."""
    ids = registry.latest_value_ids()
    sid = literal_map(ids, F.col("topic")).cast("bigint")
    tagged = spool.withColumn("schema_id", sid).withColumn(
        "reason",
        F.when(F.col("schema_id").isNull(), F.lit("no_schema_id"))
        .when(F.col("schema_id") <= 0, F.lit("bad_schema_id"))
        .when(F.col("payload").isNull() | (F.octet_length("payload") == 0), F.lit("empty_payload")))
    accepted = tagged.where(F.col("reason").isNull()).select(
        "id", "topic", "schema_id", frame_value(F.col("schema_id"), F.col("payload")).alias("value"))
    rejected = tagged.where(F.col("reason").isNotNull()).select("id", "topic", "reason")
    return Split(accepted, rejected)


def pending_backlog(spool: DataFrame, acks: DataFrame) -> DataFrame:
    """Spool entries with no acknowledgement (anti-join on id)."""
    return (spool.join(acks.select("id"), "id", "left_anti")
            .select("id", "topic", "key", "created_at", F.octet_length("payload").cast("int").alias("payload_bytes")))


def backlog_summary(pending: DataFrame) -> DataFrame:
    """Pending count and oldest entry per topic."""
    return pending.groupBy("topic").agg(F.count(F.lit(1)).alias("pending"), F.min("created_at").alias("oldest"))


def republish_backlog(spool: DataFrame, acks: DataFrame, registry: Registry) -> Split:
    """Frame every pending spool entry for its topic; rejects carry a reason."""
    pending = spool.join(acks.select("id"), "id", "left_anti")
    ids = registry.latest_value_ids()
    sid = literal_map(ids, F.col("topic")).cast("bigint")
    tagged = pending.withColumn("schema_id", sid).withColumn(
        "reason",
        F.when(F.col("payload").isNull() | (F.octet_length("payload") == 0), F.lit("empty_payload"))
        .when(F.col("key").isNull() | (F.col("key") == ""), F.lit("empty_key"))
        .when(F.col("schema_id").isNull(), F.lit("no_schema_id"))
        .when(F.col("schema_id") <= 0, F.lit("bad_schema_id")))
    accepted = tagged.where(F.col("reason").isNull()).select(
        "id", "topic", "key", frame_value(F.col("schema_id"), F.col("payload")).alias("value"), "created_at")
    rejected = tagged.where(F.col("reason").isNotNull()).select("id", "topic", "reason")
    return Split(accepted, rejected)

