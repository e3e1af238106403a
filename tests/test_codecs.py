"""Fixed byte vectors for the page, wire and Avro codecs."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from laptrace.functions.columns import be_uint32, le_int32, utrim
from laptrace.functions.layouts import LAYOUTS, PAGE_SIZES, page_dtype
from laptrace.operators import messages
from laptrace.sources.tables import TOPIC_MESSAGES


def _units(*vals):
    return np.array([vals], dtype="<u2")


def test_layouts_are_contiguous_and_sized():
    for kind, fields in LAYOUTS.items():
        assert page_dtype(kind).itemsize == PAGE_SIZES[kind]
        assert sum(f.nbytes for f in fields) == PAGE_SIZES[kind]
    assert [len(LAYOUTS[k]) for k in ("physics", "graphics", "static")] == [85, 87, 45]
    assert [sum(f.kept for f in LAYOUTS[k]) for k in ("physics", "graphics", "static")] == [51, 86, 25]


def test_le_int32_and_be_uint32(spark):
    df = spark.createDataFrame([(bytes([0xFE, 0xFF, 0xFF, 0xFF, 0x00, 0xFF, 0xFF, 0xFF, 0xFF]),)], "b binary")
    r = df.select(le_int32("b", 0).alias("le"), be_uint32("b", 5).alias("be")).first()
    assert r.le == -2
    assert r.be == 4294967295


def test_unicode_trim(spark):
    df = spark.createDataFrame([("\t a b  \n",), ("　x",)], "s string")
    assert [r.t for r in df.select(utrim("s").alias("t")).collect()] == ["a b", "x"]


def test_frame_and_unframe_vectors(spark):
    spool = spark.createDataFrame([("1", "acc.physics.v1", "k", bytes([0x41]), None)],
                                  "id string, topic string, key string, payload binary, created_at timestamp")
    reg = messages.Registry(((258, 1, "acc.physics.v1-value", '"string"'),))
    framed = messages.frame_messages(spool, reg).accepted.first()
    assert framed.value == bytes([0x00, 0x00, 0x00, 0x01, 0x02, 0x41])

    rows = [("t", 0, 1, None, None, None), ("t", 0, 2, b"k", bytes(4), None),
            ("t", 0, 3, b"", bytes([1, 0, 0, 0, 1, 9]), None),
            ("t", 0, 4, b"k", bytes([0, 0xFF, 0xFF, 0xFF, 0xFF]), None)]
    split = messages.unframe_messages(spark.createDataFrame(rows, TOPIC_MESSAGES))
    assert {(r.offset, r.reason) for r in split.rejected.collect()} == {
        (1, "null_value"), (2, "too_short"), (3, "bad_magic")}
    ok = split.accepted.first()
    assert (ok.schema_id, ok.body, ok.key) == (4294967295, b"", "k")


def test_one_bad_message_costs_one_row(spark, sf001):
    """An int too large for its field and a key that is no text, both made up, do not stop the others."""
    from laptrace.operators import messages
    from laptrace.plans import topics
    from laptrace.sources.tables import read_table

    registry = topics._registry(spark, sf001)
    good = read_table(spark, sf001, "topic_messages").where("value is not null and octet_length(value) > 100").limit(20)
    before = messages.decode_messages(good, registry)
    accepted = before.accepted.count()
    # the body's first numbers become the longest possible varints
    bad = good.limit(5).selectExpr("topic", "partition", "offset + 1000000000 as offset", "X'FFFE' as key",
                                   "concat(substring(value, 1, 5), unhex(repeat('FF', 40)), substring(value, 6)) as value", "timestamp")
    after = messages.decode_messages(good.unionByName(bad), registry)
    assert after.accepted.count() == accepted
    assert after.rejected.count() == before.rejected.count() + bad.count()
    keys = good.withColumn("key", F.unhex(F.lit("41FF")))
    assert {r.key for r in messages.read_topics(keys).collect()} == {"A�"}
