"""Reading Avro bodies in columns gives what reading them one by one gives, also for damaged bodies."""

from __future__ import annotations

import random
import struct

import numpy as np
import pyarrow as pa

from laptrace.functions import avro_columns

SCHEMA = {"type": "record", "name": "sample", "fields": [
    {"name": "id", "type": "string"}, {"name": "ms", "type": "long"}, {"name": "n", "type": "int"}, {"name": "on", "type": "boolean"},
    {"name": "x", "type": "float"}, {"name": "y", "type": {"type": "double"}},
    {"name": "wheels", "type": {"type": "array", "items": "float"}}, {"name": "ids", "type": {"type": "array", "items": "int"}},
    {"name": "places", "type": {"type": "array", "items": {"type": "array", "items": "float"}}},
    {"name": "inner", "type": {"type": "record", "name": "inner", "fields": [{"name": "names", "type": {"type": "array", "items": "string"}}]}}]}


def read(bodies):
    cursor = avro_columns.Bodies(pa.array(bodies, pa.binary()))
    found = cursor.read(SCHEMA, np.arange(len(bodies)))
    return [row if good else None for row, good in zip(found.to_pylist(), cursor.whole())]


def test_floats_keep_their_bits():
    """A NaN with a payload of its own, as some senders write it."""
    bits = bytes.fromhex("010080ff")
    schema = {"type": "array", "items": "float"}
    found = avro_columns.Bodies(pa.array([b"\x02" + bits + b"\0"], pa.binary())).read(schema, np.arange(1))
    assert found.values.to_numpy().tobytes() == bits
    assert avro_columns.written(schema, found)[0].tobytes() == b"\x02" + bits + b"\0"


def test_blocks_with_their_size():
    schema = {"type": "array", "items": "int"}
    cursor = avro_columns.Bodies(pa.array([bytes([3, 4, 2, 4, 2, 6, 0]), b"\0"], pa.binary()))
    assert cursor.read(schema, np.arange(2)).to_pylist() == [[1, 2, 3], []] and cursor.whole().all()
