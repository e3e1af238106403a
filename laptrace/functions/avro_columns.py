"""Avro bodies of one schema read field by field, all rows of a batch at once.

Values of variable length give every row its own place in its body, so a cursor
per row moves over the batch's bytes. Floats keep their bits. ``reads`` tells
which schemas are covered; ``laptrace.functions.avro`` reads the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

NUMBERS = {"int": pa.int32(), "long": pa.int64(), "float": pa.float32(), "double": pa.float64(), "boolean": pa.bool_()}
FIXED = {"float": np.dtype("<f4"), "double": np.dtype("<f8"), "boolean": np.dtype("u1")}


def _plain(schema):
    """A type without the object around its name."""
    return schema["type"] if isinstance(schema, dict) and isinstance(schema.get("type"), str) and schema["type"] in (*NUMBERS, "string") else schema


def reads(schema) -> bool:
    """Whether the schema has only numbers, strings, arrays and records."""
    schema = _plain(schema)
    if isinstance(schema, str):
        return schema in NUMBERS or schema == "string"
    if not isinstance(schema, dict):
        return False
    if schema.get("type") == "array":
        return reads(schema["items"])
    return schema.get("type") == "record" and all(reads(f["type"]) for f in schema["fields"])


class Bodies:
    """A cursor per body; ``good`` tells which bodies were whole so far."""

    def __init__(self, bodies: pa.Array):
        width = np.int64 if pa.types.is_large_binary(bodies.type) else np.int32
        bounds = np.frombuffer(bodies.buffers()[1], width, len(bodies) + 1, bodies.offset * width().itemsize).astype(np.int64)
        data = bodies.buffers()[2]
        held = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
        self.data = np.concatenate([held, np.zeros(16, np.uint8)])
        self.at, self.end = bounds[:-1] - bounds[0], bounds[1:] - bounds[0]
        self.good = np.ones(len(bodies), bool)

    def whole(self) -> np.ndarray:
        """Bodies read without fault to their last byte."""
        return self.good & (self.at == self.end)

    def _move(self, rows: np.ndarray, at: np.ndarray, good: np.ndarray | bool = True) -> np.ndarray:
        """Set the rows' cursors; rows that are faulty or passed their end stay there. Returns which are good."""
        good = good & (at <= self.end[rows]) & self.good[rows]
        self.at[rows] = np.where(good, at, self.end[rows])
        self.good[rows] = good
        return good

    def whole_numbers(self, rows: np.ndarray) -> np.ndarray:
        at = self.at[rows]
        byte = self.data[at]
        value, open_, good = (byte & 127).astype(np.uint64), np.flatnonzero(byte & 128), np.ones(len(rows), bool)
        at += 1
        for shift in range(7, 70, 7):
            if not len(open_):
                break
            byte = self.data[np.minimum(at[open_], len(self.data) - 1)]
            value[open_] |= (byte & 127).astype(np.uint64) << np.uint64(shift)
            at[open_] += 1
            if shift == 63:
                good[open_[byte > 1]] = False  # beyond 64 bits
            open_ = open_[byte >= 128]
        good = self._move(rows, at, good)
        return np.where(good, (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64), 0)

    def fixed(self, rows: np.ndarray, dtype: np.dtype, counts: np.ndarray | None = None) -> np.ndarray:
        """The next value of each row, or its next counts values."""
        width = dtype.itemsize
        good = self._move(rows, self.at[rows] + width * (1 if counts is None else counts))
        start = self.at[rows] - np.where(good, width * (1 if counts is None else counts), 0)
        if counts is not None:
            counts *= good
            start = np.repeat(start, counts) + width * _steps(counts)
        return self.data[start[:, None] + np.arange(width)].view(dtype).reshape(-1)

    def strings(self, rows: np.ndarray) -> pa.Array:
        size = self.whole_numbers(rows)
        good = self._move(rows, self.at[rows] + np.clip(size, 0, 1 << 40), size >= 0)
        size = np.where(good, size, 0)
        text = self.data[np.repeat(self.at[rows] - size, size) + _steps(size)]
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:  # a body with broken text is faulty
            values = [v.decode(errors="replace") for v in found.to_pylist()]
            broken = np.array([v.encode() != w for v, w in zip(values, found.to_pylist())])
            self._move(rows, self.at[rows], ~broken)
            return pa.array(values, pa.string())

    def arrays(self, schema, rows: np.ndarray) -> pa.Array:
        item, parts, owners = _plain(schema), [], []
        lengths, open_ = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(open_):
            count = self.whole_numbers(rows[open_])
            sized = count < 0  # such a block has its size in bytes behind its count
            if sized.any():
                self.whole_numbers(rows[open_[sized]])
                count = np.abs(count)
            left = self.end[rows[open_]] - self.at[rows[open_]]
            self._move(rows[open_], self.at[rows[open_]], (count >= 0) & (count <= left + 1))
            count = np.where(self.good[rows[open_]], count, 0)
            open_, count = open_[count > 0], count[count > 0]
            if not len(open_):
                break
            if isinstance(item, str) and item in FIXED:
                parts.append(pa.array(self.fixed(rows[open_], FIXED[item], count)).cast(NUMBERS[item]))
                owners.append(np.repeat(open_, count))
                lengths[open_] += count
            else:
                for i in range(count.max()):
                    own = open_[count > i]
                    parts.append(self.read(item, rows[own]))
                    owners.append(own)
                    lengths[own] += 1
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        if not parts:
            return pa.ListArray.from_arrays(ends, pa.nulls(0, arrow_type(item)))
        values = pa.concat_arrays(parts) if len(parts) > 1 else parts[0]
        if len(parts) > 1:
            values = values.take(pa.array(np.argsort(np.concatenate(owners), kind="stable")))
        return pa.ListArray.from_arrays(ends, values)

    def read(self, schema, rows: np.ndarray) -> pa.Array:
        """The next value of every row."""
        schema = _plain(schema)
        if schema == "string":
            return self.strings(rows)
        if schema in ("int", "long"):
            value = self.whole_numbers(rows)
            if schema == "int":
                fits = (value >= -1 << 31) & (value < 1 << 31)
                self._move(rows, self.at[rows], fits)
                value = np.where(fits, value, 0).astype(np.int32)
            return pa.array(value)
        if isinstance(schema, str):
            return pa.array(self.fixed(rows, FIXED[schema])).cast(NUMBERS[schema])
        if schema["type"] == "array":
            return self.arrays(schema["items"], rows)
        columns = [self.read(f["type"], rows) for f in schema["fields"]]
        return pa.StructArray.from_arrays(columns, [f["name"] for f in schema["fields"]])


def _steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for every count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def arrow_type(schema) -> pa.DataType:
    schema = _plain(schema)
    if isinstance(schema, str):
        return NUMBERS.get(schema, pa.string())
    if schema["type"] == "array":
        return pa.list_(arrow_type(schema["items"]))
    return pa.struct([(f["name"], arrow_type(f["type"])) for f in schema["fields"]])


# ---------------------------------------------------------------- writing

def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = values.astype(np.int64)
    rest = (values << 1 ^ values >> 63).view(np.uint64)
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        sizes += rest >= np.uint64(1 << bits)
    step = _steps(sizes)
    data = (np.repeat(rest, sizes) >> (7 * step).astype(np.uint64) & np.uint64(127)).astype(np.uint8)
    return data | np.where(step < np.repeat(sizes, sizes) - 1, 128, 0).astype(np.uint8), sizes


def joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Every row's bytes of all parts, in their order; a part is its rows' bytes and how many each row has."""
    sizes = sum(size for _, size in parts)
    out, at = np.empty(sizes.sum(), np.uint8), np.cumsum(sizes) - sizes
    for data, size in parts:
        out[np.repeat(at, size) + _steps(size)] = data
        at = at + size
    return out, sizes


def written(schema, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The encoded values of a column without nulls, and how many bytes each has."""
    schema = _plain(schema)
    if schema == "string":
        text = column.cast(pa.large_binary())
        bounds = np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, text.offset * 8)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]] if len(text) else np.empty(0, np.uint8)
        return joined([_varints(np.diff(bounds)), (data, np.diff(bounds))])
    if schema in ("int", "long"):
        return _varints(column.to_numpy())
    if isinstance(schema, str):
        values = column.to_numpy(zero_copy_only=False).astype(FIXED[schema])
        return values.view(np.uint8), np.full(len(values), values.itemsize)
    if schema["type"] == "array":
        counts = column.value_lengths().to_numpy().astype(np.int64)
        data, sizes = written(schema["items"], column.flatten())
        own = np.diff(np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])])
        head, width = _varints(counts)
        some = counts > 0  # an empty array has no block, only the closing zero
        return joined([(head[np.repeat(some, width)], width * some), (data, own), (np.zeros(len(counts), np.uint8), np.ones(len(counts), np.int64))])
    return joined([written(f["type"], column.field(f["name"])) for f in schema["fields"]])


def bodies_of(schema: dict, columns: dict[str, pa.Array]) -> pa.Array:
    """A record's fields, given as columns, as one Avro body per row."""
    data, sizes = joined([written(f["type"], columns[f["name"]]) for f in schema["fields"]])
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())
