"""Shared helpers: text columns as flat NumPy arrays, word bounds, word hashes, saved tables.

Arrow hands a Python task the bytes of a whole text column in one buffer. The
functions here work on that buffer, so a task makes no Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import laptrace
from laptrace.session import scratch_dir

# Python stages carry this package's functions by value: executors need no installed copy.
cloudpickle.register_pickle_by_value(laptrace)

BLOCK_BYTES = 2 << 20
KNOWN_CHUNKS = 400_000  # chunks whose token ids a task remembers
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
#: everything in ASCII but letters and digits parts words; other characters belong to words
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def saved(df: DataFrame, label: str, **options) -> DataFrame:
    """df written once as Parquet, with the writer's options, into the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of this package; received() gives it back in a task.

    A plain broadcast would name its class only, and executors have no copy of the package.
    """
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(value: Broadcast) -> object:
    return cloudpickle.loads(value.value)


def chosen_labels(labels: DataFrame, label: str, kinds: dict[int, int], held_out: Column) -> DataFrame:
    """doc_id and label of a spread of at most kinds[k] rows of each kind k that are not held out."""
    order = F.xxhash64("doc_id"), F.col("doc_id")
    parts = [labels.filter(~held_out & (F.col(label) == k)).orderBy(*order).limit(most) for k, most in kinds.items()]
    return reduce(DataFrame.union, parts)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def row_key() -> Column:
    """A hash of a row's doc_id and text: equal rows share it."""
    return F.xxhash64("doc_id", "text")


def free_name(df: DataFrame, name: str) -> str:
    """A column name like name that df does not have."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def crc_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id's decimal text, modulo divisor; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string column without nulls, and where each row starts and the last ends."""
    kind, width = (np.int64, 8) if pa.types.is_large_string(column.type) else (np.int32, 4)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * width).astype(np.int64)
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with ASCII and Latin-1 capitals in lower case."""
    out = ASCII_LOWER[data]
    at = np.flatnonzero(data[:-1] == 0xC3) + 1
    at = at[(data[at] >= 0x80) & (data[at] <= 0x9E) & (data[at] != 0x97)]
    out[at] += 0x20
    return out


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in slices of at most limit bytes of text each; a longer text is a slice of its own."""
    for batch in batches:
        _, bounds = flat(batch.column(column))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def word_bounds(data: np.ndarray, bounds: np.ndarray, parting: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each row's first word (one more entry than rows)."""
    inside = ~parting[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    filled = np.diff(bounds) > 0
    before[bounds[:-1][filled]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[bounds[1:][filled] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of symbols[start:end] for every span, from one prefix sum."""
    powers = np.full(len(symbols) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    prefix = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=prefix[1:])
    value = prefix[ends] - prefix[starts]
    powers[:] = _INVERSE
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mixed(value * powers[starts])


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each value's first occurrence, and every row's number among the distinct values."""
    codes, _ = pd.factorize(hashes)
    count = int(codes.max()) + 1 if len(codes) else 0
    first = np.empty(count, np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return first, codes


class KnownIds:
    """Token ids of chunks by hash, so that a task encodes few chunks twice. Starts anew at KNOWN_CHUNKS."""

    def __init__(self) -> None:
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.start = self.length = np.empty(0, np.int64)

    def look_up(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of distinct chunks and how many each has; encode gives both for the rows of hashes that are new."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero((at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != hashes))
        if len(self.hashes) + len(new) > KNOWN_CHUNKS:
            self.__init__()
            new = np.arange(len(hashes))
        if len(new):
            new = new[np.argsort(hashes[new])]
            ids, length = encode(new)
            start = len(self.ids) + np.cumsum(length) - length
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            merged = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(merged, kind="stable")
            self.hashes, self.start, self.length = merged[order], np.concatenate([self.start, start])[order], np.concatenate([self.length, length])[order]
            at = np.searchsorted(self.hashes, hashes)
        length = self.length[at]
        return self.ids[ragged(self.start[at], length)], length


def as_batch(**columns) -> pa.RecordBatch:
    """A record batch of NumPy arrays, lists or Arrow arrays."""
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))
