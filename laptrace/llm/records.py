"""Token ids as length-delimited binary records with an offset index.

A record: the payload's length (8 bytes), its masked checksum (4), the payload,
the payload's masked checksum (4) and a line feed. A payload: doc_id (8 bytes),
1 if the document has none (1), the width of an id in bytes (1) and the ids. All
numbers are little-endian. Files are plain bytes that Spark's writer commits, so
they can lie in any store and a repeated task leaves no second copy.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laptrace.llm.text import KnownIds, as_batch, blocks, distinct, flat, ragged, row_key, span_hashes

HEAD, META = "<QI", "<qBB"  # length and checksum; doc_id, whether it is missing, bytes per id
HEAD_BYTES, META_BYTES = struct.calcsize(HEAD), struct.calcsize(META)
FILE_RECORDS = 20_000
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARK = np.isin(np.arange(256), list(b",.;:!?"))
#: bytes that surely begin a character that is no white space; "<" may begin a special token
_BEGINS = np.array([(0x20 < b < 0x7F and b != 0x3C) or 0xC3 <= b < 0xE0 or 0xE3 < b for b in range(256)])


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that checksums of checksums stay useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = struct.pack(META, doc_id or 0, doc_id is None, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload)) + b"\n"


def read_records(data: bytes) -> Iterator[tuple[int, int, int | None, np.ndarray]]:
    """Offset, length, doc_id and ids of every record; ValueError where a checksum fails."""
    at = 0
    while at < len(data):
        size, check = struct.unpack_from(HEAD, data, at)
        end = at + HEAD_BYTES + size
        payload = data[at + HEAD_BYTES:end]
        if check != masked(data[at:at + 8]) or len(data) < end + 5 or struct.unpack_from("<I", data, end)[0] != masked(payload):
            raise ValueError(f"broken record at byte {at}")
        doc_id, unnamed, width = struct.unpack_from(META, payload)
        yield at, end + 5 - at, None if unnamed else doc_id, np.frombuffer(payload, f"<u{width}", offset=META_BYTES)
        at = end + 5


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk once.

    Such a tokenizer always parts a text before a space or line feed that a
    visible character follows, and between a letter and a mark, so chunks cut
    there encode alone as in their text.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        # Spark runs a task per core: threads of the library's own would only compete
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known = KnownIds()

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin."""
        cut = np.zeros(len(data), bool)
        cut[:-1] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & _BEGINS[data[1:]]
        letter = _LETTER[data]
        letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:] |= _MARK[data[1:]] & letter[:-1]
        cut[bounds[1:-1] - 1] &= bounds[1:-1] == 0  # the next text's first byte says nothing about this one's last
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.empty(0, np.int32), np.zeros(len(bounds), np.int64)
        ends = np.r_[starts[1:], len(data)]
        hashes = span_hashes(data, starts, ends)
        first, codes = distinct(hashes)
        raw = data.tobytes()

        def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            found = [e.ids for e in self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in spans], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

        own, length = self.known.look_up(hashes[first], encode)
        begin, length = (np.cumsum(length) - length)[codes], length[codes]
        ids = own[ragged(begin, length)]
        return ids, np.r_[0, np.cumsum(length)][np.searchsorted(starts, bounds)]


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Write the ids of every whole text of docs (doc_id, text) in ascending doc_id order.

    tokenizer is the JSON of a byte-level BPE tokenizer. Each document gets end_id
    behind its ids, an empty or null text has only that. Rows without doc_id come
    first; repeated rows are all written; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared.value)
        for batch in blocks(batches):
            ids, bounds = encoder.encode(*flat(batch.column("text")))
            names = batch.column("doc_id").to_pylist()
            yield as_batch(record=pa.array([record(n, np.append(ids[a:b], end_id)) for n, a, b in zip(names, bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()))

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), row_key().alias("row_key"))
    rows = rows.repartitionByRange("doc_id", "row_key").sortWithinPartitions("doc_id", "row_key").select("doc_id", "text")
    lines = rows.mapInArrow(encode, "record binary").select(F.expr("substring(record, 1, length(record) - 1)").cast("string").alias("value"))
    # the writer ends every line with the line feed that ends a record
    lines.write.option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def write_index(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """Read all files back, check them and write one index row per record.

    The row has the file, offset and length of the record, doc_id, start (ids of
    all records before it), n_tokens and ids_crc32 (of the ids as 32-bit numbers).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = [(at, size, name, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for at, size, name, ids in read_records(content.as_py())]
                at, size, name, count, crc = zip(*rows) if rows else ((),) * 5
                count = np.array(count, np.int64)
                yield as_batch(path=pa.array([path.as_py()] * len(rows), pa.string()), offset=pa.array(at, pa.int64()), length=pa.array(size, pa.int64()), doc_id=pa.array(name, pa.int64()),
                               before=np.cumsum(count) - count, n_tokens=count, ids_crc32=pa.array(crc, pa.int64()))

    kind = "path string, offset long, length long, doc_id long, before long, n_tokens long, ids_crc32 long"
    _files(spark, folder).mapInArrow(scan, kind).write.parquet(index)
    rows = spark.read.parquet(index)
    # one row per file: its place follows from the task and file numbers in its name
    part = [F.regexp_extract("path", pattern, 1).cast("long") for pattern in (r"part-(\d+)-", r"-c(\d+)[^/]*$")]
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"))
    files = files.withColumn("base", F.sum("ids").over(Window.orderBy(*part)) - F.col("ids")).drop("ids")
    return rows.join(files, "path").withColumn("start", F.col("base") + F.col("before")).drop("base", "before")


def read_shuffled(spark: SparkSession, folder: str, index: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id and ids of all records in an order that the seed decides: the index is shuffled, then each file is read by offsets."""
    order = index.groupBy("path").agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("offset", F.lit(seed)).alias("draw"), "offset", "length"))).alias("order"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("order")):
                content = memoryview(content.as_buffer())
                rows = [next(read_records(bytes(content[p["offset"]:p["offset"] + p["length"]])))[2:] for p in places.as_py()]
                yield as_batch(doc_id=pa.array([n for n, _ in rows], pa.int64()), ids=pa.array([i.astype(np.int32) for _, i in rows], pa.list_(pa.int32())))

    files = _files(spark, folder).join(order, "path").select("content", "order")
    return files.mapInArrow(pick, "doc_id long, ids array<int>")
