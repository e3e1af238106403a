"""Benchmark decontamination by greedy string tiling.

Five-word seeds join documents and benchmark items; for every pair the longest
matches are marked first, never overlapping, in any order. A document is
contaminated where the marked words cover enough of an item, also when its
passages stand in another order or with text between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import PUNCTUATION, as_batch, blocks, flat, free_name, mixed, row_key, saved, span_hashes, word_bounds

SEED_WORDS = 5
#: documents' seeds are tested against a bitmap of this many bits before the exact join
FILTER_BITS = 26
_STEP = np.uint64(0xD1342543DE82EF95)


def seeds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word position and Karp-Rabin hash of every seed, and the number of words of each row."""
    data, bounds = flat(texts)
    starts, ends, first = word_bounds(data, bounds, PUNCTUATION)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    each = np.maximum(count - SEED_WORDS + 1, 0)
    head = np.repeat(first[:-1] - np.cumsum(each) + each, each) + np.arange(each.sum())
    value = np.zeros(len(head), np.uint64)
    for k in range(SEED_WORDS):
        value = value * _STEP + words[head + k]
    row = np.repeat(np.arange(len(each)), each)
    return row, head - first[row], mixed(value), count


def runs(at: np.ndarray) -> np.ndarray:
    """How many seeds in a row, each one word on, begin at every seed; at is ascending."""
    last = np.flatnonzero(np.r_[np.diff(at) != 1, True])
    return last[np.searchsorted(last, np.arange(len(at)))] - np.arange(len(at)) + 1


def tiles(doc_at: np.ndarray, doc_seed: np.ndarray, item_at: np.ndarray, item_seed: np.ndarray) -> tuple[int, int]:
    """Words of the item that the greedy tiling covers, and the number of tiles.

    Each side comes as its seeds' positions, ascending, and hashes. The longest run
    of seeds that both sides have is marked first; what overlaps it is out. Runs are
    compared by their hashes, so repetition costs no more than the sides' lengths.
    """
    covered = count = 0
    while True:
        both = np.isin(doc_seed, item_seed), np.isin(item_seed, doc_seed)
        doc_at, doc_seed, item_at, item_seed = doc_at[both[0]], doc_seed[both[0]], item_at[both[1]], item_seed[both[1]]
        if not len(doc_at):
            return covered, count
        in_doc, in_item = runs(doc_at), runs(item_at)

        def shared(length: int) -> tuple[int, int] | None:
            """The first places of a common run of this many seeds."""
            a, b = np.flatnonzero(in_doc >= length), np.flatnonzero(in_item >= length)
            left, right = span_hashes(doc_seed, a, a + length), span_hashes(item_seed, b, b + length)
            found = np.flatnonzero(np.isin(left, right))
            return (int(doc_at[a[found[0]]]), int(item_at[b[np.flatnonzero(right == left[found[0]])[0]]])) if len(found) else None

        low, high, place = 1, int(min(in_doc.max(), in_item.max())), shared(1)
        while low < high:
            middle = (low + high + 1) // 2
            if found := shared(middle):
                low, place = middle, found
            else:
                high = middle - 1
        words = low + SEED_WORDS - 1
        covered, count = covered + words, count + 1
        free = [(at <= start - SEED_WORDS) | (at >= start + words) for at, start in zip((doc_at, item_at), place)]
        doc_at, doc_seed, item_at, item_seed = doc_at[free[0]], doc_seed[free[0]], item_at[free[1]], item_seed[free[1]]


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """doc_id, row_key, item_id, coverage and tiles of every pair whose tiles cover that share of the item.

    Texts compare in lower case by their words, without punctuation. Items of
    fewer than five words and null texts never match. Repeated rows give one
    result; repeated items count once; other columns are ignored.
    """

    def listed(batch: pa.RecordBatch, names: list[str], kept: np.ndarray, row: np.ndarray, at: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        """The rows that have seeds, each with all of these."""
        own, size = np.unique(row[kept], return_counts=True)
        ends = pa.array(np.r_[0, np.cumsum(size)].astype(np.int32))
        lists = {k: pa.ListArray.from_arrays(ends, pa.array(v[kept])) for k, v in (("places", at), ("seeds", value.view(np.int64)))}
        return as_batch(**{n: batch.column(n).take(pa.array(own)) for n in names}, **lists)

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            row, at, value, count = seeds(batch.column("text"))
            found = listed(batch, ["item_id", "item_key"], np.arange(len(row)), row, at, value)
            yield found.append_column("item_words", pa.array(count[np.unique(row)]))

    kind = benchmark.schema["item_id"].dataType.simpleString()
    lists = "places array<long>, seeds array<long>"
    texts = benchmark.select("item_id", F.lower(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    texts = texts.withColumn("item_key", F.xxhash64("item_id", "text"))  # an item_id may be missing or stand for several texts
    whole = saved(texts.mapInArrow(item_seeds, f"item_id {kind}, item_key long, {lists}, item_words long"), "benchmark-items")
    items = whole.select("item_key", "item_words", F.explode("seeds").alias("seed")).groupBy("item_key", "item_words", "seed").agg(F.count("*").alias("times"))
    items = saved(items, "benchmark-seeds")
    # the bitmap as 64-bit words: its size does not depend on the benchmark's
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) % 64 as int))").alias("bit")
    cells = items.select(F.shiftright(slot, 6).cast("int").alias("cell"), bit)
    cells = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def doc_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value.view(np.uint64)
        for batch in blocks(batches):
            row, at, value, _ = seeds(batch.column("text"))
            slot = value >> np.uint64(64 - FILTER_BITS)
            hit = np.flatnonzero((bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1))
            yield listed(batch, ["doc_id", "row_key"], hit, row, at, value)

    named = docs.schema["doc_id"].dataType.simpleString()
    hits = docs.select("doc_id", row_key().alias("row_key"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))
    hits = saved(hits.mapInArrow(doc_seeds, f"doc_id {named}, row_key long, {lists}").dropDuplicates(["row_key"]), "document-seeds")
    # a tile of n seeds covers n + 4 words, so fewer shared seeds than a fifth of the wanted words never suffice
    shared_seeds = hits.select("row_key", F.explode(F.array_distinct("seeds")).alias("seed")).join(items, "seed")
    pairs = shared_seeds.groupBy("row_key", "item_key", "item_words").agg(F.sum("times").alias("times"))
    pairs = pairs.filter(SEED_WORDS * F.col("times") >= coverage * F.col("item_words")).drop("times", "item_words")
    sides = hits.withColumnsRenamed({"places": "doc_places", "seeds": "doc_seeds"})
    pairs = pairs.join(whole, "item_key").join(sides, "row_key")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("doc_places", "doc_seeds", "places", "seeds")]
            found = [tiles(*(c[i].values.to_numpy() for c in columns)) for i in range(len(batch))]
            marked, count = np.array(found, np.int64).reshape(-1, 2).T
            share = marked / batch.column("item_words").to_numpy()
            keep = pa.array(np.flatnonzero(share >= coverage))
            out = as_batch(doc_id=batch.column("doc_id"), row_key=batch.column("row_key"), item_id=batch.column("item_id"), coverage=share, tiles=count)
            yield out.take(keep)

    found = pairs.mapInArrow(tile, f"doc_id {named}, row_key long, item_id {kind}, coverage double, tiles long")
    # texts that share an item_id count once, by the one found best
    best = F.max(F.struct("coverage", "tiles")).alias("best")
    return found.groupBy("doc_id", "row_key", "item_id").agg(best).select("doc_id", "row_key", "item_id", "best.coverage", "best.tiles")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """docs without the rows that hold a benchmark item, with all their columns."""
    key = free_name(docs, "row_key")
    found = contaminated(docs, benchmark, coverage).select(F.col("row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(found, key, "left_anti").drop(key)
