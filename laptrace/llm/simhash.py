"""SimHash near-duplicates: fingerprints of word shingles, compared exactly tile by tile.

A fingerprint is cut into four parts of 16 bits. Two fingerprints differ in at
least as many bits as the population counts of their parts do, so fingerprints
are kept in tiles by those four counts, and only tiles whose counts lie within
the radius are compared, with exclusive-or and bit counts on whole blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.groups import connected_components
from laptrace.llm.text import ASCII_LOWER, SPACES, as_batch, blocks, flat, free_name, row_key, saved, word_bounds

SEED = 42
SIDE = 17  # a part's population count is 0 to 16
TILE_ROWS = 4096


def fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """The SimHash of every text's shingles of so many lower-case words (fewer words: all of them; none: 0)."""
    data, bounds = flat(texts)
    starts, ends, first = word_bounds(data, bounds)
    out = np.zeros(len(bounds) - 1, np.uint64)
    if not len(starts):
        return out
    # words with one space behind each, so that a shingle is one slice of the buffer
    line = ASCII_LOWER[data]
    keep = ~SPACES[data]
    parted = ends[ends < len(data)]
    parted = parted[SPACES[data[parted]]]
    line[parted] = 0x20
    keep[parted] = True
    place = np.cumsum(keep, dtype=np.int64) - 1
    starts, ends = place[starts], place[ends - 1] + 1
    line = line[keep].tobytes()
    count = np.diff(first)
    filled = np.flatnonzero(count)
    shingles = np.maximum(count[filled] - words + 1, 1)
    begin = np.cumsum(shingles) - shingles
    head = np.repeat(first[filled] - begin, shingles) + np.arange(shingles.sum())
    tail = np.minimum(head + words, np.repeat(first[filled + 1], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[head].tolist(), ends[tail].tolist())), np.uint64, len(head))
    for row, a, n in zip(filled.tolist(), begin.tolist(), shingles.tolist()):
        votes = np.zeros(64, np.int64)
        for at in range(a, a + n, 1 << 16):
            votes += np.unpackbits(hashes[at:min(at + (1 << 16), a + n)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0]
    return out


def fingerprint_texts(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, row_key (a hash of id and text) and fingerprint (the 64 bits as a signed long) of every row of docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = fingerprints(batch.column("text"), words)
            yield as_batch(doc_id=batch.column("doc_id"), row_key=batch.column("row_key"), fingerprint=found.view(np.int64))

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {kind}, row_key long, fingerprint long")


def _links(own: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A link from every fingerprint with a partner to a representative that it reaches within the block."""
    near = np.bitwise_count(own[:, None] ^ others[None, :]) <= radius
    a, b = np.nonzero(near & (own[:, None] != others[None, :]))
    if not len(a):
        return own[:0], own[:0]
    nodes, at = np.unique(np.concatenate([own[a], others[b]]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within the radius, possibly over others.

    prints has one row per distinct fingerprint. Tiles are split into blocks of
    TILE_ROWS fingerprints; each block meets its own tile and the neighbouring
    tiles that come before it. Only the tile counts, 83,521 at most, reach the driver.
    """
    value = F.col("fingerprint")
    parts = [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF)).cast("int") for i in range(4)]
    tile = sum(p * SIDE**i for i, p in enumerate(parts))
    placed = prints.select("fingerprint", F.array(*parts).alias("parts"), tile.alias("tile"))
    sizes = {r["tile"]: r["count"] for r in placed.groupBy("tile").count().toLocalIterator()}
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    steps = [(s, sum(x * SIDE**i for i, x in enumerate(s))) for s in steps]
    steps = sorted((d, s) for s, d in steps if d >= 0)
    split = {t: -(-n // TILE_ROWS) for t, n in sizes.items()}
    counts = np.zeros(SIDE**4, np.int32)
    counts[list(split)] = list(split.values())
    session = prints.sparkSession
    shared = session.sparkContext.broadcast(counts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for whole in batches:
            for at in range(0, len(whole), 20_000):
                batch = whole.slice(at, 20_000)
                prints = batch.column("fingerprint").to_numpy()
                tiles = batch.column("tile").to_numpy()
                parts = np.stack([tiles // SIDE**i % SIDE for i in range(4)])
                spread = (prints.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
                mine = (spread % counts[tiles].astype(np.uint64)).astype(np.int64)
                homes, rows = [], []
                for d, s in steps:
                    inside = np.all([(p + x >= 0) & (p + x < SIDE) for p, x in zip(parts, s)], axis=0)
                    who = np.flatnonzero(inside)
                    blocks = counts[tiles[who] + d]
                    who, blocks = np.repeat(who, blocks), np.repeat(blocks, blocks)
                    if not len(who):
                        continue
                    new = np.r_[True, who[1:] != who[:-1]]
                    block = np.arange(len(who)) - np.maximum.accumulate(np.where(new, np.arange(len(who)), 0))
                    if d == 0:  # within a tile, a block meets itself and those after it
                        keep = block <= mine[who]
                        who, block = who[keep], block[keep]
                    homes.append((tiles[who].astype(np.int64) + d) << 32 | block)
                    rows.append(who)
                homes, rows = np.concatenate(homes), np.concatenate(rows)
                own = homes == ((tiles[rows].astype(np.int64) << 32) | mine[rows])
                for i in range(0, len(homes), 200_000):
                    yield as_batch(home=homes[i:i + 200_000], guest=~own[i:i + 200_000], fingerprint=prints[rows[i:i + 200_000]])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, own = None, []
        for batch in batches:
            homes = batch.column("home").to_numpy()
            guests = batch.column("guest").to_numpy(zero_copy_only=False)
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.r_[True, homes[1:] != homes[:-1]])
            found = []
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(homes)]):
                if homes[a] != home:
                    home, own = int(homes[a]), []
                mid = a + int(np.count_nonzero(~guests[a:b]))
                if mid > a:
                    own.append(values[a:mid].copy())
                block = np.concatenate(own) if own else values[:0]
                for others in (values[a:mid], values[mid:b]):
                    for i in range(0, len(others), 512):
                        found.append(_links(block, others[i:i + 512], radius))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found)) if found else (values[:0].view(np.int64),) * 2
            yield as_batch(a=a, b=b)

    dealt = placed.select("fingerprint", "tile").mapInArrow(deal, "home long, guest boolean, fingerprint long")
    dealt = dealt.repartition("home").sortWithinPartitions("home", "guest")
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def grouped(docs: DataFrame, words: int, radius: int) -> DataFrame:
    """doc_id, row_key, fingerprint and component of every row; a component is named by its first row (id, key)."""
    rows = saved(fingerprint_texts(docs, words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first")
    prints = saved(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    groups = connected_components(saved(near_links(prints, radius), "fingerprint-links"))
    named = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component")), "root").select("fingerprint", "component")
    return rows.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of docs (doc_id, text) with its fingerprint and group.

    Fingerprints link at radius or fewer differing bits; component_id is the
    smallest doc_id reachable over links. Null and empty texts have fingerprint 0
    and link like others. Repeated rows stay, rows without doc_id get a group too
    (null only if none of its members has an id). Other columns are ignored.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped(docs, words, radius).select("doc_id", digits, F.col("component.doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 3, radius: int = 3) -> DataFrame:
    """docs without near-duplicates: of each group the row with the smallest doc_id stays, with all its columns.

    Of fully repeated rows one stays. A group whose rows have no doc_id keeps one of them.
    """
    key = free_name(docs, "row_key")
    first = grouped(docs, words, radius).select(F.col("component.row_key").alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(first, key, "left_semi").dropDuplicates([key]).drop(key)
