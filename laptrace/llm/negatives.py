"""Hard negatives for contrastive training by a secondary sort of pair scores.

Anchors meet all vectors in blocks. The pairs that can matter go through one shuffle
that sorts them by anchor and falling score. An iterator reads each anchor's pairs in
this order, opens a window at every positive and hands out the negatives that follow,
so no anchor's pairs are ever held together.

Which pairs can matter follows from the positives: a first scan finds each anchor's
best ones, a second takes from every block the first negatives of each of their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.text import as_batch, saved

STRIPES = 16  # parts of the vectors, at least
STRIPE_NUMBERS = 1 << 23  # components that a task holds (64 MB)
PAIRS = 1 << 21  # pairs scored at a time
EXACT = 1 << 53  # whole numbers up to here are exact as floating-point numbers


def labelled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector (floor(scale * x) of each component) of the usable rows of a table with embedding.

    Rows without vec_id or label and vectors that are null or hold null or non-finite
    components are left out. Of rows with the same vec_id the least (label, vector) counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row")
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(row).select("vec_id", "row.label", "row.vector")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of integer vectors, exact while they fit 64 bits."""
    most = [float(np.abs(x).max(initial=0)) for x in (a, b)]
    if most[0] * most[1] * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_rows(score: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row of each anchor's k greatest fitting scores; of equal ones the first rows."""
    anchor, row = np.nonzero(fits)
    order = np.lexsort((row, -score[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    kept = np.arange(len(anchor)) - np.searchsorted(anchor, anchor) < k
    return anchor[kept], row[kept]


def near_best(score: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """fits without most scores that k greater ones of their anchor precede."""
    if score.shape[1] <= 4 * k:
        return fits
    least = np.where(fits, score, np.iinfo(np.int64).min)
    return fits & (score >= np.partition(least, -k, axis=1)[:, [-k]])


def met(anchors: DataFrame, vectors: DataFrame, stripes: int, width: int, k: int, share: int) -> DataFrame:
    """anchor_id, vec_id, score and negative of the pairs that each stripe of the vectors offers.

    anchors have vec_id, label, vector and windows, the scores of their positives. Where
    these are null the k best rows of the same label are offered, else for every window
    the k best of other labels from share percent of its score up to it.
    """
    stripe = F.pmod(F.xxhash64("vec_id"), F.lit(stripes)).cast("int")
    held = vectors.select(stripe.alias("stripe"), F.lit(0).alias("role"), "vec_id", "label", "vector", F.lit(None).cast("array<long>").alias("windows"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"), F.lit(1).alias("role"), "vec_id", "label", "vector", "windows")

    def offered(rows: tuple, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, own = rows
        score = scores(matrix(batch.column("vector"), width), own)
        anchor_ids, same = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()[:, None] == labels
        windows = batch.column("windows")
        if windows.null_count:
            found = [first_rows(score, near_best(score, same & (anchor_ids[:, None] != ids), k), k)]
        else:
            sizes, found = windows.value_lengths().to_numpy(), []
            for i in range(sizes.max(initial=0)):
                top = np.full(len(sizes), -1, np.int64)
                top[sizes > i] = windows.flatten().to_numpy()[(np.cumsum(sizes) - sizes + i)[sizes > i]]
                low = -(-share * top // 100)
                fits = ~same & (score <= top[:, None]) & (score >= low[:, None]) & (top >= 0)[:, None]
                found.append(first_rows(score, near_best(score, fits, k), k))
        pair = np.unique(np.concatenate([a * len(ids) + r for a, r in found])) if found else np.empty(0, np.int64)
        anchor, row = pair // max(len(ids), 1), pair % max(len(ids), 1)
        yield as_batch(anchor_id=anchor_ids[anchor], vec_id=ids[row], score=score[anchor, row], negative=~same[anchor, row])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, parts, rows = None, [], None
        for batch in batches:
            place = batch.column("stripe").to_numpy().astype(np.int64) * 2 + batch.column("role").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(place)) + 1, len(place)].tolist() if len(place) else [0]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if place[a] // 2 != own:
                    own, parts, rows = place[a] // 2, [], None
                if place[a] % 2 == 0:
                    parts.append((part.column("vec_id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("vector"), width)))
                elif parts or rows:
                    if parts:
                        ids, labels, vectors = (np.concatenate(x) for x in zip(*parts))
                        order, parts = np.argsort(ids), []
                        rows = ids[order], labels[order], vectors[order]
                    step = max(1, PAIRS // len(rows[0]))
                    for at in range(0, len(part), step):
                        yield from offered(rows, part.slice(at, step))

    dealt = held.union(asked).repartition(stripes, "stripe").sortWithinPartitions("stripe", "role")
    return dealt.mapInArrow(scan, "anchor_id long, vec_id long, score long, negative boolean")


def windows_of(batches: Iterator[pa.RecordBatch], k: int, share: int) -> Iterator[pa.RecordBatch]:
    """Read pairs by anchor and falling score: positives open windows, negatives go to all that are open and not full."""
    anchor, open_ = None, []
    for batch in batches:
        out = []
        for own, vec_id, score, negative in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "vec_id", "score", "negative"))):
            if own != anchor:
                anchor, open_ = own, []
            if not negative:
                open_.append([vec_id, score, 0])
                continue
            open_ = [w for w in open_ if w[2] < k and share * w[1] <= 100 * score]
            for window in open_:
                window[2] += 1
                out.append((anchor, window[0], window[2], vec_id, window[1], score))
        columns = zip(("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"), zip(*out) if out else [()] * 6)
        yield as_batch(**{c: pa.array(v, pa.int32() if c == "rank" else pa.int64()) for c, v in columns})


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 5, share: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    vectors has distinct vec_id, label and integer vectors; is_anchor is a condition on
    vec_id. An anchor's positives are its best other rows of the same label by inner
    product. For each of them the k best rows of other labels follow whose score is at
    most the positive's and at least share percent of it. Of equal scores smaller ids come first.
    An anchor without other rows of its label, or a positive without such negatives, has no rows.
    """
    vectors = saved(vectors, "vectors")
    width, count = vectors.agg(F.max(F.size("vector")), F.count("*")).first()
    width = width or 0
    stripes = max(STRIPES, -(-count * width // STRIPE_NUMBERS))
    anchors = vectors.filter(is_anchor)
    unknown = anchors.withColumn("windows", F.lit(None).cast("array<long>"))
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = saved(met(unknown, vectors, stripes, width, positives, share).withColumn("place", place).filter(F.col("place") <= positives).drop("place"), "positives")
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("windows"))  # at most positives scores
    offers = met(anchors.join(windows, "vec_id"), vectors, stripes, width, k, share)
    # the secondary sort: at equal scores positives come first, as their windows include their own score
    pairs = best.union(offers).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return pairs.mapInArrow(lambda batches: windows_of(batches, k, share), result)
