"""Quality classifier: a convolutional network over the bytes of whole documents, in NumPy.

A document is cut into overlapping chunks. Learned filters slide over each
chunk's bytes and keep their highest response; one more channel says how well
the chunk repeats itself at its best lag. The chunks' channels, as maximum and
mean over the document, give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import as_batch, blocks, chosen_labels, flat, received, saved, sent

FILTERS = 16
WIDTH = 4  # bytes that a filter sees
CHUNK = 128  # filter positions in a chunk
STRIDE = 112
LAGS = range(2, 25)
SAMPLE_ROWS = 3000  # labelled documents of each kind that the network is fitted on
SAMPLE_CHUNKS = 8  # chunks of each of them, evenly spread
STEPS = 600  # batches of 64 documents that the fit takes


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray  # maximum, then mean of each channel, then the constant


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts, zeros behind a text's end, and each text's first chunk (one more entry)."""
    data, bounds = flat(texts)
    length = np.diff(bounds)
    count = np.maximum(-(-(length - CHUNK) // STRIDE) + 1, 1)
    first = np.r_[0, np.cumsum(count)]
    row = np.repeat(np.arange(len(length)), count)
    start = (np.arange(first[-1]) - first[row]) * STRIDE
    place = start[:, None] + np.arange(CHUNK + WIDTH - 1)
    inside = place < length[row][:, None]
    out = np.zeros(place.shape, np.uint8)
    out[inside] = data[(place + bounds[row][:, None])[inside]]
    return out, first


def repeats(chunk: np.ndarray) -> np.ndarray:
    """The greatest share of a chunk's bytes that equal the byte one lag before, over all lags."""
    filled = chunk != 0
    most = np.zeros(len(chunk), np.int64)
    for lag in LAGS:
        np.maximum(most, np.count_nonzero((chunk[:, lag:] == chunk[:, :-lag]) & filled[:, lag:], axis=1), out=most)
    return (most / np.maximum(filled.sum(axis=1), CHUNK // 4)).astype(np.float32)


def train(sample: np.ndarray, used: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Network:
    """Fit by Adam on documents of SAMPLE_CHUNKS chunks each, of which used count; weight is per document."""
    rng = np.random.default_rng(0)
    rows = len(sample)
    repeat = 4 * repeats(sample.reshape(rows * SAMPLE_CHUNKS, -1)).reshape(rows, SAMPLE_CHUNKS)
    live = np.arange(SAMPLE_CHUNKS) < used[:, None]
    net = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 2 * FILTERS + 3).astype(np.float32)]
    mean, square = [np.zeros_like(p) for p in net], [np.zeros_like(p) for p in net]
    step = 0
    for _ in range(-(-STEPS // -(-rows // 64))):
        order = rng.permutation(rows)
        for at in range(0, rows, 64):
            pick = order[at:at + 64]
            own, alive = sample[pick], live[pick]
            filters, bias, out = net
            response = sum(filters[j][own[:, :, j:j + CHUNK]] for j in range(WIDTH)) + bias
            best = response.argmax(axis=2)
            top = np.take_along_axis(response, best[:, :, None, :], axis=2)[:, :, 0, :]
            channels = np.concatenate([np.maximum(top, 0), repeat[pick][:, :, None]], axis=2) * alive[:, :, None]
            peak = channels.argmax(axis=1)
            n = used[pick][:, None]
            features = np.concatenate([channels.max(axis=1), channels.sum(axis=1) / n, np.ones((len(pick), 1))], axis=1)
            p = 1 / (1 + np.exp(-np.clip(features @ out, -30, 30)))
            error = (p - label[pick]) * weight[pick] / len(pick)
            back = np.repeat((error[:, None] * out[None, FILTERS + 1:2 * FILTERS + 1] / n)[:, None, :], SAMPLE_CHUNKS, axis=1)
            d, f = np.indices((len(pick), FILTERS))
            back[d, peak[:, :FILTERS], f] += error[:, None] * out[None, :FILTERS]
            back *= (top > 0) & alive[:, :, None]
            gradient = [np.zeros_like(filters), back.sum(axis=(0, 1)), features.T @ error + 1e-4 * out]
            for j in range(WIDTH):
                seen = np.take_along_axis(own, best.reshape(len(pick), SAMPLE_CHUNKS, -1) + j, axis=2)
                np.add.at(gradient[0][j], (seen, np.broadcast_to(np.arange(FILTERS), seen.shape)), back)
            step += 1
            for i, g in enumerate(gradient):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                net[i] = (net[i] - 0.01 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Network(*net)


class Scorer:
    """Scores texts; two bytes at a time are looked up in tables made from the filters."""

    def __init__(self, net: Network):
        a, b, c, d = net.filters
        self.head = (a[:, None] + b[None, :] + net.bias).reshape(1 << 16, FILTERS)
        self.tail = (c[:, None] + d[None, :]).reshape(1 << 16, FILTERS)
        self.weights = net.weights

    def score(self, texts: pa.Array) -> np.ndarray:
        chunk, first = chunks(texts)
        channels = np.empty((len(chunk), FILTERS + 1), np.float32)
        for at in range(0, len(chunk), 512):
            own = chunk[at:at + 512]
            pair = own[:, :-1].astype(np.int32) << 8 | own[:, 1:]
            response = self.head[pair[:, :CHUNK]]
            response += self.tail[pair[:, 2:CHUNK + 2]]
            channels[at:at + 512, :FILTERS] = np.maximum(response.max(axis=1), 0)
        channels[:, FILTERS] = 4 * repeats(chunk)
        peak = np.maximum.reduceat(channels, first[:-1], axis=0)
        mean = np.add.reduceat(channels, first[:-1], axis=0, dtype=np.float64) / np.diff(first)[:, None]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([peak, mean, np.ones((len(peak), 1))], axis=1) @ self.weights, -30, 30)))


def learn(docs: DataFrame, labels: DataFrame, held_out: Column) -> Network:
    """Fit the network on a bounded sample of the labelled rows of docs where held_out is false.

    labels has doc_id and quality (0 or 1); rows with a null are ignored, of
    repeated ones the lower label counts. Without labels every score is 0.5.
    """
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").cast("long").alias("label"))
    kinds = {r["label"]: r["count"] for r in known.filter(~held_out).groupBy("label").count().collect()}
    few = chosen_labels(known, "label", dict.fromkeys((0, 1), SAMPLE_ROWS), held_out)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(few), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            chunk, first = chunks(batch.column("text"))
            count = np.minimum(np.diff(first), SAMPLE_CHUNKS)
            spread = first[:-1, None] + np.arange(SAMPLE_CHUNKS) * np.diff(first)[:, None] // count[:, None]
            own = chunk[np.minimum(spread, len(chunk) - 1)].reshape(len(batch), -1)
            yield as_batch(label=batch.column("label"), used=count, bytes=pa.array([row.tobytes() for row in own], pa.binary()))

    rows = saved(labelled.select("label", "text").mapInArrow(cut, "label long, used long, bytes binary"), "quality-chunks")
    found = {k: rows.filter(F.col("label") == k).limit(SAMPLE_ROWS).toArrow() for k in kinds}
    kinds = {k: n for k, n in kinds.items() if len(found[k])}
    if not kinds:
        return Network(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS + 3, np.float32))
    found = [found[k] for k in kinds]
    # each kind weighs as much as it does among all labelled rows
    share = [n / sum(kinds.values()) * sum(len(t) for t in found) / len(t) for n, t in zip(kinds.values(), found)]
    weight = np.repeat(share, [len(t) for t in found])
    table = pa.concat_tables(found)
    sample = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8).reshape(len(table), SAMPLE_CHUNKS, -1)
    return train(sample, table.column("used").to_numpy(), table.column("label").to_numpy(), weight)


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id and score (probability of good quality) for every row of docs (doc_id, text).

    Null and empty texts are scored as one empty chunk. Repeated rows get equal
    scores; other columns are ignored.
    """
    shared = sent(docs.sparkSession, net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(received(shared))
        for batch in blocks(batches, limit=1 << 20):
            yield as_batch(doc_id=batch.column("doc_id"), score=scorer.score(batch.column("text")))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
