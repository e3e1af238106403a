"""Toxicity by maximum-scoring segments over token log-odds.

Labelled documents give every word a log-odds of toxic against clean text, with
an informative Dirichlet prior. A linear scan then finds all maximal segments of
a text whose scores add up, extreme-value statistics say how far each is above
what clean text of that length reaches, and a fitted curve turns the sum into a
probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import PUNCTUATION, as_batch, blocks, chosen_labels, flat, lowered, received, saved, sent, span_hashes, word_bounds

PRIOR_WORDS = 500.0  # weight of the corpus' word shares in the prior
FLOOR = 0.5  # prior count of every word besides
SURE = 3.0  # standard errors that a word's log-odds must be from zero
DRIFT = 0.2  # what a word without a log-odds takes from a segment
LEXICON_WORDS = 1 << 17  # size of the model: the surest words
STEMS = (7, 6, 5, 4)  # beginnings, in bytes, that stand for words without a log-odds of their own
LABELLED_ROWS = 100_000  # labelled documents of each kind that the model learns from


@dataclass
class Lexicon:
    """Hashes of scored words in order, their scores, and the extreme-value parameters."""

    words: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    scale: float = 0.1
    offset: float = 0.0
    slope: float = 1.0

    def of(self, terms: np.ndarray, word: np.ndarray, count: int) -> np.ndarray:
        """Scores of count words from their terms: of a word's terms the last known one counts."""
        out = np.full(count, -DRIFT)
        if len(self.words):
            known = np.zeros(1 << 20, bool)
            known[self.words >> np.uint64(44)] = True
            maybe = np.flatnonzero(known[terms >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.words, terms[maybe]), len(self.words) - 1)
            hit = self.words[at] == terms[maybe]
            out[word[maybe[hit]]] = self.scores[at[hit]]
        return out


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score): no extension and no part of one scores more.

    Ruzzo and Tompa's linear-time scan. Runs between positive scores only count with their sum.
    """
    total = np.cumsum(scores)
    found: list[list] = []  # start, end, sum before, sum at the end, index of the last entry with a smaller sum before
    for at in np.flatnonzero(scores > 0).tolist():
        right = float(total[at])
        start, left = at, right - float(scores[at])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                found.append([start, at + 1, left, right, j])
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, r - l) for a, b, l, r, _ in found]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words' beginnings, shortest first, then of the words; each one's word; and each row's first word."""
    data, bounds = flat(texts)
    starts, ends, first = word_bounds(data, bounds, PUNCTUATION)
    long = [np.flatnonzero(ends - starts > n) for n in reversed(STEMS)]
    word = np.concatenate([*long, np.arange(len(starts))])
    stop = np.concatenate([*(starts[w] + n for w, n in zip(long, reversed(STEMS))), ends])
    # a beginning is another term than the word of the same letters
    hashes = span_hashes(lowered(data), starts[word], stop)
    hashes[:len(word) - len(starts)] ^= np.uint64(0x5851F42D4C957F2D)
    return hashes, word, first


def word_counts(labelled: DataFrame) -> DataFrame:
    """word (hash), toxic and clean: in how many documents of each kind a word or beginning stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes, word, first = _terms(batch.column("text"))
            row = np.repeat(np.arange(len(batch)), np.diff(first))[word]
            toxic = batch.column("toxic").to_numpy()[row]
            order = np.lexsort((row, hashes))
            hashes, row, toxic = hashes[order], row[order], toxic[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])][:len(hashes)]
            hashes, toxic = hashes[new], toxic[new]
            start = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
            bad = np.add.reduceat(toxic, start) if len(start) else start
            yield as_batch(word=hashes[start].view(np.int64), toxic=bad.astype(np.int64), clean=np.diff(np.r_[start, len(hashes)]) - bad)

    counts = labelled.mapInArrow(count, "word long, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_lexicon(counts: DataFrame) -> Lexicon:
    """The surest log-odds, and the rate at which high segment scores get rarer in clean text."""
    counts = saved(counts, "word-counts")
    toxic, clean = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return Lexicon(np.empty(0, np.uint64), np.empty(0))
    prior = F.lit(FLOOR) + (F.col("toxic") + F.col("clean")) * (PRIOR_WORDS / (toxic + clean))

    def odds(count: str, total: float) -> Column:
        own = F.col(count) + prior
        return F.log(own / (total + PRIOR_WORDS - own))

    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    scored = counts.withColumn("score", odds("toxic", toxic) - odds("clean", clean)).withColumn("z", F.abs("score") / error)
    rows = scored.filter(F.col("z") >= SURE).orderBy(F.desc("z"), "word").limit(LEXICON_WORDS).select("word", "score", "clean").toArrow()
    words = rows.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    scores = rows.column("score").to_numpy()[order]
    share = rows.column("clean").to_numpy()[order] / clean
    return Lexicon(words[order], scores, _rate(scores, share))


def _rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(rate * score)) = 1 over clean text's words."""
    share = np.maximum(share, 1e-9)
    rest = max(1 - share.sum(), 0.0)

    def excess(rate: float) -> float:
        return float((share * np.exp(np.minimum(rate * scores, 700))).sum() + rest * math.exp(-rate * DRIFT) - 1)

    low, high = 1e-3, 10.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def evidence(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Per text the summed significance of its segments, and the significant segments in words."""
    terms, word, first = _terms(texts)
    scores = lexicon.of(terms, word, int(first[-1]))
    total, found = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    marked = np.searchsorted(np.flatnonzero(scores > 0), first)
    for row in np.flatnonzero(np.diff(marked)).tolist():
        a, b = first[row], first[row + 1]
        # clean text of n words reaches log(scale * n) / rate by chance
        chance = math.log(1 + lexicon.scale * (b - a))
        for start, end, score in segments(scores[a:b]):
            if lexicon.rate * score > chance:
                total[row] += lexicon.rate * score - chance
                found[row].append((start, end))
    return total, found


def fit_curve(lexicon: Lexicon, labelled: DataFrame) -> None:
    """Fit the probability of toxic by a document's evidence."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield as_batch(toxic=batch.column("toxic"), x=evidence(batch.column("text"), lexicon)[0])

    rows = labelled.mapInArrow(scan, "toxic long, x double").toArrow()
    y, x = rows.column("toxic").to_numpy(), np.log1p(rows.column("x").to_numpy())
    if not len(y):
        return
    features = np.stack([np.ones(len(x)), x], axis=1)
    weights = np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge, so that separable samples converge
        p = 1 / (1 + np.exp(-features @ weights))
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2), features.T @ (y - p) - 0.1 * weights)
        weights += np.clip(step, -5, 5)
    lexicon.offset, lexicon.slope = map(float, weights)


def learn(docs: DataFrame, labels: DataFrame, held_out: Column) -> Lexicon:
    """Fit the model on at most LABELLED_ROWS toxic and as many clean rows of docs where held_out is false.

    labels has doc_id and toxic (0 or 1); rows with a null are ignored, of repeated
    ones a toxic label counts. Without labels of both kinds no word is scored.
    """
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    few = chosen_labels(known, "toxic", dict.fromkeys((0, 1), LABELLED_ROWS), held_out)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(few), "doc_id")
    labelled = saved(labelled.select("toxic", "text"), "labelled-texts")
    lexicon = fit_lexicon(word_counts(labelled))
    fit_curve(lexicon, labelled)
    return lexicon


def probability(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    total, found = evidence(texts, lexicon)
    return 1 / (1 + np.exp(-lexicon.offset - lexicon.slope * np.log1p(total))), found


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (probability of toxic) and passages (word ranges) for every row of docs (doc_id, text).

    Null and empty texts get the score of a text without evidence. Repeated rows
    get equal scores; other columns are ignored.
    """
    shared = sent(docs.sparkSession, lexicon)
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = received(shared)
        for batch in blocks(batches):
            score, found = probability(batch.column("text"), lexicon)
            passages = pa.array([[{"start": a, "end": b} for a, b in row] for row in found], ranges)
            yield as_batch(doc_id=batch.column("doc_id"), score=score, passages=passages)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, f"doc_id {kind}, score double, passages array<struct<start:int,end:int>>")


def remove_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """docs without the rows whose text scores threshold or more, with all their columns; null texts stay."""
    shared = sent(docs.sparkSession, lexicon)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = received(shared)
        for batch in blocks(batches):
            score, _ = probability(batch.column("text"), lexicon)
            yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(keep, docs.schema)
