"""Language-model scores of whole documents, with word counts of the whole corpus beside them.

A small causal self-attention model over subword ids is trained in NumPy. It
predicts a class of ids from a window of those before, in two steps (a cluster,
then a class of the cluster); within its class an id has its share of all
training text. Windows overlap, and each token is scored once, with at least
STRIDE tokens before it where the text has them. The weights start from a sample
of windows; then the tasks learn from all of them, and their weights are averaged
a few times on the way.

One pass cuts all texts into words and keeps them as numbers. Word counts are
summed by the cluster and come back only to the groups of documents that use the
words, so neither a task nor the driver holds the corpus' vocabulary. A group
numbers its words: only those numbers travel with the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.subwords import SPACE, PieceModel
from laptrace.llm.text import ASCII_LOWER, KnownIds, as_batch, blocks, distinct, flat, ragged, received, saved, sent, span_hashes, word_bounds

GROUP_BLOCKS = 12  # blocks of text whose words ask for counts together
STRIDE = 8
WINDOW = 2 * STRIDE
CLUSTER = 32  # classes in a cluster, and clusters
CLASSES, SINGLES = CLUSTER**2, CLUSTER**2 - 64  # classes of ids, and how many of them have one id
WIDTH, HIDDEN = 24, 64
SAMPLE_WINDOWS = 120_000  # windows that the attention weights start from, before they learn from all
BLOCK_WINDOWS = 4_000  # of them from one block at most
EPOCHS = 4
STEP_WINDOWS = 256  # windows of one gradient step
ROUNDS = 4  # how often the weights of all tasks are averaged on one pass over all windows
RATE = 0.002  # step size in the first of these rounds; it falls from round to round
PARTS = 16  # parts of the weights that are summed apart
SCORED_WINDOWS = 512  # scored together
DOCS = "doc_ids array<{kind}>, held_out binary, words binary, codes binary, places binary, pieces binary, lengths binary"


#: small row groups and pages: whoever reads the blocks holds few of them at once. Their numbers are compressed already
BLOCK_FILES = {"compression": "none", "parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


def _number(column: pa.Array, row: int, kind) -> np.ndarray:
    return np.frombuffer(column[row].as_buffer(), kind)


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 up, compressed, in the narrowest type that holds them; its width and their count stand before them.

    All lowest bytes come first, then all second ones: higher bytes are alike and take little room.
    """
    narrow = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = narrow.view(np.uint8).reshape(-1, narrow.itemsize).T
    return np.array([narrow.itemsize, len(narrow)], "<i8").tobytes() + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Buffer, kind) -> np.ndarray:
    """The numbers that packed() took."""
    width, count = np.frombuffer(data, "<i8", 2).tolist()
    planes = np.frombuffer(pa.decompress(data.slice(16), width * count, "zstd"), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(f"u{width}").astype(kind)


@dataclass
class Words:
    """A block of documents as numbers: each word's code, and by code its place among the group's words and its subword ids."""

    held_out: np.ndarray
    words: np.ndarray  # per document
    codes: np.ndarray
    places: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray  # subword ids by code

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> Words:
        kinds = {"held_out": bool, "words": np.int64, "codes": np.int32, "places": np.int32, "pieces": np.int32, "lengths": np.int64}
        return cls(**{name: unpacked(batch.column(name)[row].as_buffer(), kind) for name, kind in kinds.items()})

    def tokens(self, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of all documents, each with an end id, and where each document begins."""
        length = self.lengths[self.codes]
        ids = self.pieces[ragged((np.cumsum(self.lengths) - self.lengths)[self.codes], length)]
        ends = np.r_[0, np.cumsum(length)][np.cumsum(self.words)]
        return np.insert(ids, ends, end_id), np.r_[0, ends + np.arange(1, len(ends) + 1)]

    def in_training(self) -> np.ndarray:
        """How often each code stands in documents that are not held out."""
        return np.bincount(self.codes[np.repeat(~self.held_out, self.words)], minlength=len(self.places))


@dataclass
class Model:
    """Attention weights, the class of every id and the log share of an id within its class."""

    weights: list[np.ndarray]
    classes: np.ndarray
    inside: np.ndarray
    end_id: int

    def score(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log10 probability of every document."""
        classes, (row, start) = self.classes[ids], places(bounds)
        each = np.zeros(len(row))
        for at in range(0, len(row), SCORED_WINDOWS):
            own = slice(at, at + SCORED_WINDOWS)
            context, target = windows(classes, bounds, row[own], start[own])
            seen, chance = self.chances(context, target.reshape(-1))
            each[own] = np.bincount(seen // STRIDE, chance, minlength=len(context))
        total = np.add.reduceat(self.inside[ids], bounds[:-1]) + np.bincount(row, each, minlength=len(bounds) - 1)
        return total / math.log(10)

    @cached_property
    def tables(self) -> list[np.ndarray]:
        """What forward computes from a class or a place alone, for every class and place."""
        embed, place, query, key, value, first, first_bias = self.weights[:7]
        query, value = query / np.float32(math.sqrt(WIDTH)), value @ first[WIDTH:]
        own, own_bias = first[:WIDTH], place[STRIDE:] @ first[:WIDTH] + first_bias
        return [embed @ query, place[STRIDE:] @ query, embed @ key, (place @ key).T.copy(), embed @ value, place @ value, embed @ own, own_bias]

    def chances(self, context: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of the targets that exist, by cluster, and the log probability of each: forward and log_chances by table."""
        query, query_place, key, key_place, value, value_place, own, own_place = self.tables
        outer, outer_bias, inner, inner_bias = self.weights[7:]
        late = context[:, STRIDE:]
        q = query.take(late, axis=0)
        q += query_place
        a = q @ key.take(context, axis=0).transpose(0, 2, 1)
        a += _times(q, key_place)
        a /= _powers(_less_peaks(a, _MASK).reshape(-1, WINDOW)).reshape(-1, STRIDE, 1)
        hidden = a @ value.take(context, axis=0)
        hidden += _times(a, value_place)
        hidden += own.take(late, axis=0)
        hidden += own_place
        seen = by_cluster(target)
        cluster, member = target[seen] // CLUSTER, target[seen] % CLUSTER
        hidden = hidden.reshape(-1, HIDDEN).take(seen, axis=0)
        np.maximum(hidden, 0, out=hidden)
        top, low = hidden @ outer, np.empty((len(seen), CLUSTER), np.float32)
        top += outer_bias
        cuts = np.searchsorted(cluster, np.arange(CLUSTER + 1)).tolist()
        for c, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            np.matmul(hidden[begin:end], inner[c], out=low[begin:end])
            low[begin:end] += inner_bias[c]
        total, each = np.zeros(len(seen)), np.arange(len(seen))
        for p, chosen in ((top, cluster), (low, member)):
            total += _less_peaks(p)[each, chosen]
            total -= np.log(_powers(p))
        return seen, total


def places(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document and the first token, within it, of every STRIDE tokens."""
    count = -(-np.diff(bounds) // STRIDE)
    row = np.repeat(np.arange(len(count)), count)
    return row, (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE


def windows(classes: np.ndarray, bounds: np.ndarray, row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For STRIDE tokens each: the WINDOW classes before and among them, and themselves (-1 behind the end)."""
    begin, length = bounds[row][:, None], np.diff(bounds)[row][:, None]
    place = start[:, None] + np.arange(-STRIDE, STRIDE)
    # one more token than the context has: the last is only predicted
    own = classes[np.clip(begin + np.concatenate([place[:, :1] - 1, place], axis=1), 0, len(classes) - 1)]
    context = np.where((place > 0) & (place <= length), own[:, :-1], CLASSES)
    return context, np.where(place[:, STRIDE:] < length, own[:, STRIDE + 1:], -1)


def by_cluster(target: np.ndarray) -> np.ndarray:
    """Where the targets stand, by cluster; the places behind a text's end (-1) are left out."""
    return np.argsort((target // CLUSTER).astype(np.int16), kind="stable")[np.count_nonzero(target < 0):]


_MASK = np.where(np.arange(WINDOW)[None, :] <= np.arange(STRIDE, WINDOW)[:, None], 0, -1e9).astype(np.float32)


def _less_peaks(x: np.ndarray, mask: np.ndarray | None = None) -> np.ndarray:
    """x, masked, less each row's maximum where a power could leave the range of its type; shares stay the same."""
    peaks = x.size and (x.max() > 60 or x.min() < -60)
    if mask is not None:
        x += mask
    if peaks:
        x -= x.max(axis=-1, keepdims=True)
    return x


def _powers(x: np.ndarray) -> np.ndarray:
    """Turn x into exp(x); the sum of each row."""
    np.exp(x, out=x)
    return x @ np.ones(x.shape[1], x.dtype)


def _times(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """x @ matrix as one product over all windows."""
    return (x.reshape(-1, x.shape[-1]) @ matrix).reshape(*x.shape[:-1], -1)


def _across(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sum over all rows of each left column times each right one."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def _total(x: np.ndarray) -> np.ndarray:
    """The sum of all rows, as a product: faster than sum()."""
    return np.ones(len(x), x.dtype) @ x


def forward(weights: list[np.ndarray], context: np.ndarray) -> tuple[np.ndarray, ...]:
    """Masked attention from the last STRIDE places of each window to all before, down to the hidden layer; keys and values stand side by side."""
    embed, place, query, key, value, first, first_bias = weights[:7]
    x = embed.take(context, axis=0)
    x += place
    late = np.ascontiguousarray(x[:, STRIDE:])
    q, kv = _times(late, query / np.float32(math.sqrt(WIDTH))), _times(x, np.hstack([key, value]))
    a = _less_peaks(q @ kv[:, :, :WIDTH].transpose(0, 2, 1), _MASK)
    a /= _powers(a.reshape(-1, WINDOW)).reshape(-1, STRIDE, 1)
    z = np.concatenate([late, a @ kv[:, :, WIDTH:]], axis=2)
    hidden = z.reshape(-1, 2 * WIDTH) @ first
    hidden += first_bias
    return x, late, q, kv, a, z, np.maximum(hidden, 0, out=hidden)


def log_chances(weights: list[np.ndarray], hidden: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
    """For targets in order of cluster: their log probability; the shares of clusters and of classes within the target's; each cluster's rows."""
    outer, outer_bias, inner, inner_bias = weights[7:]
    cluster, member, each = target // CLUSTER, target % CLUSTER, np.arange(len(target))
    cuts = np.searchsorted(cluster, np.arange(CLUSTER + 1)).tolist()
    rows = [slice(*ends) for ends in zip(cuts, cuts[1:])]
    shares = [hidden @ outer, np.empty((len(target), CLUSTER), np.float32)]
    shares[0] += outer_bias
    for c, own in enumerate(rows):
        np.matmul(hidden[own], inner[c], out=shares[1][own])
    shares[1] += inner_bias.take(cluster, axis=0)
    total = np.zeros(len(target))
    for p, chosen in zip(shares, (cluster, member)):
        _less_peaks(p)
        total += p[each, chosen]
        mass = _powers(p)
        total -= np.log(mass)
        p /= mass[:, None]
    return total, *shares, rows


def gradients(weights: list[np.ndarray], context: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss of the targets and its gradient by every weight."""
    _, _, query, key, value, first, _, outer, _, inner, _ = weights
    x, late, q, kv, a, z, h = forward(weights, context)
    seen = by_cluster(target.reshape(-1))
    own, hidden = target.reshape(-1).take(seen), h.take(seen, axis=0)
    chance, top, low, rows = log_chances(weights, hidden, own)
    each, scale = np.arange(len(own)), np.float32(1 / max(len(own), 1))
    top[each, own // CLUSTER] -= 1
    low[each, own % CLUSTER] -= 1
    top *= scale
    low *= scale
    back, part = top @ outer.T, np.empty_like(hidden)
    d_inner, d_inner_bias = np.empty_like(inner), np.empty((CLUSTER, CLUSTER), np.float32)
    for c, r in enumerate(rows):
        np.matmul(low[r], inner[c].T, out=part[r])
        np.matmul(hidden[r].T, low[r], out=d_inner[c])
        d_inner_bias[c] = _total(low[r])
    back += part
    back *= hidden > 0
    dh = np.zeros_like(h)
    dh[seen] = back
    dz = (dh @ first.T).reshape(z.shape)
    dm = dz[:, :, WIDTH:]
    ds = dm @ kv[:, :, WIDTH:].transpose(0, 2, 1)
    ds -= np.einsum("wij,wij->wi", a, ds)[:, :, None]
    ds *= a
    dq, dkv = ds @ kv[:, :, :WIDTH], np.empty_like(kv)
    np.matmul(ds.transpose(0, 2, 1), q, out=dkv[:, :, :WIDTH])
    np.matmul(a.transpose(0, 2, 1), dm, out=dkv[:, :, WIDTH:])
    dq /= np.float32(math.sqrt(WIDTH))
    dx = _times(dkv, np.hstack([key, value]).T)
    dx[:, STRIDE:] += _times(dq, query.T)
    dx[:, STRIDE:] += dz[:, :, :WIDTH]
    cells = (context.reshape(-1, 1) * WIDTH + np.arange(WIDTH)).reshape(-1)
    de = np.bincount(cells, dx.reshape(-1), minlength=(CLASSES + 1) * WIDTH).reshape(-1, WIDTH).astype(np.float32)
    d_key, d_value = np.hsplit(_across(x, dkv), 2)
    return -float(chance.mean()), [de, dx.sum(axis=0), _across(late, dq), d_key, d_value, _across(z, dh), _total(dh), hidden.T @ top, _total(top), d_inner, d_inner_bias]


class Adam:
    """Gradient steps with momentum, scaled by each weight's usual gradient."""

    def __init__(self, weights: list[np.ndarray]) -> None:
        size = sum(w.size for w in weights)
        self.mean, self.square, self.count = np.zeros(size, np.float32), np.zeros(size, np.float32), 0

    def step(self, weights: list[np.ndarray], context: np.ndarray, target: np.ndarray, rate: float) -> list[np.ndarray]:
        """The weights after one step on these windows."""
        self.count += 1
        g = np.concatenate([g.reshape(-1) for g in gradients(weights, context, target)[1]])
        self.mean *= np.float32(0.9)
        self.mean += np.float32(0.1) * g
        g *= g
        g *= np.float32(0.01)
        self.square *= np.float32(0.99)
        self.square += g
        np.sqrt(self.square, out=g)
        g *= np.float32(1 / math.sqrt(1 - 0.99**self.count))
        g += np.float32(1e-8)
        np.divide(self.mean, g, out=g)
        g *= np.float32(-rate / (1 - 0.9**self.count))
        ends = np.cumsum([w.size for w in weights])
        return [w + change.reshape(w.shape) for w, change in zip(weights, np.split(g, ends[:-1]))]


def train(context: np.ndarray, target: np.ndarray, share: np.ndarray) -> list[np.ndarray]:
    """Fit the weights by Adam; they start from the classes' shares."""
    rng = np.random.default_rng(0)
    shapes = [(CLASSES + 1, WIDTH), (WINDOW, WIDTH), *[(WIDTH, WIDTH)] * 3, (2 * WIDTH, HIDDEN), (HIDDEN,)]
    weights = [rng.normal(0, 0.5 if i == 0 else 0.2, s).astype(np.float32) for i, s in enumerate(shapes)]
    share = share.reshape(CLUSTER, CLUSTER)
    weights += [rng.normal(0, 0.1, (HIDDEN, CLUSTER)).astype(np.float32), np.log(share.sum(axis=1)).astype(np.float32)]
    weights += [rng.normal(0, 0.1, (CLUSTER, HIDDEN, CLUSTER)).astype(np.float32), np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)]
    adam, steps = Adam(weights), EPOCHS * -(-len(context) // STEP_WINDOWS)
    for _ in range(EPOCHS):
        order = rng.permutation(len(context))
        for at in range(0, len(order), STEP_WINDOWS):
            own = order[at:at + STEP_WINDOWS]
            weights = adam.step(weights, context[own], target[own], 0.01 * (1 - 0.9 * (adam.count + 1) / steps))
    return weights


def id_classes(counts: np.ndarray, begins: np.ndarray, end_id: int) -> np.ndarray:
    """The class of every id: frequent ones alone, the others in bands of equal weight, word beginnings apart."""
    order = np.argsort(-counts, kind="stable")
    order = np.r_[end_id, order[order != end_id]]
    classes = np.zeros(len(counts), np.int64)
    classes[order[:SINGLES]] = np.arange(SINGLES)
    rest, bands = order[SINGLES:], (CLASSES - SINGLES) // 2
    for part, base in ((rest[begins[rest]], SINGLES), (rest[~begins[rest]], SINGLES + bands)):
        weight = np.cumsum(counts[part] + 0.5)
        classes[part] = base + np.minimum(weight / (weight[-1] if len(weight) else 1) * bands, bands - 1).astype(np.int64)
    return classes


def clustered(context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A new number for every class, so that classes which follow alike ones share a cluster."""
    before, after = context[:, STRIDE:].reshape(-1), target.reshape(-1)
    seen = (after >= 0) & (before < CLASSES)
    pairs = np.bincount(after[seen] * CLASSES + before[seen], minlength=CLASSES**2).reshape(CLASSES, CLASSES)
    profile = np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1))
    groups = [np.arange(CLASSES)]
    while len(groups) < CLUSTER:  # halve each group along its direction of most difference
        halves = []
        for group in groups:
            own = profile[group] - profile[group].mean(axis=0)
            axis = np.ones(CLASSES)
            for _ in range(20):
                axis = own.T @ (own @ axis)
                axis /= np.linalg.norm(axis) + 1e-12
            halves += np.split(group[np.argsort(own @ axis, kind="stable")], 2)
        groups = halves
    new = np.empty(CLASSES, np.int64)
    new[np.concatenate(groups)] = np.arange(CLASSES)
    return new


def split_words(docs: DataFrame, held_out: Column, pieces) -> DataFrame:
    """All texts as blocks of numbers (see Words), and the words that each group of blocks asks counts for."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        model, known, part, group, size = PieceModel(pieces.value), KnownIds(), TaskContext.get().partitionId(), 0, 0
        none, asked, counts = np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)

        def ask() -> pa.RecordBatch:
            return row(None, [none] * 3 + [asked, none, counts])

        def row(ids: pa.Array | None, values: Iterable[np.ndarray]) -> pa.RecordBatch:
            ids = pa.array([None if ids is None else ids.to_pylist()], pa.list_(names))
            own = dict(zip(("held_out", "words", "codes", "places", "pieces", "lengths"), (pa.array([packed(v)], pa.binary()) for v in values)))
            return as_batch(group=np.array([part << 32 | group]), doc_ids=ids, **own)

        for batch in blocks(batches):
            names = batch.schema.field("doc_id").type
            data, bounds = flat(batch.column("text"))
            data = ASCII_LOWER[data]
            starts, ends, word = word_bounds(data, bounds)
            hashes = span_hashes(data, starts, ends)
            first, codes = distinct(hashes)

            def encode(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                size = (ends - starts)[first[new]]
                text = data[ragged(starts[first[new]], size)]
                letters = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
                size = np.add.reduceat((text & 0xC0) != 0x80, np.cumsum(size) - size, dtype=np.int64)
                spaced = np.full(len(letters) + len(new), SPACE, np.uint32)
                spaced[ragged(np.cumsum(size + 1) - size, size)] = letters
                return model.encode_chunks(spaced, np.repeat(np.arange(len(new)), size + 1), len(new))

            ids, lengths = known.look_up(hashes[first], encode)
            held = batch.column("held_out").to_numpy(zero_copy_only=False)
            both = np.concatenate([asked, hashes[first]])
            words, places = distinct(both)  # the group's earlier words keep their places
            own = Words(held, np.diff(word), codes.astype(np.int32), places[len(asked):], ids.astype(np.int32), lengths.astype(np.int64))
            yield row(batch.column("doc_id"), vars(own).values())
            asked, counts, size = both[words], np.append(counts, np.zeros(len(words) - len(asked), np.int64)), size + 1
            counts[own.places] += own.in_training()
            if size == GROUP_BLOCKS:
                yield ask()
                group, size, asked, counts = group + 1, 0, asked[:0], counts[:0]
        if size:
            yield ask()

    texts = docs.select("doc_id", held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    return saved(texts.mapInArrow(run, "group long, " + DOCS.format(kind=kind)), "words", **BLOCK_FILES)


def fitted(context: np.ndarray, target: np.ndarray, mass: np.ndarray, classes: np.ndarray, inside: np.ndarray, end_id: int) -> Model:
    """The model of sampled windows, with its classes in clusters."""
    new = np.r_[clustered(context, target), CLASSES]
    share = np.empty(CLASSES)
    share[new[:-1]] = mass / mass.sum()
    weights = train(new[context], np.where(target >= 0, new[target], -1), share)
    return Model(weights, new[classes], inside, end_id)


def learned(rows: DataFrame, model: Model, turn: int) -> Model:
    """The model after one round: each task goes on from its weights through a share of its own training windows.

    The new weights are the mean of all tasks' weights, by their numbers of windows.
    The shares of all ROUNDS turns hold every window once.
    """
    shared, rate = sent(rows.sparkSession, model), RATE * (1 - turn / ROUNDS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm, seen = received(shared), 0
        weights, adam = lm.weights, Adam(lm.weights)
        for batch in batches:
            for i in range(len(batch)):
                own = Words.read(batch, i)
                ids, bounds = own.tokens(lm.end_id)
                classes, (row, start) = lm.classes[ids], places(bounds)
                share = np.random.default_rng(len(ids)).permutation(np.flatnonzero(~own.held_out[row]))[turn::ROUNDS]
                for pick in np.array_split(share, -(-len(share) // STEP_WINDOWS)) if len(share) else []:
                    weights = adam.step(weights, *windows(classes, bounds, row[pick], start[pick]), rate)
                seen += len(share)
        if seen:
            parts = np.array_split(np.concatenate([w.reshape(-1) for w in weights]), PARTS)
            yield as_batch(part=np.arange(PARTS), windows=np.full(PARTS, seen), weights=pa.array([p.tobytes() for p in parts], pa.binary()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for i, (part, seen) in enumerate(zip(batch.column("part").to_pylist(), batch.column("windows").to_pylist())):
                before, total = sums.get(part, (0, 0.0))
                sums[part] = before + seen, total + _number(batch.column("weights"), i, np.float32).astype(np.float64) * seen
        for part, (seen, total) in sums.items():
            yield as_batch(part=[part], windows=[seen], weights=pa.array([total.tobytes()], pa.binary()))

    schema = "part long, windows long, weights binary"
    found = sorted(rows.mapInArrow(learn, schema).repartition(PARTS, "part").mapInArrow(add, schema).collect())
    if not found:
        return model
    mean = np.concatenate([np.frombuffer(r.weights) / r.windows for r in found]).astype(np.float32)
    ends = np.cumsum([w.size for w in model.weights])
    return replace(model, weights=[w.reshape(old.shape) for w, old in zip(np.split(mean, ends[:-1]), model.weights)])


def fit(rows: DataFrame, pieces, end_id: int) -> Model:
    """Id counts and attention weights from all training documents; a sample of windows gives the weights' start."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PieceModel(pieces.value).size, np.int64)
        for batch in batches:
            for i in range(len(batch)):
                own = Words.read(batch, i)
                total += np.bincount(own.pieces, np.repeat(own.in_training(), own.lengths), minlength=len(total)).astype(np.int64)
                total[end_id] += np.count_nonzero(~own.held_out)
        seen = np.flatnonzero(total)
        yield as_batch(id=seen, count=total[seen])

    model = PieceModel(pieces.value)
    counts = np.zeros(model.size, np.int64)
    found = rows.mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts[found.column("id").to_numpy()] = found.column("count").to_numpy()
    classes = id_classes(counts, np.array([t.startswith("▁") for t in model.text]), end_id)
    mass = np.bincount(classes, counts + 0.5, minlength=CLASSES) + 1e-9
    inside = np.log((counts + 0.5) / mass[classes])
    # one task orders the windows drawn: three times as many as are needed, however many there are
    share = 3 * SAMPLE_WINDOWS * STRIDE / max(int(counts.sum()), 1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = Words.read(batch, i)
                ids, bounds = own.tokens(end_id)
                row, start = places(bounds)
                able = np.flatnonzero(~own.held_out[row])
                pick = np.random.default_rng(len(ids)).permutation(able)[:min(BLOCK_WINDOWS, math.ceil(share * len(able)))]
                both = np.concatenate(windows(classes[ids], bounds, row[pick], start[pick]), axis=1).astype(np.int16)
                yield as_batch(window=pa.array([w.tobytes() for w in both], pa.binary()))

    drawn = rows.mapInArrow(sample, "window binary").orderBy(F.xxhash64("window"), "window").limit(SAMPLE_WINDOWS).toArrow()
    both = np.frombuffer(b"".join(drawn.column("window").to_pylist()), np.int16).reshape(-1, WINDOW + STRIDE).astype(np.int64)
    found = fitted(both[:, :WINDOW], both[:, WINDOW:], mass, classes, inside, end_id)
    for turn in range(ROUNDS):
        found = learned(rows, found, turn)
    return found


def score_texts(docs: DataFrame, held_out: Column, piece_model: bytes) -> DataFrame:
    """Scores of every whole text of docs (doc_id, text), learned from the rows where held_out is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    training text has), train_tokens, base_score (log10 of smoothed word shares)
    and score (the model's log10 probability). Null and empty texts have the end
    only. Repeated rows are scored, and counted, each; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    pieces = context.broadcast(piece_model)
    table = split_words(docs, held_out, pieces)
    rows, asked = table.filter("doc_ids is not null"), table.filter("doc_ids is null").select("group", "places", "lengths")
    model = sent(docs.sparkSession, fit(rows, pieces, PieceModel(piece_model).end_id))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, group in enumerate(batch.column("group").to_pylist()):
                hashes, counts = (unpacked(batch.column(name)[i].as_buffer(), np.int64) for name in ("places", "lengths"))
                for at in range(0, len(hashes), 100_000):
                    own = hashes[at:at + 100_000]
                    yield as_batch(group=np.full(len(own), group), place=np.arange(at, at + len(own), dtype=np.int32), word=own, count=counts[at:at + 100_000])

    # a word stands once in each group that has it; the first of these rows stands for the word
    same = Window.partitionBy("word")
    asked = asked.mapInArrow(words, "group long, place int, word long, count long")
    asked = asked.select("group", "place", F.sum("count").over(same).alias("total"), (F.row_number().over(same.orderBy("group")) == 1).alias("first"))
    counts = saved(asked, "corpus-words")
    ends = docs.filter(~held_out).count()
    seen, kinds = counts.filter("first").agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.when(F.col("total") > 0, 1))).first()
    seen, kinds = seen + ends, kinds + (ends > 0)
    whole = math.log10(seen + 0.5 * (kinds + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm = received(model)
        for batch in batches:
            for i in range(len(batch)):
                scores = lm.score(*Words.read(batch, i).tokens(lm.end_id))
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).select(kept).columns, pa.array([scores.tobytes()], pa.binary())], [*kept, "scores"])

    # texts are scored where they lie: only what the word counts need moves. A group's counts, bounded as its text is, stand in one row before its documents
    kind = docs.schema["doc_id"].dataType.simpleString()
    kept = ["group", "doc_ids", "held_out", "words", "codes", "places"]
    scored = rows.select(*kept, "pieces", "lengths").mapInArrow(score, f"group long, doc_ids array<{kind}>, held_out binary, words binary, codes binary, places binary, scores binary")
    found = counts.groupBy("group").agg(F.collect_list(F.struct("place", "total")).alias("counts"))
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in scored.schema.fields[1:]]
    dealt = found.select("group", F.lit(0).alias("role"), "counts", *absent)
    dealt = dealt.union(scored.select("group", F.lit(1), F.lit(None).cast(found.schema["counts"].dataType), *scored.columns[1:]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        for batch in batches:
            for i, (name, role) in enumerate(zip(batch.column("group").to_pylist(), batch.column("role").to_pylist())):
                if name != group:
                    group, totals = name, np.empty(0, np.int64)
                if role == 0:
                    pairs = batch.column("counts")[i].values
                    totals = np.empty(len(pairs), np.int64)
                    totals[pairs.field(0).to_numpy()] = pairs.field(1).to_numpy()
                    continue
                held, length, codes, places = (unpacked(batch.column(name)[i].as_buffer(), np.int64) for name in kept[2:])
                count, first = totals[places], np.r_[0, np.cumsum(length)]
                base = np.r_[0, np.cumsum((np.log10(count + 0.5) - whole)[codes])]
                known = np.r_[0, np.cumsum((count > 0)[codes])]
                yield as_batch(
                    doc_id=batch.column("doc_ids")[i].values, held_out=held.astype(bool), n_tokens=length + 1, n_known=np.diff(known[first]) + (ends > 0),
                    train_tokens=np.full(len(length), seen), base_score=np.diff(base[first]) + math.log10(ends + 0.5) - whole, score=_number(batch.column("scores"), i, np.float64))

    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.repartition("group").sortWithinPartitions("group", "role").mapInArrow(join, schema)
