"""Phrases that occur together more often than by chance, mined with weighted acyclic automata.

The path of an automaton is a language and up to five words; its weight says how often
they follow each other. Each task builds the automaton of its own texts from their sorted
word sequences. The automata are cut into ranges by their first word, and each range is
united by adding weights. Phrases are then composed from their parts, which other ranges hold.

A long phrase is frequent only if each pair of its words is. So pairs are counted first,
and the automata follow a text only as long as its pairs are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laptrace.llm.text import ASCII_LOWER, SPACES, as_batch, blocks, distinct, flat, free_name, mixed, saved, span_hashes, word_bounds

LONGEST = 5
SHARD_BYTES = 6 << 20  # text of which a task builds one automaton
RANGE_BYTES = 64 << 20  # text for each range of first words
UNITE_NODES = 1 << 21  # nodes that a range gathers before it unites them
MIN_BITS, MAX_BITS = 1 << 22, 1 << 30  # size of the set of frequent pairs, broadcast as at most 128 MB
_PARTING = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BLANK = SPACES | _PARTING


class Shard:
    """The words of some texts: distinct ones, their codes in order, and which follow their predecessor."""

    def __init__(self, batches: list[pa.RecordBatch], text: str):
        hashes, words, follows, langs, sizes = [], [], [], [], []
        for batch in batches:
            data, bounds = flat(batch.column(text))
            data = ASCII_LOWER[data]
            starts, ends, first = word_bounds(data, bounds, _BLANK)
            own = span_hashes(data, starts, ends)
            new, _ = distinct(own)
            raw = data.tobytes()
            words.append(pd.Series([raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())], own[new], dtype=object))
            parts = np.r_[0, np.cumsum(_PARTING[data])]
            joined = np.r_[False, parts[starts[1:]] == parts[ends[:-1]]] if len(starts) else np.empty(0, bool)
            joined[first[:-1][np.diff(first) > 0]] = False
            hashes.append(own)
            follows.append(joined)
            langs += batch.column("lang").to_pylist()
            sizes.append(np.diff(first))
        self.hashes, self.follows = np.concatenate(hashes), np.concatenate(follows)
        found = pd.concat(words)
        found = found[~found.index.duplicated()].sort_index()
        self.words = found.to_numpy()
        self.codes = np.searchsorted(found.index.to_numpy(), self.hashes)
        lang, names = pd.factorize(np.array(langs, object))
        self.lang, self.langs = np.repeat(lang, np.concatenate(sizes)), np.array([x.encode() for x in names], object)

    def pairs(self) -> np.ndarray:
        """A hash of every word's language, predecessor and itself; 0 where it follows none."""
        salt = word_hashes(self.langs)[self.lang]
        out = np.zeros(len(self.hashes), np.uint64)
        out[1:] = mixed(mixed(self.hashes[:-1] + salt[1:]) + self.hashes[1:]) | np.uint64(1)
        return np.where(self.follows, out, np.uint64(0))


def word_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each word (of its bytes), the same in every shard."""
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    return span_hashes(np.frombuffer(b"".join(words), np.uint8), np.r_[0, ends][:-1], ends)


def shards(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[Shard]:
    """Shards of about SHARD_BYTES; a longer text is part of one."""
    held, size = [], 0
    for batch in blocks(batches, text):
        held.append(batch)
        size += int(flat(batch.column(text))[1][-1])
        if size >= SHARD_BYTES:
            yield Shard(held, text)
            held, size = [], 0
    if size:
        yield Shard(held, text)


# ---------------------------------------------------------------- automata

class Automaton:
    """Words, and levels of nodes: the languages, then first words, second words and so on.

    A level has each node's parent in the level above, its word and its weight. Its
    nodes are sorted by parent and word, so equal beginnings of a path are one node.
    """

    def __init__(self, words: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.words, self.levels = words, levels

    @classmethod
    def of(cls, shard: Shard, frequent: np.ndarray) -> Automaton:
        """The word sequences at every place of a shard; frequent says which words may continue one."""
        words = np.concatenate([shard.langs, shard.words])
        place, level = nodes(np.zeros(len(shard.lang), np.int64), shard.lang, None, len(words))
        levels, at = [level], np.arange(len(shard.codes))
        for behind in range(LONGEST):
            if behind:
                on = at + behind < len(shard.codes)
                on[on] = frequent[at[on] + behind]
                place, at = place[on], at[on]
            place, level = nodes(place, shard.codes[at + behind] + len(shard.langs), None, len(words))
            levels.append(level)
        return cls(words, levels)

    @classmethod
    def union(cls, parts: list[Automaton]) -> Automaton:
        """The automaton with every path of the parts; weights of equal paths add up."""
        codes, words = pd.factorize(np.concatenate([p.words for p in parts]))
        offsets, levels = np.cumsum([0, *(len(p.words) for p in parts)]), []
        place, above = np.zeros(1, np.int64), np.zeros(len(parts), np.int64)
        for own in zip(*(p.levels for p in parts)):
            parent = place[np.concatenate([x[0] + a for x, a in zip(own, above)])]
            word = codes[np.concatenate([x[1] + o for x, o in zip(own, offsets)])]
            place, level = nodes(parent, word, np.concatenate([x[2] for x in own]), len(words))
            levels.append(level)
            above = np.cumsum([0, *(len(x[0]) for x in own)])
        return cls(words, levels)

    def only(self, kept: list[np.ndarray]) -> Automaton:
        """The automaton of these nodes of each level; the parents of all must be among them."""
        levels, place = [], np.zeros(1, np.int64)
        for (parent, word, weight), own in zip(self.levels, kept):
            levels.append((place[parent[own]], word[own], weight[own]))
            place = np.zeros(len(parent), np.int64)
            place[own] = np.arange(len(own))
        used, word = np.unique(np.concatenate([x[1] for x in levels]), return_inverse=True)
        ends = np.cumsum([len(x[1]) for x in levels])
        return Automaton(self.words[used], [(p, word[e - len(p):e], w) for (p, _, w), e in zip(levels, ends)])

    def ranges(self, count: int) -> Iterator[tuple[int, Automaton]]:
        """The automaton cut by language and first word into at most count parts; a language's weight is parted too."""
        hashes = word_hashes(self.words)
        parent, word, weight = self.levels[1]
        owner = (mixed(hashes[self.levels[0][1]][parent] + hashes[word]) % np.uint64(count)).astype(np.int64)
        chosen = []
        for level in self.levels[1:]:
            owner = owner if not chosen else owner[level[0]]
            order = np.argsort(owner, kind="stable")
            chosen.append(np.split(order, np.searchsorted(owner[order], np.arange(1, count))))
        for part, own in enumerate(zip(*chosen)):
            if len(own[0]):
                share = np.bincount(parent[own[0]], weight[own[0]], len(self.levels[0][0])).astype(np.int64)
                cut = Automaton(self.words, [(*self.levels[0][:2], share), *self.levels[1:]])
                yield part, cut.only([np.flatnonzero(share), *own])

    def packed(self) -> dict[str, pa.Array]:
        """One row: the words, and all levels behind each other."""
        parent, word, weight = (np.concatenate(x) for x in zip(*self.levels))
        numbers = {"parent": parent.astype(np.int32), "word": word.astype(np.int32), "weight": weight, "sizes": np.array([len(x[0]) for x in self.levels], np.int32)}
        return {"words": pa.array([self.words.tolist()], pa.list_(pa.binary()))} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in numbers.items()}

    @classmethod
    def unpacked(cls, row: dict) -> Automaton:
        parent, word, weight, sizes = (np.frombuffer(row[c], t).astype(np.int64) for c, t in (("parent", np.int32), ("word", np.int32), ("weight", np.int64), ("sizes", np.int32)))
        ends = np.cumsum(sizes)
        return cls(np.array(row["words"], object), [(parent[e - n:e], word[e - n:e], weight[e - n:e]) for n, e in zip(sizes.tolist(), ends.tolist())])

    def phrases(self, least: int) -> Iterator[pa.RecordBatch]:
        """Every path of at least this weight with the weights of its beginnings, and the languages with their own."""
        heavy = [np.arange(len(self.levels[0][0])), *(np.flatnonzero(weight >= least) for _, _, weight in self.levels[1:])]
        own = self.only(heavy)
        lang = phrase = own.words[own.levels[0][1]]
        weights = own.levels[0][2][:, None]
        for size, (parent, word, weight) in enumerate(own.levels):
            if size:
                lang = lang[parent]
                phrase = own.words[word] if size == 1 else phrase[parent] + b" " + own.words[word]
                weights = weight[:, None] if size == 1 else np.c_[weights[parent], weight]
            bounds = pa.array(np.arange(len(weights) + 1, dtype=np.int32) * weights.shape[1])
            text = {k: pa.array(v.tolist(), pa.binary()).cast(pa.string()) for k, v in (("lang", lang), ("phrase", phrase))}
            yield as_batch(size=np.full(len(weight), size, np.int32), **text, n=weight, beginnings=pa.ListArray.from_arrays(bounds, pa.array(weights.ravel())))


def nodes(parent: np.ndarray, word: np.ndarray, weight: np.ndarray | None, words: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The node of each (parent, word), and the level of these nodes; without weights each entry counts once."""
    key, place, times = np.unique(parent * words + word, return_inverse=True, return_counts=True)
    if weight is not None:
        times = np.zeros(len(key), np.int64)
        np.add.at(times, place, weight)
    return place, (key // max(words, 1), key % max(words, 1), times)


# ---------------------------------------------------------------- on Spark

def frequent_pairs(rows: DataFrame, text: str, least: int, bits: int, ranges: int) -> np.ndarray:
    """Bits by pair hash, set for every pair of words that occurs least times or more (and by chance for some others)."""
    span = -(-bits * 64 // ranges)  # places are finer than the bits, so that few rare pairs are counted together

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, text):
            pairs = shard.pairs()
            place, times = np.unique(pairs[pairs > 0] % np.uint64(bits * 64), return_counts=True)
            times = np.minimum(times, least).astype(np.int32)  # a pair that is frequent in one shard is so in all
            part, cut = np.unique(place // np.uint64(span), return_index=True)
            for own, a, b in zip(part.tolist(), cut.tolist(), [*cut[1:].tolist(), len(place)]):
                offset = (place[a:b] - np.uint64(own * span)).astype(np.uint32)
                yield as_batch(part=np.array([own], np.int64), places=pa.array([offset.tobytes()], pa.binary()), times=pa.array([times[a:b].tobytes()], pa.binary()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places, times, size = None, [], [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            place, at = np.unique(np.concatenate(places), return_inverse=True)
            return place, np.minimum(np.bincount(at, np.concatenate(times), len(place)), least).astype(np.int32)

        def told() -> Iterator[pa.RecordBatch]:
            if places:
                place, total = summed()
                yield as_batch(place=place[total >= least].astype(np.int64) + part * span)

        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            if row["part"] != part:
                yield from told()
                part, places, times, size = row["part"], [], [], 0
            places.append(np.frombuffer(row["places"], np.uint32))
            times.append(np.frombuffer(row["times"], np.int32))
            size += len(places[-1])
            if size > UNITE_NODES:
                places, times = [[x] for x in summed()]
                size = 0
        yield from told()

    dealt = rows.mapInArrow(count, "part long, places binary, times binary").repartition(ranges, "part").sortWithinPartitions("part")
    often = dealt.mapInArrow(add, "place long")
    bit = F.col("place") % bits + 1  # Spark counts bits from 1
    slices = often.groupBy(F.bitmap_bucket_number(bit).alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(bits // 8, np.uint8)
    for part in slices:
        held = np.frombuffer(part["bits"], np.uint8)
        out[(part["slice"] - 1) * len(held):part["slice"] * len(held)] = held
    return out


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """lang, phrase, size, n and beginnings (counts of the first 1, 2, ... words) of all phrases that occur least times.

    Rows of size 0 hold parts of each language's number of words.
    """
    text = free_name(docs, "phrase_text")
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias(text))
    size = rows.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    bits = min(MAX_BITS, max(MIN_BITS, 1 << (size // 8).bit_length()))
    ranges = max(32, size // RANGE_BYTES)
    often = docs.sparkSession.sparkContext.broadcast(frequent_pairs(rows, text, least, bits, ranges))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, text):
            pairs = shard.pairs()
            bit = (pairs % np.uint64(bits)).astype(np.int64)
            frequent = (pairs > 0) & (often.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0)
            for part, automaton in Automaton.of(shard, frequent).ranges(ranges):
                yield as_batch(part=np.array([part]), **automaton.packed())

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part, gathered = [], None, 0
        for row in (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
            if held and row["part"] != part:
                yield from Automaton.union(held).phrases(least)
                held, gathered = [], 0
            part = row["part"]
            held.append(Automaton.unpacked(row))
            gathered += len(row["parent"]) // 4
            if gathered > UNITE_NODES:
                held, gathered = [Automaton.union(held)], 0
        if held:
            yield from Automaton.union(held).phrases(least)

    packed = rows.mapInArrow(build, "part long, words array<binary>, parent binary, word binary, weight binary, sizes binary")
    dealt = packed.repartition(ranges, "part").sortWithinPartitions("part")
    return saved(dealt.mapInArrow(unite, "size int, lang string, phrase string, n long, beginnings array<long>"), "phrases")


def collocations(docs: DataFrame, least: int = 100, covered: int = 100, best: int = 2000) -> DataFrame:
    """The best phrases of two to five words in each language: lang, rank, phrase, a, l, r, n, score.

    a counts the phrase, l and r its two parts at the cut that scores lowest, n all words;
    the score is floor(1000 * a * n / (l * r)). Phrases that occur less than least times are
    left out, and so are those inside a longer phrase that occurs covered percent as often or more.
    Of equal scores the more frequent phrase comes first, then the first by its bytes.
    Words are lower-cased (A to Z) and parted by blanks; no phrase crosses a mark or line end.
    A null lang counts as und, a null text as empty; repeated rows count each; other columns are ignored.
    """
    counts = count_phrases(docs, least)
    totals = counts.filter("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    long = counts.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), "beginnings")
    cuts = long.select("lang", "phrase", "size", "a", F.posexplode(F.slice("beginnings", 1, F.col("size") - 1)).alias("k", "l"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k + 1 - size)"))
    rests = counts.filter("size > 0").select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = cuts.join(rests, ["lang", "rest"]).join(totals, "lang")
    number = "cast({} as decimal(18, 0))".format
    score = F.expr(f"1000 * {number('a')} * {number('n')} div ({number('l')} * {number('r')})")
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = F.explode(F.array(*[F.expr(f"substring_index(phrase, ' ', {side}(size - 1))") for side in ("", "-")])).alias("phrase")
    around = long.filter("size > 2").select("lang", inner, F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = lowest.join(around, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = free.withColumn("rank", rank).filter(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
