"""Token counts without token ids: a byte-level BPE tokenizer compiled to transducers.

The first transducer marks where the tokenizer parts a text into words. It has few
states, so fixed chunks of all texts are read at once, each from every state, and a
parallel prefix scan composes the chunks' state maps. The second reads words byte by
byte; every transition tells by how many tokens the word's encoding grows or shrinks.
Its states are built when a text first needs them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import as_batch, blocks, flat, free_name

CHUNK = 64  # bytes read from every state of the word transducer
KNOWN_STATES = 200_000  # counting states (1 KB each) that a task keeps from one block of texts to the next
FEW = 24  # words that are still open and cheaper to finish one by one
PROBED = 0x40000  # no letters, numbers or white space are assigned beyond

# ---------------------------------------------------------------- words

OTHER, LETTER, NUMBER, SPACE = range(4)
# what a byte means to the word transducer; a mark begins 's or 're and the like if a word can begin there
INNER, LETTERS, NUMBERS, OTHERS, MARK_1, MARK_2, BLANK, LAST_SPACE, LAST_BLANK = range(9)
FIRST = 16  # added to the first byte of a text
# states: what the open word consists of
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, SPACED, LETTER_LEFT, LETTERS_LEFT = range(8)


def word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """The next state, and whether a word begins, for every symbol and state."""
    move, begins = np.zeros((32, 8), np.uint8), np.ones((32, 8), bool)
    for symbol, state in ((LETTERS, IN_LETTERS), (NUMBERS, IN_NUMBERS), (OTHERS, IN_OTHERS), (MARK_1, IN_OTHERS), (MARK_2, IN_OTHERS), (BLANK, IN_BLANKS)):
        move[symbol] = state
        begins[symbol, state] = False
        if symbol != BLANK:
            begins[symbol, SPACED] = False  # one space belongs to the word behind it
    for symbol, state in ((MARK_1, LETTER_LEFT), (MARK_2, LETTERS_LEFT)):
        move[symbol, begins[symbol]] = state
    move[LETTERS, LETTER_LEFT], move[LETTERS, LETTERS_LEFT] = FRESH, LETTER_LEFT
    begins[LETTERS, [LETTER_LEFT, LETTERS_LEFT]] = False
    move[LAST_SPACE] = SPACED
    move[INNER], begins[INNER] = np.arange(8), False
    move[FIRST:], begins[FIRST:] = move[:FIRST, [FRESH]], True
    return move, begins


_MOVE, _BEGINS = word_transducer()


def character_kinds(tokenizer: str) -> np.ndarray:
    """OTHER, LETTER, NUMBER or SPACE for every character, as the tokenizer's own tables have it."""
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
    kinds = np.full(0x110000, OTHER, np.uint8)
    left = np.r_[0:0xD800, 0xE000:PROBED]
    for kind, neighbour in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        # a character that opens no word behind its neighbour is of the neighbour's kind
        begins = np.zeros(2 * len(left), bool)
        begins[[at for _, (at, _) in split("".join(neighbour + chr(c) for c in left.tolist()))]] = True
        kinds[left[~begins[1::2]]] = kind
        left = left[begins[1::2]]
    kinds[left] = SPACE
    return kinds


def symbols(data: np.ndarray, first: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The word transducer's input for UTF-8 bytes; first marks the first byte of every text."""
    padded = np.r_[data, np.zeros(3, np.uint8)].astype(np.int32)
    out = np.array([LETTERS if k == LETTER else NUMBERS if k == NUMBER else BLANK if k == SPACE else OTHERS for k in kinds[:128]] + [INNER] * 128, np.uint8)[data]
    width = np.ones(len(data) + 1, np.int64)
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        a, b, c, d = (padded[lead + i] for i in range(4))
        tail, long, longest = b & 63, a >= 0xE0, a >= 0xF0
        point = np.where(longest, (a & 7) << 18 | tail << 12 | (c & 63) << 6 | d & 63, np.where(long, (a & 15) << 12 | tail << 6 | c & 63, (a & 31) << 6 | tail))
        out[lead] = np.array([OTHERS, LETTERS, NUMBERS, BLANK], np.uint8)[kinds[np.minimum(point, 0x10FFFF)]]
        width[lead] = 2 + long + longest
    ends = np.r_[first, True, True, True, True]
    blank = np.flatnonzero(out == BLANK)
    behind = blank + width[blank]
    last = blank[~ends[behind] & (np.r_[out, np.full(4, BLANK, np.uint8)][behind] != BLANK)]
    out[last] = np.where(data[last] == 0x20, LAST_SPACE, LAST_BLANK)
    mark = np.flatnonzero(data == 0x27)
    if len(mark):
        b, c = padded[mark + 1], padded[mark + 2]
        one = np.isin(b, list(b"stmd")) & ~ends[mark + 1]
        two = (((b == 0x72) | (b == 0x76)) & (c == 0x65) | (b == 0x6C) & (c == 0x6C)) & ~ends[mark + 1] & ~ends[mark + 2]
        out[mark[one]], out[mark[two]] = MARK_1, MARK_2
    out[first] += FIRST
    return out


def word_starts(symbol: np.ndarray) -> np.ndarray:
    """Where words begin, from the transducer's symbols of all texts in a row."""
    chunks = -(-len(symbol) // CHUNK)
    rows = np.zeros(chunks * CHUNK, np.uint8)
    rows[:len(symbol)] = symbol
    rows = np.ascontiguousarray(rows.reshape(chunks, CHUNK).T).astype(np.int64) * 8
    move, begins = _MOVE.ravel(), _BEGINS.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (chunks, 1))
    for row in rows:
        maps = move[row[:, None] + maps]
    step = 1
    while step < chunks:  # maps[i] comes to lead from the state before the first chunk
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], axis=1)
        step *= 2
    state = np.r_[np.uint8(FRESH), maps[:-1, FRESH]]
    out = np.empty((CHUNK, chunks), bool)
    for i, row in enumerate(rows):
        key = row + state
        out[i], state = begins[key], move[key]
    return np.flatnonzero(out.T.ravel()[:len(symbol)])


# ---------------------------------------------------------------- tokens of a word

def byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def compile_tokenizer(tokenizer: str) -> dict:
    """The tables of both transducers, as plain data, from the JSON of a byte-level BPE tokenizer."""
    spec = json.loads(tokenizer)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or model["type"] != "BPE" or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        raise ValueError("the tokenizer is no plain byte-level BPE tokenizer")
    byte_of, ids = byte_symbols(), model["vocab"]
    ranks, parts = {}, {}
    for rank, pair in enumerate(model["merges"]):
        a, b = pair if isinstance(pair, list) else pair.split(" ")
        ranks[ids[a], ids[b]] = rank
        parts[ids[a + b]] = (ids[a], ids[b], rank)
    children, token_at = {}, [-1]
    for text, token in ids.items():
        if token in parts and meeting(ranks, parts, *parts[token][:2]) != parts[token][2]:
            continue  # other merges come first: the token never comes out
        node = 0
        for char in text:
            key = node << 8 | byte_of[char]
            if key not in children:
                children[key] = len(token_at)
                token_at.append(-1)
            node = children[key]
        token_at[node] = token
    added = [t["content"].encode() for t in spec["added_tokens"]]
    return {"kinds": character_kinds(tokenizer), "ranks": ranks, "parts": parts, "children": children, "token_at": token_at, "added": added}


def meeting(ranks: dict, parts: dict, left: int, right: int) -> int | None:
    """The rank of the first merge across the border of two neighbouring tokens; None if they stay apart."""
    def border(token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that reach the border while this one is merged, and the rank that ends each."""
        out, end = [], float("inf")
        while True:
            out.append((token, end))
            if token not in parts:
                return out
            token, end = parts[token][side], parts[token][2]

    found = [rank for a, end_a in border(left, 1) for b, end_b in border(right, 0)
             if (rank := ranks.get((a, b))) is not None and rank < end_a and rank <= end_b]  # of equal merges the left one comes first
    return min(found, default=None)


class CountTransducer:
    """Counts a word's tokens while reading its bytes.

    A state holds every place of the word where a longer token may yet begin: its node
    among the vocabulary's prefixes, the token that ends there and how many tokens
    followed since. The last token of a prefix is the one that stays apart from the
    token before it, so the state decides each step.
    """

    BITS, HALF = 11, 1 << 10  # of a transition: change of the count, plus HALF

    def __init__(self, tables: dict):
        self.ranks, self.parts, self.children, self.token_at = (tables[k] for k in ("ranks", "parts", "children", "token_at"))
        self.open = {k >> 8 for k in self.children}
        self.apart: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.table = np.full(1024 * 256, -1, np.int32)

    def stay_apart(self, left: int, right: int) -> bool:
        if left < 0:
            return True
        if (left, right) not in self.apart:
            self.apart[left, right] = meeting(self.ranks, self.parts, left, right) is None
        return self.apart[left, right]

    def build(self, key: int) -> int:
        """Add the transition of a state and byte (key: state * 256 + byte)."""
        change, places = None, []
        for node, before, since in self.states[key >> 8]:
            node = self.children.get(node << 8 | key & 255)
            if node is None:
                continue
            token = self.token_at[node]
            if change is None and token >= 0 and self.stay_apart(before, token):
                change, last = 1 - since, token
            if node in self.open:
                places.append((node, before, since))
        state = (*((node, before, since + change) for node, before, since in places), (0, last, 0))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            if len(self.states) * 256 > len(self.table):
                self.table = np.r_[self.table, np.full(len(self.table), -1, np.int32)]
        self.table[key] = number << self.BITS | change + self.HALF
        return int(self.table[key])

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of tokens of every word data[start:end]."""
        if len(self.states) > KNOWN_STATES:
            self.reset()
        length = ends - starts
        order = np.argsort(-np.minimum(length, 1 << 14).astype(np.int16), kind="stable")
        if len(order) and length[order[0]] >= 1 << 14:
            order = np.argsort(-length, kind="stable")
        at, length = starts[order], length[order]
        live = len(at) - np.cumsum(np.bincount(np.minimum(length, 1 << 14)))  # words longer than 0, 1, ... bytes
        state, total, step = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), 0
        while step < len(live) and live[step] > FEW:
            n = live[step]
            key = state[:n] << 8 | data[at[:n] + step]
            move = self.table[key]
            if (new := np.flatnonzero(move < 0)).size:
                for k in np.unique(key[new]).tolist():
                    self.build(k)
                move = self.table[key]
            total[:n] += (move & 2 * self.HALF - 1) - self.HALF
            state[:n] = move >> self.BITS
            step += 1
        for i in range(int(np.searchsorted(-length, -step))):
            number, tokens = int(state[i]), 0
            for byte in data[at[i] + step:at[i] + length[i]].tolist():
                move = int(self.table[number << 8 | byte])
                if move < 0:
                    move = self.build(number << 8 | byte)
                tokens += (move & 2 * self.HALF - 1) - self.HALF
                number = move >> self.BITS
            total[i] += tokens
        out = np.empty(len(at), np.int64)
        out[order] = total
        return out


class TokenCounter:
    def __init__(self, tables: dict):
        self.words, self.kinds = CountTransducer(tables), tables["kinds"]
        self.added = re.compile(b"|".join(re.escape(t) for t in sorted(tables["added"], key=len, reverse=True))) if tables["added"] else None

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The number of tokens of every text."""
        if not len(data):
            return np.zeros(len(bounds) - 1, np.int64)
        first = np.zeros(len(data) + 1, bool)
        first[bounds[:-1]] = True
        inside, added = None, np.empty(0, np.int64)
        if self.added:
            raw, edges = data.tobytes(), bounds.tolist()
            spans = []
            if self.added.search(raw):
                spans = [(a + m.start(), a + m.end()) for a, b in zip(edges, edges[1:]) for m in self.added.finditer(raw[a:b])]
            if spans:  # each is one token and parts the text
                inside = np.zeros(len(data), bool)
                for a, b in spans:
                    inside[a:b] = first[a] = first[b] = True
                added = np.array([a for a, _ in spans])
        starts = word_starts(symbols(data, first[:-1], self.kinds))
        ends = np.r_[starts[1:], len(data)]
        if inside is not None:
            starts, ends = starts[~inside[starts]], ends[~inside[starts]]
        sums = np.r_[0, np.cumsum(self.words.count(data, starts, ends))]
        return np.diff(sums[np.searchsorted(starts, bounds)]) + np.diff(np.searchsorted(added, bounds))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """docs with n_bytes (of the text in UTF-8), n_tokens and over_limit (n_tokens > limit).

    tokenizer is the JSON of a byte-level BPE tokenizer; the counts are those of its
    library for whole texts, without tokens that it would add around them. A null text
    counts as empty: no bytes, no tokens. Repeated rows are all counted. Columns of docs
    that have one of the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(compile_tokenizer(tokenizer))
    counted = free_name(docs, "counted_text")
    kept = [c for c in docs.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    rows = docs.select(*kept, F.coalesce("text", F.lit("")).alias(counted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(shared.value)
        for batch in blocks(batches, counted):
            data, bounds = flat(batch.column(counted))
            own = as_batch(n_bytes=np.diff(bounds), n_tokens=counter.count(data, bounds))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *own.columns], [*kept, *own.schema.names])

    schema = rows.select(*kept).withColumn("n_bytes", F.lit(0).cast("long")).withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
