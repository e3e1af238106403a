"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A text is split before every run of spaces (no piece has a space behind another
character), equal chunks are encoded once, and all chunks of a block are merged
together: each round finds the best-ranked pair of every chunk and merges it.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import as_batch, blocks, distinct, flat, ragged, span_hashes

SPACE = 0x2581  # stands for a space inside pieces
NONE = np.int32(2**31 - 1)
ENCODE_BYTES = 6 << 20


def _each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


class PieceModel:
    """Pieces and merge table of a SentencePiece BPE model with byte fallback and no normalisation.

    Raises ValueError for models of another kind, whose results would differ.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("a BPE model with byte fallback, a leading space and no normalisation is needed")
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.kind = np.array([p.type for p in proto.pieces], np.uint8)
        self.text = [p.piece for p in proto.pieces]
        self.size = len(self.text)
        self.end_id = trainer.eos_id
        self.bytes_at = np.zeros(256, np.int32)
        surfaces = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                self.bytes_at[int(p.piece[3:5], 16)] = i
                surfaces.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == kinds.CONTROL:
                surfaces.append(b"")
            elif p.type == kinds.UNKNOWN:
                surfaces.append(trainer.unk_surface.encode())
            else:
                surfaces.append(p.piece.replace("▁", " ").encode())
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_length = np.array([len(s) for s in surfaces], np.int64)
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if len(normal) + 259 != self.size or any("▁" in p.lstrip("▁") for p in normal):
            raise ValueError("pieces with inner spaces or user-defined pieces are not supported")
        # characters of pieces that are no pieces themselves get ids above the vocabulary
        symbols = dict(normal)
        for piece in normal:
            for c in piece:
                symbols.setdefault(c, self.size + len(symbols))
        self.symbols = max(symbols.values()) + 1
        # the merge order: by falling score
        self.rank = np.full(self.symbols, NONE)
        order = sorted(normal.values(), key=lambda i: -proto.pieces[i].score)
        self.rank[order] = np.arange(len(order))
        self.by_rank = np.array(order, np.int32)
        keys, ranks = [], []
        #: pieces that can take part in a merge which ranks before their own
        self.eager = np.zeros(self.symbols, bool)
        for piece, i in normal.items():
            for k in range(1, len(piece)):
                left, right = symbols.get(piece[:k]), symbols.get(piece[k:])
                if left is not None and right is not None:
                    keys.append(left * self.symbols + right)
                    ranks.append(self.rank[i])
                    for part, text in ((left, piece[:k]), (right, piece[k:])):
                        if len(text) > 1 and self.rank[part] > self.rank[i]:
                            self.eager[part] = True
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.array(keys, np.int64)[order], np.array(ranks, np.int32)[order]
        singles = {ord(c): i for c, i in symbols.items() if len(c) == 1}
        self.characters = np.array(sorted(singles), np.uint32)
        self.character_ids = np.array([singles[c] for c in self.characters.tolist()], np.int32)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.symbols + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NONE)

    def merge(self, symbols: np.ndarray, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every chunk's symbols until no pair is left; symbols and their chunk numbers."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NONE)
        inner = np.flatnonzero(chunk[1:] == chunk[:-1])
        rank[inner] = self.pair_rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
            length = np.diff(np.r_[first, len(symbols)])
            best = np.minimum.reduceat(rank, first)
            if (ended := best == NONE).any():
                gone = np.repeat(ended, length)
                done.append((symbols[gone], chunk[gone]))
                symbols, chunk, rank = symbols[~gone], chunk[~gone], rank[~gone]
                best, length = best[~ended], length[~ended]
                first = np.cumsum(length) - length
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            # of touching pairs every other one can merge, from the left
            run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            made = self.by_rank[rank[at]]
            # where the new piece may merge again before its equals do, only the leftmost merges now
            leftmost = np.r_[True, chunk[at[1:]] != chunk[at[:-1]]]
            take = leftmost | ~self.eager[made]
            at, made = at[take], made[take]
            symbols[at] = made
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = at - np.arange(len(at))
            symbols, chunk = symbols[keep], chunk[keep]
            rank = rank[keep]
            changed = np.concatenate([place, place[place > 0] - 1])
            last = changed + 1 >= len(symbols)
            rank[changed[last]] = NONE
            changed = changed[~last]
            together = chunk[changed] == chunk[changed + 1]
            rank[changed] = np.where(together, self.pair_rank(symbols[changed], symbols[changed + 1]), NONE)
        if not done:
            return symbols, chunk
        symbols, chunk = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(chunk, kind="stable")
        return symbols[order], chunk[order]

    def encode_chunks(self, characters: np.ndarray, chunk: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks one after the other, and how many each has."""
        at = np.minimum(np.searchsorted(self.characters, characters), len(self.characters) - 1)
        known = self.characters[at] == characters
        # unknown characters never merge: they carry their code point as a negative number
        symbols = np.where(known, self.character_ids[at], -1 - characters.astype(np.int64)).astype(np.int32)
        symbols, chunk = self.merge(symbols, chunk)
        odd = np.flatnonzero((symbols < 0) | (symbols >= self.size))
        if not len(odd):
            return symbols, np.bincount(chunk, minlength=count)
        texts = {int(s): self.bytes_at[list((chr(-1 - s) if s < 0 else self._character(s)).encode())] for s in np.unique(symbols[odd])}
        width = np.ones(len(symbols), np.int64)
        width[odd] = [len(texts[s]) for s in symbols[odd].tolist()]
        out, chunk = np.repeat(symbols, width), np.repeat(chunk, width)
        begin = np.cumsum(width) - width
        out[ragged(begin[odd], width[odd])] = np.concatenate([texts[s] for s in symbols[odd].tolist()])
        return out, np.bincount(chunk, minlength=count)

    def _character(self, symbol: int) -> str:
        return chr(int(self.characters[np.flatnonzero(self.character_ids == symbol)[0]]))

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a flat UTF-8 column without end ids, and where each text's begin."""
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        if len(characters) != len(data):  # bounds in characters instead of bytes
            bounds = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), bounds)
        length = np.diff(bounds)
        filled = length > 0
        # a leading space for every text that is not empty
        begin = bounds[:-1] + np.cumsum(filled) - filled
        text = np.full(len(characters) + int(filled.sum()), SPACE, np.uint32)
        text[ragged(begin + 1, length)] = np.where(characters == 0x20, SPACE, characters)
        space = text == SPACE
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[begin[filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(text)] if len(starts) else starts
        first, codes = distinct(span_hashes(text, starts, ends))
        size = (ends - starts)[first]
        ids, counts = self.encode_chunks(text[ragged(starts[first], size)], np.repeat(np.arange(len(first)), size), len(first))
        counts_all = counts[codes] if len(codes) else np.zeros(0, np.int64)
        out = ids[ragged((np.cumsum(counts) - counts)[codes], counts_all)] if len(codes) else np.empty(0, np.int32)
        chunks = np.searchsorted(starts, np.r_[begin, len(text)])
        return out, np.r_[0, np.cumsum(counts_all)][chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: pieces joined, the added leading space removed, broken bytes as U+FFFD."""
        codecs.register_error("each-byte", _each_byte)
        spoken = np.flatnonzero(self.surface_length[ids])
        added = len(spoken) and self.kind[ids[spoken[0]]] == 1 and self.text[ids[spoken[0]]][0] == "▁"
        # bytes on both sides of a control id make no common character
        silent = np.flatnonzero(self.surface_length[ids[:-1]] == 0)
        text = ""
        for part in np.split(ids, silent) if len(silent) else [ids]:
            raw = self.surface[ragged(self.surface_start[part], self.surface_length[part])].tobytes()
            text += raw.decode("utf-8", "each-byte")
        return text[1:] if added else text


def encode_texts(docs: DataFrame, model: bytes, with_text: bool = False) -> DataFrame:
    """Encode and decode every whole text of docs (doc_id, text).

    Adds to doc_id: token_ids (with the end id), n_tokens, ids_sha256 (of the
    decimal ids joined by spaces), decoded_sha256 and, on request, the decoded text.
    A null text counts as empty: it has the end id only. Repeated rows are
    encoded each; other columns are ignored.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(pieces.value)
        decimal = [str(i).encode() for i in range(model.size)]
        for batch in blocks(batches, limit=ENCODE_BYTES):
            ids, bounds = model.encode(*flat(batch.column("text")))
            rows, digests, texts, back = [], [], [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = np.append(ids[a:b], np.int32(model.end_id))
                rows.append(own)
                digests.append(hashlib.sha256(b" ".join([decimal[i] for i in own.tolist()])).hexdigest())
                text = model.decode(own)
                back.append(hashlib.sha256(text.encode()).hexdigest())
                if with_text:
                    texts.append(text)
            columns = {"doc_id": batch.column("doc_id"), "token_ids": pa.array(rows, pa.list_(pa.int32())), "n_tokens": pa.array([len(r) for r in rows], pa.int64()), "ids_sha256": digests, "decoded_sha256": back}
            yield as_batch(**columns, **({"decoded": pa.array(texts, pa.string())} if with_text else {}))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", decoded string" * with_text
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)
