"""Search, records and the trained models on small made-up tables."""

import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laptrace.llm import language_model, quality, records, text, toxicity, vectors

SYLLABLES = "ka lo mi ne ru so ta vi wa zo".split()


def words(rng, count):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3))) for _ in range(count)]


def test_top_k_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_ROWS", 7)
    monkeypatch.setattr(vectors, "SCAN_ROWS", 50)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 8).round(1)], 0) for i in range(300)]
    odd = [(400, None, 1), (420, [1.0, None], 1), (440, [float("nan")] * 8, 1), (460, [float("inf")] * 8, 1), (None, [1.0] * 8, 1), (480, [0.5, 0.25], 1), (500, [], 1), rows[20], rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, block int")
    found = vectors.top_k(vectors.integer_vectors(table), F.col("vec_id") % 20 == 0).collect()
    whole = {i: np.floor(np.float32(v).astype(float) * 64).astype(int).tolist() + [0] * (8 - len(v)) for i, v, _ in rows + odd[5:7]}
    expected = set()
    for q in whole:
        if q % 20 == 0:
            best = sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert vectors.top_k(vectors.integer_vectors(table.limit(0)), F.col("vec_id") % 20 == 0).count() == 0
    few = vectors.top_k(vectors.integer_vectors(table.filter("vec_id in (0, 1, 2)")), F.col("vec_id") % 20 == 0)
    assert few.count() == 2


def test_token_records_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    raw = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read()
    library = Tokenizer.from_str(raw)
    rng = random.Random(2)
    parts = ["a", "b", " ", " ", "\n", "'s", "é", "\xa0", "　", "<|endoftext|>", "<", "1", "\t", "日", "🙂", "don't"]
    texts = [None, "", "x" * 5000, *["".join(rng.choice(parts) for _ in range(rng.randint(0, 20))) for _ in range(200)]]
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (6, texts[2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(5)
    records.write_tokens(docs, raw, f"{tmp_path}/records")
    index = records.write_index(spark, f"{tmp_path}/records", f"{tmp_path}/index")
    found = sorted(index.collect(), key=lambda r: r.start)
    start = 0
    for r, (i, text, _) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_tokens) == (i, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    shuffled = records.read_shuffled(spark, f"{tmp_path}/records", index, seed=3).collect()
    assert Counter((r.doc_id, len(r.ids)) for r in shuffled) == Counter((r.doc_id, r.n_tokens) for r in found)
    records.write_tokens(docs.limit(0), raw, f"{tmp_path}/none")
    assert records.write_index(spark, f"{tmp_path}/none", f"{tmp_path}/none-index").count() == 0


def test_a_damaged_record_is_noticed():
    data = records.record(5, np.array([1, 70000])) + records.record(None, np.array([], np.int64))
    assert [(i, ids.tolist()) for _, _, i, ids in records.read_records(data)] == [(5, [1, 70000]), (None, [])]
    for at in (0, 9, 20, len(data) - 3):
        with pytest.raises(ValueError):
            list(records.read_records(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:]))


def test_segments_are_maximal():
    rng = np.random.default_rng(0)

    def expected(scores, low, high):  # the best segment, then the same on both sides of it
        sums = [(-sum(scores[i:j]), j - i, i, j) for i in range(low, high) for j in range(i + 1, high + 1)]
        best = min(sums, default=(0,))
        if best[0] >= 0:
            return []
        return expected(scores, low, best[2]) + [(best[2], best[3])] + expected(scores, best[3], high)

    for _ in range(60):
        scores = rng.normal(-0.3, 1, 14)
        assert [(a, b) for a, b, _ in toxicity.segments(scores)] == expected(scores, 0, 14)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        own, bad, junk = words(rng, rng.randint(20, 200)), i % 5 == 0, i % 4 == 0
        if bad:
            for _ in range(3):  # a made-up insult
                own.insert(rng.randrange(len(own)), "Grumblewort!")
        rows.append((i, "".join(f"{w}*** " if junk else f"{w} " for w in own), "x"))
        labels.append((i, int(not junk), int(bad)))
    rows += [(1000, None, "x"), (1001, "", None), (None, "so ta vi", None), rows[0], (1002, "\n".join(words(rng, 30000)), "x")]
    labels += [(3, None, None), (9999, 1, 1), labels[4], (None, 0, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_on_held_out_rows(spark, labelled):
    docs, labels = labelled
    lexicon = toxicity.learn(docs, labels, F.coalesce(F.col("doc_id") % 3 == 1, F.lit(False)))
    found = toxicity.score_toxicity(docs, lexicon).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.score >= 0.7) == (r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 5 == 0), r
        assert bool(r.passages) >= (r.score >= 0.7)
    kept = toxicity.remove_toxic(docs, lexicon)
    assert kept.schema == docs.schema and kept.filter("doc_id % 5 = 0 and doc_id < 1000").count() == 0 and kept.count() == 324
    none = toxicity.learn(docs, labels.limit(0), F.lit(False))
    assert toxicity.score_toxicity(docs, none).filter("score > 0.5").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), lexicon).count() == 0


def test_quality_on_held_out_rows(spark, labelled):
    docs, labels = labelled
    net = quality.learn(docs, labels, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)))
    found = quality.score_quality(docs, net).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in found if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 5 == 0]
    assert sum(right) >= 0.95 * len(right)
    none = quality.learn(docs, labels.limit(0), F.lit(False))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), net).count() == 0


def test_language_model_scores(spark, labelled, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BLOCKS", 1)
    monkeypatch.setattr(language_model, "SAMPLE_WINDOWS", 4000)
    docs = labelled[0]
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    found = language_model.score_texts(docs, held_out, model).collect()
    rows = [(r.doc_id, [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None]) for r in docs.collect()]
    count = Counter(w for i, own in rows if i is None or i % 5 != 1 for w in own)
    total, kinds = sum(count.values()), len(count)
    expected = Counter((i, len(own), sum(w in count for w in own), total, round(sum(log10((count[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own), 4)) for i, own in rows)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert language_model.score_texts(docs.limit(0), held_out, model).count() == 0


def test_language_model_learns_from_all_windows(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE_WINDOWS", 50)  # too few to learn the order of the words from
    cycle = [a + b for a in SYLLABLES[:6] for b in SYLLABLES[4:]]
    docs = spark.createDataFrame([(i, " ".join(cycle[(i + n) % len(cycle)] for n in range(2000))) for i in range(200)], "doc_id long, text string").repartition(4)
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    found = language_model.score_texts(docs, F.col("doc_id") % 10 == 0, model).filter("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
    assert found > -1.5


def test_split_words_take_less_room_than_their_texts(spark):
    """All passes of the model read these blocks, so their size decides how much memory a task needs."""
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 1000))) for i in range(100)], "doc_id long, text string").coalesce(1)
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    table = language_model.split_words(docs, F.col("doc_id") % 5 == 0, spark.sparkContext.broadcast(model))
    numbers = [F.sum(F.octet_length(f.name)) for f in table.schema if f.dataType.simpleString() == "binary"]
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    assert 0 < sum(table.agg(*numbers).first()) < 0.5 * text_bytes


def test_words_that_texts_share_take_room_once(spark):
    """Documents are stored, and moved to their word counts, with numbers for words: a word's hash stands once for many texts."""
    rng = np.random.default_rng(8)
    docs = spark.createDataFrame([(i, " ".join(f"w{n}" for n in rng.permutation(200_000))) for i in range(4)], "doc_id long, text string").coalesce(1)
    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    table = language_model.split_words(docs, F.col("doc_id") == 0, spark.sparkContext.broadcast(model))
    names = [f.name for f in table.schema if f.dataType.simpleString() == "binary" and f.name not in ("pieces", "lengths")]
    hashes = 200_000 * 8
    assert 0 < table.agg(F.sum(sum(F.octet_length(n) for n in names))).first()[0] < 4 * hashes


def test_first_windows_do_not_grow_with_the_texts(spark, monkeypatch):
    """One task orders the windows that the weights start from, so the texts may not send it more as they grow."""
    monkeypatch.setattr(language_model, "SAMPLE_WINDOWS", 100)
    rng, drawn = random.Random(9), spark.sparkContext.accumulator(0)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 1000))) for i in range(40)], "doc_id long, text string").coalesce(1)
    pieces = spark.sparkContext.broadcast(open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read())
    rows = language_model.split_words(docs, F.lit(False), pieces).filter("doc_ids is not null")
    plain = language_model.windows

    def counted(classes, bounds, row, start):
        drawn.add(len(row))
        return plain(classes, bounds, row, start)

    monkeypatch.setattr(language_model, "windows", counted)
    monkeypatch.setattr(language_model, "ROUNDS", 0)
    language_model.fit(rows, pieces, 2)
    assert 100 <= drawn.value <= 310


def test_packed_numbers_come_back():
    for values in ([], [0], [3, 255, 256], [2**32, 7], [2**64 - 1, 0]):
        own = np.array(values, np.uint64)
        back = language_model.unpacked(pa.py_buffer(language_model.packed(own)), np.uint64)
        assert back.dtype == own.dtype and back.tolist() == values


def test_language_model_gradients():
    rng = np.random.default_rng(3)
    context = rng.integers(0, language_model.CLASSES + 1, (20, language_model.WINDOW))
    target = rng.integers(-1, language_model.CLASSES, (20, language_model.STRIDE))
    weights = language_model.train(context, target, np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    _, found = language_model.gradients(weights, context, target)
    for w, g in zip(weights, found):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        here, sides = w[at], []
        for step in (1e-2, -1e-2):
            w[at] = here + step
            sides.append(language_model.gradients(weights, context, target)[0])
        w[at] = here
        assert abs((sides[0] - sides[1]) / 2e-2 - g[at]) < 0.05 * abs(g[at]) + 1e-3


@pytest.mark.parametrize("scale", [1, 40])
def test_scores_by_table_are_those_of_the_plain_model(scale):
    rng = np.random.default_rng(5)
    context = rng.integers(0, language_model.CLASSES + 1, (30, language_model.WINDOW))
    target = rng.integers(-1, language_model.CLASSES, (30, language_model.STRIDE))
    weights = language_model.train(context, target, np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    weights = [w * np.float32(scale) for w in weights]  # large weights leave the range of plain powers
    seen, found = language_model.Model(weights, None, None, 2).chances(context, target.reshape(-1))
    plain = language_model.log_chances(weights, language_model.forward(weights, context)[-1][seen], target.reshape(-1)[seen])[0]
    assert sorted(seen.tolist()) == np.flatnonzero(target.reshape(-1) >= 0).tolist()
    assert np.allclose(found, plain, rtol=1e-3, atol=1e-3)


def test_known_ids_encode_each_chunk_once(monkeypatch):
    monkeypatch.setattr(text, "KNOWN_CHUNKS", 50)
    known, rng, encoded = text.KnownIds(), np.random.default_rng(4), []
    for _ in range(20):
        hashes = rng.choice(np.append(np.arange(60, dtype=np.uint64), np.uint64(2**64 - 1)), 12, replace=False)

        def encode(new):
            encoded.extend(new)
            length = (hashes[new] % 4).astype(np.int64)
            return np.repeat((hashes[new] % 1000).astype(np.int32), length), length

        ids, length = known.look_up(hashes, encode)
        assert length.tolist() == (hashes % 4).tolist()
        assert ids.tolist() == np.repeat(hashes % 1000, length).tolist()
    assert len(encoded) < 200
