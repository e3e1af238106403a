"""Hard negatives, collocations and token counts against plain versions. All texts and vectors are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from laptrace.llm import negatives, phrases, token_counts
from laptrace.llm.queries import tokenizer_file


def plain_collocations(rows, least, covered, best):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            own.update(tuple(found[i:i + k]) for i in range(len(found)) for k in range(1, 6) if i + k <= len(found))
    out = []
    for lang, own in counts.items():
        long = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in long.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= covered * own[p[i:i + k]]}
        ranked = []
        for p, a in long.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((" ".join(p), a, own[p[:k]], own[p[k:]], words[lang], score))
        ranked.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, i + 1, *r) for i, r in enumerate(ranked[:best])]
    return sorted(out)


@pytest.mark.parametrize("covered", [100, 60])
def test_collocations_equal_plain_counts(spark, covered, monkeypatch):
    draw = random.Random(5)
    parts = ["New", "york", "city", "of", "the", "a", "été", ",", ". ", "\n", "\t", "x\x00y"]
    rows = [(draw.choice(["en", "de", "", None]), " ".join(draw.choices(parts, k=draw.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", "?!"), ("fr", "la " * 500)] + [("en", "same line again")] * 7
    monkeypatch.setattr(phrases, "SHARD_BYTES", 4000)  # several automata to unite
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    found = sorted(tuple(r) for r in phrases.collocations(docs, 6, covered, 50).collect())
    assert found == plain_collocations(rows, 6, covered, 50)
    assert phrases.collocations(docs.filter("false"), 6).count() == 0


def plain_negatives(rows, positives, k, share):
    out = []
    for anchor, (label, vector) in rows.items():
        if anchor % 3:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in rows.items() if i != anchor)
        for score, positive in [x for x in ranked if rows[x[1]][0] == label][:positives]:
            fits = [(i, -s) for s, i in ranked if rows[i][0] != label and share * -score <= 100 * -s <= 100 * -score]
            out += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:k], 1)]
    return sorted(out)


def test_hard_negatives_equal_plain_search(spark, monkeypatch):
    draw = random.Random(3)
    rows = [(i, [draw.choice([0.0, 0.25, 0.5, 1.0, -0.5]) for _ in range(draw.choice([3, 4]))], draw.choice([0, 0, 0, 1, 2])) for i in range(240)]
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan")], 1), (503, [float("inf")], 1), (504, [1.0], None), (None, [1.0], 1), (507, [], 0), rows[3]]
    monkeypatch.setattr(negatives, "PAIRS", 100)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    vectors = negatives.labelled_vectors(table)
    held = {r.vec_id: (r.label, r.vector) for r in vectors.collect()}
    assert set(held) == {*range(240), 507}
    found = sorted(tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 3 == 0, 4, 3).collect())
    assert found == plain_negatives(held, 4, 3, 80) and found
    assert negatives.hard_negatives(vectors.filter("false"), F.lit(True)).count() == 0


def test_token_counts_equal_library(spark):
    from tokenizers import Tokenizer

    draw = random.Random(7)
    parts = ["a", "it's", "'", "'re", "'LL", " ", "  ", "\n", "\r\n", "12", "é", "日本", "?!", "<|endoftext|>", "\t", "　", "\xa0", "thing", "🙂", "----", "\x00", "\x85", "qzx"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(1500)]
    texts += ["", " ", "<|endoftext|>", "a" * 40_000, " " * 3000 + "x", "".join(draw.choices("abcdefgh", k=30_000)), "".join(chr(draw.choice([draw.randrange(0x80, 0xD800), draw.randrange(0x10000, 0x110000)])) for _ in range(5000))]
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "y")], "doc_id long, text string, N_TOKENS string")
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer).collect()}
    library = Tokenizer.from_str(tokenizer)
    for i, text in enumerate(texts):
        want = len(library.encode(text, add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len(text.encode()), want, want > 512)
    assert (found[None].n_bytes, found[None].n_tokens) == (0, 0)


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        token_counts.compile_tokenizer(tokenizer_file("word_bpe_49k.json").decode())
