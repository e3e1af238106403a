"""The text operators on small tables with odd rows, against plain Python."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from laptrace.llm import benchmarks, groups, lines, pii, simhash, subwords

SCHEMA = "doc_id long, text string, source string, row_key string"
WORDS = "the of and ing thing ere ont stat her Ümlaut élan night 数据 stone river cloud amber silent copper".split()


def prose(seed, count):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(count))


def odd_texts():
    base = prose(1, 80)
    return [None, "", " \n\t", "one", "two words", base, base, base.upper(), base.replace("the", "a", 1), prose(2, 50), "x" * 3000, prose(3, 4000), base + " end", "nul\x00byte ▁ \r\n", "ß nobreak  space"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"site{i % 4}", "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[5], (None, prose(7, 9), None, None), (None, None, None, None)], SCHEMA)


def test_sentencepiece_round_trip(spark, docs):
    import sentencepiece

    model = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = subwords.encode_texts(docs, model, with_text=True).collect()
    assert len(rows) == docs.count()
    texts = defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add((r.text or "").replace("▁", " "))  # both spaces have the same pieces
    for r in rows:
        assert r.decoded in texts[r.doc_id]
        ids = library.encode(r.decoded, add_eos=True)
        assert list(r.token_ids) == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert subwords.encode_texts(docs.limit(0), model).count() == 0


def test_sentencepiece_random_text():
    import pyarrow as pa
    import sentencepiece

    from laptrace.llm.text import flat

    raw = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    model, library = subwords.PieceModel(raw), sentencepiece.SentencePieceProcessor(model_proto=raw)
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab eto  nrs.,▁1é🙂日\n=-") for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    ids, bounds = model.encode(*flat(pa.array(texts)))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode(text)
        assert model.decode(ids[a:b]) == library.decode(ids[a:b].tolist())
    for _ in range(2000):  # any ids, broken byte sequences among them
        some = [rng.choice([0, 1, 2, 3 + rng.randrange(256), 259, rng.randrange(259, 32000)]) for _ in range(rng.randint(0, 8))]
        assert model.decode(np.array(some, np.int32)) == library.decode(some)


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                group[root(a)] = root(b)
    return {p: root(p) for p in prints}


def test_simhash_groups(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    texts = [(r.doc_id, expected_fingerprint(r.text)) for r in docs.collect()]
    group = expected_groups({p for _, p in texts})
    least = {}
    for i, p in texts:
        if i is not None:
            least[group[p]] = min(i, least.get(group[p], i))
    expected = [(i, f"{p:016x}", least.get(group[p])) for i, p in texts]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_links_join_what_brute_force_joins(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 7)
    rng = random.Random(3)
    prints = set()
    for _ in range(60):
        centre = rng.getrandbits(64)
        for _ in range(12):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    found = groups.connected_components(simhash.near_links(spark.createDataFrame(signed, "fingerprint long"))).collect()
    root = {r.node % (1 << 64): r.root % (1 << 64) for r in found}
    expected = defaultdict(set)
    for p, r in expected_groups(prints).items():
        expected[r].add(p)
    actual = defaultdict(set)
    for p in prints:
        actual[root.get(p, p)].add(p)
    assert sorted(map(sorted, expected.values())) == sorted(map(sorted, actual.values()))


def test_keep_one_per_group(spark, docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    groups_of = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert {r.doc_id for r in rows} == groups_of
    assert len(rows) == len(groups_of)


def test_connected_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 200)] + [(500, 400), (400, 500), (7, 7)]
    found = {r.node: r.root for r in groups.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert all(found[i] == 0 for i in range(1, 201)) and found[500] == 400


def test_boilerplate_leaves_one_copy(spark):
    # made-up pages: one line on six sites, one on two
    rows = [(i, f"own line number {i}\n  all rights reserved here \nshared by two sites{i // 2}\nok", f"s{i}", "x") for i in range(6)]
    rows += [(10, None, "s1", "x"), (11, "", None, "x"), (12, "all rights reserved here", "s0", None), rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = lines.remove_boilerplate(docs.withColumn("row", F.lit(1)), min_sites=6)
    found = sorted((r.doc_id, r.text, r.lines_removed) for r in out.collect() if r.doc_id < 10)
    assert found[0] == found[1] == (0, rows[0][1], 0)
    assert found[2] == (1, "own line number 1\nshared by two sites0", 2)
    rest = {r.doc_id: (r.text, r.lines_removed) for r in out.collect()}
    assert rest[10] == (None, 0) and rest[11] == ("", 0) and rest[12] == ("", 1)
    assert "row_key" in out.columns and "row" in out.columns
    assert lines.remove_boilerplate(docs, min_sites=7).agg(F.sum("lines_removed")).first()[0] == 0
    assert lines.remove_boilerplate(docs.limit(0)).count() == 0


def test_short_boilerplate_goes_and_blank_lines_stay(spark):
    # made-up pages
    rows = [(i, f"Read more\n\npage {i}\n \n版权所有未经许可不得转载\nOK", f"s{i}", None) for i in range(5)]
    found = {r.doc_id: (r.text, r.lines_removed) for r in lines.remove_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: (rows[0][1], 0)} | {i: (f"\npage {i}\n ", 3) for i in range(1, 5)}


def test_boilerplate_near_the_threshold_is_counted_exactly(spark):
    rows = [(n * 1000 + i, f"a line on {n} sites", f"site{i}", None) for n in range(15, 45) for i in range(n)]
    found = lines.boilerplate_lines(lines._lines(spark.createDataFrame(rows, SCHEMA), "source"), 30).collect()
    assert sorted(r.sites for r in found if r.sites < 37) == list(range(30, 37)) and len(found) == 15


def test_decontamination_finds_reordered_passages(spark):
    item = prose(20, 40)
    words = item.split()
    swapped = " ".join(words[20:] + ["between", "them"] + words[:20])
    texts = [None, "", f"{prose(21, 30)} {item.upper()}. {prose(22, 30)}", swapped, " ".join(words[:20]), prose(23, 100), item]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)] + [(6, item, "s", "x"), (None, item, None, None)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, prose(24, 30)), (None, None), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles) for r in benchmarks.contaminated(docs, items).collect()}
    assert found == {(2, 1): (1.0, 1), (3, 1): (1.0, 2), (6, 1): (1.0, 1), (None, 1): (1.0, 1)}
    kept = benchmarks.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5]
    assert benchmarks.contaminated(docs, items.limit(0)).count() == 0
    assert benchmarks.contaminated(docs.limit(0), items).count() == 0


def test_tiles_match_a_sequential_tiling():
    def sequential(a, b, least=5):
        used_a, used_b = set(), set()
        while True:
            best = (0, 0, 0)
            for i in range(len(a)):
                for j in range(len(b)):
                    k = 0
                    while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and i + k not in used_a and j + k not in used_b:
                        k += 1
                    best = max(best, (k, -i, -j))
            k, i, j = best[0], -best[1], -best[2]
            if k < least:
                return len(used_b)
            used_a.update(range(i, i + k))
            used_b.update(range(j, j + k))

    rng = random.Random(9)
    for _ in range(40):
        b = [rng.randrange(30) for _ in range(30)]
        cut = rng.randrange(5, 25)
        a = [rng.randrange(30) for _ in range(5)] + b[cut:] + [99] + b[:cut]
        assert benchmarks.tiles(*word_seeds(a), *word_seeds(b))[0] == sequential(a, b)


def word_seeds(words):
    return np.arange(len(words) - 4), np.array([hash(tuple(words[i:i + 5])) for i in range(len(words) - 4)], np.int64)


def test_repetitive_texts_cost_no_more_than_their_length(spark):
    """Made-up texts of a few words over and over: every place of one matches every place of the other."""
    item = "one two three four five six seven " * 230
    docs = spark.createDataFrame([(1, item * 15), (2, prose(5, 200))], "doc_id long, text string")
    found = benchmarks.contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in found] == [(1, 7, 1.0, 1)]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def expected_spans(text):
    found = []
    for kind, (name, pattern) in enumerate([
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == 1 else False,
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[name]:
                found.append((m.start(), kind, f"{name}:{m.start()}:{m.end()}"))
    return [f for _, _, f in sorted(found)]


def test_personal_data(spark):
    # invented addresses, numbers and accounts
    texts = [None, "", "🙂 write a.b@c.de_f@g.hi or é@x.y", "1.2.3.4.5.6.7.8 and 300.1.1.1 and 001.2.3.004", "card 4111 1111 1111 1111, +49 (30) 1234-5678 +1 2",
             "GB82 WEST 1234 5698 7654 32 and GB83WEST12345698765432", "my ssn: 078-05-1120", "id 078-05-1120", "1" * 20000 + " " + "a" * 20000 + "@", "+1" * 500, "4111111111111111" * 2]
    rng = random.Random(4)
    texts += ["".join(rng.choice("12 .-+(@ab4") for _ in range(rng.randint(10, 120))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "s", "x") for i, t in enumerate(texts)] + [(2, texts[2], "s", "x")], SCHEMA)
    rows = pii.find_personal_data(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        expected = expected_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), (texts[r.doc_id], r.spans, expected)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(e.startswith(k) for e in expected) for k in ("email", "ip", "card", "phone")]
        assert [s for s in r.spans.split(",") if s.split(":")[0] in pii.BASE] == expected
    told = {r.doc_id: r.spans for r in rows}
    assert told[5] == "iban:0:27" and told[6] == "national_id:8:19" and told[7] == ""
    assert pii.find_personal_data(docs.limit(0)).count() == 0


def spans_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.spans for r in sorted(pii.find_personal_data(docs).collect())]


def test_context_stands_on_both_sides_and_around_lists(spark):
    # invented numbers
    many = ["%03d-05-1120" % i for i in range(100, 130)]
    texts = ["SSNs: 078-05-1120, 219-09-9999", "078-05-1120 (SSN)", "SSNs: " + ", ".join(many), ", ".join(many) + " are SSNs", "ssn 078-05-1120 and also 219-09-9999",
             "ssn 078-05-1120" + " far" * 12 + " 219-09-9999", "219-09-9999" + " far" * 12 + " ssn"]
    found = spans_of(spark, texts)
    assert found[:2] == ["national_id:6:17,national_id:19:30", "national_id:0:11"]
    assert [f.count("national_id") for f in found[2:]] == [30, 30, 2, 1, 0]


def test_account_numbers_end_where_their_country_says(spark):
    # invented and published sample accounts
    texts = ["BE68 5390 0754 7034 BIC GEBABEBB", "BE68 5390 0754 7034 AT61 1904 3002 3457 3201 BIC", "NO93 8601 1117 947 OK", "BE68539007547034", "BE68 5390 0754 7035"]
    assert spans_of(spark, texts) == ["iban:0:19", "iban:0:19,iban:20:44", "iban:0:18", "iban:0:16", ""]
