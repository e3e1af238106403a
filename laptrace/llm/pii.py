"""Personal data: patterns propose spans, checksums confirm them, context adjusts their score.

All of it is SQL expressions. A pattern runs twice over a text, once to split it
and once to list its matches; positions follow from the lengths of both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from laptrace.llm.text import row_key, saved

# Possessive repeats, and starts only where a match can begin, keep every pattern
# linear on long runs. \G is where the match before ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: account numbers' lengths and the countries that use them
ACCOUNTS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _account(length: int, countries: str) -> str:
    """Numbers of one length, in one piece or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    spaced = rf"(?:\x20[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20[A-Z0-9]{{{rest}}}" if rest else "")
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[A-Z0-9]{{{length - 4}}}|{spaced})"


IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_account(*a) for a in ACCOUNTS.items())})(?![A-Za-z0-9])"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": IBAN, "national_id": NATIONAL_ID}
KINDS = list(PATTERNS)
#: reported whatever their score; the others need MIN_SCORE
BASE = KINDS[:4]
#: score of a confirmed span without context, and the words nearby that raise it
SCORES = {
    "email": (0.9, "mail|contact|write"),
    "ip": (0.6, "ip|host|server|address|login"),
    "card": (0.9, "card|visa|master|credit|payment|karte|carte|tarjeta"),
    "phone": (0.7, "phone|tel|call|mobile|fax|telefon"),
    "iban": (0.9, "iban|account|bank|konto|compte|cuenta"),
    "national_id": (0.3, "ssn|social|security|national|passport|identity"),
}
CONTEXT = 40
RAISE = 0.3
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """The remainder of an account number by 97, with its first four characters last and letters as 10 to 35."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def take(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(value >= 65, (rest * 100 + value - 55) % 97).otherwise((rest * 10 + value - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), take)


def _confirmed(kind: str, match: Column) -> Column:
    count = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return count.between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return count.between(10, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _matches(kind: str) -> Column:
    """All matches of a kind in text, each with the text since the match before: its length, whether it only parts
    the two, and how far its last context word is from its end and its first from its start. A last row without a
    match tells of the text behind them."""
    pattern = PATTERNS[kind]
    words = SCORES[kind][1]
    pairs = F.arrays_zip(F.split("text", pattern, -1).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match"))

    def far(side: Column, pattern: str) -> Column:
        return F.nullif(F.length(F.regexp_extract(F.lower(side), pattern, 1)), F.lit(0))

    def describe(pair: Column, at: Column) -> Column:
        gap = pair["gap"]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), at.alias("at"), F.length(gap).alias("gap"),
            ((F.length(gap) <= CONTEXT) & ~gap.rlike(r"[\p{L}\p{N}]")).alias("parts"),
            far(F.right(gap, F.lit(CONTEXT)), f"(?s)^.*((?:{words}).*)$").alias("last"),
            far(F.left(gap, F.lit(CONTEXT)), f"(?s)^(.*?(?:{words}))").alias("first"), pair["match"].alias("match"))

    return F.when(F.col("text").rlike(pattern), F.transform(pairs, describe))


def _with_context(rows: DataFrame) -> DataFrame:
    """Matches with near: whether a context word stands within CONTEXT characters before or behind.

    Other matches of the kind, and what only parts them, do not count as distance:
    all numbers of a list share the words before and behind it.
    """
    so_far = Window.partitionBy("row_key", "kind").orderBy("at")
    behind = Window.partitionBy("row_key", "kind").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    length = F.when(F.col("parts"), 0).otherwise(F.col("gap"))
    rows = rows.withColumn("place", F.sum(length).over(so_far))
    before = F.max(F.col("place") - F.col("last")).over(so_far) >= F.col("place") - CONTEXT
    after = F.min(F.col("place") - length + F.col("first")).over(behind) <= F.col("place") + CONTEXT
    return rows.withColumn("near", F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))).filter("match is not null")


def find_spans(docs: DataFrame) -> DataFrame:
    """row_key, kind (its number in KINDS), start, end and score of every reported span of docs (doc_id, text)."""
    kinds = F.array_compact(F.array(*[_matches(kind) for kind in KINDS]))
    rows = docs.select(row_key().alias("row_key"), "text").select("row_key", F.explode(F.flatten(kinds)).alias("m")).select("row_key", "m.*")
    rows = saved(rows, "pii-matches").repartition("row_key").dropDuplicates(["row_key", "kind", "at"])
    so_far = Window.partitionBy("row_key", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    rows = _with_context(rows.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.length("match")))
    confirmed, score = F.lit(False), F.lit(0.0)
    for number, kind in enumerate(KINDS):
        own, base = F.col("kind") == number, SCORES[kind][0]
        confirmed = F.when(own, _confirmed(kind, F.col("match"))).otherwise(confirmed)
        score = F.when(own, F.lit(base) + F.when(F.col("near"), RAISE).otherwise(0.0)).otherwise(score)
    rows = rows.filter(confirmed).withColumn("score", F.least(F.lit(1.0), F.round(score, 2)))
    return rows.filter((F.col("kind") < len(BASE)) | (F.col("score") >= MIN_SCORE)).select("row_key", "kind", "start", "end", "score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of docs (doc_id, text): counts of the base kinds, all spans, and a digest of the base spans.

    Spans are in code points with an exclusive end. spans lists kind:start:end by
    start, then kind; detected has the same with scores. Null and empty texts have
    no spans; repeated rows each get their row; other columns are ignored.
    """
    names = F.array(*map(F.lit, KINDS))
    found = find_spans(docs).groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "score"))).alias("found"))
    rows = docs.select("doc_id", row_key().alias("row_key")).join(found, "row_key", "left")
    rows = rows.withColumn("found", F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")))

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = told(F.filter("found", lambda s: s["kind"] < len(BASE)))
    detected = F.transform("found", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["score"].alias("score")))
    return rows.select("doc_id", *map(number, BASE), F.sha2(base, 256).alias("base_sha256"), told(F.col("found")).alias("spans"), detected.alias("detected"))
