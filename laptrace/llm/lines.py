"""Cross-site boilerplate: lines that stand on many distinct sites, found with mergeable sketches.

Every line's hash gets a HyperLogLog sketch of the sites it stands on. Sketches
merge, so a line on a third of all pages costs no more than a rare one. Only for
lines whose estimate is near the threshold are the sites counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.text import free_name, row_key, saved

SKETCH_BITS = 12  # log2 of the sketch's registers: a relative error of about 2 %
NEAR = 0.2  # estimates within this share of the threshold are counted exactly


def _lines(docs: DataFrame, site: str) -> DataFrame:
    """Every line of every row that is not blank: row key, document id, position, hash of the trimmed line and site."""
    split = F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("at", "line")
    rows = docs.select("doc_id", row_key().alias("row_key"), F.xxhash64(F.coalesce(site, F.lit(""))).alias("site"), split)
    rows = rows.withColumn("line", F.trim("line", F.lit(" \t\r"))).filter(F.col("line") != "")
    return rows.select("doc_id", "row_key", "at", "site", F.xxhash64("line").alias("hash"))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """hash, sites and the first place (document, row, position) of every line on at least min_sites sites."""
    place = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "at")).alias("first")
    found = lines.groupBy("hash").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), place)
    found = saved(found.select("hash", "first", F.hll_sketch_estimate("sketch").alias("sites")).filter(F.col("sites") >= min_sites * (1 - NEAR) - 1), "line-spread")
    unsure = F.col("sites") <= min_sites * (1 + NEAR) + 1
    exact = lines.join(found.filter(unsure).select("hash"), "hash", "left_semi").select("hash", "site").distinct()
    exact = exact.groupBy("hash").agg(F.count("*").alias("exact"))
    found = found.join(exact, "hash", "left").withColumn("sites", F.coalesce("exact", "sites")).drop("exact")
    return saved(found.filter(F.col("sites") >= min_sites), "boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, site: str = "source") -> DataFrame:
    """docs with boilerplate lines removed from text, and lines_removed.

    A line of any length that stands on at least min_sites distinct sites stays at
    its first place (smallest doc_id) and goes everywhere else, so no content is
    lost. Lines compare without surrounding white space; blank lines stay. Null sites
    count as one site. All rows stay, also those left with an empty text; a null
    text stays null; repeated rows are treated alike; other columns are kept.
    """
    lines = saved(_lines(docs, site), "lines")
    found = boilerplate_lines(lines, min_sites)
    gone = lines.join(found.select("hash", "first"), "hash").filter((F.col("first.row_key") != F.col("row_key")) | (F.col("first.at") != F.col("at")))
    key, drop, split = (free_name(docs, name) for name in ("row_key", "gone", "split"))
    # a row's positions, at most one for each of its own lines
    gone = saved(gone.groupBy(F.col("row_key").alias(key)).agg(F.collect_set("at").alias(drop)), "removed-lines")
    cleaned = docs.withColumn(key, row_key()).join(gone.hint("shuffle_hash"), key, "left")
    cleaned = cleaned.withColumn(split, F.when(F.col(drop).isNotNull(), F.split("text", "\n")))
    rest = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), drop)
    text = F.array_join(F.transform(rest, lambda at: F.get(F.col(split), at)), "\n")
    cleaned = cleaned.withColumn("text", F.when(F.col(drop).isNull(), F.col("text")).otherwise(text))
    return cleaned.withColumn("lines_removed", F.coalesce(F.size(drop), F.lit(0))).drop(key, drop, split)
