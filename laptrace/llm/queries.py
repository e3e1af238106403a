"""The text operators over a table folder, with production settings: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.llm import benchmarks, language_model, lines, negatives, phrases, pii, quality, records, simhash, subwords, token_counts, toxicity, vectors
from laptrace.llm.text import crc_remainder, read_table
from laptrace.session import scratch_dir


def tokenizer_file(name: str) -> bytes:
    """A tokenizer file of the folder that TOKENIZER_DIR names, read where the job is planned."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as counts and digests."""
    docs = read_table(spark, folder, "documents")
    found = subwords.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    cleaned = lines.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "lines_removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item found."""
    found = benchmarks.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", "tiles")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, spans and scores."""
    return pii.find_personal_data(read_table(spark, folder, "documents"))


def exact_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    found = vectors.integer_vectors(read_table(spark, folder, "embeddings"))
    return vectors.top_k(found, F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, learned from two thirds of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = crc_remainder("doc_id", 3) == 1
    found = toxicity.score_toxicity(docs, toxicity.learn(docs, labels, held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records, read the files back and describe each record."""
    path = scratch_dir(spark, "token-records")
    records.write_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), f"{path}/records")
    index = records.write_index(spark, f"{path}/records", f"{path}/index")
    return index.select("doc_id", "start", "n_tokens", "ids_crc32", "path", "offset", "length")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = crc_remainder("doc_id", 5) == 0
    found = quality.score_quality(docs, quality.learn(docs, labels, held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a subword model and under word shares, learned from four fifths of them."""
    held_out = crc_remainder("doc_id", 5) == 1
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out, tokenizer_file("piece_bpe_32k.model"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector. The labels of every seventh are moved on by one, so that labels and places disagree."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = negatives.labelled_vectors(read_table(spark, folder, "embeddings").withColumn("label", moved))
    return negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of each language among phrases that occur 100 times or more."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes a context of 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json").decode())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
