"""From raw documents to training tokens: five stages over a folder of tables.

    spark-submit corpus_pipeline.py FOLDER

Every stage gets what the one before kept. Its result is written to the shared
checkpoint folder and read back, so a lost executor never repeats a stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from laptrace.llm import benchmarks, lines, simhash, subwords, toxicity
from laptrace.llm.queries import tokenizer_file
from laptrace.llm.text import crc_remainder, read_table, saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the model learned from the labelled ones finds toxic."""
    lexicon = toxicity.learn(docs, read_table(spark, sf_dir, "labels"), crc_remainder("doc_id", 3) == 1)
    return toxicity.remove_toxic(docs, lexicon)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share from all places but the first; all documents stay."""
    return lines.remove_boilerplate(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return benchmarks.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    return subwords.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
