"""The text models run on workers that have no copy of the package."""

import os
import subprocess
import sys

import laptrace

#: made-up rows; the script itself finds the package by a path that workers do not get
SCRIPT = """
import os, sys, tempfile
sys.path.insert(0, {root!r})
from pyspark.sql import functions as F
from laptrace.session import build_session
from laptrace.llm import language_model, quality, toxicity
spark = build_session("local[2]", shuffle_partitions=2, extra={{"spark.checkpoint.dir": tempfile.mkdtemp()}})
docs = spark.range(60).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.when(F.col("id") % 2 == 0, "vile ").otherwise("kind "), F.col("id")).alias("text"))
labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), (1 - F.col("doc_id") % 2).alias("toxic"))
held_out = F.col("doc_id") % 5 == 0
lexicon = toxicity.learn(docs, labels, held_out)
print("ROWS", quality.score_quality(docs, quality.learn(docs, labels, held_out)).count(), toxicity.score_toxicity(docs, lexicon).count(), toxicity.remove_toxic(docs, lexicon).count() > 0,
      language_model.score_texts(docs, held_out, open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()).count())
"""


def test_models_reach_workers_by_value(tmp_path):
    root = os.path.dirname(os.path.dirname(laptrace.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "ROWS 60 60 True 60" in done.stdout, done.stderr[-2000:]
