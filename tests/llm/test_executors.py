"""Operators on executors that cannot import the library."""

import os
import subprocess
import sys
from pathlib import Path

import segmentkit

SCRIPT = """
import sys, tempfile
sys.path.append(sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from segmentkit.llm import filter_audit, languages, quality, vector_codes
from segmentkit.operators import kmeans

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir(tempfile.mkdtemp())

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.slice(0, 0) if importlib.util.find_spec("segmentkit") is None else batch

assert spark.range(1).mapInArrow(importable, "id long").count() == 0
docs = spark.range(40).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.lit("some words "), "id"), 9).alias("text"), F.lit("en").alias("lang"))
assert quality.classify(docs, docs.select("doc_id")).count() == 40
assert languages.identify(docs, docs, ["a", "s", "so"]).where("lang_pred = 'en'").count() == 40
assert filter_audit.audit(filter_audit.count_failures(filter_audit.judge(docs)), "ABCDE").count() == 600
assert vector_codes.compress(docs.select(F.col("doc_id").alias("id"), F.array("doc_id", "doc_id").alias("vector")))[0].count() == 40
assert kmeans.fit_kmeans(docs, ["doc_id"], 3).k == 3
"""


def test_executors_need_no_copy_of_the_library(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, str(Path(segmentkit.__file__).parents[1])], cwd=tmp_path, env=env, capture_output=True, text=True, check=False)
    assert run.returncode == 0, run.stderr[-3000:]
