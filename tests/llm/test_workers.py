"""Operators with the package on the Spark driver's path only, as on a cluster it isn't installed on."""

import os
import subprocess
import sys

import fleetlens

SCRIPT = """
import os, sys
sys.path.insert(0, {path!r})  # not in PYTHONPATH, so workers don't have it
from pyspark.sql import SparkSession
from fleetlens.llm import (boosted_trees, bpe, collocations, exact_dedup, html_text, mixing, quality_rules, setsketch, simhash,
                           substring_dedup, token_store, toxicity, whitening)
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4") \\
    .config("spark.checkpoint.dir", os.getcwd() + "/checkpoints").getOrCreate()
try:
    spark.range(1).rdd.map(lambda x: __import__("fleetlens")).count()
    raise SystemExit("workers have the package")
except Exception as error:
    assert "No module named 'fleetlens'" in str(error), error
for job in (exact_dedup.exact_duplicates_from, toxicity.toxicity_scores_from, bpe.round_trip_from, substring_dedup.unique_passages_from,
            simhash.near_duplicates_from, token_store.token_store_from, quality_rules.quality_rules_from,
            boosted_trees.quality_scores_from, mixing.mixture_from, html_text.page_texts_from, setsketch.near_duplicates_from,
            collocations.collocations_from, whitening.whitened_embeddings_from):
    job(spark, {root!r}).write.format("noop").mode("overwrite").save()
    print("finished", job.__module__)
"""


def test_workers_need_no_package(data_dir, tmp_path):
    path = os.path.dirname(os.path.dirname(fleetlens.__file__))
    elsewhere = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(path=path, root=os.path.join(data_dir, "sf0.001"))],
                          cwd=tmp_path, env=elsewhere, capture_output=True, text=True)
    assert done.returncode == 0 and done.stdout.count("finished") == 13, (done.stdout[-1000:], done.stderr[-3000:])
