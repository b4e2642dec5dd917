"""Operators run on executors that have no copy of the package."""

import os
import subprocess
import sys

import pytest

pytest.importorskip("skillgrid.llm")

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", os.path.join(os.getcwd(), "shared")).getOrCreate())
def found(_):
    import importlib.util
    return [importlib.util.find_spec("skillgrid") is not None]
assert not any(spark.sparkContext.parallelize([1]).mapPartitions(found).collect())
sys.path.insert(0, sys.argv[1])
from skillgrid.llm import alignment, collocations, html_text, language, packing
rows = [(i, "the river rose for days and the road was gone", "en", "a") for i in range(20)]
docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
file = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
assert language.identify_languages(docs).count() == 20
assert collocations.collocations(docs).count() > 0
assert packing.pack(docs, file("word_bpe_49k.json")).count() == 20
assert alignment.align_tokens(docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model")).count() == 20
assert html_text.extract_text(docs.selectExpr("doc_id page_id", "'u' url", "text html")).count() == 20
print("all ran")
"""


def test_operators_run_where_the_package_is_not_installed(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "all ran" in done.stdout, done.stderr[-3000:]
