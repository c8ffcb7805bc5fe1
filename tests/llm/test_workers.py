"""Jobs whose helpers are shipped by value run on workers that cannot import this package."""

import os
import subprocess
import sys

import tillfold

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark import cloudpickle
from pyspark.sql import SparkSession
import tillfold
from tillfold.llm import bpe, quality_classifier, token_counts

cloudpickle.register_pickle_by_value(tillfold)
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())

def importable(_):
    try:
        import tillfold
        return True
    except ModuleNotFoundError:
        return False

assert spark.sparkContext.parallelize([0], 1).map(importable).collect() == [False]
rows = [(i, ("good words here " if i % 2 else "BAD 123 ") * (i % 7 + 1), i % 2) for i in range(60)]
docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
assert bpe.encode_texts(docs, decode=True).where("length(decoded) > 0").count() == 60
model = quality_classifier.train_quality_model(docs)
assert quality_classifier.score_quality(docs, model).where("score between 0 and 1").count() == 60
assert token_counts.count_tokens(docs).where("n_tokens > 0").count() == 60
print("finished")
"""


def test_workers_need_no_package(scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(tillfold.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, f"{scratch}/shared"], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("finished"), done.stderr[-3000:]
