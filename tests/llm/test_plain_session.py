"""Every operator with Python steps in a session that knows nothing of the package's folder."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: The folder of the package is known to this process alone, not to Spark's Python workers.
SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from ledgerloom.llm import {module}, words
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
docs = spark.createDataFrame([(1, "one two three"), (2, "four five six")], "doc_id int, text string")
vectors_ = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id int, embedding array<double>")
assert {call}.count() == 2
"""

CALLS = {
    "licenses": "licenses.find_licenses(docs)",
    "bpe": "bpe.decode_texts(bpe.encode_texts(docs, {bytes([b]): b for b in range(256)}), {bytes([b]): b for b in range(256)})",
    "decontaminate": "decontaminate.mark_leaks(docs, docs.withColumnRenamed('doc_id', 'item_id'))",
    "near_duplicates": "near_duplicates.near_duplicates(docs)",
    "repeats": "repeats.cut_repeats(docs)",
    "languages": "languages.identify_languages(docs, languages.learn_profiles(docs.selectExpr('text', \"'en' lang\")))",
    "vectors": "vectors.link_vectors(vectors_)",
    "periodic": "periodic.collapse_runs(docs)",
    "resample": "resample.resample(docs, docs)",
}


def test_operators_ship_what_their_tasks_import(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    running = {m: subprocess.Popen([sys.executable, "-c", SCRIPT.format(root=ROOT, module=m, call=call)], cwd=tmp_path, env=env,
                                   stdout=subprocess.DEVNULL, stderr=subprocess.PIPE, text=True) for m, call in CALLS.items()}
    errors = {m: p.communicate(timeout=300)[1][-2000:] for m, p in running.items()}
    assert not {m: errors[m] for m, p in running.items() if p.returncode}
