"""Documents to token ids for language-model training, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame; ``run`` writes it as Parquet before the next stage reads it, so a
lost executor never repeats more than one stage.  All stages but the last
return the columns of the documents they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_texts, read_ranks
from ledgerloom.llm.decontaminate import drop_leaked
from ledgerloom.llm.languages import drop_unidentified
from ledgerloom.llm.near_duplicates import keep_one_of_each
from ledgerloom.llm.repeats import without_repeats
from ledgerloom.storage import Scratch
from ledgerloom.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter, and fill in the language of those without a label."""
    return drop_unidentified(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return keep_one_of_each(docs)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once; ``n_chars`` follows the text."""
    cut = without_repeats(docs)
    if "n_chars" not in docs.columns:
        return cut
    length = F.when(F.col("text").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.coalesce(length, "n_chars"))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every document, read back to make sure that they hold the whole text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode_texts(docs, ranks, read_back=True)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("substring dedup", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_leaks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    scratch = Scratch(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, folder))
    return docs
