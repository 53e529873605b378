"""Preparation of a training corpus: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one works on.
``run`` writes every stage's result to the shared folder, so a later stage does
not repeat the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from simlytics.llm.mixing import draw_mix
from simlytics.llm.near_dedup import drop_near_duplicates
from simlytics.llm.packing import pack_documents
from simlytics.llm.repeated_lines import drop_repeated_lines
from simlytics.llm.toxicity import drop_toxic, learn_lexicon
from simlytics.plans.workspace import materialize
from simlytics.sources.tables import table_path


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out toxic documents, by a lexicon learned from the labels."""
    return drop_toxic(docs, learn_lexicon(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated passages out of the texts, and leave out documents that have no other text."""
    return drop_repeated_lines(docs, keep_emptied=False)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights, repeating or leaving out documents."""
    return draw_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
