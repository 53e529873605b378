"""Jobs over the text tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlytics.llm.exact_dedup import find_copies
from simlytics.llm.html_text import extract_text
from simlytics.llm.labelled import held_out
from simlytics.llm.mixing import mix_sources
from simlytics.llm.near_dedup import near_duplicates
from simlytics.llm.packing import pack_documents
from simlytics.llm.quality import learn_quality, score_quality
from simlytics.llm.repeated_lines import drop_repeated_lines
from simlytics.llm.similar_vectors import similar_vectors
from simlytics.llm.toxicity import learn_lexicon, score_toxicity
from simlytics.llm.vector_search import nearest_vectors
from simlytics.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=3, percent=85)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return _predicted(score_toxicity(docs, learn_lexicon(docs, _table(spark, data_dir, "labels"))), 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a field over its lines learned from the labels."""
    docs = _table(spark, data_dir, "documents")
    return _predicted(score_quality(docs, learn_quality(docs, _table(spark, data_dir, "labels"))), 0.3)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the same or another document."""
    return drop_repeated_lines(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placement of every document in training sequences of 1,024 tokens, with a checksum per piece."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts, with the later half of the documents as the batch that arrives."""
    docs = _table(spark, data_dir, "documents")
    middle = docs.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0]
    arrived = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(True))
    return find_copies(docs.where(~arrived), docs.where(arrived))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all of them."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.98 or more."""
    return similar_vectors(_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
