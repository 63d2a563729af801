"""The corpus operators applied to whole tables of a folder.

Each function takes a session and a folder of Parquet tables (`documents`,
`labels`, `benchmark`, `embeddings`, `pages`) and returns one operator's result
with its standard parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm import (contamination, language_model, line_quality, mixing, near_text, near_vectors, packing,
                            repeated_spans, site_lines, toxicity, url_rules)
from cubewright.llm.sampling import held_out
from cubewright.sources.tables import read_table


def _scores(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id", 3).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    return contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of one label that point in nearly the same direction."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each text under a language model of the corpus."""
    return language_model.score_texts(read_table(spark, folder, "documents")).drop("perplexity")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text, learnt from the labelled documents."""
    docs = read_table(spark, folder, "documents")
    return _scores(line_quality.score_quality(docs, line_quality.train_quality(docs, read_table(spark, folder, "labels"))))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages of 20 words that occurred earlier in the corpus."""
    return repeated_spans.remove_repeated_spans(read_table(spark, folder, "documents")).drop("kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text, learnt from the labelled documents."""
    docs = read_table(spark, folder, "documents")
    return _scores(toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))))


def text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share most of their four-word shingles."""
    return near_text.near_duplicates(read_table(spark, folder, "documents"), shingle=4)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the standard url rules on each page."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"))


def site_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that recur over its source, and how many those were."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return site_lines.drop_frequent_lines(docs, count_col="n_dropped").select(
        F.col("doc_id"), F.col("source"), F.col("n_dropped"), F.col("text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document to mix the sources; those labelled good are drawn earlier, bad ones later."""
    quality = read_table(spark, folder, "labels").select("doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5))
    return mixing.mix_sources(read_table(spark, folder, "documents"), quality).drop("source")
