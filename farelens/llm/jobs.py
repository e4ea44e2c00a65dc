"""The corpus operators applied to a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import (
    decontamination,
    divergence,
    fingerprints,
    language,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    sharding,
    simhash,
    spelling,
    token_counts,
    toxicity,
)
from farelens.llm.tables import read

SHARDS = 24
VOCABULARY = "byte_bpe_50k.tiktoken"


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shards of near-equal bytes."""
    return sharding.shard_table(read(spark, data_dir, "documents"), SHARDS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of similar texts and number of links of every document."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_table(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    return decontamination.contamination_table(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from every document."""
    return mixing.mix_table(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_table(read(spark, data_dir, "documents"))


def section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines.

    The vocabulary is read from ``tokenizer_dir``, by default the folder named
    by the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.token_counts(read(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it an edited copy's and the next document's are."""
    return fingerprints.fingerprint_table(read(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.personal_data_table(read(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every document without runs of lines that repeat earlier ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of documents with near fingerprints."""
    return simhash.simhash_components(read(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words set a source apart."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the far more frequent word that each is a variant of."""
    return spelling.spelling_variants(read(spark, data_dir, "documents"))
