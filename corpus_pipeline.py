"""From raw documents to sharded training data, in five stages.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
sf_dir) that returns a DataFrame; ``run`` writes each result as Parquet and
hands it to the next stage. All stages but the last return the columns of the
documents. The last adds each row's shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import decontamination, mixing, ngram_join, sharding, toxicity
from farelens.llm.jobs import SHARDS
from farelens.llm.tables import read, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model learned from the labels does not find toxic."""
    return toxicity.without_toxic(docs, read(spark, sf_dir, "labels"), read(spark, sf_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no passage of the benchmark."""
    return decontamination.without_passages(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents up to its target, some more than once."""
    return mixing.mix_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each row, equal texts together."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
