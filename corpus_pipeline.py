"""From raw documents to training shards: each stage works on all that the one before kept.

A stage takes the session, the documents and the folder with the other tables. ``run`` writes
the result of every stage to the shared folder and reads it back for the next one, so that a lost
executor never reaches further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larkspur.llm import leaks, mixture, neardups, shards, toxicity
from larkspur.session import fresh_folder
from larkspur.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model learned from the labelled ones scores as toxic."""
    machine = toxicity.fit(toxicity.labelled_sample(docs, load(spark, sf_dir, "labels")))
    return toxicity.reject_toxic(docs, machine)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardups.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark, also a reworded one."""
    return leaks.drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until domains have their target weights."""
    return mixture.mix(docs, load(spark, sf_dir, "labels"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard and virtual slot of each document."""
    return shards.assign(docs, shards.build_map(docs, 8))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the sharded training corpus."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
