"""From raw documents to shards ready for training.

Each stage works on all documents that the one before it kept: reject poor
texts, keep one of each group of near copies, drop documents with benchmark
passages, mix the sources to their target weights, and assign shards.

    spark-submit corpus_pipeline.py LOCATION OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from campusflow.llm import decontamination, mixing, near_duplicates, quality, sharding
from campusflow.llm.base import scratch, table


def accept_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels, accepts."""
    model = quality.fit(table(spark, location, "documents"), table(spark, location, "labels"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return near_duplicates.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, table(spark, location, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the weighted mix reads them, each whole."""
    return mixing.mix_documents(docs, whole=True)


def assign_shards(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents with their ``shard`` and the ``slot`` of the mix in which they are read.

    Shards follow the order of the mix, so each holds all sources in proportion.
    """
    return sharding.shard_documents(mixing.in_mixed_order(docs), by="slot")


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over ``{location}/documents.parquet``.

    Each stage's result is written to the shared folder and read again, so a
    lost executor never costs more than the stage at hand.
    """
    folder = scratch(spark, "corpus_pipeline")
    docs = table(spark, location, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    from campusflow.session import build_session

    shards = run(build_session(), sys.argv[1]).repartition("shard").sortWithinPartitions("shard", "slot")
    shards.write.partitionBy("shard").parquet(sys.argv[2])
