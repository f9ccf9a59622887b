"""The corpus pipeline: each stage's decisions take effect on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from campusflow.llm import decontamination, near_duplicates
from campusflow.llm.base import table
from tests.conftest import data_dir


def test_stages_hand_on_documents(spark):
    location = data_dir("sf0.01")
    docs = table(spark, location, "documents")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, location).cache()
        kept.append(docs.count())
        assert docs.columns == columns, name
    assert kept == sorted(kept, reverse=True) and len(set(kept)) == 4
    assert near_duplicates.near_duplicate_classes(docs).filter("copies > 1").count() == 0
    assert not decontamination.contamination(docs, table(spark, location, "benchmark")).filter("contaminated").count()


def test_mixed_documents_are_whole_and_no_source_is_lost(spark):
    texts = {i: "\n".join(f"w{i}" for _ in range(10 + i)) for i in range(40)} | {40: "long\n" * 5000}
    rows = [(i, t, "one" if i == 40 else "ab"[i % 2]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(r.text == texts[r.doc_id] for r in mixed) and {r.source for r in mixed} == {"a", "b", "one"}


def test_run_assigns_every_document_a_shard(spark):
    result = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "slot", "shard"]
    assert result.count() and not result.filter("shard is null or shard not between 0 and 23").count()


def test_shards_follow_the_mix(spark):
    """Sources that come one after another by ID are spread over all shards in proportion."""
    rows = [(i, f"word{i} " * 200, "abc"[i // 2000]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = corpus_pipeline.assign_shards(spark, docs, "").groupBy("shard").pivot("source").count().toPandas()
    assert len(counts) == 24 and counts[["a", "b", "c"]].min(axis=None) > 0.5 * 2000 / 24
