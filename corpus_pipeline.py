"""From raw documents to token shards: the corpus pipeline.

Every stage takes (spark, docs, sf_dir), works on all that the stage before it kept, and
returns the documents that go on; the last one returns the manifest
of the token shards. Each stage's result is written as Parquet and read again
by the next, so a lost executor never costs more than the stage at work.

Every row is judged by its own text, also if its doc_id is null or repeats. Null and
empty texts are near duplicates of each other, so one of them at most reaches
the mix, which takes no text without words. Further columns stay with their rows,
whatever their names. An empty documents table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.llm import mixing, queries, shards, simhash, templates, toxicity
from clickscope.llm.staging import stage
from clickscope.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.keep_below(docs, model, queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: 3-word shingles, at most 3 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return templates.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    return mixing.repeat_documents(docs, weights=(3.0, 1.0, 2.0), total_share=1.5, most_copies=2)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards of the mix in training order; returns their manifest."""
    return shards.write_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
