"""The operators applied to a corpus folder: functions of (spark, folder).

A folder holds the tables documents, benchmark, labels, conversations and
embeddings as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import chat, cover_tree, divergence, language, line_spread, mixing, repeats, secret_scan, shards, simhash, templates, toxicity
from clickscope.sources.tables import table_path

#: A document counts as toxic from this score on.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, folder, "documents")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    found = language.identify(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as shuffled token sequences in shard files; returns the manifest."""
    return shards.write_shards(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = cover_tree.quantised(_table(spark, folder, "embeddings"))
    return cover_tree.top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity network, learned from three quarters of the labelled documents."""
    labels = _table(spark, folder, "labels").filter(language.fold(F.col("doc_id"), 4) != 2)
    return toxicity.fit(_table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document; ``held_out`` marks those whose labels were not learned from."""
    scored = toxicity.score(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", (language.fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes: 150 % of the corpus, sources weighing 3, 1 and 2 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"), weights=(3.0, 1.0, 2.0), total_share=1.5, most_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources carry."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("site"))
    return line_spread.drop_boilerplate(docs, min_sites=10)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return templates.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the three base patterns, a check sum of their spans, and all spans."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return divergence.audit(_table(spark, folder, "documents"), min_docs=30, top_terms=50)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur more than once, as sizes and a check sum."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def chat_digest(conversations: DataFrame) -> DataFrame:
    """Check sums of the training text of ``conversations(conv_id, turn, role, text)``, read back from that text."""
    record = F.to_json(F.struct(F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")), {"ignoreNullFields": "false"})
    return chat.read_back(chat.format_conversations(conversations.select("conv_id", "turn", record.alias("record"))))
