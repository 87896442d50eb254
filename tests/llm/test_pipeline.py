import os

from pyspark.sql import functions as F

import corpus_pipeline
from clickscope.sources.tables import table_path


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = first = spark.read.parquet(table_path(folder, "documents"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        after = step(spark, docs, folder)
        assert after.columns == first.columns
        if name != "source mix":  # almost all documents are clean
            assert after.count() > 0.7 * docs.count()
        docs = after
    assert corpus_pipeline.run(spark, folder).agg({"tokens": "sum"}).first()[0] > 0


def test_extra_columns_and_empty_tables(spark, data_dir, scratch):
    docs = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "documents"))
    named_alike = [F.lit("x").alias(c) for c in ("code", "component", "copies", "hash", "position", "score", "size", "slot", "target", "tokens", "_row", "_copies", "_metadata", "doc", "_copy")]
    for name, table in (("extra", docs.select("*", *named_alike)), ("empty", docs.limit(0))):
        table.write.parquet(table_path(f"{scratch}/{name}", "documents"))
        for other in ("labels", "benchmark"):
            os.symlink(table_path(f"{data_dir}/sf0.001", other), table_path(f"{scratch}/{name}", other))
    assert corpus_pipeline.run(spark, f"{scratch}/extra").count() > 0
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0
