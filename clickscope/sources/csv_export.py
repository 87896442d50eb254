"""Event exports delivered as CSV text files.

All columns are read as text and cast by name to the declared types (a bad
number becomes null rather than failing the job). When the export has no
``line_no`` column, lines are numbered in file order: file splits are
ordered by (file path, byte offset), each split's rows are counted, and a
split's first line number is the running total of the splits before it.
Only one row per split travels through the running total, so no task ever
orders the whole export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.operators.prefix import running_totals
from clickscope.schemas import RAW_EVENTS
from clickscope.session import materialize


def _typed(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    cols = []
    for f in RAW_EVENTS.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    extras = [c for c in df.columns if c not in {f.name for f in RAW_EVENTS.fields}]
    return df.select(*cols, *extras)


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``: the 0-based position of each row in file order."""
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_mono"))
    tagged = materialize(tagged)
    splits = tagged.groupBy("_file", "_start").agg(F.min("_mono").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    # One row per file split: the split table is ordered and summed, never the lines.
    order = Window.orderBy("_file", "_start")
    ranked = splits.withColumn("_split", F.row_number().over(order).cast("long"))
    offsets = running_totals(ranked, "_split", ["_n"]).select(
        "_file", "_start", "_first", (F.col("cum__n") - F.col("_n")).alias("_offset"))
    numbered = tagged.join(offsets, ["_file", "_start"])
    return numbered.withColumn("line_no", F.col("_offset") + F.col("_mono") - F.col("_first")).drop(
        "_file", "_start", "_mono", "_first", "_offset")


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw export from CSV files with a header row, typed like the Parquet export."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    if "line_no" not in raw.columns:
        raw = number_lines(raw)
    return _typed(raw)
