"""Typed readers for the input tables.

Every reader matches columns by name, casts them to the declared type and
keeps any extra columns after the declared ones, so a wider export still
loads. Catalyst prunes the columns a job never touches, so declaring the
full schema costs nothing at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.schemas import RAW_EVENTS

SCORES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

PARAMS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("param", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

SEGMENT_NAMES = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("segment_name", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside an input folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name with their declared types, then the rest.

    A declared column the input lacks comes back as typed nulls.
    """
    present = set(df.columns)
    declared = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    names = {f.name for f in schema.fields}
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*declared, *extras)


#: A scan with fewer partitions than this for each task slot is dealt out again, each partition to as many tasks.
TASKS_PER_SLOT = 8


def task_count(scan: DataFrame) -> int:
    """How many tasks to deal the rows of ``scan`` out to.

    It grows with the number of scan partitions, whose size is bounded, so a task's share stays the same for larger exports.
    """
    return max(scan.sparkSession.sparkContext.defaultParallelism, TASKS_PER_SLOT * scan.rdd.getNumPartitions())


def spread(df: DataFrame, keys: tuple = ("line_no",)) -> DataFrame:
    """Deal the rows of a scan with few partitions out to many tasks.

    An export written as one file with one row group scans as a single
    task, which would then parse every line alone. And a compressed partition holds
    millions of lines, too many to sort in one task's memory. A scan with
    many partitions for each task slot is returned untouched. The
    split hashes ``keys``: choosing the keys of the next aggregation or
    window lets that step reuse the partitioning instead of shuffling again.
    """
    if df.rdd.getNumPartitions() < TASKS_PER_SLOT * df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(task_count(df), *keys)
    return df


def read_chunked(spark: SparkSession, path: str, columns: list) -> DataFrame:
    """Read a table stored with one folder per chunk; the chunk id comes back as BIGINT
    (folder names alone would be inferred as INT)."""
    df = spark.read.parquet(path)
    return df.withColumn("batch_id", F.col("batch_id").cast("long")).select(*columns)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Raw shop event export (one row per exported line)."""
    return conform(spark.read.parquet(path), RAW_EVENTS)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Stored classifier scores: (line_no, model, label, score)."""
    return conform(spark.read.parquet(path), SCORES)


def read_params(spark: SparkSession, path: str) -> DataFrame:
    """Versioned model parameters in long form."""
    return conform(spark.read.parquet(path), PARAMS)


def read_segment_names(spark: SparkSession, path: str) -> DataFrame:
    """Display names of segment ids."""
    return conform(spark.read.parquet(path), SEGMENT_NAMES)


def events_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_events(spark, table_path(folder, "shop_events"))


def scores_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_scores(spark, table_path(folder, "model_scores"))


def params_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_params(spark, table_path(folder, "model_params"))


def segment_names_at(spark: SparkSession, folder: str) -> DataFrame:
    return read_segment_names(spark, table_path(folder, "segment_names"))
