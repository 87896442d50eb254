"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's shared folder that no earlier run used."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back.

    Later steps then reread the table instead of recomputing the plan, also
    after an executor is lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with a column ``_row`` that tells each row from all others and is the same on every read.

    Without ``columns`` whole rows come as one struct ``doc``, so that no name of theirs can clash. The key is
    the row's place in its file. A table that isn't read straight from Parquet files is staged first.
    """
    def keyed(df: DataFrame) -> DataFrame:
        file = df.metadataColumn("_metadata")
        place = F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))
        return df.select(*(columns or [F.struct(*(df[f"`{c}`"] for c in df.columns)).alias("doc")]), place.alias("_row"))

    if docs._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            return keyed(docs)
        except AnalysisException:  # rows that lie in no file, or in one without row numbers
            pass
    return keyed(stage(docs.select(*columns) if columns else docs, "rows"))
