"""Raw CSV files, stored as text tables, read into typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.prefix import running_totals
from clickscope.schemas import CLUSTER_FEATURES
from clickscope.sources.tables import table_path

EVENT_FIELDS = {
    "event_time": "string", "event_type": "string", "product_id": "bigint", "category_id": "bigint", "category_code": "string",
    "brand": "string", "price": "double", "user_id": "bigint", "user_session": "string",
}


#: Text that is a number: digits with a sign and, for prices, a fraction and an exponent.
NUMBERS = {"bigint": r"\A[+-]?[0-9]+\z", "double": r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"}


def _fields(text, count: int) -> Column:
    """The first ``count`` fields of one CSV line as an array; empty ones, quoted or not, are null."""
    names = [f"c{i}" for i in range(count)]
    row = F.from_csv(text, ", ".join(f"{n} string" for n in names), {"escape": '"'})
    return F.transform(F.array(*(row[n] for n in names)), lambda x: F.nullif(x, F.lit("")))


def parse_event_lines(lines: DataFrame, chunk_rows: int = 50_000) -> DataFrame:
    """Typed events of ``lines(file_name, line_id, text)``, the lines of CSV exports.

    The first line of each file names its columns. The other non-empty lines
    are numbered from 0 in file order (``row_no``) and cut into chunks of
    ``chunk_rows``. Numbering runs in buckets of lines, so one huge file is no
    single task.
    """
    heads = lines.groupBy("file_name").agg(F.min_by("text", "line_id").alias("head"), F.min("line_id").alias("first"))
    # A header has at most one field more than commas.
    widest = (heads.agg(F.max(F.regexp_count("head", F.lit(",")))).first()[0] or 0) + 1
    heads = heads.select("file_name", "first", _fields(F.col("head"), widest).alias("names"))
    body = lines.join(heads.select("file_name", "first"), "file_name").filter("line_id > first and text <> ''")
    numbered = running_totals(body.select("file_name", "line_id", "text", F.lit(1).cast("long").alias("one")), "line_id", ["one"], ("file_name",))
    rows = numbered.select("file_name", (F.col("cum_one") - 1).alias("row_no"), _fields(F.col("text"), widest).alias("fields")).join(heads, "file_name")

    def field(name: str, kind: str):
        place = F.array_position("names", F.lit(name)).cast("int")
        text = F.when(place > 0, F.get("fields", place - 1))
        return (text if kind == "string" else F.when(text.rlike(NUMBERS[kind]), text.try_cast(kind))).alias(name)

    return rows.select("file_name", "row_no", F.floor(F.col("row_no") / chunk_rows).cast("long").alias("batch_id"),
                       *(field(n, k) for n, k in EVENT_FIELDS.items()))


def csv_event_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed event rows of all raw CSV exports."""
    return parse_event_lines(spark.read.parquet(table_path(folder, "export_lines")))


def parse_profiles(files: DataFrame) -> DataFrame:
    """Segment profiles from ``files(file_id, content)``, each the whole text of a small CSV file.

    The first column is the cluster id whatever its header; the others are found by name,
    and those that a file lacks are null.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda x: x != "")
    names = F.split(F.get(lines, F.lit(0)), ",")
    rows = files.select("file_id", names.alias("names"), F.explode(F.slice(lines, F.lit(2), F.greatest(F.size(lines) - 1, F.lit(0)))).alias("line"))
    rows = rows.withColumn("fields", F.split("line", ","))

    def number(name: str):
        place = F.array_position("names", F.lit(name)).cast("int")
        return F.when(place > 0, F.get("fields", place - 1)).try_cast("double")

    return rows.select("file_id", F.get("fields", F.lit(0)).try_cast("double").cast("int").alias("cluster"),
                       *(number(c).alias(c) for c in [*CLUSTER_FEATURES, "is_purchase"]),
                       F.round(number("count")).cast("long").alias("count"), number("perc_total").alias("perc_total"))


def profile_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All stored segment profile files, keyed by file and cluster."""
    columns = ["user_event_count", "events_per_user", "cart_view_ratio", "hour_span", "events_per_hour", "avg_price_per_user",
               "unique_brands", "unique_categories", "purchase_ratio", "is_purchase", "count", "perc_total"]
    return parse_profiles(spark.read.parquet(table_path(folder, "profile_files"))).select("file_id", "cluster", *columns)
