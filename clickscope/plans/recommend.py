"""Product recommendations from the export, tested on the last days of the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.cleaning import utc_day
from clickscope.operators.recommend import recommend, share_found
from clickscope.plans.common import clean_at
from clickscope.session import job_dir

#: Last day of the month that the lists learn from; later days only test them.
LAST_DAY = 24
#: Up to this day, events show what users did; from then to LAST_DAY, what they bought after it.
LEARN_UNTIL = 18


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every user of the first 24 days; the share of later purchases they contain is written beside them."""
    out_dir = job_dir(spark, "product_recommendations", folder)
    events = clean_at(spark, folder).select("user_id", "product_id", "event_type", utc_day(F.col("event_time")).alias("day"))
    early, late = events.where(F.col("day") <= LAST_DAY), events.where(F.col("day") > LAST_DAY)
    recommend(early, F.col("day") <= LEARN_UNTIL).write.mode("overwrite").parquet(f"{out_dir}/lists")
    lists = spark.read.parquet(f"{out_dir}/lists")
    share_found(lists, early, late).write.mode("overwrite").parquet(f"{out_dir}/share_found")
    return lists
