"""What users buy: products that belong together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.plans.common import clean_at
from clickscope.session import materialize


def frequent_sets(baskets: DataFrame, at_least: int = 2, one_in: int = 1000) -> DataFrame:
    """Sets of two or more products that enough of ``baskets(products)`` contain: (products, users, share, lift).

    A set counts if it is wholly in at least ``at_least`` baskets and one in ``one_in``. The search grows sets
    along prefix trees of frequent products, so a large basket is never expanded into all its pairs.
    ``lift`` is the set's share of baskets over what independent purchases would give.
    """
    total = baskets.count()
    least = max(at_least, -(-total // one_in))
    found = materialize(FPGrowth(itemsCol="products", minSupport=min((least - 0.5) / max(total, 1), 1.0)).fit(baskets).freqItemsets)
    own = found.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), (F.col("freq") / total).alias("own"))
    sets = found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(F.sort_array("items").alias("products"), F.col("freq").alias("users"))
    chance = (sets.select("products", F.explode("products").alias("product")).join(own, "product")
              .groupBy("products").agg(F.product("own").alias("chance")))
    share = F.col("users") / total
    return sets.join(chance, "products").select("products", "users", share.alias("share"), (share / F.col("chance")).alias("lift"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that the same users buy more often than chance would have it."""
    bought = clean_at(spark, folder).where("event_type = 'purchase' AND user_id IS NOT NULL")
    return frequent_sets(materialize(bought.groupBy("user_id").agg(F.collect_set("product_id").alias("products")).select("products")))
