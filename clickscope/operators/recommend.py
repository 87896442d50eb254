"""Product lists for every user, ranked by the learned chance of a purchase.

The chance that a user buys a product has two parts: how many users buy it at all, and
what the user has done with it so far. Both are learned from the events alone: pairs of
user and product from the earlier days are grouped by what happened between them, and the later days
show how many pairs of each group ended in a purchase.

A user's list needs the products that the user has touched and the head of the common
ranking, long enough to make up for what the user has bought. So the work grows with the
events and the lists, never with users times products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import materialize

LIST_LENGTH = 10
PAIR = ["user_id", "product_id"]


def _touched(events: DataFrame) -> DataFrame:
    """What each user did with each product: its kind (carted or not, views by powers of two) and whether it was bought."""
    def times(event_type: str) -> Column:
        return F.count(F.when(F.col("event_type") == event_type, 1))
    return events.groupBy(*PAIR).agg(
        F.struct((times("cart") > 0).alias("carted"), F.floor(F.log2(times("view") + 1)).alias("views")).alias("kind"),
        (times("purchase") > 0).alias("bought"))


def purchase_rates(events: DataFrame, learn_until: Column) -> DataFrame:
    """(kind, rate): the share of unbought pairs of each kind up to ``learn_until`` that were bought afterwards."""
    before = _touched(events.where(learn_until)).where(~F.col("bought"))
    after = events.where(~learn_until & (F.col("event_type") == "purchase")).select(*PAIR, F.lit(1).alias("hit")).distinct()
    return before.join(after, PAIR, "left").groupBy("kind").agg((F.count("hit") / F.count(F.lit(1))).alias("rate"))


def ranked_products(pairs: DataFrame, users: DataFrame, share: Column) -> DataFrame:
    """(product_id, base, place): products by the share of users who bought them, best first from 1.

    ``share`` is the part of all purchases that falls into the time that the lists look ahead.
    Places are counted within the sorted partitions and shifted by the partitions before.
    """
    bought = pairs.groupBy("product_id").agg(F.count(F.when(F.col("bought"), 1)).alias("buyers"))
    ordered = materialize(bought.orderBy(F.desc("buyers"), "product_id").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").count()
    shift = parts.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("shift"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("buyers"), "product_id"))
    return (ordered.withColumn("within", within).join(shift, "part").crossJoin(F.broadcast(users))
            .select("product_id", (F.col("buyers") * share / F.col("users")).alias("base"),
                    (F.col("within") + F.col("shift")).alias("place")))


def recommend(events: DataFrame, learn_until: Column, length: int = LIST_LENGTH) -> DataFrame:
    """(user_id, rank, product_id): for every user the ``length`` products most likely to be bought next.

    ``events`` have user_id, product_id, event_type and the columns of ``learn_until``, a condition that is
    true for the earlier days. Events without a user or product are left out. No list holds what its user has bought;
    it is shorter only if the user has bought nearly everything. Equal chances go to the smaller product_id.
    """
    events = events.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    pairs = materialize(_touched(events))
    purchase = F.col("event_type") == "purchase"
    totals = events.agg(F.count_if(purchase).alias("all"), F.count_if(purchase & ~learn_until).alias("late"))
    users = (pairs.groupBy("user_id").agg(F.count_if("bought").alias("bought")))
    # Single rows: the number of users, and the part of the purchases that fell into the later days.
    scale = users.agg(F.count(F.lit(1)).alias("users")).crossJoin(totals)
    products = materialize(ranked_products(pairs, scale, F.coalesce(F.try_divide("late", "all"), F.lit(0.0))))

    own = (pairs.where(~F.col("bought")).join(F.broadcast(purchase_rates(events, learn_until)), "kind", "left")
           .join(products, "product_id")
           .select(*PAIR, (F.col("base") + F.coalesce("rate", F.lit(0.0))).alias("chance")))
    common = (users.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("bought") + length).cast("int"))).alias("place"))
              .join(products, "place").select(*PAIR, F.col("base").alias("chance"))
              .join(pairs.select(*PAIR), PAIR, "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.desc("chance"), "product_id")
    return (own.unionByName(common).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length)
            .select("user_id", "rank", "product_id"))


def share_found(lists: DataFrame, early: DataFrame, late: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """(purchases, in_lists, in_most_bought): how many later first purchases the lists contain,
    beside a single list of the products most bought before, as shares of ``purchases``."""
    def bought(events: DataFrame) -> DataFrame:
        return events.where(F.col("event_type") == "purchase").select(*PAIR).distinct()
    before = bought(early)
    top = before.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(length)
    new = bought(late).join(lists.select("user_id").distinct(), "user_id", "left_semi").join(before, PAIR, "left_anti")
    return (new.join(lists.select(*PAIR, F.lit(1).alias("listed")), PAIR, "left")
            .join(F.broadcast(top.select("product_id", F.lit(1).alias("common"))), "product_id", "left")
            .agg(F.count(F.lit(1)).alias("purchases"), F.try_divide(F.count("listed"), F.count(F.lit(1))).alias("in_lists"),
                 F.try_divide(F.count("common"), F.count(F.lit(1))).alias("in_most_bought")))
