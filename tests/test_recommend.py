"""Product lists hold what they promise and find later purchases."""

from pyspark.sql import functions as F

from clickscope.operators.recommend import recommend
from clickscope.plans.common import clean_at
from clickscope.plans.recommend import product_recommendations
from clickscope.session import job_dir


def lists_of(rows):
    lists = {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        lists.setdefault(r.user_id, []).append(r.product_id)
        assert r["rank"] == len(lists[r.user_id])
    return lists


def test_small_catalogue(spark):
    # Made-up events (user, product, type, day) over five products.
    rows = [(1, 10, "purchase", 1), (2, 10, "purchase", 2), (3, 10, "view", 2), (3, 11, "view", 3), (2, 11, "purchase", 9),
            (4, 12, "cart", 1), (4, 12, "purchase", 9), (5, 13, "cart", 4), (5, 14, "view", 4), (5, 14, None, 4),
            (None, 15, "view", 1)]
    events = spark.createDataFrame(rows, "user_id long, product_id long, event_type string, day int")
    lists = lists_of(recommend(events, F.col("day") <= 5, length=3).collect())
    assert set(lists) == {1, 2, 3, 4, 5}
    assert lists[1] == [11, 12, 13]      # bought 10; then by number of buyers, ties to the smaller id
    assert lists[2] == [12, 13, 14]      # bought two: all that is left
    assert lists[5][0] == 13             # carted products were bought later by others
    assert recommend(events.limit(0), F.col("day") <= 5).count() == 0


def test_lists_of_the_export(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = product_recommendations(spark, folder).collect()
    lists = lists_of(got)
    early = clean_at(spark, folder).where((F.dayofmonth("event_time") <= 24) & F.col("user_id").isNotNull()).toPandas()
    assert set(lists) == set(early.user_id) and all(len(set(v)) == 10 for v in lists.values())
    assert {p for v in lists.values() for p in v} <= set(early.product_id)
    bought = early[early.event_type == "purchase"]
    assert not [1 for u, p in zip(bought.user_id, bought.product_id) if p in lists[u]]
    found = spark.read.parquet(job_dir(spark, "product_recommendations", folder) + "/share_found").first()
    assert found.purchases >= 50 and found.in_lists >= 0.3
    assert sorted(product_recommendations(spark, folder).collect()) == sorted(got)
