import random
from itertools import combinations

import pytest

from clickscope.plans.baskets import frequent_sets


def test_equals_counting_all_subsets(spark):
    rng = random.Random(11)
    baskets = [set(rng.sample(range(12), rng.randrange(1, 6))) for _ in range(90)] + [set(range(100, 900)), {5}]
    share = lambda items: sum(items <= b for b in baskets) / len(baskets)
    plain = {}
    for size in range(2, 6):
        for items in combinations(range(12), size):
            users = sum(set(items) <= b for b in baskets)
            if users >= 2 and users * 30 >= len(baskets):
                chance = 1.0
                for i in items:
                    chance *= share({i})
                plain[items] = (users, users / len(baskets), users / len(baskets) / chance)
    table = spark.createDataFrame([(list(b),) for b in baskets], "products array<long>")
    got = {tuple(r.products): (r.users, r.share, r.lift) for r in frequent_sets(table, one_in=30).collect()}
    assert set(got) == set(plain) and all(got[k] == pytest.approx(plain[k]) for k in plain)
    assert frequent_sets(table.limit(0)).count() == 0
