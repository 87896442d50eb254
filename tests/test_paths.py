import random
from collections import Counter
from itertools import product
from pathlib import Path

from clickscope.operators.paths import frequent_paths


def contains(stops, path):
    at = -1
    for place in path:
        later = [t for p, t in stops if p == place and t > at]
        if not later:
            return False
        at = min(later)
    return True


def test_equals_trying_every_path(spark):
    rng = random.Random(9)
    visits = {v: [(rng.choice("abcd"), rng.randrange(6)) for _ in range(rng.randrange(7))] for v in range(60)}
    visits[99] = [("a", t) for t in range(200)] + [("b", 300)]
    goals = {v: v % 3 == 0 for v in visits}
    stops = spark.createDataFrame([(str(v), p, t) for v, s in visits.items() for p, t in s * 2], "visit string, place string, at long")
    reached = spark.createDataFrame([(str(v), g) for v, g in goals.items()], "visit string, reached boolean")
    plain = {}
    for size in (2, 3, 4, 5):
        for path in product("abcd", repeat=size):
            holding = [v for v, s in visits.items() if contains(s, path)]
            if len(holding) >= 2 and len(holding) * 20 >= len(visits):
                plain[path] = (len(holding), sum(goals[v] for v in holding))
    got = frequent_paths(stops, reached, one_in=20).collect()
    assert {tuple(r.path): (r.visits, r.reached) for r in got} == plain and max(Counter(len(r.path) for r in got)) >= 3
    assert frequent_paths(stops.limit(0), reached.limit(0)).count() == 0


def test_visits_with_many_routes_store_no_row_for_each(spark):
    stored = lambda: sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("part-*"))
    stops = spark.range(300).selectExpr("cast(id as string) as visit", "explode(sequence(0, 7)) as at").selectExpr("visit", "char(97 + at) as place", "cast(at as long) as at")
    goals = stops.select("visit").distinct().selectExpr("visit", "visit < '2' as reached")
    before = stored()
    found = frequent_paths(stops, goals).collect()
    assert len(found) == 2 ** 8 - 9 and {(r.visits, r.reached) for r in found} == {(300, 112)}
    assert stored() - before < 100_000
