import datetime

import numpy as np

from clickscope.operators.drift import weekly_drift


def test_distance_is_near_the_exact_one(spark):
    rng, first = np.random.default_rng(2), datetime.date(2025, 11, 3)
    weeks = [first + datetime.timedelta(days=7 * i) for i in (0, 1, 2, 4)]
    values = {w: {"a": rng.normal(i, 1, 5000 - 900 * i), "b": rng.choice([0.0, 0.1 + 0.2 if i else 0.3, 5.0], 5000 - 900 * i, p=[0.5, 0.3, 0.2]),
                  "c": np.full(5000 - 900 * i, 7.0)} for i, w in enumerate(weeks)}
    rows = [(w, *map(float, r)) for w, v in values.items() for r in zip(*v.values())]
    got = {(r.week_start, r.feature): r for r in weekly_drift(spark.createDataFrame(rows, "week_start date, a double, b double, c double"), ["a", "b", "c"]).collect()}
    assert set(got) == {(w, f) for w in weeks[:2] for f in "abc"}
    for (week, f), r in got.items():
        x, y = (np.sort(np.round(values[w][f], 9)) for w in (week, week + datetime.timedelta(days=7)))
        at = np.concatenate([x, y])
        exact = np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()
        assert abs(r.distance - exact) < 0.004 and (r.rows, r.next_rows) == (len(x), len(y))
        assert f != "c" or r.distance == 0
