import random

import pytest

from clickscope.operators.calibration import calibrate, fit_calibration


def pooled(rows):
    """Isotonic regression by pooling neighbours that are out of order."""
    blocks = []
    for score in sorted({s for s, _ in rows}, key=lambda s: (s != s, s)):
        own = [y for s, y in rows if s is score or s == score]
        blocks.append([sum(own), len(own), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {s: a / n for a, n, scores in blocks for s in scores}


def test_equals_pooling_neighbours(spark):
    rng, inf, nan = random.Random(12), float("inf"), float("nan")
    rows = [("m", s := round(rng.random(), 2), int(rng.random() < s * s)) for _ in range(3000)]
    rows += [("one class", 0.1, 1), ("one class", 0.7, 1), ("falling", 0.1, 1), ("falling", 0.2, 0), ("odd", -inf, 0), ("odd", inf, 0), ("odd", nan, 1), ("odd", nan, 0)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_no long, model string, score double, label int").repartition(7)
    want = {m: {repr(s): v for s, v in pooled([(nan if s != s else s, y) for k, s, y in rows if k == m]).items()} for m in {r[0] for r in rows}}
    got = calibrate(table, fit_calibration(table)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.calibrated == pytest.approx(want[r.model][repr(r.score)])
    assert calibrate(table.limit(0), fit_calibration(table.limit(0))).count() == 0
