import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickscope.llm import line_spread


def test_removes_exactly_the_lines_of_many_sites(spark):
    rng = random.Random(8)
    shared = [f"shared line {i}" for i in range(60)]
    rows = []
    for d in range(600):
        lines = [f"own {d}", "", "on every page", *(s for i, s in enumerate(shared) if rng.random() < i / 300)]
        rng.shuffle(lines)
        rows.append((d, "\n".join(lines), None if d % 50 == 0 else f"site{d % 40}", 1))
    rows += [(1000, None, "s", 1), (1001, "", "s", 1), (1002, " on every page \nrest", None, 1), (1003, "own 1\n" * 20000, "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, line long")
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site is not None:
                sites[line.strip()].add(site)
    for least in (2, 20):
        got = {r.doc_id: r for r in line_spread.drop_boilerplate(docs, least).collect()}
        assert len(got) == len(rows)
        for d, text, _, _ in rows:
            kept = None if text is None else [x for x in text.split("\n") if len(sites[x.strip()]) < least]
            assert got[d].text == (None if kept is None else "\n".join(kept))
            assert got[d].removed_lines == (0 if kept is None else text.count("\n") + 1 - len(kept))
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert line_spread.drop_boilerplate(unnamed, 20).filter("contains(text, 'on every page')").count() == 0
    assert line_spread.drop_boilerplate(docs.limit(0)).count() == 0
