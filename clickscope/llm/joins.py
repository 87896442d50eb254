"""Joins on keys that can hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy from this share of all rows on, so there are at most so many heavy keys.
HEAVIEST = 10_000


def join_counted(rows: DataFrame, groups: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each key and the key's number of ``rows`` in ``n``.

    The few keys that hold more than one in HEAVIEST of the ``total`` rows are broadcast, so
    their rows stay where they are instead of meeting in one task. Null keys match nothing. ``rows`` is read twice.
    """
    heavy = F.broadcast(groups.filter(F.col("n") * HEAVIEST > max(total, 100 * HEAVIEST)))
    light = groups.filter(F.col("n") * HEAVIEST <= max(total, 100 * HEAVIEST))
    others = rows.join(heavy.select(*on), on, "left_anti")
    return rows.join(heavy, on).drop("n").union(others.join(light, on).drop("n"))
