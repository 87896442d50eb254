"""Routes that many visits share: lists of places passed in order, with others in between.

Visits that pass the common places in the same order count as one, with a weight, and
routes grow step by step. Each step counts the routes that can still be common where the visits lie, so only
counts are sent between tasks, however many routes a visit holds.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.session import materialize


def _orders(stops: DataFrame, goals: DataFrame, places: list) -> DataFrame:
    """Each order in which visits pass ``places``, with the visits that share it and those of them that reached their goal.

    An order lists places by their number; one reached in the same second as the place before it stands as -1 - number.
    A visit becomes one row of at most one entry for each second and place.
    """
    numbers = stops.sparkSession.createDataFrame(list(enumerate(places)), "n int, place string")
    passed = stops.join(F.broadcast(numbers), "place").select("visit", F.struct("at", "n").alias("stop"), F.lit(None).cast("boolean").alias("reached"))
    ends = goals.select("visit", F.lit(None).cast(passed.schema["stop"].dataType).alias("stop"), "reached")
    visits = passed.unionByName(ends).groupBy("visit").agg(F.sort_array(F.collect_set("stop")).alias("s"), F.bool_or("reached").alias("reached"))
    order = F.transform("s", lambda x, i: F.when(F.get("s", i - 1)["at"] == x["at"], -1 - x["n"]).otherwise(x["n"]))
    return visits.where(F.size("s") > 1).groupBy(order.alias("places")).agg(F.count("*").alias("visits"), F.count_if("reached").alias("reached"))


def _count(orders: DataFrame, paths: list) -> DataFrame:
    """Visits that contain each of ``paths``, and those of them that reached their goal, by the path's position in the list."""
    tree = {}
    for n, (*head, last) in enumerate(paths):
        node = tree
        for place in head:
            node = node.setdefault(place, {})
        node[last] = n

    def follow(node: dict, times: dict, at: int, held: list) -> None:
        for place in (node.keys() & times.keys()):
            later = times[place]
            i = bisect_right(later, at)
            if i < len(later):
                if isinstance(node[place], dict):
                    follow(node[place], times, later[i], held)
                else:
                    held.append(node[place])

    def run(batches):
        sums = np.zeros((2, len(paths)), np.int64)
        for batch in batches:
            for places, *weights in zip(*(c.to_pylist() for c in batch.columns)):
                times, at, held = {}, 0, []
                for place in places:
                    at += place >= 0
                    times.setdefault(max(place, -1 - place), []).append(at)
                follow(tree, times, 0, held)
                sums[:, held] += np.array(weights)[:, None]
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(s[some]) for s in sums)], ["n", "visits", "reached"])

    return orders.mapInArrow(run, "n long, visits long, reached long").groupBy("n").agg(F.sum("visits").alias("visits"), F.sum("reached").alias("reached"))


def frequent_paths(stops: DataFrame, goals: DataFrame, one_in: int = 100, at_least: int = 2) -> DataFrame:
    """Paths of two or more places that at least one in ``one_in`` visits and ``at_least`` visits contain.

    ``stops(visit, place, at)`` says when (in whole seconds) a visit was where, and
    ``goals(visit, reached)`` lists every visit once and whether it reached its goal. A
    visit contains a path if it has stops at its places in this order, each
    strictly later than the one before. Returns (path, visits, reached): the visits that contain the path
    and those of them that reached their goal. Only common places and paths reach the driver.
    """
    total = goals.count()
    enough = (F.col("visits") >= at_least) & (F.col("visits") * one_in >= total)
    common = stops.select("visit", "place").distinct().groupBy("place").agg(F.count("*").alias("visits")).where(enough)
    places = sorted(r.place for r in common.collect())
    slots = stops.sparkSession.sparkContext.defaultParallelism
    orders = materialize(_orders(stops, goals, places).repartition(4 * slots))
    paths, found = [(n,) for n in range(len(places))], []
    while paths:
        # A path can only be common if it still is without its first step.
        ends = {}
        for path in paths:
            ends.setdefault(path[:-1], []).append(path[-1])
        longer = [(*path, place) for path in paths for place in ends.get(path[1:], [])]
        counts = _count(orders, longer).where(enough).collect() if longer else []
        paths = [longer[r.n] for r in counts]
        found += [([places[n] for n in path], r.visits, r.reached) for path, r in zip(paths, counts)]
    return stops.sparkSession.createDataFrame(found, "path array<string>, visits long, reached long")
