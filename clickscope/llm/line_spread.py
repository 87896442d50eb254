"""Boilerplate lines: those that many different sites repeat.

A HyperLogLog sketch for each line counts the sites that carry it; sketches
merge map-side and over the shuffle, so a line that is on every page costs a
sketch for each task. Only lines whose estimate is too near the threshold to decide have
their sites counted exactly.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.staging import stage

#: log2 of the sketch's registers, and how many standard errors an estimate may be off.
REGISTERS, ERRORS = 10, 5


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line that holds more than white space: doc_id, site, position from 0 and a 128-bit hash of the trimmed line."""
    trimmed = F.trim("line")
    return (docs.select("doc_id", F.col("site").cast("string").alias("site"), F.posexplode(F.split(F.col("text").cast("string"), "\n")).alias("position", "line"))
            .filter(trimmed.rlike(r"\S")).select("doc_id", "site", "position", F.xxhash64(trimmed).alias("line"), F.xxhash64(F.lit(1), trimmed).alias("more")))


def boilerplate_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Hashes (line, more) of the lines that at least ``min_sites`` different sites of ``docs(doc_id, text, site)`` carry, with ``sites``.

    ``sites`` is exact near the threshold and an estimate far above it.
    """
    lines = _lines(docs)
    spread = stage(lines.groupBy("line", "more").agg(F.hll_sketch_agg("site", REGISTERS).alias("sketch"))
                   .select("line", "more", F.hll_sketch_estimate("sketch").alias("sites"))
                   .filter(F.col("sites") > 1 if min_sites > 2 else F.lit(True)), "line-spread")
    off = ERRORS * 1.04 / sqrt(1 << REGISTERS)
    near = spread.filter(F.col("sites").between(int(min_sites * (1 - off)), int(min_sites * (1 + off)) + 1)).select("line", "more")
    exact = (lines.join(near, ["line", "more"], "left_semi").select("line", "more", "site").distinct()
             .groupBy("line", "more").agg(F.count("site").alias("sites")))
    sure = spread.filter(F.col("sites") > int(min_sites * (1 + off)) + 1)
    return sure.union(exact).filter(F.col("sites") >= min_sites)


def drop_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove the lines from ``docs(doc_id, text, site)`` that at least ``min_sites`` sites carry.

    Returns doc_id, text without those lines, and removed_lines. Lines are
    compared without the blanks around them; blank lines are never
    boilerplate. Rows without a site don't add to a line's spread but lose
    boilerplate like others. Null and empty texts stay as they are. Rows that
    repeat a doc_id, and those without one, are handled by the lines that any of them loses, extra
    columns are ignored, and an empty table gives no rows.
    """
    found = stage(boilerplate_lines(docs, min_sites), "boilerplate")
    hits = (_lines(docs).join(found, ["line", "more"], "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("hits")))
    lines = F.split(F.col("text").cast("string"), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("hits", F.xxhash64(F.trim(x))))
    out = docs.select("doc_id", "text").join(hits.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return out.select("doc_id", F.when(F.col("hits").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                      F.when(F.col("hits").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long").alias("removed_lines"))
