"""Mixing sources to target weights by whole copies of documents.

Every document of a source is to be copied p times on average, p being the
source's target size over its size. The whole part of p is certain; the
fraction is settled by pivotal rounding: two documents trade their
fractional mass at random until one of them has a whole number of copies,
and the other goes on to the next. Blocks of documents do this side by side, and
their leftovers meet in further blocks, level by level, until one is left for each
source. A source's words thus stay within half a document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.llm.staging import stage, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that meet in one block of the reduction tree, on average.
BLOCK = 64
SEED = 7


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float) -> DataFrame:
    """Size and target of every source of ``sized(source, size)``: (source, source_size, documents, target).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``total_share`` times all sizes by them. No target exceeds
    ``most_copies`` times its source's size; what is cut off is shared out
    again by weight. The windows run over one row for each source.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = per_source.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1))
    # By rising room for each unit of weight: a source is capped if the level that those from it on could reach is above its room.
    room = F.col("source_size") * F.lit(float(most_copies))
    filling = Window.orderBy("room_by_weight", F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    leveled = (weighted.withColumn("room_by_weight", room / F.col("weight"))
               .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(total_share))
                                     - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / F.sum("weight").over(onward))
               .withColumn("capped", F.col("room_by_weight") <= F.col("level")))
    level = F.min(F.when(~F.col("capped"), F.struct("room_by_weight", F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return leveled.withColumn("target", F.when(F.col("capped"), room).otherwise(level * F.col("weight"))).select(
        "source", "source_size", "documents", "target")


def _trade(left: Column, right: Column) -> tuple[Column, Column]:
    """One trade of mass between two documents: (the settled one with its extra copy, the one that goes on).

    Mass is measured in words, so the expected words stay as they are, and so
    does each document's expected number of copies.
    """
    left_up, left_down = (1 - left["part"]) * left["size"], left["part"] * left["size"]
    right_up, right_down = (1 - right["part"]) * right["size"], right["part"] * right["size"]
    to_left, to_right = F.least(left_up, right_down), F.least(left_down, right_up)
    chance = F.pmod(F.xxhash64(left["row"], right["row"], F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)
    gains = chance * (to_left + to_right) < to_right

    def settled(x: Column, extra: int) -> Column:
        return x.withField("part", F.lit(float(extra)))

    def moved(x: Column, mass: Column) -> Column:
        return x.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), x["part"] + mass / x["size"])))

    def pair(done: Column, on: Column) -> Column:
        return F.struct(done.alias("done"), on.alias("on"))

    result = (F.when(gains & (left_up <= right_down), pair(settled(left, 1), moved(right, -to_left)))
              .when(gains, pair(settled(right, 0), moved(left, to_left)))
              .when(left_down <= right_up, pair(settled(left, 0), moved(right, to_right)))
              .otherwise(pair(settled(right, 1), moved(left, -to_right))))
    return result["done"], result["on"]


def _settle_block(items: Column) -> Column:
    """Trade through a block: every document but one is settled; the last entry goes on."""
    def step(state: Column, item: Column) -> Column:
        done, on = _trade(state["on"], item)
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), on.alias("on"))

    start = F.struct(F.slice(items, 1, 0).alias("done"), items[0].alias("on"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, step)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), total_share: float = 1.5, most_copies: int = 2,
        chance: str = "doc_id") -> DataFrame:
    """Copies of every row of ``docs(doc_id, text, source)`` in the mix.

    Returns doc_id, source, size (words), source_size, target (words the mix
    is to take from the source) and copies, 0 to ``most_copies``. Reruns
    give equal results whatever the order of the rows: chance comes from hashes
    of ``chance`` (a column or a field of doc_id) and size. Rows that are equal in both are interchangeable. Texts
    without words, or null, have size 0 and no copy; a null source is a
    source of its own; extra columns are ignored; an empty table gives no rows.
    """
    sized = stage(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size")), "sizes")
    targets = stage(source_targets(sized, weights, total_share, most_copies), "targets")
    widest = targets.agg(F.max("documents")).first()[0] or 0
    on = sized["source"].eqNullSafe(targets["source"])
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sized.join(targets, on).select(
        "doc_id", sized["source"], "size", "source_size", "target", "documents", F.floor(share).alias("whole"), (share - F.floor(share)).alias("part"),
        F.xxhash64(chance, "size", F.lit(SEED)).alias("row"))
    kept = ["doc_id", "source", "size", "source_size", "target", "whole", "part"]
    settled = rows.filter("part = 0").select(*kept)
    open_rows, blocks = rows.filter("part > 0"), F.col("documents")
    while True:
        widest, blocks = -(-widest // BLOCK), F.ceil(blocks / BLOCK)
        items = F.array_sort(F.collect_list(F.struct("row", "size", "part", "whole", "doc_id")))
        grouped = (open_rows.groupBy("source", "source_size", "target", "documents", F.pmod("row", F.greatest(blocks, F.lit(1))).alias("block"))
                   .agg(_settle_block(items).alias("state")))
        level = stage(grouped.select("source", "source_size", "target", "documents", "state"), "settled")
        one = level.select("source", "source_size", "target", F.explode("state.done").alias("x"))
        settled = settled.union(one.select("x.doc_id", "source", "x.size", "source_size", "target", "x.whole", "x.part"))
        open_rows = level.select("source", "source_size", "target", "documents", "state.on.*")
        if widest <= 1:
            break
    last = open_rows.withColumn("part", F.round("part")).select(*kept)
    return settled.union(last).select("doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("part")).cast("int").alias("copies"))


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix` copies it.

    Rows are told apart by their place in the table, so a doc_id may be null or repeat. Chance comes
    from doc_id and text, which a rerun finds unchanged.
    """
    rows = with_row_key(docs)
    key = F.struct(F.xxhash64("doc.doc_id", F.col("doc.text").cast("string")).alias("chance"), "_row")
    copies = mix(rows.select(key.alias("doc_id"), "doc.text", "doc.source"), chance="doc_id.chance", **options)
    copies = copies.filter("copies > 0").select("doc_id._row", F.col("copies").alias("_copies"))
    return (rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select("doc.*"))
