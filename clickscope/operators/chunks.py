"""Chunk-level operators: quality counts, ingest ledger, chunk selection and splits.

A chunk is 50,000 consecutive export lines (``batch_id``). Every operator
here reduces events to one row per chunk with partial aggregation before
the shuffle, and selects chunks with scalar conditions that Catalyst pushes
below the per-chunk feature window, so selecting one chunk only computes
features for that chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.functions.cleaning import parse_event_time, text_month
from clickscope.operators.features import with_batches
from clickscope.operators.prefix import running_totals
from clickscope.schemas import CHUNK_SIZE, TARGET_MONTH
from clickscope.sources.tables import spread

# Event types a clean export uses; anything else is flagged as odd.
KNOWN_TYPES = ["view", "cart", "remove_from_cart", "purchase"]

# Chunk ids per running-total bucket: bounds the rows one task orders.
CHUNKS_PER_BUCKET = 4096


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def quality_summary(raw: DataFrame, month: int = TARGET_MONTH, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Per chunk: raw lines and the lines each cleaning rule drops or flags.

    ``kept`` equals the chunk's clean row count; ``repeated`` is lines
    delivered more than once (rows minus distinct line numbers).
    """
    t = parse_event_time(F.col("event_time"))
    bad_time = t.isNull()
    off_month = t.isNotNull() & (text_month(F.col("event_time")) != month)
    price = F.col("price")
    bad_price = price.isNull() | F.isnan(price) | price.isin(float("inf"), float("-inf"))
    typ = F.col("event_type")
    flagged = spread(with_batches(raw, chunk_size), ("batch_id", "line_no")).select(
        "batch_id", "line_no",
        bad_time.alias("_bt"), off_month.alias("_om"),
        F.col("user_id").isNull().alias("_nu"), typ.isNull().alias("_nt"),
        (typ.isNotNull() & ~typ.isin(*KNOWN_TYPES)).alias("_ot"),
        bad_price.alias("_bp"),
    )
    flags = ["_bt", "_om", "_nu", "_nt", "_ot", "_bp"]
    # Two partial aggregations: per line (copies of a line collapse to one row
    # with their count), then per chunk; no distinct-count row expansion.
    per_line = flagged.groupBy("batch_id", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), *[_count_if(F.col(f)).alias(f) for f in flags])
    per_chunk = per_line.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_lines"),
        *[F.sum(f).cast("long").alias(name) for f, name in zip(
            flags, ["bad_time", "off_month", "null_user", "null_type", "odd_type", "bad_price"])],
    )
    return per_chunk.select(
        "batch_id", F.col("rows").cast("long").alias("rows"), (F.col("rows") - F.col("_lines")).alias("repeated"),
        "bad_time", "off_month",
        (F.col("rows") - F.col("bad_time") - F.col("off_month")).alias("kept"),
        "null_user", "null_type", "odd_type", "bad_price",
    )


def ingest_ledger(raw: DataFrame, month: int = TARGET_MONTH, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Per chunk in order: rows kept by cleaning and the running total so far.

    Every chunk present in the export appears, with 0 when cleaning drops
    all its rows.
    """
    t = parse_event_time(F.col("event_time"))
    keep = t.isNotNull() & (text_month(F.col("event_time")) == month)
    per_chunk = (spread(with_batches(raw, chunk_size), ("line_no",)).groupBy("batch_id")
                 .agg(_count_if(keep).alias("rows")))
    return running_totals(per_chunk, "batch_id", ["rows"], width=CHUNKS_PER_BUCKET).select(
        "batch_id", "rows", F.col("cum_rows").alias("total_rows"))


def ledger_from_counts(raw: DataFrame, kept: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Ledger from per-chunk kept counts (``batch_id``, ``rows``) and the export's chunk ids.

    Only the line numbers of the export are read, so no time text is parsed
    again; chunks with no kept rows get 0.
    """
    ids = with_batches(raw.select("line_no"), chunk_size).select("batch_id").distinct()
    per_chunk = ids.join(kept, "batch_id", "left").select(
        "batch_id", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    return running_totals(per_chunk, "batch_id", ["rows"], width=CHUNKS_PER_BUCKET).select(
        "batch_id", "rows", F.col("cum_rows").alias("total_rows"))


def chunk_between(rows: DataFrame, lo: int | None, hi: int | None, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Rows of chunks lo <= batch_id < hi (either bound optional).

    A chunk is a range of line numbers, so the same condition is also stated
    on ``line_no``; with literal bounds Parquet skips row groups outside it.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("batch_id") >= lo)
        if "line_no" in rows.columns:
            cond = cond & (F.col("line_no") >= F.lit(int(lo) * chunk_size))
    if hi is not None:
        cond = cond & (F.col("batch_id") < hi)
        if "line_no" in rows.columns:
            cond = cond & (F.col("line_no") < F.lit(int(hi) * chunk_size))
    return rows.where(cond)


def last_chunk(rows: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Rows of the largest chunk id present; the evaluation slice.

    Features are chunk-local, so applying this to clean rows before the
    feature step gives the same feature rows and computes one chunk only.
    The chunk id is one number fetched first, which turns the selection
    into a pushed-down line-number range.
    """
    top = rows.agg(F.max("batch_id")).first()[0]
    if top is None:
        return rows.where(F.lit(False))
    return chunk_between(rows, top, top + 1, chunk_size)


def first_chunks(features: DataFrame, raw: DataFrame, n: int = 10, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Feature rows of the ``n`` smallest chunk ids of the export (before cleaning)."""
    ids = with_batches(raw.select("line_no"), chunk_size).select("batch_id").distinct()
    nth = ids.orderBy("batch_id").limit(n).agg(F.max("batch_id")).first()[0]
    if nth is None:
        return features.where(F.lit(False))
    return chunk_between(features, None, nth + 1, chunk_size)


def chunk_table(rows: DataFrame) -> DataFrame:
    """Rows and purchases per chunk (clean or feature rows), computed once and checkpointed.

    One row per chunk: small next to the events, and read by several steps.
    """
    from clickscope.session import materialize
    buy = F.col("is_purchase") == 1 if "is_purchase" in rows.columns else F.col("event_type") == "purchase"
    return materialize(rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(buy).alias("purchases")))


def chunk_split(rows: DataFrame, train: float = 0.8) -> DataFrame:
    """Whole chunks in id order: the first floor(train * chunks) are 'train', the rest 'test'.

    One row per chunk with its rows and purchases. Accepts clean rows,
    feature rows or a ``chunk_table``.
    """
    table = rows if set(rows.columns) == {"batch_id", "rows", "purchases"} else chunk_table(rows)
    per_chunk = table.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(per_chunk, "batch_id", ["_one"], width=CHUNKS_PER_BUCKET)
    total = per_chunk.select(F.count(F.lit(1))).scalar()
    head = F.floor(total * F.lit(float(train)))
    return ranked.select(
        "batch_id",
        F.when(F.col("cum__one") - 1 < head, "train").otherwise("test").alias("split"),
        "rows", "purchases",
    )


def test_cutoff(split: DataFrame) -> int | None:
    """Smallest chunk id labelled 'test'; train chunks are exactly those below it."""
    return split.where(F.col("split") == "test").agg(F.min("batch_id")).first()[0]


def train_rows(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Rows of the training head (all rows when no chunk is labelled 'test')."""
    return chunk_between(rows, None, test_cutoff(split))


def test_rows(rows: DataFrame, split: DataFrame) -> DataFrame:
    """Rows of the held-out tail."""
    cut = test_cutoff(split)
    return rows.where(F.lit(False)) if cut is None else chunk_between(rows, cut, None)


def class_counts(features: DataFrame) -> DataFrame:
    """Per chunk: purchase and other rows, and whether rebalancing applies."""
    return features.groupBy("batch_id").agg(
        _count_if(F.col("is_purchase") == 1).alias("positives"),
        _count_if(F.col("is_purchase") == 0).alias("negatives"),
    ).select("batch_id", "positives", "negatives", (F.col("positives") > 0).alias("rebalance"))


def label_distribution(rows: DataFrame) -> DataFrame:
    """Rows per label (0 and 1 always present) and each label's share in percent."""
    counts = rows.agg(
        _count_if(F.col("is_purchase") == 0).alias("n0"),
        _count_if(F.col("is_purchase") == 1).alias("n1"),
    )
    long = counts.select(F.expr("stack(2, 0, n0, 1, n1) AS (is_purchase, rows)"), (F.col("n0") + F.col("n1")).alias("_n"))
    return long.select(
        F.col("is_purchase").cast("int"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        (F.try_divide(F.col("rows").cast("double"), F.col("_n")) * 100).alias("share"),
    )
