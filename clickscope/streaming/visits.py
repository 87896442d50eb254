"""Shopping visits, followed while events stream in.

A visit is a user's events of which each comes at most half an hour after the one
before. Each micro-batch adds the visits that it began, prolonged, joined or replaced
to a log; the newest entry of a visit counts. No row is ever too late: one that closes
the gap between two reported visits makes them one, and the second is withdrawn.

Events are summed up by half-hour where they lie, so an account with a tenth of all events
sends at most 48 rows for each of its days and task. A micro-batch reads the visits known so far,
which are few next to the events, and compares those of its own users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.cleaning import parse_event_time, text_month
from clickscope.plans.ingest import CLEAN_EVENTS_SQL
from clickscope.schemas import RAW_EVENTS, TARGET_MONTH
from clickscope.session import materialize
from clickscope.sources.tables import table_path
from clickscope.streaming.runner import read_table, state_dir, stream_source

#: Longest pause within a visit, in seconds.
LONGEST_PAUSE = 1800

# Visits of every user: a new one starts after a pause of over half an hour.
LIVE_SESSIONS_SQL = "WITH e AS (" + CLEAN_EVENTS_SQL + """),
gaps AS (
    SELECT user_id, event_time, event_type,
           lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS before
    FROM e WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(CASE WHEN before IS NULL OR event_time - before > INTERVAL 30 MINUTE THEN 1 END)
              OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(CASE WHEN event_type = 'cart' THEN 1 END) AS carts,
       count(CASE WHEN event_type = 'purchase' THEN 1 END) AS purchases
FROM numbered GROUP BY user_id, visit"""

VISIT = "user_id bigint, started_at timestamp, ended_at timestamp, events bigint, carts bigint, purchases bigint"
COLUMNS = ["user_id", "started_at", "ended_at", "events", "carts", "purchases"]
COUNTS = ["events", "carts", "purchases"]


def spans_of(events: DataFrame, pause: int) -> DataFrame:
    """Events (user_id, at, carts, purchases) summed up to spans that lie within one visit each.

    Events of the same stretch of ``pause`` seconds are never further apart than that.
    """
    return events.groupBy("user_id", F.floor(F.col("at") / max(pause, 1)).alias("_stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.sum("carts").alias("carts"), F.sum("purchases").alias("purchases")).drop("_stretch")


def join_spans(spans: DataFrame, known: DataFrame, pause: int) -> DataFrame:
    """The visits that new ``spans`` begin or change, and the ``known`` ones that are withdrawn because they became part of another.

    Both tables hold user_id, first, last and the counts.
    """
    both = spans.withColumn("_known", F.lit(False)).unionByName(known.withColumn("_known", F.lit(True)))
    in_order = Window.partitionBy("user_id").orderBy("first", "last", "_known")
    gap = F.col("first") - F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begun = both.withColumn("_begins", F.when(gap <= pause, 0).otherwise(1))
    numbered = begun.withColumn("_visit", F.sum("_begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    visit = Window.partitionBy("user_id", "_visit")
    whole = numbered.select(
        "user_id", "_known", "first", F.struct("last", *COUNTS).alias("_own"), F.min("first").over(visit).alias("_start"),
        F.struct(F.max("last").over(visit).alias("last"), *(F.sum(c).over(visit).alias(c) for c in COUNTS)).alias("_all"),
        F.count(F.lit(1)).over(visit).alias("_parts"), F.row_number().over(visit.orderBy("first", "last", "_known")).alias("_part"))
    leads = F.col("_part") == 1
    changed = whole.where((leads & ((F.col("_parts") > 1) | ~F.col("_known"))) | (F.col("_known") & (F.col("first") != F.col("_start"))))
    return changed.select("user_id", "first", F.when(leads, F.col("_all")).otherwise(F.col("_own")).alias("v"),
                          (~leads).alias("withdrawn")).select("user_id", "first", "v.*", "withdrawn")


def follow_visits(spark: SparkSession, source: str, out_dir: str, pause: int = LONGEST_PAUSE,
                  files_per_step: int = 1000) -> None:
    """Process the events of ``source`` that have arrived since the last run and log the visits they change.

    Progress lies in the stream's checkpoint. A micro-batch that is repeated after a stop starts from the
    log's earlier entries and replaces its own, so no event is lost or counted twice.
    Events without a user or a valid time in the target month are left out; repeated lines count each time.
    """
    text = F.col("event_time")
    events = (spark.readStream.schema(RAW_EVENTS).option("maxFilesPerTrigger", files_per_step)
              .parquet(stream_source(source))
              .where(F.col("user_id").isNotNull() & (text_month(text) == TARGET_MONTH))
              .select("user_id", F.unix_seconds(parse_event_time(text)).alias("at"),
                      F.coalesce(F.col("event_type") == "cart", F.lit(False)).cast("long").alias("carts"),
                      F.coalesce(F.col("event_type") == "purchase", F.lit(False)).cast("long").alias("purchases"))
              .where(F.col("at").isNotNull()))

    def log(rows: DataFrame, epoch_id: int) -> None:
        spans = materialize(spans_of(rows, pause))
        known = visits_so_far(spark, out_dir, epoch_id).join(spans.select("user_id").distinct(), "user_id", "left_semi").select(
            "user_id", F.unix_seconds("started_at").alias("first"), F.unix_seconds("ended_at").alias("last"), *COUNTS)
        (join_spans(spans, known, pause)
         .select("user_id", F.timestamp_seconds("first").alias("started_at"), F.timestamp_seconds("last").alias("ended_at"),
                 *COUNTS, "withdrawn")
         .write.mode("overwrite").parquet(f"{out_dir}/changes/epoch={epoch_id}"))

    (events.writeStream.foreachBatch(log).option("checkpointLocation", f"{out_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def visits_so_far(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """Every visit as the log has it now, or had it before micro-batch ``before``; those still open included."""
    log = read_table(spark, f"{out_dir}/changes", [*COLUMNS, "withdrawn", "epoch"], VISIT + ", withdrawn boolean, epoch int")
    log = log if before is None else log.where(F.col("epoch") < before)
    newest = F.max_by(F.struct("ended_at", "events", "carts", "purchases", "withdrawn"), "epoch").alias("v")
    return (log.groupBy("user_id", "started_at").agg(newest).select("user_id", "started_at", "v.*")
            .where(~F.col("withdrawn")).select(*COLUMNS))


def finished_visits(spark: SparkSession, out_dir: str, pause: int = LONGEST_PAUSE) -> DataFrame:
    """The visits that are over: the stream has seen events more than ``pause`` seconds after their end."""
    visits = visits_so_far(spark, out_dir)
    clock = visits.agg(F.max(F.unix_seconds("ended_at")).alias("clock"))
    # The clock is a single row.
    return visits.join(F.broadcast(clock), F.unix_seconds("ended_at") + pause < F.col("clock")).select(*COLUMNS)


def live_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of the export in ``folder``, one row each, after all events that have arrived."""
    out_dir = state_dir(spark, "live_sessions", folder)
    follow_visits(spark, table_path(folder, "shop_events"), out_dir)
    return visits_so_far(spark, out_dir)
