"""Streaming jobs over the event export.

Each job is ``(spark, source, out_dir)``: ``source`` is the export (folder,
glob or single Parquet file), ``out_dir`` holds the checkpoint and the
output tables. The ``*_at(spark, folder)`` forms run on the export in an
input folder and keep their state under the session's working folder, so
running them again resumes rather than repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.cleaning import chunk_of
from clickscope.operators import chunks, profiles
from clickscope.operators.features import clean_events, event_features, with_batches
from clickscope.operators.prefix import running_totals
from clickscope.plans.purchase import score
from clickscope.plans.segments import SEGMENT_ENRICHMENT_SQL, enrich
from clickscope.schemas import CHUNK_SIZE, FEATURE_COLUMNS, PROFILE_COLUMNS, SCORED_COLUMNS
from clickscope.session import materialize
from clickscope.sources.tables import params_at, table_path
from clickscope.streaming.runner import overwrite_chunks, read_table, run_chunk_stream, state_dir

# Stored segment and PCA coordinates of every clean line.
STREAMING_CLUSTER_ASSIGNMENT_SQL = "WITH e AS (" + SEGMENT_ENRICHMENT_SQL + ")\n" + \
    "SELECT line_no, batch_id, user_id, cluster, pca1, pca2, pca3 FROM e"

FEATURES_SCHEMA = ("line_no bigint, batch_id bigint, event_time timestamp, event_type string, product_id bigint, "
                   "category_id bigint, category_code string, brand string, price double, user_id bigint, "
                   "user_session string, user_event_count bigint, hour_bucket int, is_purchase int, "
                   "events_per_user bigint, cart_view_ratio double, hour_span double, events_per_hour double, "
                   "avg_price_per_user double, unique_brands bigint, unique_categories bigint, "
                   "purchase_ratio double")
QUALITY_COLUMNS = ["batch_id", "rows", "repeated", "bad_time", "off_month", "kept", "null_user", "null_type",
                   "odd_type", "bad_price"]


# ---------------------------------------------------------------- ingest

#: Chunks that the ingest finishes together, and more where a micro-batch would take over MOST_STEPS steps: each
#: step reads the micro-batch. A stop repeats at most one step.
CHUNKS_PER_STEP, MOST_STEPS = 8, 8


def _unfinished_steps(raw: DataFrame, out_dir: str, epoch_id: int) -> list:
    """Chunks of a micro-batch that its ledger entries don't list yet, in order, one list for each step."""
    ledger = read_table(raw.sparkSession, f"{out_dir}/ledger", ["batch_id", "rows", "epoch"], "batch_id bigint, rows bigint, epoch bigint")
    done = ledger.where(F.col("epoch") == epoch_id).select("batch_id")
    left = [r[0] for r in with_batches(raw).select("batch_id").distinct().join(done, "batch_id", "left_anti").orderBy("batch_id").collect()]
    size = max(CHUNKS_PER_STEP, -(-len(left) // MOST_STEPS))
    return [left[i:i + size] for i in range(0, len(left), size)]


def resumable_ingest(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Clean and featurise only export lines not yet processed; returns the feature table.

    Each chunk's features use only that chunk's rows, and a chunk processed
    again after a restart replaces its earlier output. The ledger keeps each chunk's row count
    (running totals are added on read) and the micro-batch that finished it, so that
    a restart within a large file goes on after the last finished step.
    """
    def handle(raw: DataFrame, epoch_id: int) -> None:
        for step in _unfinished_steps(raw, out_dir, epoch_id):
            part = raw.where(chunk_of("line_no", CHUNK_SIZE).isin(step)).persist()
            try:
                overwrite_chunks(event_features(clean_events(part)), f"{out_dir}/features")
                rows = chunks.ingest_ledger(part).select("batch_id", "rows", F.lit(epoch_id).cast("long").alias("epoch"))
                overwrite_chunks(rows, f"{out_dir}/ledger")
            finally:
                part.unpersist()

    run_chunk_stream(spark, source, f"{out_dir}/checkpoint", handle)
    return read_table(spark, f"{out_dir}/features", FEATURE_COLUMNS, FEATURES_SCHEMA)


def ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per chunk and the running total, from a resumable ingest's ledger."""
    per = read_table(spark, f"{out_dir}/ledger", ["batch_id", "rows"], "batch_id bigint, rows bigint")
    return running_totals(per, "batch_id", ["rows"], width=chunks.CHUNKS_PER_BUCKET).select(
        "batch_id", "rows", F.col("cum_rows").alias("total_rows"))


def resumable_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return resumable_ingest(spark, table_path(folder, "shop_events"), state_dir(spark, "resumable_event_ingest", folder))


# ---------------------------------------------------------------- scoring

def cluster_assignment_stream(spark: SparkSession, source: str, params: DataFrame, out_dir: str) -> DataFrame:
    """Assign arriving lines to the stored segments (model versions read once, at start)."""
    models = stored_models_from(params)

    def handle(raw: DataFrame, epoch_id: int) -> None:
        rows = enrich(event_features(clean_events(raw)), models)
        overwrite_chunks(rows.select("line_no", "batch_id", "user_id", "cluster", "pca1", "pca2", "pca3"),
                         f"{out_dir}/assigned")

    run_chunk_stream(spark, source, f"{out_dir}/checkpoint", handle)
    return read_table(spark, f"{out_dir}/assigned",
                      ["line_no", "batch_id", "user_id", "cluster", "pca1", "pca2", "pca3"],
                      "line_no bigint, batch_id bigint, user_id bigint, cluster int, pca1 double, pca2 double, "
                      "pca3 double")


def purchase_scoring_stream(spark: SparkSession, source: str, params: DataFrame, out_dir: str) -> DataFrame:
    """Score arriving lines with the stored classifier."""
    models = stored_models_from(params)

    def handle(raw: DataFrame, epoch_id: int) -> None:
        overwrite_chunks(score(enrich(event_features(clean_events(raw)), models), models), f"{out_dir}/scored")

    run_chunk_stream(spark, source, f"{out_dir}/checkpoint", handle)
    return read_table(spark, f"{out_dir}/scored", SCORED_COLUMNS,
                      "line_no bigint, batch_id bigint, user_id bigint, label int, score double, prediction int")


def profile_totals_stream(spark: SparkSession, source: str, params: DataFrame, out_dir: str) -> DataFrame:
    """Running per-segment sums and counts over the stream, and the segment profile after every chunk.

    The state is one small table per micro-batch (k rows for each of its chunks: the totals
    after the chunk), stored under ``totals/epoch=<id>``. Micro-batch e starts from the last totals
    of the newest earlier epoch, adds its chunks in order and writes epoch e, so a
    replayed micro-batch recomputes the same totals instead of adding twice.
    ``profiles/epoch=<id>`` has the profile after each chunk, ``profile`` the newest one.
    """
    models = stored_models_from(params)
    totals_path = f"{out_dir}/totals"
    sum_cols = ["rows", *[f"sum_{c}" for c in PROFILE_COLUMNS]]
    totals_schema = "batch_id bigint, cluster int, " + ", ".join(f"{c} {'bigint' if c == 'rows' else 'double'}" for c in sum_cols)

    def last_chunk(totals: DataFrame) -> DataFrame:
        return totals.join(totals.agg(F.max("batch_id").alias("batch_id")), "batch_id", "left_semi").select("cluster", *sum_cols)

    def previous(epoch_id: int) -> DataFrame:
        before = read_table(spark, totals_path, ["epoch", "batch_id", "cluster", *sum_cols], "epoch int, " + totals_schema).where(F.col("epoch") < epoch_id)
        return last_chunk(before.where(F.col("epoch") == (before.agg(F.max("epoch")).first()[0] or 0)))

    def handle(raw: DataFrame, epoch_id: int) -> None:
        enriched = enrich(event_features(clean_events(raw)), models)
        new = materialize(profiles.cluster_sums(enriched).select("batch_id", "cluster", *sum_cols))
        if new.isEmpty():
            return
        # Each chunk gets a row for every cluster known so far or in this micro-batch: few rows for each chunk.
        old = materialize(previous(epoch_id))
        grid = new.select("batch_id").distinct().crossJoin(F.broadcast(new.select("cluster").union(old.select("cluster")).distinct()))
        every = grid.join(new, ["batch_id", "cluster"], "left").fillna(0, sum_cols)
        added = running_totals(every, "batch_id", sum_cols, ("cluster",), width=chunks.CHUNKS_PER_BUCKET, prefix="")
        both = added.join(F.broadcast(old.select("cluster", *[F.col(c).alias(f"_{c}") for c in sum_cols])), "cluster", "left")
        totals = both.select("batch_id", "cluster", *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sum_cols])
        totals.coalesce(1).write.mode("overwrite").parquet(f"{totals_path}/epoch={epoch_id}")
        state = spark.read.schema(totals_schema).parquet(f"{totals_path}/epoch={epoch_id}").where(F.col("rows") > 0)
        profiles.profile_from_sums(state, by=("batch_id",)).write.mode("overwrite").parquet(f"{out_dir}/profiles/epoch={epoch_id}")
        profiles.profile_from_sums(last_chunk(state)).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/profile")

    run_chunk_stream(spark, source, f"{out_dir}/checkpoint", handle)
    return read_table(spark, f"{out_dir}/profile", profiles.PROFILE_OUT,
                      "cluster int, " + ", ".join(f"{c} double" for c in PROFILE_COLUMNS)
                      + ", count bigint, perc_total double").orderBy("cluster")


def quality_counts_stream(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Per-chunk validation counts of the export as it arrives, each chunk written once."""
    def handle(raw: DataFrame, epoch_id: int) -> None:
        overwrite_chunks(chunks.quality_summary(raw), f"{out_dir}/quality")

    run_chunk_stream(spark, source, f"{out_dir}/checkpoint", handle)
    return read_table(spark, f"{out_dir}/quality", QUALITY_COLUMNS,
                      "batch_id bigint, " + ", ".join(f"{c} bigint" for c in QUALITY_COLUMNS[1:]))


def stored_models_from(params: DataFrame):
    from clickscope.plans.segments import ALL_MODELS
    from clickscope.sources.params import ParamSet
    return ParamSet.load(params, ALL_MODELS)


def streaming_cluster_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_assignment_stream(spark, table_path(folder, "shop_events"), params_at(spark, folder),
                                     state_dir(spark, "streaming_cluster_assignment", folder))


def streaming_purchase_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_scoring_stream(spark, table_path(folder, "shop_events"), params_at(spark, folder),
                                   state_dir(spark, "streaming_purchase_scoring", folder))


def streaming_profile_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profile_totals_stream(spark, table_path(folder, "shop_events"), params_at(spark, folder),
                                 state_dir(spark, "streaming_profile_totals", folder))


def streaming_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_counts_stream(spark, table_path(folder, "shop_events"),
                                 state_dir(spark, "streaming_quality_counts", folder))


