"""Classifier evaluation over a scored table ``(label, score, prediction)``.

Every metric is computed per group (``by``: the model name, the chunk id,
or nothing) from aggregated counts, so the work is one partial aggregation
per metric family. Curves aggregate to one row per distinct score first and
then use bucketed running totals (``operators.prefix``) instead of a
global ordered window, so neither the number of rows nor the number of
distinct scores ever has to fit one task.

Conventions: the positive class is 1; a zero denominator gives 0 for
precision, recall and F1; AUC and average precision are null when a class
is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.operators.prefix import running_totals


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _ratio0(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold_predictions(scores: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction`` = 1 when score > threshold (a score equal to it predicts 0)."""
    return scores.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))


def confusion_counts(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """tp, fp, fn, tn and n per group (from rows or from their summary)."""
    s = summarize(scored, by)
    p = F.col("prediction")

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return s.groupBy(*by).agg(
        total(F.when(p == 1, F.col("pos"))).alias("tp"),
        total(F.when(p == 1, F.col("neg"))).alias("fp"),
        total(F.when(p != 1, F.col("pos"))).alias("fn"),
        total(F.when(p != 1, F.col("neg"))).alias("tn"),
        total(F.col("pos") + F.col("neg")).alias("n"),
    )


def confusion_matrix(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per group, label and prediction; all four cells present, empty ones as 0."""
    counts = confusion_counts(scored, by)
    cells = F.expr("stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, rows)")
    return counts.select(*by, cells).select(
        *by, F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("rows").cast("long"))


def _headline(tp: Column, fp: Column, fn: Column, tn: Column) -> list:
    n = tp + fp + fn + tn
    return [
        _ratio0(tp + tn, n).alias("accuracy"),
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"),
        _ratio0(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def classification_metrics(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Accuracy, precision, recall, F1 and row count per group."""
    c = confusion_counts(scored, by)
    return c.select(*by, *_headline(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")),
                    F.col("n").alias("rows"))


def classification_report(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    c = confusion_counts(scored, by)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    # Class 1 treats 1 as positive; class 0 mirrors it with 0 as positive.
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_1, f1_0 = _ratio0(2 * tp, 2 * tp + fp + fn), _ratio0(2 * tn, 2 * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    wide = c.select(*by, p0.alias("p0"), r0.alias("r0"), f1_0.alias("f0"), s0.alias("s0"),
                    p1.alias("p1"), r1.alias("r1"), f1_1.alias("f1"), s1.alias("s1"),
                    _ratio0(tp + tn, n).alias("acc"), n.alias("n"))

    def row(label: str, prec: Column, rec: Column, f1: Column, sup: Column) -> Column:
        return F.struct(F.lit(label).alias("row_label"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        sup.cast("long").alias("support"))

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    N = F.col("n")

    def weighted(a: Column, b: Column) -> Column:
        return _ratio0(a * S0 + b * S1, N)

    rows = F.array(
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1, S1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), N),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, N),
        row("weighted avg", weighted(P0, P1), weighted(R0, R1), weighted(F0, F1), N),
    )
    return wide.select(*by, F.inline(rows))


def summarize(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Reduce scored rows to one row per (group, score, prediction) with positive and
    negative counts, computed once and checkpointed.

    Every metric below derives from this table, whose size is bounded by the
    number of distinct scores rather than rows. Passing an existing summary
    back in returns it unchanged.
    """
    if "pos" in scored.columns and "neg" in scored.columns:
        return scored
    from clickscope.session import materialize
    pred = F.col("prediction") if "prediction" in scored.columns else F.lit(None).cast("int")
    return materialize(scored.groupBy(*by, "score", pred.alias("prediction")).agg(
        _count_if(F.col("label") == 1).alias("pos"),
        _count_if(F.col("label") != 1).alias("neg"),
    ))


def score_points(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per group and distinct score: positives and negatives at that score, and
    cumulative tp / fp over scores at or above it (``tp``, ``fp``), with the rank ``i``
    (1 = highest score)."""
    pts = summarize(scored, by).groupBy(*by, "score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.lit(1).cast("long").alias("one"))
    cum = running_totals(pts, "score", ["pos", "neg", "one"], by, descending=True)
    return cum.select(*by, "score", "pos", "neg", F.col("cum_pos").alias("tp"),
                      F.col("cum_neg").alias("fp"), F.col("cum_one").alias("i"))


def class_totals(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Positives P and negatives N per group."""
    return summarize(scored, by).groupBy(*by).agg(
        F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N"))


def roc_auc(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Exact AUC: P(random positive scores above random negative), ties counting half.

    Equals the trapezoid area under the full ROC curve. Null when a class is absent.
    """
    scored = summarize(scored, by)
    pts = score_points(scored, by)
    area = pts.groupBy(*by).agg(
        F.sum(F.col("neg").cast("double") * (F.col("tp") - F.col("pos") + F.col("pos") * 0.5)).alias("_a"))
    joined = _join_groups(class_totals(scored, by), area, by)
    return joined.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_a") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("roc_auc"),
        F.col("P").alias("positives"), F.col("N").alias("negatives"),
    )


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach a single-row aggregate to every row of ``left`` through a constant key.

    ``right`` is a global aggregate, one row by construction, so it is
    broadcast; a shuffle join on a constant key would send every row of
    ``left`` to one task.
    """
    return left.withColumn("_k", F.lit(0)).join(F.broadcast(right.withColumn("_k", F.lit(0))), "_k", "left").drop("_k")


def _join_groups(left: DataFrame, right: DataFrame, by: tuple) -> DataFrame:
    """Left join on the group columns; with no groups ``right`` is one row."""
    return left.join(right, list(by), "left") if by else _one_row_join(left, right)


def approx_roc_auc(scored: DataFrame, by: tuple = (), bins: int = 1000) -> DataFrame:
    """AUC from scores binned between approximate quantiles of their group.

    Every quantile score has a bin of its own, and the scores between two
    quantiles are about one in ``bins`` rows. Pairs within a bin count half, which
    is exact for equal scores, so the error stays near 1 / ``bins`` however the
    scores crowd. A group has at most 2 ``bins`` + 3 bins, so its running sum
    is a bounded window.
    """
    cuts = scored.groupBy(*by).agg(
        F.percentile_approx("score", [i / bins for i in range(bins + 1)], 10 * bins).alias("_cuts"))
    # Sent to the rows: dealt out by group, all rows of a model would meet in one task.
    keyed = _join_groups(scored, F.broadcast(cuts), by)
    # Binary search for the number of quantiles below the score.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range((bins + 1).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get("_cuts", at + step - 1) < F.col("score"), at + step).otherwise(at))
    placed = keyed.select(*by, "label", "score", "_cuts", below.alias("_below"))
    b = F.col("_below") * 2 + (F.get("_cuts", F.col("_below")) == F.col("score")).cast("int")
    binned = placed.groupBy(*by, b.alias("bin")).agg(
        _count_if(F.col("label") == 1).alias("pos"), _count_if(F.col("label") != 1).alias("neg"))
    w = Window.partitionBy(*by).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = binned.select("*", F.coalesce(F.sum("pos").over(w), F.lit(0)).alias("_above"))
    area = above.groupBy(*by).agg(
        F.sum(F.col("neg").cast("double") * (F.col("_above") + F.col("pos") * 0.5)).alias("_a"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return area.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_a") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("roc_auc"),
        F.col("P").cast("long").alias("positives"), F.col("N").cast("long").alias("negatives"),
    )


def roc_curve(scored: DataFrame, by: tuple = (), drop_intermediate: bool = True) -> DataFrame:
    """ROC points from the highest score down, after a start point at +inf.

    With ``drop_intermediate`` an inner point is dropped when the tp and fp
    steps before and after it are equal (it lies on a straight segment).
    """
    scored = summarize(scored, by)
    pts = score_points(scored, by)
    keys = [*by, "i"]
    prev = pts.select(*by, (F.col("i") + 1).alias("i"), F.col("tp").alias("tp_p"), F.col("fp").alias("fp_p"))
    nxt = pts.select(*by, (F.col("i") - 1).alias("i"), F.col("tp").alias("tp_n"), F.col("fp").alias("fp_n"))
    j = pts.join(prev, keys, "left").join(nxt, keys, "left")
    if drop_intermediate:
        bent = ((F.col("tp_n") - 2 * F.col("tp") + F.col("tp_p")) != 0) | \
               ((F.col("fp_n") - 2 * F.col("fp") + F.col("fp_p")) != 0)
        j = j.where(F.col("tp_p").isNull() | F.col("tp_n").isNull() | bent)
    kept = j.select(*by, "score", "tp", "fp", F.lit(1).cast("long").alias("one"))
    numbered = running_totals(kept, "score", ["one"], by, descending=True)
    totals = class_totals(scored, by)
    start = totals.select(*by, F.lit(0).cast("long").alias("point"), F.lit(float("inf")).alias("threshold"),
                          F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"))
    body = numbered.select(*by, F.col("cum_one").alias("point"), F.col("score").alias("threshold"), "tp", "fp")
    curve = start.unionByName(body)
    out = _join_groups(curve, totals, by)
    return out.select(
        *by, F.col("point").cast("int"), "threshold",
        F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
    )


def pr_curve(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    scored = summarize(scored, by)
    pts = score_points(scored, by)
    totals = class_totals(scored, by)
    j = _join_groups(pts, totals, by)
    body = j.select(
        *by, F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("P") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("P")).alias("recall"),
    )
    end = totals.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                        F.lit(0.0).alias("recall"))
    return body.unionByName(end)


def average_precision(scored: DataFrame, by: tuple = ()) -> DataFrame:
    """Step-wise area under the PR curve: sum over distinct scores of recall gain x precision."""
    pts = score_points(scored, by)
    s = pts.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_s"),
        F.sum("pos").alias("_P"))
    return s.select(*by, F.when(F.col("_P") > 0, F.col("_s") / F.col("_P")).alias("average_precision"))


def kv(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))


def metric_rows(scored: DataFrame) -> DataFrame:
    """Pooled evaluation as (metric, value) rows: accuracy, precision, recall, f1,
    roc_auc, support_0, support_1 and rows."""
    scored = summarize(scored)
    c = confusion_counts(scored)
    auc = roc_auc(scored)
    j = _one_row_join(c, auc)
    tp, fp, fn, tn = (F.coalesce(F.col(x), F.lit(0)) for x in ("tp", "fp", "fn", "tn"))
    h = _headline(tp, fp, fn, tn)
    vals = F.array(
        kv("accuracy", h[0]), kv("precision", h[1]), kv("recall", h[2]), kv("f1", h[3]),
        kv("roc_auc", F.col("roc_auc")),
        kv("support_0", tn + fp), kv("support_1", tp + fn), kv("rows", tp + fp + fn + tn),
    )
    return j.select(F.inline(vals))


def support_rows(labelled: DataFrame) -> DataFrame:
    """The rows of ``metric_rows`` when no model could be trained: only class sizes, other values null."""
    c = labelled.agg(F.count_if(F.col("label") == 0).alias("s0"), F.count_if(F.col("label") == 1).alias("s1"))
    return c.select(F.inline(F.array(
        *[kv(name, F.lit(None)) for name in ("accuracy", "precision", "recall", "f1", "roc_auc")],
        kv("support_0", F.col("s0")), kv("support_1", F.col("s1")), kv("rows", F.col("s0") + F.col("s1")))))
