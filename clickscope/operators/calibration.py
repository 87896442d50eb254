"""From classifier scores to true purchase probabilities.

The calibrated value never falls as the score rises and comes as close to the labels
as such a function can. It is the slope of the largest convex curve below the
running count of purchases over the running count of rows. Each task keeps
only the corners of the curve below its own points, so few points meet in
the end, whatever the number of scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.prefix import running_totals

CORNER = "model string, rows long, purchases long, score double"


def corners(points: pd.DataFrame) -> pd.DataFrame:
    """The corners of the largest convex curve from the origin below ``points(rows, purchases, score)``."""
    kept = [(0, 0, None)]
    for rows, purchases, score in sorted(zip(points["rows"].tolist(), points["purchases"].tolist(), points["score"].tolist()), key=lambda p: p[:2]):
        # Whole numbers of any size, so no corner is lost to rounding.
        while len(kept) > 1 and ((kept[-1][1] - kept[-2][1]) * (rows - kept[-1][0]) >= (purchases - kept[-1][1]) * (kept[-1][0] - kept[-2][0])):
            kept.pop()
        kept.append((rows, purchases, score))
    return pd.DataFrame(kept[1:], columns=["rows", "purchases", "score"]).astype({"score": float})


def fit_calibration(scores: DataFrame) -> DataFrame:
    """The mapping of each model in ``scores(model, score, label)``: (model, up_to, calibrated), a row for each step.

    A step holds the scores above the one before it and up to ``up_to``. NaN ranks above every number.
    """
    counts = scores.groupBy("model", "score").agg(F.count_if(F.col("label") == 1).alias("purchases"), F.count("*").alias("rows"))
    points = running_totals(counts, "score", ["purchases", "rows"], ("model",), prefix="")

    def some(frames):
        held = {}
        for frame in frames:
            for model, part in frame.groupby("model"):
                held[model] = corners(pd.concat([held[model], part[["rows", "purchases", "score"]]]) if model in held else part)
        for model, part in held.items():
            yield part.assign(model=model)[["model", "rows", "purchases", "score"]]

    def steps(key, part):
        found = corners(part)
        slope = np.diff(found["purchases"], prepend=0) / np.diff(found["rows"], prepend=0)
        return pd.DataFrame({"model": key[0], "up_to": found["score"], "calibrated": slope})

    few = points.select("model", "rows", "purchases", "score").mapInPandas(some, CORNER)
    return few.groupBy("model").applyInPandas(steps, "model string, up_to double, calibrated double")


def calibrate(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """``scores(line_no, model, score)`` with ``calibrated``; a score above all that the mapping saw gets its last value."""
    known = {model: part.sort_values("up_to") for model, part in mapping.toPandas().groupby("model")}

    def run(batches):
        for batch in batches:
            frame, value = batch.to_pandas(), np.full(batch.num_rows, np.nan)
            for model, at in frame.groupby("model").indices.items():
                if model in known:
                    place = np.searchsorted(known[model]["up_to"], frame["score"].to_numpy()[at])
                    value[at] = known[model]["calibrated"].to_numpy()[np.minimum(place, len(known[model]) - 1)]
            # The score stays as it came: pandas has no way to tell NaN from null.
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value, from_pandas=True)], [*batch.schema.names, "calibrated"])

    return scores.select("line_no", "model", "score").mapInArrow(run, "line_no long, model string, score double, calibrated double")
