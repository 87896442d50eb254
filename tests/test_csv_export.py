"""CSV exports read like the Parquet export, with lines numbered in file order."""

import csv
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickscope.operators.features import clean_events, event_features
from clickscope.sources.csv_export import read_events_csv
from clickscope.sources.tables import read_events
from tests.helpers import assert_same_rows


def test_csv_matches_parquet(spark, data_dir, scratch):
    src = read_events(spark, f"{data_dir}/sf0.001/shop_events.parquet").orderBy("line_no")
    rows = src.collect()
    cols = src.columns
    folder = f"{scratch}/csv"
    os.makedirs(folder)
    half = len(rows) // 2
    # The same lines split over two files whose names sort in line order, without line_no.
    for i, part in enumerate((rows[:half], rows[half:])):
        with open(f"{folder}/part-{i}.csv", "w", newline="") as fh:
            w = csv.writer(fh)
            w.writerow([c for c in cols if c != "line_no"])
            for r in part:
                w.writerow(["" if r[c] is None else r[c] for c in cols if c != "line_no"])
    got = read_events_csv(spark, folder)
    numbers = sorted(r.line_no for r in got.select("line_no").collect())
    assert numbers == list(range(len(rows)))
    first = {r.line_no: r.event_time for r in got.where(F.col("line_no") < 5).collect()}
    assert [first[i] for i in range(5)] == [rows[i].event_time for i in range(5)]
    renumbered = src.withColumn("line_no", F.row_number().over(Window.orderBy("line_no")) - 1)
    a = event_features(clean_events(got)).drop("price", "product_id", "category_id").toArrow()
    b = event_features(clean_events(renumbered)).drop("price", "product_id", "category_id").toArrow()
    assert_same_rows(a, b)
