"""CSV scans against Python's own reader, and profile files in both layouts."""

import csv
import io

from clickscope.plans.csv_scans import csv_event_scan, parse_event_lines, parse_profiles


def test_events_equal_a_plain_reader(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {(r.file_name, r.row_no): r for r in csv_event_scan(spark, folder).collect()}
    files = {}
    for r in spark.read.parquet(f"{folder}/export_lines.parquet").orderBy("line_id").collect():
        files.setdefault(r.file_name, []).append(r.text)
    seen = 0
    for name, lines in files.items():
        header = next(csv.reader([lines[0]]))
        for i, line in enumerate(x for x in lines[1:] if x):
            want = {k: v or None for k, v in zip(header, next(csv.reader(io.StringIO(line))))}
            row = got[name, i]
            assert row.batch_id == i // 50000
            assert all(getattr(row, c) == want.get(c) for c in ("event_time", "event_type", "category_code", "brand", "user_session"))
            assert row.user_id == (int(want["user_id"]) if want.get("user_id") else None)
            price = want.get("price")
            assert row.price == (None if price in (None, "n/a") else float(price)) or row.price != row.price
            seen += 1
    assert seen == len(got)


def test_odd_lines(spark):
    # Made-up lines: quotes, a missing last field, a column that isn't known.
    lines = [("a", 5, "price,brand,more"), ("a", 9, 'n/a,"x, ""y""",1'), ("a", 7, "2.5, z"), ("a", 8, ""), ("b", 1, "brand")]
    table = spark.createDataFrame(lines, "file_name string, line_id long, text string")
    got = [(r.row_no, r.price, r.brand, r.user_id) for r in parse_event_lines(table).orderBy("row_no").collect()]
    assert got == [(0, 2.5, " z", None), (1, None, 'x, "y"', None)]
    assert parse_event_lines(table.limit(0)).count() == 0


def test_wide_exports(spark):
    lines = [("a", 0, "x," * 99 + "brand"), ("a", 1, "1," * 99 + "z")]
    assert [r.brand for r in parse_event_lines(spark.createDataFrame(lines, "file_name string, line_id long, text string")).collect()] == ["z"]


def test_profiles_by_header(spark):
    files = [(1, ",count,hour_span\r\n0,4.4210000E+05,1.5\r\n2,7.0,\r\n"), (2, "cluster,perc_total,count\n1,100,285925\n"), (3, "cluster,count\n")]
    got = sorted((r.file_id, r.cluster, r["count"], r.hour_span, r.perc_total)
                 for r in parse_profiles(spark.createDataFrame(files, "file_id long, content string")).collect())
    assert got == [(1, 0, 442100, 1.5, None), (1, 2, 7, None, None), (2, 1, 285925, None, 100.0)]


def test_only_plain_numbers_count(spark):
    texts = ["12", "-3", "12d", "NaN", "Infinity", " 7", "1e2", ".5", "5.", "1_000", "0x1F", "n/a", "9" * 30]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(["price,user_id", *(f"{t},{t}" for t in texts)])], "file_name string, line_id long, text string")
    got = {r.row_no: (r.price, r.user_id) for r in parse_event_lines(lines).collect()}
    want = {"12": (12.0, 12), "-3": (-3.0, -3), "1e2": (100.0, None), ".5": (0.5, None), "5.": (5.0, None), "9" * 30: (float("9" * 30), None)}
    assert got == {i: want.get(t, (None, None)) for i, t in enumerate(texts)}
