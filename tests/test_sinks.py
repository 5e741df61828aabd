"""Writers that replace one day, and the CSV round trip."""

import datetime as dt

from tabscore.sources.sinks import replace_day, write_csv
from tabscore.sources.tables import read_csv


def test_an_empty_rerun_clears_its_day_and_no_other(spark, tmp_path):
    first, second = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = spark.createDataFrame([("a", first), ("b", second)], "customer_id string, day date")
    path = str(tmp_path / "alerts")
    for day in (first, second):
        replace_day(rows.where(rows.day == day), path, "day", day)
    replace_day(rows.where("false"), path, "day", first)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("b", second)]


def test_csv_keeps_line_breaks_quotes_and_empty_text(spark, tmp_path):
    rows = [(1, "two\nlines", 0.5), (2, "", None), (3, None, 1.0), (4, ' "quoted", \\', 2.0), (None, "\t", 3.0)]
    frame = spark.createDataFrame(rows, "number long, text string, value double")
    again = read_csv(spark, write_csv(frame, str(tmp_path / "out")), frame.schema)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)
