"""Small tables with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from turnstile.operators.forecast import linear_trend_forecast
from turnstile.sources.csv import read_csv_table, write_csv_table


def test_forecast_uses_the_whole_history(spark):
    """Sales of 0 for 40 months, then of 10 for 10: a short window would see no slope at the end."""
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(50)]
    series = spark.createDataFrame([("a", d, 0.0 if i < 40 else 10.0) for i, d in enumerate(months)], "k string, month date, y double")
    row = linear_trend_forecast(series, ["k"], "month", "y", 1).first()
    mean_x, mean_y = 24.5, 2.0
    slope = sum((i - mean_x) * ((0 if i < 40 else 10) - mean_y) for i in range(50)) / sum((i - mean_x) ** 2 for i in range(50))
    assert row["months"] == 50
    assert abs(row["slope"] - slope) < 1e-9
    assert abs(row["forecast"] - (mean_y + slope * (50 - mean_x))) < 1e-6


def test_csv_keeps_null_apart_from_empty_text(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, '""'), (4, 'a,"b"\nc'), (5, " é ")]
    table = spark.createDataFrame(rows, "id int, text string")
    write_csv_table(table, str(tmp_path / "t"))
    assert sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path / "t"), table.schema).collect()) == rows
