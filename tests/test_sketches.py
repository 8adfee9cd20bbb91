"""Approximate answers stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from turnstile.plans import serving


def test_distinct_customers_within_bound(spark, sf001):
    approx = {(r.grain, r.period): r.customers_est for r in serving.distinct_customers_approx(spark, sf001).collect()}
    cube = serving._sales_lines(serving._cube(spark, sf001))
    exact = {}
    for grain, unit in (("month", "month"), ("year", "year")):
        for r in cube.groupBy(F.trunc("day", unit).alias("p")).agg(F.countDistinct("customer_no").alias("n")).collect():
            exact[(grain, r.p)] = r.n
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n + 2, (k, approx[k], n)


def test_customer_overlap_within_bound(spark, sf001):
    cube = serving._sales_lines(serving._cube(spark, sf001))
    year = F.year("day")
    a = {r[0] for r in cube.where(year == 2025).select("customer_no").distinct().collect()}
    b = {r[0] for r in cube.where(year == 2026).select("customer_no").distinct().collect()}
    exact = {"a": len(a), "b": len(b), "union": len(a | b), "intersection": len(a & b), "a_not_b": len(a - b), "b_not_a": len(b - a)}
    got = {r.measure: r.estimate for r in serving.customer_overlap_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * len(a | b) + 2, (k, got[k], v)


def test_quantiles_within_rank_bound(spark, sf001):
    events = serving._events(spark, sf001).where("transaction_type = 'SALE' AND sales_turnover IS NOT NULL")
    values = {}
    for r in events.select("location_code", "sales_turnover").collect():
        values.setdefault(r.location_code, []).append(r.sales_turnover)
    for r in serving.sales_line_quantiles(spark, sf001).collect():
        xs = values[r.location_code]
        n = len(xs)
        assert r.n == n
        for q, ans in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = sum(1 for x in xs if x <= ans)
            assert (q - 0.01) * n <= rank <= (q + 0.01) * n + 1, (r.location_code, q, rank, n)


def test_sample_rows_belong_to_cube_and_repeat(spark, sf001):
    cube = serving._cube(spark, sf001)
    s1 = serving.cube_row_sample(spark, sf001)
    assert s1.count() == min(1000, cube.count())
    assert s1.exceptAll(cube).count() == 0
    assert sorted(map(repr, s1.collect())) == sorted(map(repr, serving.cube_row_sample(spark, sf001).collect()))


def test_forecast_matches_least_squares(spark, sf001):
    import numpy as np

    series = serving._category_months(serving._cube(spark, sf001)).where("sales IS NOT NULL AND month > DATE'1753-01-01'").collect()
    by_cat = {}
    for r in series:
        by_cat.setdefault(r.item_category_name, []).append(((r.month.year - 1970) * 12 + r.month.month - 1, r.sales))
    got = serving.sales_forecast(spark, sf001).where("step = 1").collect()
    assert got
    for r in got:
        pts = sorted(by_cat[r.item_category_name])
        last = pts[-1][0]
        slope, intercept = np.polyfit([p[0] for p in pts], [p[1] for p in pts], 1)
        assert abs(r.forecast - (intercept + slope * (last + 1))) <= 1e-6 * max(1.0, abs(r.forecast))
