"""Small cubes and series with results worked out by hand: replays, compaction, rewritten days, hierarchies, filters."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from turnstile.functions.schemas import CUBE_SCHEMA
from turnstile.operators import analytics as A
from turnstile.operators import cube as cube_ops
from turnstile.plans import serving
from turnstile.session import use_utc


def cube_rows(spark, *rows):
    """Cube rows of one item on (day, sales)."""
    use_utc(spark)
    data = [
        {"__time": datetime.fromisoformat(d).replace(tzinfo=timezone.utc), "day": date.fromisoformat(d), "item_no": "A",
         "total_sales_turnover": float(s), "transaction_count": 1}
        for d, s in rows
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in CUBE_SCHEMA.fields) for r in data], CUBE_SCHEMA)


def totals(frame):
    found = frame.groupBy("day").agg(F.sum("total_sales_turnover"), F.sum("transaction_count")).collect()
    return {r[0].isoformat(): (r[1], r[2]) for r in found}


def test_replay_after_compaction_counts_once(spark, tmp_path):
    path = str(tmp_path / "cube")
    first, second = cube_rows(spark, ("2026-01-01", 1), ("2026-01-02", 5)), cube_rows(spark, ("2026-01-01", 2))
    assert cube_ops.write_part(first, path, 0) and cube_ops.write_part(second, path, 1)
    before = cube_ops.read_merged(spark, path)
    expected = {"2026-01-01": (3.0, 2), "2026-01-02": (5.0, 1)}
    assert totals(before) == expected

    assert cube_ops.compact(spark, path) == [date(2026, 1, 1)]
    assert not cube_ops.write_part(second, path, 1)
    assert totals(cube_ops.read_merged(spark, path)) == expected
    assert cube_ops.read_parts(spark, path).count() == 2
    assert totals(before) == expected
    assert cube_ops.compact(spark, path) == []

    cube_ops.write_part(cube_rows(spark, ("2026-01-01", 4)), path, 2)
    assert totals(cube_ops.read_merged(spark, path)) == {"2026-01-01": (7.0, 3), "2026-01-02": (5.0, 1)}
    assert cube_ops.compact(spark, path) == [date(2026, 1, 1)]
    assert totals(cube_ops.read_parts(spark, path)) == {"2026-01-01": (7.0, 3), "2026-01-02": (5.0, 1)}


def test_reindex_empties_days_without_new_rows(spark, tmp_path):
    path = str(tmp_path / "cube")
    cube_ops.write_part(cube_rows(spark, ("2026-01-01", 1), ("2026-01-02", 2), ("2026-01-03", 3)), path, 0)
    cube_ops.reindex(spark, path, cube_rows(spark, ("2026-01-01", 9), ("2026-01-03", 9)), "2026-01-01", "2026-01-03")
    assert totals(cube_ops.read_parts(spark, path)) == {"2026-01-01": (9.0, 1), "2026-01-03": (3.0, 1)}
    with pytest.raises(ValueError):
        cube_ops.reindex(spark, path, cube_rows(spark), "2026-01-03", "2026-01-03")


def test_hierarchy_shares_with_null_members(spark):
    data = [("x", "p", 6.0), ("x", None, 2.0), (None, "p", 3.0), (None, None, 1.0)]
    tree = A.hierarchy_totals(spark.createDataFrame(data, "a string, b string, v double"), ["a", "b"], F.sum("v"), "v")
    assert {tuple(r) for r in tree.collect()} == {
        (0, None, None, 12.0, None),
        (1, "x", None, 8.0, 8 / 12), (1, None, None, 4.0, 4 / 12),
        (2, "x", "p", 6.0, 0.75), (2, "x", None, 2.0, 0.25), (2, None, "p", 3.0, 0.75), (2, None, None, 1.0, 0.25),
    }


def test_filters_and_periods(spark):
    use_utc(spark)
    rows = spark.createDataFrame([("a", 1.0), ("b", 5.0), (None, 9.0), ("c", None)], "k string, v double")

    def kept(*filters):
        return {(r["k"], r["v"]) for r in A.dashboard_filter(rows, filters).collect()}

    assert kept(A.Filter("v", "between", (1, 5))) == {("a", 1.0), ("b", 5.0)}
    assert kept(A.Filter("k", "not in", ("a",))) == {("b", 5.0), ("c", None)}
    assert kept(A.Filter("k", "is null")) == {(None, 9.0)}
    assert kept(A.Filter("k", "is not null"), A.Filter("v", "is null")) == {("c", None)}
    time = F.timestamp_seconds(F.lit(int(datetime(2026, 5, 17, 13, 45, tzinfo=timezone.utc).timestamp())))
    got = spark.range(1).select(*[A.period(g, time).cast("string").alias(g) for g in ("hour", "week", "quarter")]).first()
    assert tuple(got) == ("2026-05-17 13:00:00", "2026-05-11", "2026-04-01")


def test_trend_events_add_up(spark, sf0001):
    trend = serving.trend_by_time_grain(spark, sf0001).collect()
    events = {g: sum(r["events"] for r in trend if r["grain"] == g) for g in ("hour", "week", "quarter")}
    assert events["hour"] == events["week"] == events["quarter"] > 0
    quarters = {r["period_start"]: r for r in trend if r["grain"] == "quarter"}
    for start, row in quarters.items():
        earlier = quarters.get(start.replace(year=start.year - 1))
        assert row["earlier_sales"] == (earlier and earlier["sales"])
