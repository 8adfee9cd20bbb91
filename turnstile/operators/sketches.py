"""Approximate and distribution operators: distinct counts, set overlaps, quantiles, histograms.

Sketches are Spark's built-in DataSketches aggregates (HLL, Theta), so they are
partially aggregated per task and merge exactly like additive metrics: a day's
sketch can be stored and later unioned into months and years without rereading
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
THETA_LG_NOM = 14


def daily_hll(df: DataFrame, day: Column, value: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL distinct-count summary per day (column `sketch`)."""
    return df.groupBy(day.alias("day")).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def merge_hll(sketches: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """Union stored sketches into coarser periods and estimate each period's distinct count."""
    return sketches.groupBy(period.alias(name)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("estimate")
    )


def set_overlap(df: DataFrame, value: str, in_a: Column, in_b: Column, lg_nom: int = THETA_LG_NOM) -> DataFrame:
    """Estimated sizes of A, B, their union, intersection and both differences, from Theta sketches."""
    sk = df.agg(
        F.theta_sketch_agg(F.when(in_a, F.col(value)), lg_nom).alias("a"),
        F.theta_sketch_agg(F.when(in_b, F.col(value)), lg_nom).alias("b"),
    )
    est = F.theta_sketch_estimate
    measures = [
        ("a", est(F.col("a"))),
        ("b", est(F.col("b"))),
        ("union", est(F.theta_union("a", "b"))),
        ("intersection", est(F.theta_intersection("a", "b"))),
        ("a_not_b", est(F.theta_difference("a", "b"))),
        ("b_not_a", est(F.theta_difference("b", "a"))),
    ]
    stacked = F.array(*[F.struct(F.lit(n).alias("measure"), e.cast("double").alias("estimate")) for n, e in measures])
    return sk.select(F.inline(stacked))


def quantiles(df: DataFrame, value: str, probs: list[float], by: list[str], names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (rank error at most n/accuracy) and the exact count."""
    q = F.percentile_approx(F.col(value), probs, accuracy)
    agg = df.groupBy(*by).agg(F.count(F.col(value)).alias("n"), q.alias("_q"))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def histogram(df: DataFrame, value: str, lo: float, hi: float, buckets: int) -> DataFrame:
    """Counts per fixed-width bucket over [lo, hi); below lo is bucket 0, at or above hi is bucket n+1."""
    width = (hi - lo) / buckets
    b = F.width_bucket(F.col(value), F.lit(lo), F.lit(hi), F.lit(buckets)).cast("int")
    counts = df.where(F.col(value).isNotNull()).groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("events"))
    lo_col = F.when(F.col("bucket") == 0, F.lit(None)).otherwise(F.lit(lo) + (F.col("bucket") - 1) * F.lit(width))
    hi_col = F.when(F.col("bucket") == buckets + 1, F.lit(None)).otherwise(F.lit(lo) + F.col("bucket") * F.lit(width))
    return counts.select("bucket", lo_col.cast("double").alias("lo"), hi_col.cast("double").alias("hi"), "events")


#: Size of the stored quantile summaries: ranks are off by about 0.2 %, and a summary has at most some 50 KB.
SUMMARY_SIZE = 2000


def quantile_summaries(values: DataFrame, period: str, value: str) -> DataFrame:
    """One mergeable summary of the values of each period."""
    return values.groupBy(period).agg(F.kll_sketch_agg_double(value, F.lit(SUMMARY_SIZE)).alias("summary"))


def merge_summaries(summaries: DataFrame, period: Column) -> DataFrame:
    """Summaries of longer periods, from those of shorter ones alone. Any order and nesting of merges will do."""
    return summaries.groupBy(period.alias("period")).agg(F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary"))


def summary_quantiles(quantiles: dict[str, float]) -> list[Column]:
    """The number of values in a summary, and some of their quantiles, each a value that occurred."""
    found = [F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(n) for n, q in quantiles.items()]
    return [F.kll_sketch_get_n_double("summary").alias("lines"), *found]
