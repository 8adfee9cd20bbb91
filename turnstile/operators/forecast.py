"""Trend forecasts of monthly series, fitted per series with SQL regression aggregates.

Each series (for example one item category) is fitted by ordinary least squares
on a month index, `y = intercept + slope * m`, using Spark's `regr_slope` and
`regr_intercept` aggregates, so the fit is one partial aggregation per series and
no series is ever collected in one place. The next `horizon` months after the
series' last observed month are then projected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(month: str) -> F.Column:
    """Months since January 1970 of a month-start date."""
    return (F.year(month) - 1970) * 12 + F.month(month) - 1


def linear_trend_forecast(series: DataFrame, keys: list[str], month: str, value: str, horizon: int) -> DataFrame:
    """Per series: fitted slope and intercept, and forecasts for the next `horizon` months.

    The whole history counts. Series with fewer than two observed months get no forecast.
    """
    s = series.where(F.col(value).isNotNull()).withColumn("_m", month_index(month))
    fit = s.groupBy(*keys).agg(
        F.regr_slope(F.col(value), F.col("_m").cast("double")).alias("slope"),
        F.regr_intercept(F.col(value), F.col("_m").cast("double")).alias("intercept"),
        F.count(F.lit(1)).alias("months"),
        F.max("_m").alias("_last"),
    ).where(F.col("months") >= 2)
    steps = fit.select(*keys, "slope", "intercept", "months", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    m = F.col("_last") + F.col("step")
    return steps.select(
        *keys,
        F.make_date((m / 12).cast("int") + 1970, (m % 12).cast("int") + 1, F.lit(1)).alias("month"),
        "step",
        (F.col("intercept") + F.col("slope") * m.cast("double")).alias("forecast"),
        "slope",
        "intercept",
        "months",
    )

