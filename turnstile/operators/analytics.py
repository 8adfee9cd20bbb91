"""Serving operators over the cube: filters, series, top-N, pivots, drills, hierarchies.

Each operator is `DataFrame -> DataFrame` and is built from Spark's own
aggregations, windows and joins, so partial aggregation, pruning and adaptive
execution apply. Metric sums skip NULLs and are NULL when every input is NULL,
which is exactly SQL `sum`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from turnstile.functions.rules import utc_date, utc_month, utc_year

# --- named metrics ----------------------------------------------------------------


def sales() -> Column:
    return F.sum("total_sales_turnover")


def purchases() -> Column:
    return F.sum("total_purchase_turnover")


def quantity() -> Column:
    return F.sum("total_quantity")


def events() -> Column:
    return F.sum("transaction_count").cast("long")


def sum_where(metric: str, condition: Column) -> Column:
    """Sum of `metric` over rows meeting `condition`; NULL when no such row has a value."""
    return F.sum(F.when(condition, F.col(metric)))


def is_type(*types: str) -> Column:
    return F.col("transaction_type").isin(*types)


def gross_sales() -> Column:
    return sum_where("total_sales_turnover", is_type("SALE"))


def sales_returns() -> Column:
    return -sum_where("total_sales_turnover", is_type("SALE_RETURN"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an ANSI division error)."""
    return F.when(den != F.lit(0), F.try_divide(num, den))


GRAINS = {
    "hour": lambda t: F.date_trunc("hour", t),
    "day": lambda t: utc_date(t),
    "week": lambda t: F.trunc(utc_date(t), "week"),
    "month": lambda t: utc_month(t),
    "quarter": lambda t: F.trunc(utc_date(t), "quarter"),
    "year": lambda t: F.make_date(utc_year(t), F.lit(1), F.lit(1)),
}


def period(grain: str, ts: Column | str = "__time") -> Column:
    """Start of the UTC `grain` period (see `GRAINS`) of an instant: a timestamp for hours, else a date. Weeks begin on Monday."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return GRAINS[grain](ts)


def semantic_metrics(df: DataFrame, dims: Mapping[str, Column | str], metrics: Mapping[str, Column]) -> DataFrame:
    """Group by named (possibly computed) dimensions and compute named metrics."""
    keys = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in dims.items()]
    return df.groupBy(*keys).agg(*[m.alias(n) for n, m in metrics.items()])


# --- filters ----------------------------------------------------------------------


@dataclass(frozen=True)
class Filter:
    """One dashboard filter. Values are bound as literals, so quotes are plain text.

    op: 'in', 'not in', 'eq', 'ne', 'between' (both ends included), 'contains',
    'like', 'is null', 'is not null'. NULL passes 'is null' alone.
    """

    column: str
    op: str
    value: object = None

    def column_expr(self) -> Column:
        c = F.col(self.column)
        if self.op == "is null":
            return c.isNull()
        if self.op == "is not null":
            return c.isNotNull()
        if self.op == "in":
            cond = c.isin(*list(self.value))
        elif self.op == "not in":
            cond = ~c.isin(*list(self.value))
        elif self.op == "between":
            cond = c.between(*self.value)
        elif self.op == "eq":
            cond = c == F.lit(self.value)
        elif self.op == "ne":
            cond = c != F.lit(self.value)
        elif self.op == "contains":
            cond = F.contains(c, F.lit(self.value))
        elif self.op == "like":
            cond = c.like(str(self.value))
        else:
            raise ValueError(f"unknown filter op {self.op!r}")
        return c.isNotNull() & F.coalesce(cond, F.lit(False))


def dashboard_filter(df: DataFrame, filters: Iterable[Filter]) -> DataFrame:
    """Ad-hoc, native and cross filters applied together (a conjunction)."""
    fs = list(filters)
    if not fs:
        return df
    return df.where(reduce(lambda a, b: a & b, [f.column_expr() for f in fs]))


# --- row-level access ---------------------------------------------------------------


def role_filtered(
    cube: DataFrame, rules: DataFrame, by: list[str], metrics: Mapping[str, Column], dims: list[str]
) -> DataFrame:
    """Metrics each role may see, grouped by `by`, under row-level access rules.

    Rules (role_name, dimension, allowed_value, group_key): rules sharing a
    non-NULL group key are alternatives; rules with a NULL group key form one
    group per dimension. A row is visible to a role when every group of the role
    has a rule whose dimension value equals the row's. Evaluated as joins: the
    cube is first reduced to the referenced dimensions, each reduced row is
    paired with the rules it satisfies, and a role sees the row when it matched
    all of the role's groups. `dims` lists the dimensions rules refer to; without
    any, no role sees a row.
    """
    if not dims:
        seen = cube.where(F.lit(False)).withColumn("role_name", F.lit(None).cast("string"))
        return seen.groupBy("role_name", *by).agg(*[m.alias(n) for n, m in metrics.items()])
    keys = list(dict.fromkeys(by + dims))
    # Metric inputs summed per reduced row; metrics are re-applied after the visibility test.
    reduced = cube.groupBy(*keys).agg(
        F.sum("total_sales_turnover").alias("total_sales_turnover"),
        F.sum("total_purchase_turnover").alias("total_purchase_turnover"),
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("transaction_count").alias("transaction_count"),
    )
    group_id = F.when(F.col("group_key").isNotNull(), F.concat(F.lit("k:"), "group_key")).otherwise(
        F.concat(F.lit("d:"), "dimension")
    )
    r = rules.select("role_name", "dimension", "allowed_value", group_id.alias("group_id"))
    groups_per_role = r.groupBy("role_name").agg(F.countDistinct("group_id").alias("groups"))
    pairs = reduced.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("val")) for d in dims])).alias("p"),
    )
    matched = pairs.join(
        r, (F.col("p.dim") == F.col("dimension")) & (F.col("p.val") == F.col("allowed_value")), "inner"
    )
    per_row = matched.groupBy("role_name", *keys).agg(F.countDistinct("group_id").alias("hit"))
    visible = per_row.join(groups_per_role, "role_name").where(F.col("hit") == F.col("groups"))
    visible = visible.select("role_name", *[F.col(k).alias(f"_v_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_v_{k}")) for k in keys])
    rows = visible.join(reduced, cond, "inner")
    return rows.groupBy("role_name", *by).agg(*[m.alias(n) for n, m in metrics.items()])


# --- series and comparisons ----------------------------------------------------------


def timeseries(df: DataFrame, grain: str, by: list[str], metrics: Mapping[str, Column]) -> DataFrame:
    return semantic_metrics(df, {grain: period(grain), **{b: b for b in by}}, metrics)


def time_compare(
    series: DataFrame, time_col: str, keys: list[str], value: str, back: int, prefix: str, unit: str = "MONTH"
) -> DataFrame:
    """Each row beside the same keys' value `back` months (or days, weeks, quarters) earlier; NULL when that period is absent.

    A null-safe left self-join on the shifted period: a missing period gives NULL
    instead of the previous row that happens to exist.
    """
    prev = series.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.timestamp_add(unit, F.lit(back), F.col(time_col)).cast(series.schema[time_col].dataType).alias("_p_t"),
        F.col(value).alias(f"{prefix}{value}"),
    )
    cond = reduce(
        lambda a, b: a & b,
        [series[k].eqNullSafe(prev[f"_p_{k}"]) for k in keys] + [series[time_col] == prev["_p_t"]],
    )
    return series.join(prev, cond, "left").drop(*[f"_p_{k}" for k in keys], "_p_t")


def rolling_sum(daily: DataFrame, day_col: str, value: str, days: int, out: str) -> DataFrame:
    """Trailing `days`-calendar-day sum for each row of a daily series.

    Each day's value is fanned out to the `days` days it contributes to and
    summed there, then kept only for days present in the series. This is a plain
    shuffle aggregation; no single task holds the whole series.
    """
    fan = daily.select(
        F.explode(F.sequence(F.col(day_col), F.date_add(F.col(day_col), days - 1))).alias("_target"),
        F.col(value).alias("_v"),
    )
    window = fan.groupBy("_target").agg(F.sum("_v").alias(out))
    return daily.join(window, daily[day_col] == window["_target"], "left").drop("_target")


# --- top-N -----------------------------------------------------------------------------


def top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank_no") -> DataFrame:
    """The first `n` rows by `order` (ties must be broken by the caller's order), numbered 1..n.

    `orderBy().limit()` plans as TakeOrderedAndProject: each task keeps only its
    best `n` rows, so the final step merges at most n rows per task.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_within(df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank_no") -> DataFrame:
    """The first `n` rows per group; Spark limits each group partially before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def page(df: DataFrame, order: list[Column], offset: int, size: int, row_col: str = "row_no") -> DataFrame:
    """Rows offset+1 .. offset+size of a total order, numbered by their position in it."""
    rows = df.orderBy(*order).offset(offset).limit(size)
    return rows.withColumn(row_col, (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


# --- pivots, drills, hierarchies, flows ----------------------------------------------


def pivot_table(df: DataFrame, rows: list[str], col: Column, values: list, metric: Column, names: list[str]) -> DataFrame:
    """Cross-tab with a fixed column list; absent values still get a (NULL) column."""
    out = df.withColumn("_pivot", col).groupBy(*rows).pivot("_pivot", values).agg(metric)
    return out.select(*rows, *[F.col(str(v)).alias(n) for v, n in zip(values, names)])


def drill_by(df: DataFrame, cell: Iterable[Filter], dims: list[str], metrics: Mapping[str, Column]) -> DataFrame:
    return semantic_metrics(dashboard_filter(df, cell), {d: d for d in dims}, metrics)


def hierarchy_totals(df: DataFrame, levels: list[str], metric: Column, metric_name: str) -> DataFrame:
    """Subtotals at every prefix of `levels` and each node's share of its parent.

    One `rollup` pass (grouping sets); `level` is the number of grouped levels,
    so a subtotal is told apart from a NULL member. A node's parent has the same
    members but the node's own, so the two are joined on all of them.
    """
    level_expr = reduce(
        lambda a, b: a + b,
        [F.when(F.grouping(c) == 0, F.lit(1)).otherwise(F.lit(0)) for c in levels],
    )
    nodes = df.rollup(*levels).agg(metric.alias(metric_name), level_expr.cast("int").alias("level"))
    parents = nodes.select(
        (F.col("level") + 1).alias("_child_level"),
        *[F.col(c).alias(f"_par_{c}") for c in levels],
        F.col(metric_name).alias("_parent_value"),
    )
    above = [F.when(F.col("level") > i + 1, F.col(c)).alias(f"_above_{c}") for i, c in enumerate(levels)]
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"_above_{c}").eqNullSafe(F.col(f"_par_{c}")) for c in levels],
        F.col("level") == F.col("_child_level"),
    )
    joined = nodes.select("*", *above).join(parents, cond, "left")
    share = safe_ratio(F.col(metric_name), F.col("_parent_value"))
    return joined.select(
        "level", *levels, metric_name, F.when(F.col("level") > 0, share).alias("share")
    )


def flow_totals(df: DataFrame, source: str, target: str, metrics: Mapping[str, Column]) -> DataFrame:
    return semantic_metrics(df, {"source": source, "target": target}, metrics)


def threshold_alert(grouped: DataFrame, condition: Column) -> DataFrame:
    return grouped.where(condition)


# --- query-time lookups ------------------------------------------------------------------


def lookup(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    out: str,
    default: str,
    max_rows: int = 1_000_000,
) -> DataFrame:
    """Relabel `column` through a (key, value) mapping, with `default` for misses and NULLs.

    The mapping is reduced to one value per key first, so the join cannot add
    rows. It is broadcast only when its measured row count is within `max_rows`.
    """
    m = mapping.groupBy("lookup_key").agg(F.max("lookup_value").alias("_value"))
    n = m.count()
    right = F.broadcast(m) if n <= max_rows else m
    joined = df.join(right, df[column] == right["lookup_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_value"), F.lit(default))).drop("lookup_key", "_value")


# --- ad-hoc SQL ----------------------------------------------------------------------------


def cube_sql(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None, **frames: DataFrame) -> DataFrame:
    """Run SQL over DataFrames named in `{braces}`, with `:name` parameters bound safely.

    Parameters are bound as typed literals by Spark, never spliced into the text.
    """
    return spark.sql(sql, args=dict(args or {}), **frames)
