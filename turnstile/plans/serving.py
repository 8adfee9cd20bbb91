"""Dashboard queries over the stored turnover cube.

Each job reads the day-partitioned cube that the enrichment job stores, so
filters on time prune day folders and only the referenced columns are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.rules import utc_year
from turnstile.functions.schemas import CUBE_KEY, DIMENSIONS
from turnstile.operators import analytics as A
from turnstile.operators import sketches as S
from turnstile.operators.cube import time_range
from turnstile.plans.warehouse import scratch_dir, warehouse


def _cube(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).cube()


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).events()


SALES_TYPES = ("SALE", "SALE_RETURN")


def _sales_lines(cube: DataFrame) -> DataFrame:
    return cube.where(A.is_type(*SALES_TYPES) & F.col("customer_no").isNotNull())


def daily_turnover_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales, purchase and quantity per transaction type."""
    return A.timeseries(
        _cube(spark, folder),
        "day",
        ["transaction_type"],
        {"sales": A.sales(), "purchases": A.purchases(), "quantity": A.quantity(), "events": A.events()},
    )


def time_range_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per transaction type for calendar 2025, reading only that year's day partitions."""
    rows = time_range(_cube(spark, folder), "2025-01-01", "2026-01-01")
    return A.semantic_metrics(
        rows,
        {"transaction_type": "transaction_type"},
        {"sales": A.sales(), "purchases": A.purchases(), "quantity": A.quantity(), "events": A.events()},
    )


def net_turnover_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Named business metrics per item category."""
    out = A.semantic_metrics(
        _cube(spark, folder),
        {"item_category_name": "item_category_name"},
        {
            "gross_sales": A.gross_sales(),
            "returns": A.sales_returns(),
            "net_sales": A.sales(),
            "net_purchases": A.purchases(),
            "events": A.events(),
        },
    )
    return out.select(
        "item_category_name",
        "gross_sales",
        "returns",
        "net_sales",
        "net_purchases",
        A.safe_ratio(F.col("returns"), F.col("gross_sales")).alias("return_rate"),
        "events",
    )


DASHBOARD_FILTERS = [
    A.Filter("location_code", "in", ("WH-MAIN", "SHOP-1")),
    A.Filter("transaction_type", "eq", "SALE"),
    A.Filter("item_name", "contains", "steel"),
    A.Filter("customer_name", "ne", "O'Neil & Sons"),
]


def dashboard_filtered_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by customer country under a dashboard's ad-hoc, native and cross filters."""
    rows = A.dashboard_filter(_cube(spark, folder), DASHBOARD_FILTERS)
    return A.semantic_metrics(rows, {"customer_country": "customer_country"}, {"sales": A.sales(), "events": A.events()})


def role_filtered_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals each dashboard role may see under its row-level access rules."""
    wh = warehouse(spark, folder)
    rules = wh.table("access_rules")
    # Only cube dimension names can be referenced, so this collect holds at most 18 values.
    referenced = {r[0] for r in rules.where(F.col("dimension").isin(*DIMENSIONS)).select("dimension").distinct().collect()}
    return A.role_filtered(
        wh.cube(),
        rules,
        ["transaction_type"],
        {"sales": A.sales(), "purchases": A.purchases(), "events": A.events()},
        [d for d in DIMENSIONS if d in referenced],
    )


def top_customers_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with the highest net sales."""
    per = _sales_lines(_cube(spark, folder)).groupBy("customer_no").agg(
        F.max("customer_name").alias("customer_name"), A.sales().alias("net_sales")
    ).where(F.col("net_sales").isNotNull())
    best = A.top_n(per, [F.col("net_sales").desc(), F.col("customer_no").asc()], 20)
    return best.select(F.col("rank_no").cast("int"), "customer_no", "customer_name", "net_sales")


def top_items_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-selling items within each item category."""
    per = (
        _cube(spark, folder)
        .where(F.col("item_no").isNotNull())
        .groupBy("item_category_name", "item_no")
        .agg(A.sales().alias("net_sales"))
        .where(F.col("net_sales").isNotNull())
    )
    best = A.top_n_within(per, ["item_category_name"], [F.col("net_sales").desc(), F.col("item_no").asc()], 5)
    return best.select("item_category_name", F.col("rank_no").cast("int"), "item_no", "net_sales")


def month_over_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each location's monthly net sales beside the previous calendar month."""
    series = A.semantic_metrics(
        _cube(spark, folder), {"location_code": "location_code", "month": A.period("month")}, {"sales": A.sales()}
    )
    out = A.time_compare(series, "month", ["location_code"], "sales", 1, "prev_")
    return out.select("location_code", "month", "sales", "prev_sales", (F.col("sales") - F.col("prev_sales")).alias("change"))


def _category_months(cube: DataFrame) -> DataFrame:
    return A.semantic_metrics(
        cube, {"month": A.period("month"), "item_category_name": "item_category_name"}, {"sales": A.sales()}
    )


def year_over_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net sales per item category beside the same month a year earlier."""
    series = _category_months(_cube(spark, folder))
    out = A.time_compare(series, "month", ["item_category_name"], "sales", 12, "prev_year_")
    growth = F.when(F.col("sales").isNotNull(), A.safe_ratio(F.col("sales"), F.col("prev_year_sales")) - F.lit(1.0))
    return out.select("month", "item_category_name", "sales", "prev_year_sales", growth.alias("growth"))


def trend_by_time_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by hour, week and quarter beside the same hour a week ago, week 52 weeks ago and quarter a year ago.

    Leaves out cube rows of more than 5,000 either way, goods in transit, in
    return or in the yard, and items without a category.
    """
    filters = [
        A.Filter("total_sales_turnover", "between", (-5000.0, 5000.0)),
        A.Filter("location_code", "not in", ("TRANSIT", "RETURNS", "YARD")),
        A.Filter("item_category_code_from_item", "is not null"),
    ]
    cube, trends = A.dashboard_filter(_cube(spark, folder), filters), []
    for grain, unit, back in (("hour", "DAY", 7), ("week", "WEEK", 52), ("quarter", "QUARTER", 4)):
        start = A.period(grain).cast("timestamp")
        series = A.semantic_metrics(cube, {"period_start": start}, {"sales": A.sales(), "events": A.events()})
        trend = A.time_compare(series, "period_start", [], "sales", back, "earlier_", unit)
        trends.append(trend.select(F.lit(grain).alias("grain"), "period_start", "sales", "events", "earlier_sales"))
    return trends[0].unionByName(trends[1]).unionByName(trends[2])


def rolling_sales_30d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30-calendar-day net sales for each day with activity."""
    daily = A.semantic_metrics(_cube(spark, folder), {"day": "day"}, {"sales": A.sales()})
    return A.rolling_sum(daily, "day", "sales", 30, "rolling_30d").select("day", "sales", "rolling_30d")


MONTHS = list(range(1, 13))


def location_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """2025 net sales with locations as rows and the twelve calendar months as columns."""
    rows = time_range(_cube(spark, folder), "2025-01-01", "2026-01-01")
    return A.pivot_table(
        rows, ["location_name"], F.month("day"), MONTHS, A.sales(), [f"m{m:02d}" for m in MONTHS]
    )


def drill_by_salesperson(spark: SparkSession, folder: str) -> DataFrame:
    """One chart cell (sales to FR in March 2026) regrouped by salesperson."""
    cell = [A.Filter("transaction_type", "eq", "SALE"), A.Filter("customer_country", "eq", "FR")]
    rows = time_range(_cube(spark, folder), "2026-03-01", "2026-04-01")
    return A.drill_by(rows, cell, ["salesperson_code", "salesperson_name"], {"sales": A.sales(), "events": A.events()})


DETAIL_ORDER = [
    "__time",
    "document_no",
    "customer_no",
    "vendor_no",
    "salesperson_code",
    "location_code",
    "transaction_type",
] + [d for d in DIMENSIONS if d not in ("document_no", "customer_no", "vendor_no", "salesperson_code", "location_code", "transaction_type")]


def drill_to_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Second page (rows 101-200) of the cube rows behind item IT0000000 in April 2026."""
    rows = time_range(_cube(spark, folder), "2026-04-01", "2026-05-01").where(F.col("item_no") == F.lit("IT0000000"))
    order = [F.col(c).asc_nulls_first() for c in DETAIL_ORDER]
    out = A.page(rows, order, 100, 100)
    return out.select(
        "__time",
        "item_no",
        "customer_no",
        "vendor_no",
        "salesperson_code",
        "location_code",
        "document_no",
        "transaction_type",
        "total_sales_turnover",
        "total_purchase_turnover",
        "total_quantity",
        "transaction_count",
        "row_no",
    )


def category_hierarchy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales subtotals along category, product group and item, with each node's share of its parent."""
    rows = _cube(spark, folder).where(A.is_type("SALE"))
    return A.hierarchy_totals(rows, ["item_category_name", "item_group_name", "item_no"], A.sales(), "sales").select(
        "level", "item_category_name", "item_group_name", "item_no", "sales", "share"
    )


def salesperson_customer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Salesperson to customer-country flows weighted by sales."""
    rows = _cube(spark, folder).where(A.is_type(*SALES_TYPES))
    return A.flow_totals(rows, "salesperson_name", "customer_country", {"weight": A.sales(), "events": A.events()})


def threshold_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Customer months whose returns exceed a quarter of gross sales."""
    per = A.semantic_metrics(
        _cube(spark, folder).where(F.col("customer_no").isNotNull()),
        {"month": A.period("month"), "customer_no": "customer_no"},
        {"gross": A.gross_sales(), "returns": A.sales_returns()},
    )
    rate = F.try_divide(F.col("returns"), F.col("gross"))
    alert = A.threshold_alert(per, (F.col("gross") > 0) & (rate > F.lit(0.25)))
    return alert.select("month", "customer_no", "gross", "returns", rate.alias("rate"))


def lookup_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Locations relabelled into regions at query time, with 'Unmapped' for misses, totalled by region."""
    wh = warehouse(spark, folder)
    mapping = wh.table("label_lookups").where(F.col("lookup_name") == F.lit("location_region"))
    rows = A.lookup(wh.cube(), "location_code", mapping, "region", "Unmapped")
    return A.semantic_metrics(
        rows,
        {"region": "region", "transaction_type": "transaction_type"},
        {"sales": A.sales(), "purchases": A.purchases(), "events": A.events()},
    )


def sales_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sales events per 100-wide turnover bucket over [0, 5000)."""
    rows = _events(spark, folder).where(A.is_type("SALE"))
    return S.histogram(rows, "sales_turnover", 0.0, 5000.0, 50)


def sales_line_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sales-line turnover per location."""
    rows = _events(spark, folder).where(A.is_type("SALE") & F.col("sales_turnover").isNotNull())
    return S.quantiles(rows, "sales_turnover", [0.5, 0.9, 0.99], ["location_code"], ["p50", "p90", "p99"])


def return_rate_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Gross sales, returns and return rate per item."""
    per = A.semantic_metrics(
        _cube(spark, folder).where(F.col("item_no").isNotNull()),
        {"item_no": "item_no"},
        {
            "gross": A.gross_sales(),
            "returns": A.sales_returns(),
            "returned_qty": A.sum_where("total_quantity", A.is_type("SALE_RETURN")),
        },
    )
    return per.where(F.col("gross") > 0).select(
        "item_no", "gross", "returns", "returned_qty", F.try_divide(F.col("returns"), F.col("gross")).alias("rate")
    )


def salesperson_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly scorecard per salesperson."""
    rows = _cube(spark, folder).where(A.is_type(*SALES_TYPES))
    return A.semantic_metrics(
        rows,
        {"month": A.period("month"), "salesperson_code": "salesperson_code"},
        {
            "salesperson_name": F.max("salesperson_name"),
            "net_sales": A.sales(),
            "returns": A.sales_returns(),
            "customers": F.countDistinct("customer_no"),
            "documents": F.countDistinct("document_no"),
        },
    )


def customer_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly net sales and buying customers per customer country."""
    return A.semantic_metrics(
        _sales_lines(_cube(spark, folder)),
        {"year": utc_year(F.col("__time")), "customer_country": "customer_country"},
        {"net_sales": A.sales(), "customers": F.countDistinct("customer_no"), "events": A.events()},
    )


def vendor_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchases, purchase returns and quantity per vendor."""
    rows = _cube(spark, folder).where(A.is_type("PURCHASE", "PURCHASE_RETURN"))
    return A.semantic_metrics(
        rows,
        {"month": A.period("month"), "vendor_no": "vendor_no"},
        {
            "vendor_name": F.max("vendor_name"),
            "net_purchases": A.purchases(),
            "purchase_returns": -A.sum_where("total_purchase_turnover", A.is_type("PURCHASE_RETURN")),
            "quantity": A.quantity(),
        },
    )


def location_quantity_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Net quantity moved per location and item per month, all transaction types."""
    return A.semantic_metrics(
        _cube(spark, folder),
        {"month": A.period("month"), "location_code": "location_code", "item_no": "item_no"},
        {"quantity": A.quantity(), "events": A.events()},
    )


def document_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per ERP document."""
    return A.semantic_metrics(
        _cube(spark, folder),
        {"document_no": "document_no"},
        {
            "first_time": F.min("__time"),
            "last_time": F.max("__time"),
            "types": F.countDistinct("transaction_type"),
            "sales": A.sales(),
            "purchases": A.purchases(),
            "quantity": A.quantity(),
            "lines": A.events(),
        },
    )


def distinct_customers_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct buying customers and documents per month."""
    return A.semantic_metrics(
        _sales_lines(_cube(spark, folder)),
        {"month": A.period("month")},
        {"customers": F.countDistinct("customer_no"), "documents": F.countDistinct("document_no")},
    )


def distinct_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per month and per year, merged from stored daily sketches."""
    daily = S.daily_hll(_sales_lines(_cube(spark, folder)), F.col("day"), "customer_no")
    path = scratch_dir(spark, "daily-customer-sketches")
    daily.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    months = S.merge_hll(stored, F.trunc("day", "month")).select(F.lit("month").alias("grain"), "period", "estimate")
    years = S.merge_hll(stored, F.trunc("day", "year")).select(F.lit("year").alias("grain"), "period", "estimate")
    return months.unionByName(years).select("grain", "period", F.col("estimate").alias("customers_est"))


def customer_overlap_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate sizes of union, intersection and differences of 2025 and 2026 buying customers."""
    rows = time_range(_sales_lines(_cube(spark, folder)), "2025-01-01", "2027-01-01")
    y = utc_year(F.col("__time"))
    return S.set_overlap(rows, "customer_no", y == 2025, y == 2026)


def cube_row_sample(spark: SparkSession, folder: str, size: int = 1000, seed: int = 42) -> DataFrame:
    """A uniform sample of min(size, N) cube rows; the same seed repeats the same sample.

    Each row's draw key is a seeded hash of its cube key, so the sample does not
    depend on partitioning; each task keeps only its best `size` rows.
    """
    cube = _cube(spark, folder)
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in CUBE_KEY])
    return cube.withColumn("_draw", draw).orderBy("_draw", *CUBE_KEY).limit(size).drop("_draw")


CUBE_SQL_EXAMPLE = """
SELECT transaction_type,
       date_trunc('MONTH', __time) AS month,
       sum(total_sales_turnover) AS sales,
       sum(transaction_count) AS events
FROM {cube}
WHERE __time >= :start AND __time < :end AND customer_country = :country
GROUP BY transaction_type, date_trunc('MONTH', __time)
"""


def cube_sql(spark: SparkSession, folder: str) -> DataFrame:
    """An analyst's ad-hoc SQL over the cube with bound parameters (a country name with a quote is safe)."""
    return A.cube_sql(
        spark,
        CUBE_SQL_EXAMPLE,
        {"start": dt.datetime(2026, 1, 1, tzinfo=dt.UTC), "end": dt.datetime(2026, 10, 1, tzinfo=dt.UTC), "country": "FR"},
        cube=_cube(spark, folder),
    )


FORECAST_HORIZON = 6

#: The ERP stores this date for entries without a posting date.
BLANK_MONTH = "1753-01-01"


def sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales forecast per item category for the six months after each category's last month.

    A least-squares trend over each category's whole monthly series. Entries
    without a posting date belong to no month.
    """
    from turnstile.operators.forecast import linear_trend_forecast

    series = _category_months(_cube(spark, folder)).where(F.col("month") != F.lit(BLANK_MONTH).cast("date"))
    return linear_trend_forecast(series, ["item_category_name"], "month", "sales", FORECAST_HORIZON)


def inventory_position(spark: SparkSession, folder: str) -> DataFrame:
    """Running net quantity per location and item, for each day the pair moved.

    Quantities of all transaction types are summed per (location, item, day),
    then accumulated over days. The running sum is a window per (location, item)
    over that pair's active days, so a partition holds one row per active day,
    never one row per movement.
    """
    from pyspark.sql.window import Window

    daily = A.semantic_metrics(
        _cube(spark, folder),
        {"location_code": "location_code", "item_no": "item_no", "day": "day"},
        {"net_quantity": A.quantity(), "events": A.events()},
    )
    running = Window.partitionBy("location_code", "item_no").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "location_code", "item_no", "day", "net_quantity", F.sum("net_quantity").over(running).alias("position"), "events"
    )


def credit_memo_sign_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Credit memos per posting month and document type by the sign their amount was stored with.

    Credit memos arrive with either sign and the turnover rules force them
    negative; this counts positive, negative, zero and missing amounts so the
    source's convention can be watched. Sales credit memos (4) read the sales
    amount; purchase credit memos (8) the purchase amount, or the cost when it is
    missing.
    """
    decoded = warehouse(spark, folder).decoded_ledger().where(F.col("document_type").isin(4, 8))
    amount = F.when(F.col("document_type") == 4, F.col("sales_amount")).otherwise(
        F.coalesce(F.col("purchase_amount"), F.col("cost_amount"))
    )
    month = A.period("month", F.timestamp_millis(F.col("posting_date")))
    rows = decoded.select(month.alias("posting_month"), "document_type", amount.alias("amount"))
    return rows.groupBy("posting_month", "document_type").agg(
        F.count_if(F.col("amount") > 0).alias("positive"),
        F.count_if(F.col("amount") < 0).alias("negative"),
        F.count_if(F.col("amount") == 0).alias("zero"),
        F.count_if(F.col("amount").isNull()).alias("missing"),
    )
