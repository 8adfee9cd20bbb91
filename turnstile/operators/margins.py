"""Analyses of the current ledger: item classes, margins, matched returns and what drives a change in sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.rules import utc_date
from turnstile.operators.ledger import EXACT

#: Shares of net sales at which a class ends.
CLASS_ENDS = (("A", 0.8), ("B", 0.95))

#: Slices of the ranking that are added up before the running sum; each is sorted in a task of its own.
SLICES = 64


def abc_classes(sales: DataFrame, item: str, amount: str) -> DataFrame:
    """Each item's class by the share of all net sales that better-selling items make.

    Items are sorted in slices of the range of net sales; only one sum and count per
    slice pass through a single task. Items without positive net sales are C.
    """
    totals = sales.groupBy(item).agg(F.round(F.coalesce(F.sum(F.col(amount).cast(EXACT)), F.lit(0)), 2).alias("net"))
    # Equal values fall into one slice; the width of slices follows from the values' quantiles.
    bounds = totals.where("net > 0").agg(F.percentile_approx(F.col("net").cast("double"), [i / SLICES for i in range(1, SLICES)]).alias("b")).first()[0] or []
    bounds = sorted(set(bounds), reverse=True)
    number = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b > F.col("net").cast("double"))) if bounds else F.lit(0)
    # Negative slices spread the items without a rank.
    ranked = totals.withColumn("slice", F.when(F.col("net") > 0, number).otherwise(-1 - F.pmod(F.xxhash64(item), F.lit(SLICES))).cast("int"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = ranked.where("slice >= 0").groupBy("slice").agg(F.sum("net").alias("sum"), F.count("*").alias("n"))
    starts = slices.select("slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("above"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ranks"))
    everything = slices.agg(F.sum("sum")).first()[0]
    inside = Window.partitionBy("slice").orderBy(F.col("net").desc(), item)
    before = F.coalesce(F.sum("net").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranked.join(F.broadcast(starts), "slice", "left")
    share = F.when(F.col("slice") >= 0, (F.col("above") + before).cast("double") / F.lit(float(everything or 1)))
    placed = placed.select(item, "net", F.when(F.col("slice") >= 0, F.col("ranks") + F.row_number().over(inside)).alias("rank_no"), share.alias("share_before"))
    label: Column = F.lit("C")
    for name, end in reversed(CLASS_ENDS):
        label = F.when(F.col("share_before") < end, name).otherwise(label)
    return placed.select(item, F.col("net").cast("double").alias("net_sales"), "rank_no", "share_before", label.alias("abc_class"))


def gross_margins(events: DataFrame, by: list[str]) -> DataFrame:
    """Sales, cost and margin of each group. Events without an amount or a cost are only counted."""
    known = F.col("sales_turnover").isNotNull() & F.col("cost").isNotNull()
    sums = [F.sum(F.when(known, F.col(c).cast(EXACT))).cast("double").alias(n) for c, n in (("sales_turnover", "sales"), ("cost", "cost"))]
    grouped = events.groupBy(*by).agg(F.count("*").alias("events"), F.count_if(~known).alias("uncosted"), *sums)
    return grouped.withColumn("margin", F.col("sales") - F.col("cost"))


def match_returns(returns: DataFrame, invoices: DataFrame, keys: list[str]) -> DataFrame:
    """For each return the newest invoice line of the same customer and item that isn't later.

    Both have `keys`, posted and entry; invoices also have `line`, a struct to attach.
    Lines and returns are put in one order and each return takes the last line before
    it, so no return is paired with all lines. Only the last line of each posting time
    counts. Returns without all keys match nothing.
    """
    usable = lambda rows: rows.where(" and ".join(f"trim({k}) <> ''" for k in keys))
    lines = usable(invoices).groupBy(*keys, "posted").agg(F.max_by("line", "entry").alias("line"))
    marks = lines.select(*keys, "posted", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("entry"), "line")
    asked = usable(returns).select(*keys, "posted", F.lit(1).alias("kind"), "entry", F.lit(None).cast(lines.schema["line"].dataType).alias("line"))
    order = Window.partitionBy(*keys).orderBy("posted", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = marks.unionByName(asked).withColumn("line", F.last("line", ignorenulls=True).over(order))
    return returns.join(filled.where("kind = 1").select("entry", "line"), "entry", "left")


def change_drivers(sales: DataFrame, category: str) -> DataFrame:
    """Each category's change in quarterly sales from a year earlier, by price, volume and assortment.

    `sales` has item_no, `category`, quarter, sales and units. A quarter's figures are
    also entered as the earlier ones of the quarter a year later, so both meet in one
    aggregation.
    """
    last = sales.agg(F.max("quarter")).first()[0]
    side = lambda shift, of: [F.add_months("quarter", shift).alias("quarter"), *[(F.col(c) if of == i else F.lit(0.0)).alias(f"{c}{i}") for c in ("sales", "units") for i in (0, 1)]]
    both = sales.select("item_no", category, *side(0, 1)).unionByName(sales.select("item_no", category, *side(12, 0)))
    items = both.where(F.col("quarter") <= F.lit(last)).groupBy("quarter", category, "item_no").agg(
        *[F.sum(F.col(c).cast(EXACT)).cast("double").alias(c) for c in ("sales0", "sales1", "units0", "units1")]
    )
    regular = F.expr("units0 > 0 and units1 > 0")
    price0 = F.try_divide("sales0", "units0")
    effects = {
        "price_effect": F.when(regular, F.col("sales1") - F.col("units1") * price0),
        "volume_effect": F.when(regular, (F.col("units1") - F.col("units0")) * price0),
        "assortment_effect": F.when(~regular, F.col("sales1") - F.col("sales0")),
    }
    sums = {"sales": F.col("sales1"), "earlier_sales": F.col("sales0")} | effects
    return items.groupBy("quarter", category).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for n, c in sums.items()])


def days_between(later: Column, earlier: Column) -> Column:
    return F.date_diff(utc_date(later), utc_date(earlier))
