"""What customers buy together and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of an invoice that are paired within one row. Larger invoices are split.
BASKET_PART = 256


def item_pairs(lines: DataFrame, part: int = BASKET_PART) -> DataFrame:
    """Pairs of items on one invoice: invoices with both, with each, and the lift over chance.

    `lines` has document_no and item_no; an invoice holds each item once. An invoice
    with many items is dealt to parts, and each two parts are paired in a row of their
    own, so that its pairs are spread over tasks. Pairs are counted before they are
    shuffled.
    """
    held = lines.select("document_no", "item_no").distinct()
    sizes = held.groupBy("document_no").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    dealt = held.join(sizes, "document_no").withColumn("part", F.pmod(F.xxhash64("item_no"), "parts").cast("int"))
    baskets = dealt.groupBy("document_no", "parts", "part").agg(F.collect_list("item_no").alias("items"))
    own = baskets.select("items", F.col("items").alias("others"), F.lit(True).alias("same"))
    later = baskets.where("part + 1 < parts").select("document_no", "items", F.explode(F.sequence(F.col("part") + 1, F.col("parts") - 1)).alias("part"))
    right = baskets.where("parts > 1").select("document_no", "part", F.col("items").alias("others"))
    across = later.join(right, ["document_no", "part"]).select("items", "others", F.lit(False).alias("same"))
    first = own.unionByName(across).select(F.explode("items").alias("a"), "others", "same")
    both = first.select("a", "same", F.explode("others").alias("b")).where("a <> b and (not same or a < b)")
    pairs = both.groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).agg(F.count("*").alias("invoices"))
    alone = held.groupBy("item_no").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(alone.select(F.col("item_no").alias(f"item_{side}"), F.col("n").alias(f"invoices_{side}")), f"item_{side}")
    total = sizes.count()
    lift = F.col("invoices") * F.lit(float(total)) / (F.col("invoices_a") * F.col("invoices_b").cast("double"))
    return pairs.select("item_a", "item_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift"))


def retention(activity: DataFrame, member: str) -> DataFrame:
    """How many members of each cohort are active so many months later.

    `activity` has the column `member` and month, a first day. The months of a member
    form a set, which is merged before it is shuffled and holds each calendar month
    once at most. A member belongs to the cohort of its first month.
    """
    members = activity.groupBy(member).agg(F.collect_set("month").alias("months"))
    cohorts = members.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = cohorts.groupBy("cohort_month", since).agg(F.count("*").alias("active"))
    # Every member is active in its first month.
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention")
    )
