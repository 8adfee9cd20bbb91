"""Ledger changes to signed turnover transactions, and their snowflake enrichment."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.rules import (
    DEFAULT_CODES,
    DocumentCodes,
    classify_document,
    clean_label,
    posting_time,
    purchase_turnover,
    route_party,
    sales_turnover,
)
from turnstile.functions.schemas import EVENT_COLUMNS
from turnstile.operators.dimensions import SPEC_BY_NAME

TRANSACTION_COLUMNS = [
    "transaction_date",
    "item_no",
    "location_code",
    "document_no",
    "transaction_type",
    "sales_turnover",
    "purchase_turnover",
    "quantity",
    "customer_no",
    "vendor_no",
    "salesperson_code",
]

# Labels cleaned a second time after the joins, so a join miss reads UNKNOWN.
RECLEANED_LABELS = (
    "item_name",
    "item_category_name",
    "item_group_name",
    "customer_name",
    "customer_city",
    "customer_country",
    "vendor_name",
    "salesperson_name",
    "location_name",
)


def transaction_columns(codes: DocumentCodes = DEFAULT_CODES) -> list:
    """The 11 transaction columns over flat ledger image columns (snake-case names)."""
    dt = F.col("document_type")
    sales_codes = (codes.sale, codes.sale_return)
    purchase_codes = (codes.purchase, codes.purchase_return)
    return [
        posting_time(F.col("posting_date")).alias("transaction_date"),
        F.col("item_no"),
        F.col("location_code"),
        F.col("document_no"),
        classify_document(dt, codes).alias("transaction_type"),
        sales_turnover(dt, F.col("sales_amount"), codes).alias("sales_turnover"),
        purchase_turnover(dt, F.col("purchase_amount"), F.col("cost_amount"), codes).alias("purchase_turnover"),
        F.col("quantity"),
        route_party(dt, F.col("source_no"), sales_codes).alias("customer_no"),
        route_party(dt, F.col("source_no"), purchase_codes).alias("vendor_no"),
        route_party(dt, F.col("salesperson_code"), sales_codes).alias("salesperson_code"),
    ]


def ledger_transactions(decoded: DataFrame, codes: DocumentCodes = DEFAULT_CODES, keep: tuple[str, ...] = ()) -> DataFrame:
    """One transaction per decoded ledger message; no row is dropped.

    `keep` names extra input columns (such as the message identity) to carry along.
    """
    return decoded.select(*[F.col(c) for c in keep], *transaction_columns(codes))


JOIN_ORDER = (
    ("item", "item_no"),
    ("customer", "customer_no"),
    ("vendor", "vendor_no"),
    ("salesperson", "salesperson_code"),
    ("location", "location_code"),
    ("category", "item_category_code_from_item"),
    ("group", "item_group_code_from_item"),
)


# Fact values that gather a large share of rows on a join key: the routed text
# OTHER (every row of the other document family) and NULL.
HOT_KEYS = ("OTHER",)


SPREAD_BUCKETS = 4096


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    broadcastable: bool,
    day: str | None = None,
    dim_day: str | None = None,
) -> DataFrame:
    """Left-join one dimension, keeping hot fact keys out of any single shuffle partition.

    A dimension within its size limits is broadcast. Otherwise the dimension
    rows keyed by a hot value (at most one per hot key and day) are broadcast
    and joined first; then hot rows (NULL or `HOT_KEYS`) get a join key that
    matches nothing and is spread over `SPREAD_BUCKETS` values, so the shuffle
    join sees no hot key from them. Each fact row matches on at most one side,
    and the labels of the side that matched are kept. One plan branch, no union.
    """

    def cond(left: str, right: str, right_day: str | None):
        c = F.col(left) == F.col(right)
        return c & (F.col(day) == F.col(right_day)) if day is not None else c

    if broadcastable:
        return facts.join(F.broadcast(dim), cond(fact_key, dim_key, dim_day), "left")
    hot = F.col(fact_key).isNull() | F.col(fact_key).isin(*HOT_KEYS)
    hot_dim = dim.where(F.col(dim_key).isin(*HOT_KEYS)).select(*[F.col(c).alias(f"_hot_{c}") for c in dim.columns])
    t = facts.join(F.broadcast(hot_dim), cond(fact_key, f"_hot_{dim_key}", f"_hot_{dim_day}" if dim_day else None), "left")
    spread = F.concat(
        F.lit("\u0000"), F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(SPREAD_BUCKETS)).cast("string")
    )
    t = t.withColumn("_join_key", F.when(hot, spread).otherwise(F.col(fact_key)))
    t = t.join(dim, cond("_join_key", dim_key, dim_day), "left")
    merged = [F.coalesce(F.col(c), F.col(f"_hot_{c}")).alias(c) for c in dim.columns]
    return t.select(*[F.col(c) for c in facts.columns], *merged)


def enrich(transactions: DataFrame, dims, keep: tuple[str, ...] = (), day: str | None = None) -> DataFrame:
    """Left-join the snowflake in order and project the 22-column enriched event.

    `dims.table(name)` gives each dimension in join shape and
    `dims.broadcastable(name)` whether its measured size allows a broadcast.
    Item comes first because category and group join on the item's cleaned
    codes. Each dimension is unique per key (per key and day when `day` names the
    transactions' day column and the tables carry `<key column>_day`), so the
    fact row count is kept.
    """
    t = transactions
    for name, fact_key in JOIN_ORDER:
        spec = SPEC_BY_NAME[name]
        dim_day = f"{spec.key_column}_day" if day is not None else None
        small = getattr(dims, "broadcastable", lambda _: False)(name)
        t = join_dimension(t, dims.table(name), fact_key, spec.key_column, small, day, dim_day)
    return t.select(*[F.col(c) for c in keep], *event_projection())


@cache
def event_projection() -> tuple[Column, ...]:
    """The event's columns. Made once, as streaming jobs need them for every batch."""
    out = []
    for c in EVENT_COLUMNS:
        if c == "__time":
            out.append(F.col("transaction_date").alias("__time"))
        elif c in RECLEANED_LABELS:
            out.append(clean_label(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return tuple(out)
