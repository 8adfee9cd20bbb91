"""Hand-worked cases for label cleaning and the turnover rules, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turnstile.functions.rules import clean_label
from turnstile.operators.turnover import ledger_transactions


@pytest.mark.parametrize(
    "raw",
    [None, "", "   ", "NA", " n/a ", "Nav", "non affecter", "NON AFFECTÉ"],
)
def test_labels_that_read_unknown(spark, raw):
    df = spark.createDataFrame([(raw,)], "x string")
    assert df.select(clean_label("x")).first()[0] == "UNKNOWN"


@pytest.mark.parametrize("raw", [" Paris ", "non affecte", "navy", "unknown", "\t", " NA"])
def test_labels_that_pass_untrimmed(spark, raw):
    df = spark.createDataFrame([(raw,)], "x string")
    assert df.select(clean_label("x")).first()[0] == raw


LEDGER = (
    "document_type int, sales_amount double, purchase_amount double, cost_amount double, "
    "source_no string, salesperson_code string, posting_date long, item_no string, "
    "location_code string, document_no string, quantity double"
)

# (type, sales, purchase, cost) -> (transaction_type, sales_turnover, purchase_turnover, customer, vendor, salesperson)
CASES = [
    ((2, 100.0, None, -60.0), ("SALE", 100.0, 0.0, "X", "OTHER", "P")),
    ((2, -5.0, None, None), ("SALE", -5.0, 0.0, "X", "OTHER", "P")),
    ((2, None, None, -60.0), ("SALE", None, 0.0, "X", "OTHER", "P")),
    ((4, 30.0, None, 18.0), ("SALE_RETURN", -30.0, 0.0, "X", "OTHER", "P")),
    ((4, -30.0, None, 18.0), ("SALE_RETURN", -30.0, 0.0, "X", "OTHER", "P")),
    ((6, 0.0, 80.0, 75.0), ("PURCHASE", 0.0, 80.0, "OTHER", "X", "OTHER")),
    ((6, 0.0, None, 75.0), ("PURCHASE", 0.0, 75.0, "OTHER", "X", "OTHER")),
    ((6, 0.0, 0.0, 75.0), ("PURCHASE", 0.0, 0.0, "OTHER", "X", "OTHER")),
    ((8, 0.0, None, 20.0), ("PURCHASE_RETURN", 0.0, -20.0, "OTHER", "X", "OTHER")),
    ((8, 0.0, None, None), ("PURCHASE_RETURN", 0.0, None, "OTHER", "X", "OTHER")),
    ((3, 9.0, 9.0, 9.0), ("OTHER", 0.0, 0.0, "OTHER", "OTHER", "OTHER")),
    ((None, 9.0, 9.0, 9.0), ("OTHER", 0.0, 0.0, "OTHER", "OTHER", "OTHER")),
]


@pytest.mark.parametrize("given,expected", CASES)
def test_turnover_rules(spark, given, expected):
    dt, sales, purchase, cost = given
    row = (dt, sales, purchase, cost, "X", "P", 86_400_000, "I1", "L1", "D1", -2.0)
    tx = ledger_transactions(spark.createDataFrame([row], LEDGER)).first()
    got = (tx.transaction_type, tx.sales_turnover, tx.purchase_turnover, tx.customer_no, tx.vendor_no, tx.salesperson_code)
    assert got == expected
    assert tx.quantity == -2.0
    assert str(tx.transaction_date.date()) == "1970-01-02"


def test_credit_memo_of_zero_is_zero(spark):
    row = (4, 0.0, None, None, "X", "P", 0, "I", "L", "D", 1.0)
    assert ledger_transactions(spark.createDataFrame([row], LEDGER)).select(F.col("sales_turnover") + 0.0).first()[0] == 0.0
