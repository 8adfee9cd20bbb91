"""Business rules of the turnover pipeline as JVM-side column expressions.

Everything here returns a `Column`; nothing runs Python per row, so each rule
stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"
OTHER = "OTHER"

# Labels that mean "not set" in the ERP, compared after trimming spaces and lower-casing.
MISSING_LABEL_TOKENS = ("na", "n/a", "nav", "non affecter", "non affecté")


def clean_label(c: Column | str, tokens: tuple[str, ...] = MISSING_LABEL_TOKENS) -> Column:
    """UNKNOWN for NULL, blank or a "not set" token; otherwise the value, untrimmed.

    The test trims only U+0020 (Spark's `trim`), lower-cases, and compares with
    `tokens`; a value that passes is returned exactly as stored.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return F.when(
        c.isNull() | (trimmed == F.lit("")) | F.lower(trimmed).isin(*tokens), F.lit(UNKNOWN)
    ).otherwise(c)


@dataclass(frozen=True)
class DocumentCodes:
    """ERP document type codes that carry turnover."""

    sale: int = 2
    sale_return: int = 4
    purchase: int = 6
    purchase_return: int = 8


DEFAULT_CODES = DocumentCodes()


def classify_document(doc_type: Column, codes: DocumentCodes = DEFAULT_CODES) -> Column:
    """SALE, SALE_RETURN, PURCHASE, PURCHASE_RETURN, or OTHER for any other code or NULL."""
    return (
        F.when(doc_type == codes.sale, F.lit("SALE"))
        .when(doc_type == codes.sale_return, F.lit("SALE_RETURN"))
        .when(doc_type == codes.purchase, F.lit("PURCHASE"))
        .when(doc_type == codes.purchase_return, F.lit("PURCHASE_RETURN"))
        .otherwise(F.lit(OTHER))
    )


def sales_turnover(doc_type: Column, sales_amount: Column, codes: DocumentCodes = DEFAULT_CODES) -> Column:
    """Invoices keep their sign, credit memos are forced negative, other documents give 0."""
    return (
        F.when(doc_type == codes.sale, sales_amount)
        .when(doc_type == codes.sale_return, -F.abs(sales_amount))
        .otherwise(F.lit(0.0))
    )


def purchase_turnover(
    doc_type: Column, purchase_amount: Column, cost_amount: Column, codes: DocumentCodes = DEFAULT_CODES
) -> Column:
    """The purchase amount, or the cost when the purchase amount is NULL (0 does not fall back)."""
    amount = F.coalesce(purchase_amount, cost_amount)
    return (
        F.when(doc_type == codes.purchase, amount)
        .when(doc_type == codes.purchase_return, -F.abs(amount))
        .otherwise(F.lit(0.0))
    )


def route_party(doc_type: Column, value: Column, applies_to: tuple[int, ...]) -> Column:
    """The value when the document type is one of `applies_to`, else the text OTHER."""
    return F.when(doc_type.isin(*applies_to), value).otherwise(F.lit(OTHER))


def posting_time(epoch_millis: Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant; independent of the session zone)."""
    return F.timestamp_millis(epoch_millis)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_date(ts))


def utc_instant(text: str) -> Column:
    """A literal instant: ISO-8601 date or date-time text without zone, read as UTC."""
    stamp = text if "T" in text else text + "T00:00:00"
    return F.lit(stamp + "Z").cast("timestamp")
