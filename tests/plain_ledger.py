"""The ledger's rules in plain Python, message by message, to compare the jobs with."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)


def payload(value: bytes | None) -> dict:
    try:
        return json.loads(value)["payload"] or {}
    except (TypeError, ValueError, KeyError):
        return {}


def messages(folder: str, name: str = "ledger_topic") -> list[dict]:
    """Each message once, with its payload under `p`, and for the ledger its entry number."""
    found = {}
    for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
        row["timestamp"] = row["timestamp"].replace(tzinfo=None)
        row["p"] = payload(row["value"])
        row["entry"] = payload(row["key"]).get("Entry No_")
        found[row["topic"], row["partition"], row["offset"]] = row
    return list(found.values())


def latest(rows: list[dict]) -> dict[int, dict]:
    """The latest message of each entry: highest offset per partition, then the later time, then the higher partition."""
    newest: dict = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        newest[r["entry"], r["partition"]] = r
    best: dict = {}
    for r in sorted(newest.values(), key=lambda r: (r["timestamp"], r["partition"])):
        best[r["entry"]] = r
    return best


def live(rows: list[dict]) -> dict[int, dict]:
    """The latest message of each entry that has a row."""
    return {e: m for e, m in latest(rows).items() if m["p"].get("after") and m["p"].get("op") != "d"}


def transaction(image: dict) -> dict:
    """The turnover transaction of one row image."""
    kind = {2: "SALE", 4: "SALE_RETURN", 6: "PURCHASE", 8: "PURCHASE_RETURN"}.get(image.get("Document Type"), "OTHER")
    sales, cost, bought = (image.get(f"{n} Amount (Actual)") for n in ("Sales", "Cost", "Purchase"))
    bought = cost if bought is None else bought
    back = lambda amount: None if amount is None else -abs(amount)
    posted = image.get("Posting Date")
    return {
        "type": kind,
        "time": None if posted is None else EPOCH + dt.timedelta(milliseconds=posted),
        "item": image.get("Item No_"),
        "customer": image.get("Source No_") if kind in ("SALE", "SALE_RETURN") else "OTHER",
        "salesperson": image.get("Salespers__Purch_ Code") if kind in ("SALE", "SALE_RETURN") else "OTHER",
        "location": image.get("Location Code"),
        "document": image.get("Document No_"),
        "quantity": image.get("Item Ledger Entry Quantity"),
        "cost": cost,
        "sales": {"SALE": sales, "SALE_RETURN": back(sales)}.get(kind, 0.0),
        "purchases": {"PURCHASE": bought, "PURCHASE_RETURN": back(bought)}.get(kind, 0.0),
    }


def change_transactions(rows: list[dict]) -> list[dict]:
    """One transaction per message, of its after or else its before image."""
    images = [(r, r["p"].get("after") or r["p"].get("before") or {}) for r in rows]
    return [transaction(image) | {"message": r} for r, image in images]


def total(values) -> float | None:
    """The sum of values that aren't None; None if all are."""
    known = [v for v in values if v is not None]
    return sum(known) if known else None
