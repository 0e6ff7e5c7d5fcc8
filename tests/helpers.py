"""Builders for small hand-made order tables used by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.schema import RAW_SCHEMA


def D(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def raw_row(order_id, order_date, name, quantity, price, discount, sales, profit, **other):
    """One raw order row; columns not given get fixed values."""
    base = {
        "region": "North",
        "city": "Alton",
        "category": "Books",
        "sub_category": "Fiction",
        "product_name": "Tales",
        "payment_mode": "Card",
    }
    base.update(other)
    date = dt.date.fromisoformat(order_date) if isinstance(order_date, str) else order_date
    return (
        order_id,
        date,
        name,
        base["region"],
        base["city"],
        base["category"],
        base["sub_category"],
        base["product_name"],
        quantity,
        D(price),
        D(discount),
        D(sales),
        D(profit),
        base["payment_mode"],
    )


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
