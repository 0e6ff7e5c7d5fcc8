"""Cleaning rules on hand-built rows: validation, deduplication, trimming, enrichment."""

import datetime as dt
from decimal import Decimal

from helpers import raw_frame, raw_row
from orderlens.operators import cleaning, quality, reports

# Names, amounts and dates below are made up for the test.
ROWS = [
    raw_row(1, "2024-01-15", " Ann Lee ", 2, 50, 10, 90, 9),
    raw_row(1, "2024-01-16", "Ann Lee", 1, 50, 0, 50, 5),
    raw_row(2, "2024-01-10", "ANN LEE", 0, 100, 0, 0, 0),
    raw_row(2, "2024-01-20", "ANN LEE", 1, 100, 0, "100.01", -5),
    raw_row(3, "2024-02-01", " Zed", 1, 100, 0, "100.02", 20),
    raw_row(3, "2024-02-01", "Abe", 1, 100, 0, 100, 20),
    raw_row(4, "2024-12-30", "Max", 1, 100, 100, 0, -10),
    raw_row(5, "2024-03-01", "Max", 1, 100, "100.01", 0, 0),
    raw_row(6, "2024-03-01", "Max", 1, -1, 0, 0, 0),
    raw_row(7, "2024-03-01", "Max", 1, 100, 0, -1, 0),
    raw_row(8, "2024-03-01", "   ", 1, 10, 0, 10, 1),
]
NULL_ROWS = [
    raw_row(None, "2024-01-01", "N", 1, 1, 0, 1, 0),
    raw_row(9, None, "N", 1, 1, 0, 1, 0),
    raw_row(10, "2024-01-01", None, 1, 1, 0, 1, 0),
    raw_row(11, "2024-01-01", "N", None, 1, 0, 1, 0),
    raw_row(12, "2024-01-01", "N", 1, None, 0, 1, 0),
    raw_row(13, "2024-01-01", "N", 1, 1, None, 1, 0),
    raw_row(14, "2024-01-01", "N", 1, 1, 0, None, 0),
    raw_row(15, "2024-01-01", "N", 1, 1, 0, 1, None),
]


def test_clean_orders_keeps_first_valid_copy(spark):
    clean = cleaning.clean_orders(raw_frame(spark, ROWS + NULL_ROWS))
    got = {r.order_id: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 3, 4, 8]
    one = got[1]
    assert one.customer_name == "Ann Lee"
    assert one.customer_key == "edebb9335c07fdff7abd9cc4b37af2a5"
    assert (one.gross_sales, one.discount_amount, one.profit_margin_pct) == (Decimal("100.00"), Decimal("10.00"), Decimal("10.00"))
    assert got[2].customer_key == one.customer_key
    assert got[2].discount_amount == Decimal("-0.01")
    assert got[3].customer_name == "Zed" and got[3].profit_margin_pct == Decimal("20.00")
    assert got[4].profit_margin_pct is None and got[4].order_month_year == "2024-12"
    assert got[8].customer_key == "d41d8cd98f00b204e9800998ecf8427e"


def test_formula_check_and_summary(spark):
    clean = cleaning.clean_orders(raw_frame(spark, ROWS + NULL_ROWS))
    assert tuple(reports.sales_formula_check(clean).first()) == (5, 1, Decimal("0.01"))
    assert tuple(reports.dataset_summary(clean).first()) == (
        5,
        4,
        Decimal("300.03"),
        Decimal("15.00"),
        Decimal("5.00"),
        dt.date(2024, 1, 15),
        dt.date(2024, 12, 30),
    )
    months = {r.order_month_year: r for r in reports.monthly_sales_trend(clean).collect()}
    assert months["2024-01"].month_start_date == dt.date(2024, 1, 15)
    assert not any(f"2024-{m:02d}" in months for m in range(4, 12))


def test_empty_input(spark):
    clean = cleaning.clean_orders(raw_frame(spark, []))
    assert tuple(reports.sales_formula_check(clean).first()) == (0, 0, None)
    assert tuple(reports.dataset_summary(clean).first()) == (0, 0, None, None, None, None, None)
    assert reports.discount_by_level(clean).count() == 0


def test_rejected_rows_give_first_broken_rule(spark):
    raw = raw_frame(spark, ROWS + NULL_ROWS)
    reasons = sorted(((r.order_id, r.reason) for r in quality.rejected_order_rows(raw).collect()), key=repr)
    assert reasons == sorted(
        [
            (2, "quantity not positive"),
            (5, "discount out of range"),
            (6, "negative unit_price"),
            (7, "negative sales"),
            (None, "null order_id"),
            (9, "null order_date"),
            (10, "null customer_name"),
            (11, "null quantity"),
            (12, "null unit_price"),
            (13, "null discount"),
            (14, "null sales"),
            (15, "null profit"),
        ],
        key=repr,
    )
    assert quality.rejected_order_rows(raw).count() + cleaning.valid_orders(raw).count() == raw.count()


def test_reordering_input_changes_nothing(spark):
    raw = raw_frame(spark, ROWS + NULL_ROWS)
    a = sorted(map(tuple, cleaning.clean_orders(raw).collect()), key=repr)
    b = sorted(map(tuple, cleaning.clean_orders(raw.repartition(7).orderBy("profit")).collect()), key=repr)
    assert a == b
