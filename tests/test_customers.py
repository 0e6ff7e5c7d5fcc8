"""Favourites, quintiles and segment labels on hand-built customers."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from orderlens.operators import cleaning, customers, reports, segments
from orderlens.operators.ranking import exact_ntile


def _orders(name, category_sales, start_id, payment=None):
    rows = []
    for i, (category, net) in enumerate(category_sales):
        extra = {"category": category}
        if payment:
            extra["payment_mode"] = payment[i]
        rows.append(raw_row(start_id + i, "2024-05-01", name, 1, net, 0, net, 1, **extra))
    return rows


def test_favourite_category_tie_breaks(spark):
    # Customer names are made up for the test.
    rows = (
        _orders("a", [("A", 10), ("A", 10), ("B", 500)], 100)
        + _orders("b", [("A", 10), ("B", 20)], 200)
        + _orders("c", [("A", 10), ("B", 10)], 300)
        + _orders("d", [(None, 10), ("B", 10)], 400)
        + _orders("e", [(None, 10), (None, 10), ("B", 10)], 500)
        + _orders("f", [("A", 10), ("A", 50)], 600, payment=["Card", "Wallet"])
    )
    clean = cleaning.clean_orders(raw_frame(spark, rows))
    feats = {r.customer_name: r for r in customers.customer_features(clean).collect()}
    assert {n: (feats[n].favorite_category, feats[n].category_count) for n in "abcde"} == {
        "a": ("A", 2),
        "b": ("B", 2),
        "c": ("A", 2),
        "d": ("B", 1),
        "e": (None, 1),
    }
    assert feats["f"].favorite_payment_mode == "Card"


def _tiles(spark, values, ranges):
    df = spark.createDataFrame([(f"k{i:04d}", v) for i, v in enumerate(values)], "customer_key string, v long")
    mine = exact_ntile(df, [F.col("v").asc(), F.col("customer_key").asc()], 5, "t", ranges)
    ref = df.withColumn("t", F.ntile(5).over(Window.orderBy("v", "customer_key")))
    return sorted(map(tuple, mine.collect())), sorted(map(tuple, ref.collect()))


def test_exact_ntile_matches_ntile_with_heavy_ties(spark):
    rng = random.Random(11)
    for n in [1, 3, 4, 5, 7, 23, 150]:
        values = [rng.choice([1, 1, 1, 2, 3, 7]) for _ in range(n)]
        for ranges in (1, 3, 8):
            mine, ref = _tiles(spark, values, ranges)
            assert mine == ref, (n, ranges)


def test_small_tile_counts(spark):
    mine, _ = _tiles(spark, [5, 4, 3], 2)
    assert sorted(t for _, _, t in mine) == [1, 2, 3]
    mine, _ = _tiles(spark, list(range(7)), 3)
    assert sorted(t for _, _, t in mine) == [1, 1, 2, 2, 3, 4, 5]


# name, orders, last date, discount, profit per order (unit price 100 except Jo: 0)
SEGMENT_CUSTOMERS = [
    ("Ada", 5, "2025-01-31", 0, "25"),
    ("Bo", 5, "2024-12-31", 5, "4.75"),
    ("Cy", 4, "2024-03-31", 10, "9"),
    ("Di", 4, "2024-10-31", 15, "17"),
    ("Ed", 3, "2024-03-30", 0, "5"),
    ("Flo", 3, "2024-07-31", 20, "-4"),
    ("Gus", 2, "2025-01-30", 5, "9.49"),
    ("Hal", 2, "2024-10-30", 0, "15"),
    ("Ivy", 1, "2024-12-30", 10, "18"),
    ("Jo", 1, "2024-07-30", 0, "0"),
]

EXPECTED = {
    "Ada": (5, 5, 5, "Champion", "Non Discount Buyer", "High Margin Customer", "High Value / Champion"),
    "Bo": (4, 5, 5, "Champion", "Mixed Buyer", "Low Margin Customer", "Low Margin Customer"),
    "Cy": (1, 4, 4, "Big Spender", "Moderate Discount Sensitive", "Healthy Margin Customer", "Profitable Big Spender"),
    "Di": (3, 4, 4, "Big Spender", "High Discount Dependent", "High Margin Customer", "Discount Seeker"),
    "Ed": (1, 3, 3, "At Risk Customer", "Non Discount Buyer", "Low Margin Customer", "At Risk Customer"),
    "Flo": (2, 3, 3, "At Risk Customer", "High Discount Dependent", "Low Margin Customer", "Discount Seeker - Low Margin"),
    "Gus": (5, 2, 2, "New / Recent Customer", "Mixed Buyer", "Low Margin Customer", "New / Recent Customer"),
    "Hal": (3, 2, 2, "Regular Customer", "Non Discount Buyer", "Healthy Margin Customer", "Regular Customer"),
    "Ivy": (4, 1, 1, "New / Recent Customer", "Moderate Discount Sensitive", "High Margin Customer", "New / Recent Customer"),
    "Jo": (2, 1, 1, "Regular Customer", "Non Discount Buyer", "Low Margin Customer", "Low Margin Customer"),
}


def segment_orders(spark):
    rows, oid = [], 1
    for name, n, last, disc, profit in SEGMENT_CUSTOMERS:
        price = Decimal(0) if name == "Jo" else Decimal(100)
        sales = price * (100 - disc) / 100
        end = dt.date.fromisoformat(last)
        for i in range(n):
            rows.append(raw_row(oid, end - dt.timedelta(days=n - 1 - i), name, 1, price, disc, sales, profit))
            oid += 1
    return cleaning.clean_orders(raw_frame(spark, rows))


def test_segment_labels(spark):
    segs = segments.customer_segments(segment_orders(spark), ranges=3)
    got = {
        r.customer_name: (
            r.recency_score,
            r.frequency_score,
            r.monetary_score,
            r.rfm_segment,
            r.discount_behavior_segment,
            r.profitability_segment,
            r.customer_segment,
        )
        for r in segs.collect()
    }
    assert got == EXPECTED


def test_segment_summaries(spark):
    clean = segment_orders(spark)
    segs = segments.customer_segments(clean)
    repeat = {r.repeat_status: tuple(r)[1:] for r in segments.repeat_customer_summary(segs).collect()}
    assert repeat["Repeat Customer"] == (8, Decimal("2605.00"), Decimal("304.73"), Decimal("11.70"), Decimal("3.50"), Decimal("6.88"))
    assert repeat["One-Time Customer"] == (2, Decimal("90.00"), Decimal("18.00"), Decimal("20.00"), Decimal("1.00"), Decimal("5.00"))
    levels = {r.discount_pct: r for r in reports.discount_by_level(clean).collect()}
    assert (levels[Decimal("0.00")].revenue_share_pct, levels[Decimal("0.00")].profit_share_pct) == (Decimal("37.11"), Decimal("52.68"))
    assert levels[Decimal("20.00")].profit_share_pct == Decimal("-3.72")
    summary = reports.dataset_summary(clean).first()
    assert (summary.total_net_sales, summary.total_profit, summary.overall_profit_margin_pct) == (
        Decimal("2695.00"),
        Decimal("322.73"),
        Decimal("11.98"),
    )


def test_rounding_edge_cases(spark):
    # Orders are made up for the test.
    rows = [
        raw_row(1, "2024-01-01", "Pat", 1, "1.00", 0, "1.00", "0.10"),
        raw_row(2, "2024-01-02", "Pat", 1, "1.01", 0, "1.01", "-0.10"),
        raw_row(3, "2024-01-03", "Lee", 1, "200.00", 0, "200.00", "19.99"),
        raw_row(4, "2024-01-04", "Lee", 1, "100.00", 10, "90.00", "-19.99"),
    ]
    clean = cleaning.clean_orders(raw_frame(spark, rows))
    feats = {r.customer_name: r for r in customers.customer_features(clean).collect()}
    assert feats["Pat"].avg_order_value == Decimal("1.01")
    levels = reports.discount_by_level(clean).collect()
    assert all(r.profit_share_pct is None for r in levels)
    margin_only = cleaning.clean_orders(raw_frame(spark, rows[2:3]))
    segs = segments.customer_segments(margin_only).first()
    assert segs.profit_margin_pct == Decimal("10.00")
    assert segs.profitability_segment == "Healthy Margin Customer"


def test_features_read_the_orders_once(spark, tmp_path):
    rows = _orders("a", [("A", 10), ("B", 20)], 100)  # made up for the test
    cleaning.clean_orders(raw_frame(spark, rows)).write.parquet(str(tmp_path / "clean"))
    stored = spark.read.parquet(str(tmp_path / "clean"))
    plan = customers.customer_totals(stored)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert plan.size() == 1
    read = set(customers.customer_totals(stored)._jdf.queryExecution().executedPlan().toString().split("ReadSchema: struct<")[1].split(">")[0].split(","))
    assert not any(c.startswith(("product_name", "city", "region", "unit_price")) for c in read)


def test_favourites_match_rankings_of_the_orders(spark):
    draw = random.Random(3)
    rows = []  # orders are made up for the test; many ties, some values unknown
    for i in range(600):
        extra = {"category": draw.choice(["A", "B", "b", None]), "payment_mode": draw.choice(["Card", "UPI", None])}
        price = draw.choice([10, 20])
        rows.append(raw_row(i, "2024-05-01", f"c{draw.randrange(90)}", 1, price, 0, price, 1, **extra))
    clean = cleaning.clean_orders(raw_frame(spark, rows))
    got = {r.customer_key: (r.favorite_category, r.favorite_payment_mode) for r in customers.customer_features(clean).collect()}
    category = {r.customer_key: r.favorite_category for r in customers.favorite_category(clean).collect()}
    payment = {r.customer_key: r.favorite_payment_mode for r in customers.favorite_payment_mode(clean).collect()}
    assert got == {k: (category[k], payment[k]) for k in category}
