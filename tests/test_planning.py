"""Customer value, discount policies and discount elasticity, by brute force and on made-up orders."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import raw_frame, raw_row
from orderlens import jobs
from orderlens.operators import behaviour, discounts, lifetime, promotions
from orderlens.operators.cleaning import clean_orders
from orderlens.operators.history import history_span


@pytest.fixture(scope="module")
def clean(spark, sf_dir):
    return jobs.clean_table(spark, sf_dir).drop("product_name").checkpoint(eager=True)


def _orders(spark, dates):
    return clean_orders(raw_frame(spark, [raw_row(i, d, "Ann", 1, 10, 0, 10, 1) for i, d in enumerate(dates)]))


def test_history_is_the_longest_run_and_the_later_one_on_a_tie(spark):
    early, late = ["2023-11-05", "2023-12-05", "2024-01-05"], ["2024-06-09", "2024-07-30", "2024-08-02"]
    day = dt.date.fromisoformat
    assert history_span(_orders(spark, early + late)) == (day("2024-06-09"), day("2024-08-02"))
    assert history_span(_orders(spark, ["2023-10-31", *early, *late, "2099-12-31"])) == (day("2023-10-31"), day("2024-01-05"))
    assert history_span(_orders(spark, [])) is None


def test_customer_value_keeps_its_quality_laws(clean):
    start, end = jobs.history_dates(clean)
    a_year_ago = end - dt.timedelta(days=365)
    value = lifetime.customer_lifetime_value(clean, start, [end, a_year_ago]).toPandas()
    orders = clean.select("customer_key", "order_date", F.col("net_sales").cast("double"), F.col("profit").cast("double")).toPandas()
    assert not value.isna().any().any()
    assert (value[["expected_orders", "expected_net_revenue"]] >= 0).all().all()
    for as_of in (end, a_year_ago):
        expected, known = value[value.as_of_date == as_of], orders[orders.order_date <= as_of]
        assert sorted(expected.customer_key) == sorted(known.customer_key.unique())
        revenue = expected.expected_net_revenue.sum()
        assert revenue / expected.expected_orders.sum() == pytest.approx(known.net_sales.mean(), rel=0.25)
        assert 100 * expected.expected_profit.sum() / revenue == pytest.approx(100 * known.profit.sum() / known.net_sales.sum(), abs=3)
    expected = value[value.as_of_date == a_year_ago].set_index("customer_key")
    later = orders[(orders.order_date > a_year_ago) & (orders.order_date <= end) & orders.customer_key.isin(expected.index)]
    last = orders[(orders.order_date > a_year_ago - dt.timedelta(days=365)) & (orders.order_date <= a_year_ago)]
    assert expected.expected_orders.sum() == pytest.approx(len(later), rel=0.2)
    came, repeated = (f.groupby("customer_key").net_sales.sum().reindex(expected.index, fill_value=0) for f in (later, last))
    assert (expected.expected_net_revenue - came).abs().mean() < (repeated - came).abs().mean()


def test_customer_value_of_a_very_short_history(spark):
    clean = _orders(spark, ["2024-03-01", "2024-03-01"])
    day = dt.date(2024, 3, 1)
    row = lifetime.customer_lifetime_value(clean, day, [day, day - dt.timedelta(days=365)]).collect()
    assert [(r.as_of_date, r.expected_orders, r.expected_net_revenue, r.expected_profit) for r in row] == [(day, 730.0, 7300.0, 730.0)]


def test_policies_equal_a_plain_loop_over_orders(clean):
    end = jobs.history_dates(clean)[1]
    cutoff = end - dt.timedelta(days=365)
    segments = behaviour.customer_segments_as_of(clean, cutoff).select("customer_key", "customer_segment").checkpoint()
    got = {r.policy: r for r in promotions.targeted_discount_backtest(clean, segments, cutoff, end).collect()}

    best = discounts.segment_discount_policy(clean.filter(F.col("order_date") <= F.lit(cutoff)), segments).collect()
    targets = {r.customer_segment: int(r.best_discount_pct) for r in best}
    segment_of = {r.customer_key: r.customer_segment for r in segments.collect()}
    tested = defaultdict(list)
    for r in clean.filter((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end))).collect():
        if r.discount_pct in (0, 5, 10, 15, 20) and r.customer_key in segment_of:
            tested[segment_of[r.customer_key]].append((int(r.discount_pct), float(r.net_sales), float(r.profit)))
    tested = {s: rows for s, rows in tested.items() if s in targets and len({level for level, *_ in rows}) == 5}
    policies = {"actual": lambda s, level: True, "targeted": lambda s, level: level == targets[s]}
    policies |= {f"flat {x}": (lambda s, level, x=x: level == x) for x in (0, 5, 10, 15, 20)}
    assert tested and got.keys() == policies.keys()
    everything = sum(map(len, tested.values()))
    for policy, fits in policies.items():
        matching = {s: [r for r in rows if fits(s, r[0])] for s, rows in tested.items()}
        assert got[policy].matching_orders == sum(map(len, matching.values()))
        for column, place in (("avg_order_value", 1), ("avg_profit_per_order", 2)):
            want = sum(len(tested[s]) * sum(r[place] for r in m) / len(m) for s, m in matching.items()) / everything
            assert got[policy][column] == pytest.approx(want)


def test_no_policies_without_orders_at_every_level(spark):
    clean = _orders(spark, ["2024-01-01", "2024-02-01"])
    segments = clean.select("customer_key", F.lit("Standard").alias("customer_segment")).distinct()
    assert promotions.targeted_discount_backtest(clean, segments, dt.date(2024, 1, 15), dt.date(2024, 3, 1)).isEmpty()


def test_elasticity_finds_a_known_slope_under_a_season(spark):
    # Made-up months: two orders for each 5 points of discount, over a season that all products share.
    season = {1: 3, 2: 9, 3: 4, 4: 6}
    levels = {"A": [0, 5, 10, 0], "B": [10, 0, 5, 5], "C": [5, 5, 0, 15]}
    rows = []
    for product, path in levels.items():
        for month, level in enumerate(path, start=1):
            for _ in range(season[month] + 2 * level // 5):
                rows.append(raw_row(len(rows), dt.date(2024, month, 3), "Ann", 1, 10, level, 10, 1, product_name=product))
    rows.append(raw_row(len(rows), dt.date(2024, 6, 3), "Ann", 1, 10, 50, 10, 1, product_name="A"))
    for month in (1, 2):
        rows.append(raw_row(len(rows), dt.date(2024, month, 3), "Ann", 1, 10, 5 * month, 10, 1, category=None, product_name=None))
    found = {r.category: r for r in promotions.discount_elasticity_by_category(clean_orders(raw_frame(spark, rows))).collect()}
    books = found["Books"]
    assert (books.changes, books.products) == (9, 3)
    assert books.orders_per_point == pytest.approx(0.4)
    assert books.volume_pct_per_point == pytest.approx(40 / books.mean_orders)
    assert tuple(found[None]) == (None, 1, 1, 1.0, None, None)
