"""The lookup store, exports and published views round-trip the clean orders."""

import tempfile

from pyspark.sql import functions as F

from conftest import rows_of
from helpers import raw_frame, raw_row
from orderlens import jobs
from orderlens.operators import reports
from orderlens.operators.cleaning import clean_orders
from orderlens.plans import datasets, store


def test_store_round_trip_and_lookups(spark, small_dir):
    clean = jobs.clean_table(spark, small_dir)
    folder = tempfile.mkdtemp(prefix="store-test-")
    store.write_order_store(clean, folder)
    stored = store.read_order_store(spark, folder)
    assert rows_of(stored) == rows_of(clean)
    some = clean.select("order_id").limit(5)
    ids = spark.createDataFrame([(r.order_id,) for r in some.collect()] * 2 + [(-1,)], "order_id bigint")
    assert rows_of(store.lookup_orders(stored, ids)) == rows_of(clean.join(ids.distinct(), "order_id", "left_semi"))
    name = clean.first().customer_name
    history = store.customer_order_history(stored, "  " + name.upper() + " ")
    key = clean.filter(F.col("customer_name") == name).first().customer_key
    assert rows_of(history) == rows_of(clean.filter(F.col("customer_key") == key))
    dates = [r.order_date for r in history.collect()]
    assert dates == sorted(dates, reverse=True)
    assert store.customer_order_history(stored, "no such customer anywhere").count() == 0


def test_export_csv_and_views(spark, small_dir):
    clean = jobs.clean_table(spark, small_dir).checkpoint(eager=True)
    built = datasets.build_datasets(clean)
    out = tempfile.mkdtemp(prefix="export-test-")
    written = {r.dataset: r.row_count for r in datasets.export_datasets(built, out, "csv").collect()}
    assert written == {name: df.count() for name, df in built.items()}
    datasets.register_views(built)
    counts = {r.view_name: r.row_count for r in datasets.view_row_counts(spark, datasets.VIEW_NAMES).collect()}
    assert counts == written
    assert spark.sql("SELECT count(*) FROM vw_customer_segments").first()[0] == written["vw_customer_segments"]


def test_datasets_share_stored_segments_and_count_customers_apart(spark):
    """Made-up orders: two customers share a group, one buys twice, one group has no category."""
    made = [(1, "Ann", 0), (2, "Bob", 0), (3, "ann ", 0), (4, "Cy", 5)]
    raw = raw_frame(spark, [raw_row(i, "2024-01-05", name, 1, 10, discount, 10, 1) for i, name, discount in made])
    clean = clean_orders(raw).withColumn("category", F.when(F.col("order_id") != 4, F.col("category"))).checkpoint(eager=True)
    built = datasets.build_datasets(clean)
    for view, report in (
        ("vw_category_performance", reports.category_performance),
        ("vw_discount_analysis_by_level", reports.discount_by_level),
        ("vw_monthly_sales_trend", reports.monthly_sales_trend),
    ):
        assert built[view].schema.names == report(clean).schema.names
        assert rows_of(built[view]) == rows_of(report(clean))
    assert {r.discount_pct: r.total_customers for r in built["vw_discount_analysis_by_level"].collect()} == {0: 2, 5: 1}
    assert {r.customer_key for r in built["vw_customer_segments"].collect()} == {r.customer_key for r in clean.collect()}
    # Segments are read from where they are stored, not joined anew for every dataset.
    for view in ("vw_customer_features", "vw_customer_segments", "vw_repeat_customer_summary", "vw_customer_segment_summary"):
        assert "Join" not in built[view]._jdf.queryExecution().optimizedPlan().toString()
