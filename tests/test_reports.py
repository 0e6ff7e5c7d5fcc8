"""Invariants across the order-level reports."""

from orderlens import jobs

def test_reports_reconcile_with_summary(spark, sf_dir):
    from pyspark.sql import functions as F

    summary = jobs.dataset_summary(spark, sf_dir).first()
    for name in ["category_performance", "discount_by_level", "payment_mode_analysis", "region_performance"]:
        row = getattr(jobs, name)(spark, sf_dir).agg(
            F.sum("total_orders").alias("orders"), F.sum("total_profit").alias("profit")
        ).first()
        assert row.orders == summary.cleaned_orders, name
        assert row.profit == summary.total_profit, name
