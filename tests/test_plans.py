"""Physical plans: built-in expressions only, filters at the scan, no one-task sort of all customers."""

import contextlib
import io

from orderlens import jobs
from orderlens.operators import customers, segments

PLANNED_JOBS = [
    "clean_orders",
    "sales_formula_check",
    "category_performance",
    "discount_by_level",
    "discount_by_category",
    "discount_by_product",
    "monthly_sales_trend",
    "payment_mode_analysis",
    "region_performance",
    "dataset_summary",
    "daily_sales_trend",
    "cumulative_monthly_revenue",
    "month_over_month_growth",
    "year_over_year_by_category",
    "cohort_retention",
    "discount_mix_by_month",
    "category_discount_rollup",
    "region_category_pivot",
    "top_products_by_revenue",
    "rejected_order_rows",
    "duplicate_order_report",
    "data_quality_profile",
    "customer_features",
    "customer_name_variants",
    "interpurchase_gap_stats",
    "category_pair_affinity",
    "approx_customers_by_month",
    "approx_median_order_value",
    "load_order_files",
    "load_order_messages",
    "margin_outlier_orders",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_evaluation_in_plans(spark, small_dir):
    for name in PLANNED_JOBS:
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
            assert marker not in text, (name, marker)


def test_validation_reaches_the_scan(spark, small_dir):
    text = plan_text(jobs.discount_by_level(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_date), IsNotNull(customer_name)" in text
    assert "WindowGroupLimit" in text


def test_quintiles_are_range_partitioned(spark, small_dir):
    features = customers.customer_features(jobs.clean_table(spark, small_dir)).checkpoint(eager=True)
    text = plan_text(segments.rfm_scores(features))
    assert "ntile" not in text.lower()
    assert "BroadcastHashJoin" in text
