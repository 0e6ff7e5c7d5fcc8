"""Every job that SQL can state, against its expected-result SQL run in DuckDB."""

import pytest

from conftest import assert_matches_sql
from orderlens import jobs
from orderlens.operators import behaviour, customers, discounts, promotions, quality, reports, segments, trends

CASES = [
    ("clean_orders", reports.CLEAN_ORDERS_REFERENCE_SQL),
    ("sales_formula_check", reports.SALES_FORMULA_CHECK_SQL),
    ("category_performance", reports.CATEGORY_PERFORMANCE_SQL),
    ("discount_by_level", reports.DISCOUNT_BY_LEVEL_SQL),
    ("discount_by_category", reports.DISCOUNT_BY_CATEGORY_SQL),
    ("discount_by_product", reports.DISCOUNT_BY_PRODUCT_SQL),
    ("monthly_sales_trend", reports.MONTHLY_SALES_TREND_SQL),
    ("payment_mode_analysis", reports.PAYMENT_MODE_ANALYSIS_SQL),
    ("region_performance", reports.REGION_PERFORMANCE_SQL),
    ("dataset_summary", reports.DATASET_SUMMARY_SQL),
    ("customer_features", customers.CUSTOMER_FEATURES_SQL),
    ("favorite_category", customers.FAVORITE_CATEGORY_SQL),
    ("favorite_payment_mode", customers.FAVORITE_PAYMENT_MODE_SQL),
    ("rfm_scores", segments.RFM_SCORES_SQL),
    ("customer_segments", segments.CUSTOMER_SEGMENTS_SQL),
    ("repeat_customer_summary", segments.REPEAT_CUSTOMER_SUMMARY_SQL),
    ("customer_segment_summary", segments.CUSTOMER_SEGMENT_SUMMARY_SQL),
    ("discount_by_customer_segment", segments.DISCOUNT_BY_CUSTOMER_SEGMENT_SQL),
]
CASES += [(n, getattr(trends, n.upper() + "_SQL")) for n in [
    "daily_sales_trend", "monthly_active_customers", "cumulative_monthly_revenue", "month_over_month_growth",
    "year_over_year_by_category", "cohort_retention", "new_vs_returning_by_month"]]
CASES += [(n, getattr(discounts, n.upper() + "_SQL")) for n in [
    "discount_mix_by_month", "order_value_distribution", "category_discount_rollup", "region_category_pivot",
    "top_products_by_revenue", "negative_profit_orders", "stated_vs_effective_discount",
    "discount_effect_by_subcategory", "margin_outlier_orders"]]

CASES += [(n, getattr(quality, n.upper() + "_SQL")) for n in [
    "rejected_order_rows", "duplicate_order_report", "formula_mismatch_orders"]]
CASES += [(n, getattr(behaviour, n.upper() + "_SQL")) for n in [
    "top_customers_by_spending", "customer_revenue_pareto", "customer_name_variants", "interpurchase_gap_stats",
    "first_order_discount_retention", "payment_mode_by_segment", "region_segment_mix", "category_pair_affinity"]]

CASES += [("discount_elasticity_by_category", promotions.DISCOUNT_ELASTICITY_BY_CATEGORY_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf_dir, name, sql):
    assert_matches_sql(getattr(jobs, name)(spark, sf_dir), duck, sql)
