"""Jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or the command line calls.  A job reads
the tables it needs from ``data_dir`` and returns a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import datetime as dt
import uuid

from pyspark.sql import functions as F

from orderlens.operators import approx, behaviour, cleaning, customers, discounts, history, identity, lifetime, models
from orderlens.operators import promotions, quality, reports, segments, trends
from orderlens.plans import datasets, merge, store
from orderlens.session import checkpoint_dir, keep, scratch_path
from orderlens.sources import order_files, order_messages
from orderlens.sources.tables import read_order_file_lines, read_order_messages, read_order_records
from orderlens.streaming import reports as live
from orderlens.streaming.ingest import OrderLogIngest, message_stream


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders built from the raw order table in ``data_dir``."""
    return cleaning.clean_orders(read_order_records(spark, data_dir))


def small_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders for jobs that keep a small aggregate of them (which needs the checkpoint folder)."""
    checkpoint_dir(spark)
    return clean_table(spark, data_dir)


def shared_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders written once to the shared checkpoint folder, in a columnar table.

    Jobs that read the clean table in several branches (cohorts, self-joins,
    orders joined to their customers' segments) use this, so the scan and the deduplication shuffle
    run once instead of once per branch, and a lost executor re-reads the
    table instead of recomputing the order history.  Each branch reads only its
    own columns.  Product names, the longest texts, are left out; jobs that
    report products, or have a single aggregation, work on ``clean_table``.
    """
    return keep(clean_table(spark, data_dir).drop("product_name"), "clean")


def full_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``shared_clean``, with all columns."""
    return keep(clean_table(spark, data_dir), "clean")


def clean_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean order table to the new folder ``out_dir`` and return it as stored.

    It has one validated, deduplicated, trimmed and enriched row per order id.
    """
    return keep(clean_table(spark, data_dir), "clean-orders", out_dir)


def sales_formula_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_formula_check(clean_table(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(clean_table(spark, data_dir))


def discount_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_by_level(clean_table(spark, data_dir))


def discount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_by_category(clean_table(spark, data_dir))


def discount_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discount_by_product(clean_table(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_sales_trend(clean_table(spark, data_dir))


def payment_mode_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_mode_analysis(clean_table(spark, data_dir))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_performance(clean_table(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_summary(clean_table(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_features(clean_table(spark, data_dir))


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.favorite_category(clean_table(spark, data_dir))


def favorite_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.favorite_payment_mode(clean_table(spark, data_dir))


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer segments built from the raw order table in ``data_dir``."""
    return segments.customer_segments(clean_table(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    features = customers.customer_features(clean_table(spark, data_dir))
    return segments.rfm_scores(features)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_table(spark, data_dir)


def repeat_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.repeat_customer_summary(segment_table(spark, data_dir))


def customer_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.customer_segment_summary(segment_table(spark, data_dir))


def discount_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return segments.discount_by_customer_segment(clean, segments.customer_segments(clean))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_sales_trend(clean_table(spark, data_dir))


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_active_customers(clean_table(spark, data_dir))


def cumulative_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cumulative_monthly_revenue(clean_table(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.month_over_month_growth(small_clean(spark, data_dir))


def year_over_year_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.year_over_year_by_category(small_clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cohort_retention(shared_clean(spark, data_dir))


def new_vs_returning_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.new_vs_returning_by_month(shared_clean(spark, data_dir))


def discount_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_mix_by_month(clean_table(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.order_value_distribution(clean_table(spark, data_dir))


def category_discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.category_discount_rollup(clean_table(spark, data_dir))


def region_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.region_category_pivot(clean_table(spark, data_dir))


def negative_profit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.negative_profit_orders(clean_table(spark, data_dir))


def stated_vs_effective_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.stated_vs_effective_discount(clean_table(spark, data_dir))


def discount_effect_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_effect_by_subcategory(clean_table(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return discounts.top_products_by_revenue(clean_table(spark, data_dir), k)


def rejected_order_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the raw rows that fail validation to the new folder ``out_dir``, with the first rule each breaks."""
    return keep(quality.rejected_order_rows(read_order_records(spark, data_dir)), "rejected-orders", out_dir)


def duplicate_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_order_report(read_order_records(spark, data_dir))


def formula_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.formula_mismatch_orders(clean_table(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_profile(read_order_records(spark, data_dir))


def top_customers_by_spending(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return behaviour.top_customers_by_spending(customers.customer_features(clean_table(spark, data_dir)), k)


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.customer_revenue_pareto(customers.customer_features(clean_table(spark, data_dir)))


def customer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.customer_name_variants(clean_table(spark, data_dir))


def interpurchase_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.interpurchase_gap_stats(clean_table(spark, data_dir))


def first_order_discount_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.first_order_discount_retention(shared_clean(spark, data_dir))


def payment_mode_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return behaviour.payment_mode_by_segment(clean, segments.customer_segments(clean))


def region_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return behaviour.region_segment_mix(clean, segments.customer_segments(clean))


def history_dates(clean: DataFrame) -> tuple[dt.date, dt.date]:
    """First and latest date of the order history; today where there are no orders."""
    return history.history_span(clean) or (dt.date.today(), dt.date.today())


def customer_segments_as_of(spark: SparkSession, data_dir: str, as_of_date: dt.date | None = None) -> DataFrame:
    """Segments as of ``as_of_date``; by default a year before the end of the order history."""
    clean = shared_clean(spark, data_dir)
    if as_of_date is None:
        as_of_date = history_dates(clean)[1] - dt.timedelta(days=365)
    return behaviour.customer_segments_as_of(clean, as_of_date)


def segment_migration(
    spark: SparkSession, data_dir: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    """Segment moves between two dates; by default over the last year of the order history."""
    clean = shared_clean(spark, data_dir)
    if to_date is None:
        to_date = history_dates(clean)[1]
    if from_date is None:
        from_date = to_date - dt.timedelta(days=365)
    return behaviour.segment_migration(clean, from_date, to_date)


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.category_pair_affinity(shared_clean(spark, data_dir))


def headline_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = shared_clean(spark, data_dir)
    return behaviour.headline_findings(clean, segments.customer_segments(clean))


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_by_month(clean_table(spark, data_dir))


def approx_median_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_order_value(clean_table(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(full_clean(spark, data_dir))


def approx_rfm_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_rfm_cutpoints(customers.customer_features(clean_table(spark, data_dir)))


def stratified_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.stratified_order_sample(clean_table(spark, data_dir), fraction, seed)


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows from the delivered CSV files (latest delivery of each)."""
    return order_files.load_order_files(read_order_file_lines(spark, data_dir))


def load_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows from the order message log, one per message that parses."""
    return order_messages.load_order_messages(read_order_messages(spark, data_dir))


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of delivered CSV data lines that did not load, with the reason."""
    return order_files.rejected_file_lines(read_order_file_lines(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of order messages that did not parse, with the reason."""
    return order_messages.rejected_messages(read_order_messages(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_files.load_reconciliation(read_order_file_lines(spark, data_dir))


def late_file_orders(spark: SparkSession, data_dir: str, threshold_days: int = 7) -> DataFrame:
    return order_files.late_file_orders(read_order_file_lines(spark, data_dir), threshold_days)


def incremental_order_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Replay the deliveries as ``batches`` nightly runs into a merged order table.

    Deliveries are split at delivery-time quantiles; each run applies only
    the files not yet in the ledger, and a final run over everything is a
    no-op.  Returns the merged table as clean orders.
    """
    store_dir = store_dir or scratch_path(spark, "merge")
    lines = read_order_file_lines(spark, data_dir)
    stamps = lines.select(F.unix_micros("delivered_at").cast("double").alias("t"))
    cuts = stamps.approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)
    for cut in cuts:
        merge.apply_order_files(lines.filter(F.unix_micros("delivered_at") <= F.lit(int(cut))), store_dir)
    merge.apply_order_files(lines, store_dir)
    return merge.read_merged_orders(spark, store_dir)


def clean_order_changes(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """What each delivered file added to the clean order table or corrected in it.

    Applies the files that ``store_dir`` does not hold yet and returns its
    whole change log, so a run that stopped is simply started again.
    """
    store_dir = store_dir or scratch_path(spark, "merge")
    merge.apply_order_files(read_order_file_lines(spark, data_dir), store_dir)
    return merge.order_changes(spark, store_dir).drop("turn")


def write_order_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write clean orders to the lookup store and return the stored table read back."""
    store_dir = store_dir or scratch_path(spark, "store")
    store.write_order_store(clean_table(spark, data_dir), store_dir)
    return store.read_order_store(spark, store_dir)


def order_lookup_by_id(
    spark: SparkSession, data_dir: str, order_ids: DataFrame | list[int] | None = None, store_dir: str | None = None
) -> DataFrame:
    """Fetch stored clean orders by id; by default the ids that arrived more than once.

    With the ``store_dir`` of an existing order store, nothing is written.
    """
    store_dir = store_dir or scratch_path(spark, "store")
    if store.current_version(spark, store_dir) is None:
        store.write_order_store(clean_table(spark, data_dir), store_dir)
    if order_ids is None:
        order_ids = quality.duplicate_order_report(read_order_records(spark, data_dir)).select("order_id")
    return store.lookup_orders(store.read_order_store(spark, store_dir), order_ids)


def customer_order_history(spark: SparkSession, data_dir: str, name: str | None = None, store_dir: str | None = None) -> DataFrame:
    """One customer's stored orders, newest first; by default the customer with most orders.

    With the ``store_dir`` of an existing order store, nothing is written.
    """
    store_dir = store_dir or scratch_path(spark, "store")
    if store.current_version(spark, store_dir) is None:
        store.write_order_store(clean_table(spark, data_dir), store_dir)
    stored = store.read_order_store(spark, store_dir)
    if name is None:
        counts = stored.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"), F.min("customer_name").alias("customer_name"))
        busiest = counts.orderBy(F.desc("_n"), F.asc("customer_key")).first()
        name = busiest.customer_name if busiest else ""
    return store.customer_order_history(stored, name)


def publish_sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the fourteen datasets as SQL views and count each view's rows."""
    clean = full_clean(spark, data_dir)
    built = datasets.build_datasets(clean)
    datasets.register_views(built)
    return datasets.view_row_counts(spark, list(built))


def export_datasets(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the fourteen datasets, one folder each, and count what was written.

    As Parquet, the exported clean orders are also what the other datasets are
    built from, so they are written once.
    """
    out_dir = out_dir or scratch_path(spark, "export")
    if fmt != "parquet":
        return datasets.export_datasets(datasets.build_datasets(full_clean(spark, data_dir)), out_dir, fmt)
    clean = datasets.write_clean_dataset(clean_table(spark, data_dir), out_dir)
    return datasets.export_datasets(datasets.build_datasets(clean), out_dir, fmt, written=(datasets.CLEAN_VIEW,))


def analytics_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Nightly run: load new files, merge them, rebuild, export and publish every dataset."""
    store_dir = store_dir or scratch_path(spark, "refresh")
    merge.apply_order_files(read_order_file_lines(spark, data_dir), store_dir)
    clean = merge.read_merged_orders(spark, store_dir).checkpoint(eager=True)
    built = datasets.build_datasets(clean)
    written = datasets.export_datasets(built, f"{store_dir.rstrip('/')}/datasets", fmt)
    datasets.register_views(built)
    return written.select("dataset", "row_count")


def run_message_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> OrderLogIngest:
    """Stream the message log in ``data_dir`` into an ingest store until it is drained.

    Given the ``store_dir`` of an earlier run, it goes on where that run stopped.
    """
    store_dir = store_dir or scratch_path(spark, "stream")
    ingest = OrderLogIngest(store_dir)
    ingest.run(message_stream(spark, data_dir, "order_messages*.parquet"), f"{store_dir.rstrip('/')}/_checkpoint")
    return ingest


def stream_order_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The clean order table kept by streaming the message log."""
    return run_message_ingest(spark, data_dir, store_dir).clean_orders(spark)


def stream_daily_revenue(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return live.daily_revenue(run_message_ingest(spark, data_dir, store_dir).deltas(spark))


def stream_discount_level_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return live.discount_level_totals(run_message_ingest(spark, data_dir, store_dir).deltas(spark))


def stream_customer_running_totals(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return live.customer_running_totals(run_message_ingest(spark, data_dir, store_dir).deltas(spark))


def stream_late_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Late messages per publication day, kept by a windowed streaming aggregation."""
    out_dir = (out_dir or scratch_path(spark, "late")).rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/result")

    query = (
        live.late_messages(message_stream(spark, data_dir, "order_messages*.parquet"))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/result")


def stream_ingest_monitor(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return live.ingest_monitor(run_message_ingest(spark, data_dir, store_dir).messages(spark))


def margin_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.margin_outlier_orders(full_clean(spark, data_dir))


def discount_uplift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_uplift_estimate(full_clean(spark, data_dir))


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.customer_name_clusters(keep(customers.customer_names(clean_table(spark, data_dir)), "customer-names"))


def customer_kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return models.customer_kmeans_clusters(customers.customer_features(clean_table(spark, data_dir)), k)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of each customer ordering again within 90 days of the scoring date."""
    clean = shared_clean(spark, data_dir)
    return models.repeat_purchase_model(clean, history_dates(clean)[1])


def profit_margin_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.profit_margin_model(full_clean(spark, data_dir))


def next_month_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_month_revenue_forecast(shared_clean(spark, data_dir))


def segment_discount_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most profitable usual discount level of each customer segment."""
    clean = shared_clean(spark, data_dir)
    return discounts.segment_discount_policy(clean, segments.customer_segments(clean))


def discount_margin_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return discounts.discount_margin_confidence(small_clean(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of each customer over the next year, at the end of the history and, to judge the estimate, a year before."""
    clean = shared_clean(spark, data_dir)
    start, end = history_dates(clean)
    return lifetime.customer_lifetime_value(clean, start, [end, end - dt.timedelta(days=365)])


def targeted_discount_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts chosen per segment against one for all, judged on the last year of orders."""
    clean = shared_clean(spark, data_dir)
    end = history_dates(clean)[1]
    cutoff = end - dt.timedelta(days=365)
    known = behaviour.customer_segments_as_of(clean, cutoff).checkpoint(eager=True)
    return promotions.targeted_discount_backtest(clean, known, cutoff, end)


def discount_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_elasticity_by_category(clean_table(spark, data_dir))


def publish_lasting_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the fourteen datasets in the catalog and describe them as another session sees them.

    The published clean orders are also what the other datasets are built from.
    """
    out_dir = (out_dir or scratch_path(spark, "published")).rstrip("/")
    path = f"{out_dir}/{datasets.CLEAN_VIEW}/{uuid.uuid4().hex}"
    built = datasets.build_datasets(keep(clean_table(spark, data_dir), "published", path))
    datasets.publish_tables(built, out_dir, {datasets.CLEAN_VIEW: path})
    return datasets.published_columns(spark, list(built))
