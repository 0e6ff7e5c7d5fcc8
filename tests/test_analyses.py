"""Jobs without reference SQL, checked by brute force, round trips or their quality laws."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from conftest import duck_for, rows_of
from orderlens import jobs
from orderlens.operators import approx, behaviour, customers, discounts, identity, models, quality, reports, segments, trends
from orderlens.sources.tables import read_order_records


@pytest.fixture(scope="module")
def clean(spark, sf_dir):
    return jobs.clean_table(spark, sf_dir).checkpoint(eager=True)


@pytest.fixture(scope="module")
def features(clean):
    return customers.customer_features(clean).checkpoint(eager=True)


def test_kmeans_is_a_fixed_point(spark, features):
    points = models.standardised(features, models.CLUSTER_FEATURES)
    labelled = points.join(models.customer_kmeans_clusters(features, 6), "customer_key").toPandas()
    cols = models.CLUSTER_FEATURES
    centres = labelled.groupby("cluster")[cols].mean()
    assert len(labelled) == features.count()
    x = labelled[cols].to_numpy()
    own = centres.loc[labelled["cluster"]].to_numpy()
    d_own = ((x - own) ** 2).sum(axis=1)
    for _, c in centres.iterrows():
        d = ((x - c.to_numpy()) ** 2).sum(axis=1)
        assert (d_own <= d + 1e-6 * (1 + d)).all()


def _lev1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def _components(names):
    keys = [k for k, n in names if len(n) >= identity.MIN_LENGTH]
    norm = dict(names)
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if _lev1(norm[a], norm[b]):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() if len(g) > 1 for k in g}


def test_name_clusters_match_all_pairs(spark):
    # Names are made up for the test; keys are arbitrary labels.
    names = [
        ("k01", "Maria Lopezz"),
        ("k02", "maria  lopez"),
        ("k03", "Maria Lopes"),
        ("k04", "MARIA LOPEZ"),
        ("k05", "Jonathan Smith"),
        ("k06", "Jonathon Smith"),
        ("k07", "Jonathon Smyth"),
        ("k08", "Ann Lee"),
        ("k09", "Anne Lee"),
        ("k10", "Zoë Müller-Hart"),
        ("k11", "Zoe Müller-Hart"),
        ("k12", "Unrelated Person"),
    ]
    frame = spark.createDataFrame(names, "customer_key string, customer_name string")
    got = {r.customer_key: (r.cluster_id, r.cluster_size) for r in identity.customer_name_clusters(frame).collect()}
    normed = {r.customer_key: r.n for r in frame.select("customer_key", identity.normalise_name(F.col("customer_name")).alias("n")).collect()}
    assert got == _components(list(normed.items()))
    assert got["k01"] == ("k01", 4) and got["k05"] == ("k05", 3) and "k08" not in got


def test_name_clusters_on_real_names_match_all_pairs(spark, small_dir):
    feats = customers.customer_features(jobs.clean_table(spark, small_dir))
    got = {r.customer_key: (r.cluster_id, r.cluster_size) for r in identity.customer_name_clusters(feats).collect()}
    normed = feats.select("customer_key", identity.normalise_name(F.col("customer_name")).alias("n")).collect()
    assert got == _components([(r.customer_key, r.n) for r in normed])


def _auc(pairs):
    pos = [s for s, y in pairs if y]
    neg = [s for s, y in pairs if not y]
    if not pos or not neg:
        return math.nan
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_repeat_model_ranks_at_least_as_well_as_order_count(spark, clean):
    latest = jobs.history_dates(clean)[1]
    scored = models.repeat_purchase_model(clean, latest)
    score_at = latest - dt.timedelta(days=90)
    label = clean.filter((F.col("order_date") > F.lit(score_at)) & (F.col("order_date") <= F.lit(latest))).select("customer_key").distinct()
    counts = clean.filter(F.col("order_date") <= F.lit(score_at)).groupBy("customer_key").agg(F.count(F.lit(1)).alias("n"))
    rows = scored.join(counts, "customer_key").join(label.withColumn("y", F.lit(1)), "customer_key", "left").collect()
    assert len(rows) == scored.count() == counts.count()
    assert all(0.0 <= r.p_repeat <= 1.0 for r in rows)
    model_auc = _auc([(r.p_repeat, r.y == 1) for r in rows])
    count_auc = _auc([(r.n, r.y == 1) for r in rows])
    assert model_auc >= count_auc - 1e-12


def test_margin_model_beats_group_mean_baseline(spark, clean):
    predicted = models.profit_margin_model(clean)
    baseline, _ = models.margin_baseline(clean)
    joined = baseline.join(predicted, "order_id")
    assert joined.count() == baseline.count() == predicted.count()
    err = joined.agg(
        F.avg(F.abs(F.col("profit_margin_pct").cast("double") - F.col("predicted_margin_pct"))).alias("model"),
        F.avg(F.abs(F.col("profit_margin_pct").cast("double") - F.col("baseline"))).alias("base"),
    ).first()
    assert err.model <= err.base


def test_approximate_customers_by_month(spark, clean):
    exact = {r.order_month_year: r.active_customers for r in trends.monthly_active_customers(clean).collect()}
    for r in approx.approx_customers_by_month(clean).collect():
        want = exact[r.order_month_year]
        assert r.approx_customers == want if want < 100 else abs(r.approx_customers - want) <= 0.05 * want


def _rank_ok(values, v, p, n):
    target = math.ceil(n * p)
    tol = max(1, n // 100)
    ordered = sorted(values)
    positions = [i + 1 for i, x in enumerate(ordered) if x == v]
    return any(abs(pos - target) <= tol for pos in positions)


def test_approximate_quantiles_within_rank_tolerance(spark, clean, features):
    by_cat = {}
    for r in clean.select("category", "net_sales").collect():
        by_cat.setdefault(r.category, []).append(r.net_sales)
    for r in approx.approx_median_order_value(clean).collect():
        vals = by_cat[r.category]
        assert r.total_orders == len(vals)
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, p, len(vals)), (r.category, p)
    feats = features.select(*approx.RFM_METRICS).collect()
    for r in approx.approx_rfm_cutpoints(features).collect():
        vals = [float(x[r.metric]) for x in feats]
        assert _rank_ok(vals, r.cut_value, r.cut / 5, len(vals)), (r.metric, r.cut)


def test_top_products_and_sample(spark, clean):
    n = clean.count()
    counts = {tuple(r[:3]): r[3] for r in clean.groupBy("category", "sub_category", "product_name").count().collect()}
    got = {tuple(r[:3]): r.approx_orders for r in approx.approx_top_products(clean).collect()}
    assert all(k in got for k, c in counts.items() if c >= 0.01 * n)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.0025 * n for k, v in got.items())
    f = 0.05
    sample = approx.stratified_order_sample(clean, f, seed=3)
    assert rows_of(sample) == rows_of(approx.stratified_order_sample(clean.repartition(5), f, seed=3))
    sizes = {r.discount_pct: r["count"] for r in clean.groupBy("discount_pct").count().collect()}
    picked = {r.discount_pct: r["count"] for r in sample.groupBy("discount_pct").count().collect()}
    for level, size in sizes.items():
        assert abs(picked.get(level, 0) - size * f) <= 3 * math.sqrt(size * f * (1 - f)) + 1


def test_headline_findings(spark, clean):
    segs = segments.customer_segments(clean)
    got = {r.finding: (r.label, r.value) for r in behaviour.headline_findings(clean, segs).collect()}
    levels = [r for r in reports.discount_by_level(clean).collect() if r.profit_margin_pct is not None]
    best = sorted(levels, key=lambda r: (-r.profit_margin_pct, r.discount_pct))[0]
    assert got["best_margin_discount"] == (f"{best.discount_pct:.2f}", best.profit_margin_pct)
    seg = sorted(segments.customer_segment_summary(segs).collect(), key=lambda r: (-r.total_spending, r.customer_segment))[0]
    assert got["top_segment_by_spending"] == (seg.customer_segment, seg.total_spending)
    pay = sorted(reports.payment_mode_analysis(clean).collect(), key=lambda r: (-r.net_revenue_after_discount, r.payment_mode is None, r.payment_mode or ""))[0]
    assert got["top_payment_by_revenue"] == (pay.payment_mode, pay.net_revenue_after_discount)


def test_segments_as_of_latest_equal_segments_and_migration_totals(spark, clean):
    latest = clean.agg(F.max("order_date")).first()[0]
    as_of = behaviour.customer_segments_as_of(clean, latest)
    full = segments.customer_segments(clean).select(*[c for c in behaviour.AS_OF_COLUMNS if c != "as_of_date"])
    assert rows_of(as_of.drop("as_of_date")) == rows_of(full)
    earlier = latest - dt.timedelta(days=365)
    moves = behaviour.segment_migration(clean, earlier, latest)
    total = moves.agg(F.sum("customers").alias("c"), F.sum("spending_change").alias("s")).first()
    assert total.c == full.count()
    before = clean.filter(F.col("order_date") <= F.lit(earlier)).agg(F.sum("net_sales")).first()[0] or Decimal(0)
    after = clean.agg(F.sum("net_sales")).first()[0]
    assert total.s == after - before


def test_data_quality_profile_matches_brute_force(spark, sf_dir):
    raw = read_order_records(spark, sf_dir)
    got = {r.column_name: tuple(r)[1:] for r in quality.data_quality_profile(raw).collect()}
    con = duck_for(sf_dir)
    for f in raw.schema.fields:
        c = f.name
        text = f.dataType.simpleString() == "string"
        row = con.execute(
            f"""SELECT count(*), count(*) FILTER (WHERE {c} IS NULL),
              {"count(*) FILTER (WHERE trim(" + c + ", ' ') = '')" if text else "0"},
              {"count(*) FILTER (WHERE " + c + " LIKE ' %' OR " + c + " LIKE '% ')" if text else "0"},
              count(DISTINCT {c}), CAST(min({c}) AS VARCHAR), CAST(max({c}) AS VARCHAR) FROM order_records"""
        ).fetchone()
        assert got[c] == tuple(row), c


def test_discount_uplift_matches_fractions(spark, clean):
    cells = {}
    for r in clean.groupBy("category", "sub_category", "product_name", "discount_pct").agg(
        F.count(F.lit(1)).alias("n"), F.sum("net_sales").alias("net"), F.sum("profit").alias("profit")
    ).collect():
        cells[(r.category, r.sub_category, r.product_name, r.discount_pct)] = (r.n, Fraction(r.net), Fraction(r.profit))
    want = {}
    for (c, s, p, d), (n, net, profit) in cells.items():
        base = cells.get((c, s, p, Decimal("0.00")))
        if d > 0 and base:
            acc = want.setdefault((c, d), [0, 0, Fraction(0), Fraction(0)])
            acc[0] += 1
            acc[1] += n
            acc[2] += n * (net / n - base[1] / base[0])
            acc[3] += n * (profit / n - base[2] / base[0])

    def r2(q):
        sign = -1 if q < 0 else 1
        scaled = abs(q) * 100
        return Decimal(sign * ((2 * scaled.numerator + scaled.denominator) // (2 * scaled.denominator))) / 100

    got = {(r.category, r.discount_pct): (r.products, r.orders, r.revenue_uplift, r.profit_uplift) for r in discounts.discount_uplift_estimate(clean).collect()}
    assert got == {k: (a[0], a[1], r2(a[2] / a[1]), r2(a[3] / a[1])) for k, a in want.items()}


def test_forecast_has_one_row_per_category(spark, clean):
    out = models.next_month_revenue_forecast(clean).collect()
    cats = {r.category for r in clean.select("category").distinct().collect()}
    assert {r.category for r in out} == cats
    assert len({r.forecast_month for r in out}) == 1
