"""Behavioural clustering and predictive models over orders and customers.

Training and scoring run as Spark jobs over all customers or orders; only
model parameters (a few centres or coefficients, or one row per group) are
brought to the driver, never the data.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import money
from orderlens.operators.customers import customer_features
from orderlens.operators.trends import month_index

CLUSTER_FEATURES = [
    "recency_days",
    "total_orders",
    "total_spending",
    "avg_discount_pct",
    "discount_order_pct",
    "profit_margin_pct",
]


# -- k-means ------------------------------------------------------------------


def standardised(features: DataFrame, columns: list[str]) -> DataFrame:
    """Each column scaled to mean 0 and standard deviation 1 over all rows (NULL as 0).

    A constant column becomes 0.  The statistics are one aggregation row.
    """
    values = features.select("customer_key", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    stats = values.agg(*[F.avg(c).alias(f"_m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"_s_{c}") for c in columns])
    scaled = values.crossJoin(F.broadcast(stats))
    return scaled.select(
        "customer_key",
        *[
            F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)).alias(c)
            for c in columns
        ],
    )


def _nearest(centres: list[list[float]], columns: list[str]) -> Column:
    """Index of the nearest centre (squared Euclidean distance); ties go to the lower index."""
    dists = [sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(columns, centre)) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans_fixed_point(points: DataFrame, columns: list[str], k: int, seed: int = 7, max_iter: int = 2000) -> DataFrame:
    """Cluster label per point, at a fixed point of Lloyd's algorithm.

    MLlib's k-means (k-means|| start, distributed Lloyd steps) runs on the
    cached feature vectors with zero tolerance, for at most ``max_iter``
    rounds.  Further Lloyd rounds as DataFrame jobs (assign to the
    nearest of k broadcast centres, average per cluster) then go on until
    nothing moves, which is the fixed point: every centre is the mean of its members and every
    point sits at a nearest centre.  Empty clusters keep their centre.
    """
    vectors = (
        VectorAssembler(inputCols=columns, outputCol="_x")
        .transform(points)
        .select("customer_key", *columns, "_x")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        model = KMeans(k=k, seed=seed, featuresCol="_x", maxIter=max_iter, tol=0.0).fit(vectors)
        centres = [[float(v) for v in c] for c in model.clusterCenters()]
        while len(centres) < k:
            centres.append(list(centres[-1]))
        moved = True
        while moved:
            assigned = vectors.withColumn("cluster", _nearest(centres, columns))
            means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in columns]).collect()
            moved = False
            new = [list(c) for c in centres]
            for row in means:
                centre = [float(row[c]) for c in columns]
                if any(abs(a - b) > 1e-12 * max(1.0, abs(b)) for a, b in zip(centre, centres[row.cluster])):
                    moved = True
                new[row.cluster] = centre
            centres = new
    finally:
        vectors.unpersist()
    return points.select("customer_key", _nearest(centres, columns).cast("int").alias("cluster"))


def customer_kmeans_clusters(features: DataFrame, k: int = 6) -> DataFrame:
    """Behavioural cluster (0..k-1) of every customer on standardised RFM, discount and margin features."""
    points = standardised(features, CLUSTER_FEATURES).checkpoint(eager=True)
    return kmeans_fixed_point(points, CLUSTER_FEATURES, k)


# -- repeat purchase ----------------------------------------------------------

REPEAT_FEATURES = [
    "recency_days",
    "total_orders",
    "total_spending",
    "avg_order_value",
    "avg_discount_pct",
    "discount_order_pct",
    "profit_margin_pct",
    "category_count",
    "tenure_days",
]


def _repeat_inputs(clean: DataFrame, as_of: dt.date) -> DataFrame:
    upto = clean.filter(F.col("order_date") <= F.lit(as_of))
    feats = customer_features(upto, as_of + dt.timedelta(days=1)).withColumn(
        "tenure_days", F.datediff(F.lit(as_of), "first_order_date")
    )
    return feats.select(
        "customer_key", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in REPEAT_FEATURES]
    ).withColumn("log_orders", F.log1p("total_orders")).withColumn("log_recency", F.log1p("recency_days"))


def _label(clean: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """1 for customers with a clean order in (start, end]."""
    return (
        clean.filter((F.col("order_date") > F.lit(start)) & (F.col("order_date") <= F.lit(end)))
        .select("customer_key")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def _repeat_fit(train: DataFrame, inputs: list[str]) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=100, regParam=0.001),
        ]
    ).fit(train)


def _beats_order_count(train: DataFrame, inputs: list[str]) -> bool:
    """Whether a model on ``inputs`` ranks customers it has not seen better than their order count does.

    Every fifth customer is held out.  The gain in the area under the ROC curve
    must be over twice the error that chance gives such an area.
    """
    fold = F.pmod(F.crc32("customer_key"), F.lit(5)) == 0
    held_out = train.filter(fold)
    counts = held_out.agg(F.sum("label").alias("pos"), F.sum(1 - F.col("label")).alias("neg")).first()
    seen = train.filter(~fold).agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if not counts.pos or not counts.neg or seen.low == seen.high:
        return False
    scored = _repeat_fit(train.filter(~fold), inputs).transform(held_out).withColumn("_score", vector_to_array("probability")[1])
    area = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_score", numBins=0)
    gain = area.evaluate(scored) - area.evaluate(held_out.withColumn("_score", F.col("total_orders")))
    return gain > 2 * math.sqrt((1 / counts.pos + 1 / counts.neg) / 12)


def repeat_purchase_model(clean: DataFrame, latest: dt.date, horizon_days: int = 90) -> DataFrame:
    """Each customer's probability of ordering within ``horizon_days`` after the scoring date.

    ``latest`` is the end of the order history; later orders are ignored.  A
    logistic regression is trained on features as of ``latest - 2 x horizon``
    with labels from the following horizon, then scores features as of
    ``latest - horizon``.  It uses all features if these rank held-out
    customers clearly better than the order count does, else the order count
    alone, which then ranks customers just as the count.  Where orders so far
    do not make another one likelier, or all labels are equal, the score is a
    fixed increasing function of the count.
    """
    train_at = latest - dt.timedelta(days=2 * horizon_days)
    score_at = latest - dt.timedelta(days=horizon_days)
    train = _repeat_inputs(clean, train_at).join(_label(clean, train_at, score_at), "customer_key", "left").fillna(
        0.0, ["label"]
    ).checkpoint(eager=True)
    scoring = _repeat_inputs(clean, score_at)
    model = None
    labels = train.agg(F.min("label").alias("low"), F.max("label").alias("high")).first()
    if labels.low != labels.high:
        inputs = REPEAT_FEATURES + ["log_orders", "log_recency"]
        if _beats_order_count(train, inputs):
            model = _repeat_fit(train, inputs)
        else:
            by_count = _repeat_fit(train, ["log_orders"])
            model = by_count if by_count.stages[-1].coefficients[0] > 0 else None
    if model is not None:
        scored = model.transform(scoring).withColumn("p_repeat", vector_to_array("probability")[1])
    else:
        scored = scoring.withColumn("p_repeat", 1.0 - 1.0 / (1.0 + F.col("total_orders")))
    return scored.select("customer_key", F.least(F.greatest(F.col("p_repeat"), F.lit(0.0)), F.lit(1.0)).alias("p_repeat"))


# -- order margin -------------------------------------------------------------

def _margin_split(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training, evaluation) orders with a margin: evaluation is the last three calendar months present."""
    orders = clean.filter(F.col("profit_margin_pct").isNotNull()).withColumn("_m", month_index(F.col("order_month_year")))
    cut = orders.select("_m").distinct().orderBy(F.desc("_m")).limit(3).agg(F.min("_m")).first()[0]
    return orders.filter(F.col("_m") < cut), orders.filter(F.col("_m") >= cut)


def _null_safe_join(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    right = stats.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[c for c in stats.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return df.join(right, cond, "left").drop(*[f"_g_{k}" for k in keys])


BASE_KEYS = ["category", "discount_pct"]
DETAIL_KEYS = ["category", "sub_category", "discount_pct"]


def margin_predictor(train: DataFrame, evidence: float = 1.5):
    """A function adding ``predicted_margin_pct`` to orders, fitted on ``train``.

    The prediction is the training mean margin of the order's category and
    discount level, plus its sub-category's mean deviation from that, shrunk
    by n / (n + k): a hierarchical (empirical Bayes) estimate in which k is
    the within-group variance over the between-sub-category variance.  When
    the sub-category means spread no more than ``evidence`` times what noise
    alone gives, k is infinite and the prediction is the category-and-level
    mean itself.  Unseen groups fall back to the overall training mean.
    """
    margin = F.col("profit_margin_pct").cast("double")
    overall = train.agg(F.avg(margin).alias("_all"))
    base = train.groupBy(*BASE_KEYS).agg(F.avg(margin).alias("_base"))
    resid = _null_safe_join(train, base, BASE_KEYS).withColumn("_r", margin - F.col("_base"))
    groups = resid.groupBy(*DETAIL_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_r").alias("_dev"), F.var_samp("_r").alias("_var")
    )
    stats = groups.agg(
        (F.sum(F.when(F.col("_n") > 1, (F.col("_n") - 1) * F.col("_var"))) / F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1))).alias("within"),
        F.var_pop("_dev").alias("spread"),
    ).first()
    within = stats.within or 0.0
    noise = groups.agg(F.avg(F.lit(within) / F.col("_n")).alias("noise")).first().noise or 0.0
    between = (stats.spread or 0.0) - noise
    use_detail = within > 0 and between > 0 and (stats.spread or 0.0) > evidence * noise
    k = within / between if use_detail else None

    def predict(df: DataFrame) -> DataFrame:
        out = _null_safe_join(df, base, BASE_KEYS).crossJoin(F.broadcast(overall))
        if k is not None:
            out = _null_safe_join(out, groups.select(*DETAIL_KEYS, "_n", "_dev"), DETAIL_KEYS)
            adjust = F.coalesce(F.col("_n") / (F.col("_n") + F.lit(k)) * F.col("_dev"), F.lit(0.0))
        else:
            adjust = F.lit(0.0)
        prediction = F.when(F.col("_base").isNotNull(), F.col("_base") + adjust).otherwise(F.col("_all"))
        return out.withColumn("predicted_margin_pct", prediction)

    return predict


def profit_margin_model(clean: DataFrame) -> DataFrame:
    """Predicted margin of each evaluation order (the last three calendar months present).

    Orders before the first day of the third-last month present train the
    hierarchical estimate of ``margin_predictor`` from category, discount
    level and sub-category.
    """
    train, evaluation = _margin_split(clean)
    train = train.checkpoint(eager=True)
    return margin_predictor(train)(evaluation).select("order_id", F.col("predicted_margin_pct").cast("double"))


def margin_baseline(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Evaluation orders with the category-and-discount mean margin of the training months.

    The yardstick the margin model is measured against; returns (scored, train).
    """
    train, evaluation = _margin_split(clean)
    margin = F.col("profit_margin_pct").cast("double")
    means = train.groupBy(*BASE_KEYS).agg(F.avg(margin).alias("_g"))
    overall = train.agg(F.avg(margin).alias("_b_all"))
    scored = _null_safe_join(evaluation, means, BASE_KEYS).crossJoin(F.broadcast(overall))
    return scored.withColumn("baseline", F.coalesce("_g", "_b_all")), train


# -- revenue forecast ---------------------------------------------------------


def history_end(clean: DataFrame, window: int = 3) -> DataFrame:
    """One row: the latest month index that ends a run of ``window + 1`` consecutive months with orders.

    Where no run is that long, it is the end of the longest, the later on a tie.

    A stray order dated far in the future or past is not a month of history;
    the window runs over one row per month, a calendar-bounded frame.
    """
    months = clean.select(month_index(F.col("order_month_year")).alias("_m")).distinct()
    w = Window.orderBy("_m")
    runs = months.withColumn("_run", F.col("_m") - F.row_number().over(w))
    sized = runs.withColumn("_len", F.count(F.lit(1)).over(Window.partitionBy("_run").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)))
    return sized.agg(F.max_by("_m", F.struct(F.least("_len", F.lit(window + 1)), "_m")).alias("_last"))


def next_month_revenue_forecast(clean: DataFrame, window: int = 3) -> DataFrame:
    """Next month's net revenue per category from its monthly history.

    History ends at the latest month continuing a run of consecutive months
    (``history_end``).  The forecast is the mean of the category's last ``window`` months
    (missing months count as 0) scaled by last year's seasonal ratio: the
    same calendar month a year earlier over the mean of the ``window``
    months before it, when both exist and are positive.  Categories keep
    their case; NULL is a category.
    """
    monthly = clean.withColumn("_m", month_index(F.col("order_month_year"))).groupBy("category", "_m").agg(
        F.sum("net_sales").alias("_net")
    )
    last = history_end(clean, window)
    target = F.col("_last") + 1
    ctx = monthly.crossJoin(F.broadcast(last))
    recent = F.when((F.col("_m") > F.col("_last") - window) & (F.col("_m") <= F.col("_last")), F.col("_net"))
    same_last_year = F.when(F.col("_m") == target - 12, F.col("_net"))
    before_last_year = F.when((F.col("_m") > target - 12 - window - 1) & (F.col("_m") <= target - 13), F.col("_net"))
    per_cat = ctx.groupBy("category", "_last").agg(
        (F.coalesce(F.sum(recent), F.lit(0)) / window).alias("_level"),
        F.sum(same_last_year).alias("_season_month"),
        (F.coalesce(F.sum(before_last_year), F.lit(0)) / window).alias("_season_base"),
        F.count(F.lit(1)).alias("history_months"),
    )
    seasonal = F.when(
        (F.col("_season_month") > 0) & (F.col("_season_base") > 0), F.col("_season_month") / F.col("_season_base")
    ).otherwise(F.lit(1))
    year = F.floor((F.col("_last") + 1) / 12).cast("int")
    month = ((F.col("_last") + 1) % 12 + 1).cast("int")
    return per_cat.select(
        "category",
        F.format_string("%04d-%02d", year, month).alias("forecast_month"),
        money(F.round(F.col("_level").cast("decimal(38,6)") * seasonal.cast("decimal(38,6)"), 2)).alias(
            "forecast_net_revenue"
        ),
        money(F.round(F.col("_level").cast("decimal(38,6)"), 2)).alias("recent_monthly_mean"),
        F.col("history_months").cast("bigint"),
    )

