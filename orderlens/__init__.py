"""Order analytics on Spark.

Cleans raw retail orders, reports revenue, profit and the effect of discounts
along every business dimension, builds per-customer features and segments
customers by recency, frequency, spending, discount habits and margin.

Every step is a DataFrame transformation, so Catalyst plans it and the work
is spread across the cluster.  Money is kept in exact decimals and every
ratio is rounded once, half away from zero, to two places.
"""
