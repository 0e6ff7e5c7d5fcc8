"""SQL text builders for the DuckDB queries kept beside each job.

That SQL states what a job returns in plain SQL, so tests can run it
in DuckDB over the same tables and compare.  DuckDB divides decimals as
DOUBLE, so ratios use the same whole-hundredths recipe as ``ratio2``.
"""

from __future__ import annotations


def _hundredths(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def r2(numerator: str, denominator: str) -> str:
    """SQL for ``numerator / denominator`` rounded half away from zero to 2 places."""
    n = _hundredths(numerator)
    d = _hundredths(denominator)
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(sign({n}) * sign({d}) * "
        f"((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


def pct(numerator: str, denominator: str) -> str:
    """SQL for ``100 * numerator / denominator`` rounded to 2 places."""
    return r2(f"100 * CAST(({numerator}) AS DECIMAL(38,2))", denominator)


def money(x: str) -> str:
    return f"CAST(({x}) AS DECIMAL(38,2))"


def with_clean(body: str) -> str:
    """Prefix a query over ``clean`` with the clean-order CTE."""
    from orderlens.operators.cleaning import CLEAN_ORDERS_SQL

    return f"WITH clean AS ({CLEAN_ORDERS_SQL})\n{body}"
