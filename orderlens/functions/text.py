"""Text normalisation used for identities and group keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col) -> Column:
    """Strip the space character (only) from both ends; tabs and others stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def customer_key(name) -> Column:
    """Customer identity: lower-case hex MD5 of the lower-cased, space-trimmed name.

    Case and outer spaces do not split a customer; two people with the same
    name share a key, and every blank name maps to one key.
    """
    return F.md5(F.lower(trim_spaces(name)))
