"""Column-level helpers: exact ratios and text normalisation."""

from orderlens.functions.numeric import money, pct, ratio2
from orderlens.functions.text import customer_key, trim_spaces

__all__ = ["customer_key", "money", "pct", "ratio2", "trim_spaces"]
