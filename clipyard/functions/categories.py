"""Content categories from keywords in video titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword groups in priority order: the first group with a keyword anywhere in
# the upper-cased title wins.  Matching is by substring, so "TVs" contains VS.
CATEGORY_KEYWORDS = [
    ("Challenge", ["CHALLENGE", "VS"]),
    ("Reaction", ["REACT"]),
    ("Gaming", ["GAMING", "PLAYS"]),
    ("Cooking", ["COOKING", "RECIPE"]),
    ("Travel", ["TRAVEL", "VISIT"]),
    ("Money/Business", ["MONEY", "DOLLAR", "$"]),
    ("Philanthropy", ["GIVING", "HELP", "CHARITY"]),
]
# The label for titles without any keyword, NULL and empty titles included.
DEFAULT_CATEGORY = "Entertainment"


def content_category(title: Column, groups=CATEGORY_KEYWORDS, default: str = DEFAULT_CATEGORY) -> Column:
    """One CASE expression over ``upper(title)``; Spark's upper applies full Unicode case mapping.

    Keywords are literal text in any case.  A group without keywords matches nothing.
    """
    upper = F.upper(title)
    expr = None
    for label, words in groups:
        hit = F.lit(False)
        for word in words:
            hit = hit | F.contains(upper, F.upper(F.lit(word)))
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
