"""Work routes from the free-text type of a backlog item."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword rules in priority order; the first rule with a keyword inside the
# lower-cased type wins. Substring tests, so 'storage' contains 'ge'.
ROUTE_RULES = (
    ("etl", ("pyspark", "etl")),
    ("quality", ("ge", "expectation", "great-expectations")),
    ("api", ("fastapi", "api")),
    ("dashboard", ("streamlit", "dashboard")),
    ("infra", ("terraform", "infra")),
)
DEFAULT_ROUTE = "etl"


def route(type_text: Column, rules=ROUTE_RULES, default: str = DEFAULT_ROUTE) -> Column:
    """Label of the first rule whose keyword occurs in lower(coalesce(type, ''))."""
    text = F.lower(F.coalesce(type_text, F.lit("")))
    expr = None
    for label, keywords in rules:
        hit = None
        for kw in keywords:
            test = text.contains(kw)
            hit = test if hit is None else (hit | test)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def label_by_keywords(df, column: str, rules=ROUTE_RULES, default: str = DEFAULT_ROUTE, alias: str = "route"):
    """Add `alias`: the label of the first rule with a keyword inside the
    lower-cased `column` (NULL read as empty text), else `default`."""
    return df.withColumn(alias, route(F.col(column), rules, default))
