"""Reproduce the legacy warehouse's metrics so teams can explain changes in published numbers.

The legacy warehouse forward-filled article dates from the previous record, dropped articles with an
unrecognized month, and computed yearly totals by summing the month, quarter and year rows together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablesmith.functions.periods import WHOLE_YEAR
from tablesmith.plans.bibliography.tables import forward_fill_articles
from tablesmith.plans.warehouse import reports
from tablesmith.plans.warehouse.star import build_article_facts


def legacy_articles(parsed: DataFrame) -> DataFrame:
    """Return the articles included in the legacy facts, with their forward-filled dates."""
    return forward_fill_articles(parsed).dropna(subset=["year", "month"])


def compare_year_totals(parsed: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compare each journal's correct ``num_articles`` for ``years`` with both legacy metrics.

    ``legacy_articles`` sums the legacy year-grain rows; ``legacy_total`` sums the legacy rows across all grains.
    """
    current_facts = build_article_facts(parsed)
    legacy_facts = build_article_facts(legacy_articles(parsed))
    legacy_totals = legacy_facts.filter(col("year").isin(list(years))).groupBy("issn")
    legacy_totals = legacy_totals.agg(
        expr(f"sum(IF(period = {WHOLE_YEAR}, num_articles, 0)) AS legacy_articles"),
        F.sum("num_articles").alias("legacy_total"),
    )
    return (
        reports.count_articles_in_years(current_facts, years)
        .join(legacy_totals, "issn", "full")
        .fillna(0)
    )
