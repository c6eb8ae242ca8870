"""Reports on facts with year and period columns. Each aggregates within a single grain to avoid double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    when,
    zeroifnull,
)

from tablesmith.functions.periods import (
    QUARTERS,
    UNKNOWN_MONTH,
    WHOLE_YEAR,
    quarter_label,
    quarter_of,
)
from tablesmith.operators.joins import lookup
from tablesmith.operators.ordered import number_rows
from tablesmith.operators.selection import rank_by_count, top_k_rows

# Ad hoc query over the stored bibliography and warehouse: the most prolific author per journal for each of :years.
PROLIFIC_AUTHORS = """
WITH written AS (
    SELECT issn, year, aid, count(*) AS author_pmids
    FROM (SELECT DISTINCT issn, year, pmid FROM articles WHERE array_contains(:years, year))
    JOIN authorships USING (pmid)
    GROUP BY issn, year, aid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY issn, year ORDER BY author_pmids DESC, aid) AS place
    FROM written JOIN authors USING (aid)
    WHERE NOT (last_name = 'None' AND fore_name = 'None')
)
SELECT issn, year, title, num_articles, aid, last_name, fore_name, coalesce(author_pmids, 0) AS author_pmids
FROM journal_facts
JOIN time_dimension USING (tid)
LEFT JOIN journals USING (issn)
LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (issn, year)
WHERE period = 13 AND array_contains(:years, year)
"""


def _filter_year_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(f"period = {WHOLE_YEAR}")


def _sum_articles_per_journal(facts: DataFrame) -> DataFrame:
    return facts.groupBy("issn").agg(F.sum("num_articles").alias("num_articles"))


def top_journals(
    facts: DataFrame, first_year: int, last_year: int, top_k: int = 5
) -> DataFrame:
    """Return the top journals by article count in a range of years, breaking ties by ascending ISSN."""
    totals = _sum_articles_per_journal(
        _filter_year_facts(facts).filter(col("year").between(first_year, last_year))
    )
    return top_k_rows(totals, [desc("num_articles"), "issn"], top_k).select(
        "rank", "issn", "num_articles"
    )


def count_articles_in_years(facts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each journal's total article count across ``years``."""
    return _sum_articles_per_journal(
        _filter_year_facts(facts).filter(col("year").isin(list(years)))
    )


def quarterly_report(facts: DataFrame) -> DataFrame:
    """Return article counts per journal, year and quarter, with ``position`` as the row number in that order."""
    quarter_facts = facts.filter(f"period > {WHOLE_YEAR}")
    labelled = quarter_facts.select(
        "issn", "year", quarter_label("period").alias("quarter"), "num_articles"
    )
    return number_rows(labelled, ["issn", "year", "quarter"], "position")


def leader_shares(
    facts: DataFrame, first_year: int, last_year: int, top_k: int = 5
) -> DataFrame:
    """Return chart data with the top journals' quarterly article counts and their share of the yearly total.

    All other journals are grouped under a null ISSN. Articles without a month get the quarter label ``undated``.
    """
    top_ranked = broadcast(
        top_journals(facts, first_year, last_year, top_k).select("issn", "rank")
    )
    period_facts = facts.filter(
        col("year").between(first_year, last_year)
        & col("period").isin(UNKNOWN_MONTH, *QUARTERS)
    )
    quarter = (
        when(col("period") == UNKNOWN_MONTH, "undated")
        .otherwise(quarter_label("period"))
        .alias("quarter")
    )
    grouped = period_facts.join(top_ranked, "issn", "left").groupBy(
        expr("nvl2(rank, issn, NULL) issn"), "year", quarter, "rank"
    )
    share = col("num_articles") / F.sum("num_articles").over(Window.partitionBy("year"))
    return grouped.agg(F.sum("num_articles").alias("num_articles")).withColumn(
        "share", share
    )


def build_journal_year_table(facts: DataFrame, journals: DataFrame) -> DataFrame:
    """Pivot quarterly counts per journal and known year, adding year-over-year growth and rank within the year."""
    periods = {
        **{f"q{n}": code for n, code in enumerate(QUARTERS, 1)},
        "undated": UNKNOWN_MONTH,
        "total": WHOLE_YEAR,
    }
    agg_exprs = (
        expr(f"sum(IF(period = {code}, num_articles, 0)) AS {name}")
        for name, code in periods.items()
    )
    pivoted = facts.filter("year <> 0").groupBy("issn", "year").agg(*agg_exprs)
    prior_year_window = Window.partitionBy("issn").orderBy("year").rangeBetween(-1, -1)
    ranked = rank_by_count(pivoted, "total", ["year"])
    with_growth = ranked.withColumn(
        "growth", col("total") - zeroifnull(F.sum("total").over(prior_year_window))
    )
    return lookup(with_growth, journals, ["issn"]).select(
        "issn", "year", "title", *periods, "growth", "rank"
    )


def compute_month_shares(facts: DataFrame) -> DataFrame:
    """Compute each month's share of its journal's quarterly and yearly articles, to show when issues are published."""
    facts = facts.select("issn", "year", "period", "num_articles")
    month_facts = facts.filter(f"period < {WHOLE_YEAR}").withColumnRenamed(
        "period", "month"
    )
    for share_col, parent_period in (
        ("share_of_quarter", quarter_of("month")),
        ("share_of_year", lit(WHOLE_YEAR)),
    ):
        totals = facts.withColumnRenamed("num_articles", "total")
        month_facts = month_facts.withColumn("period", parent_period).join(
            totals, ["issn", "year", "period"], "left"
        )
        month_facts = month_facts.withColumn(
            share_col, expr("num_articles / total")
        ).drop("period", "total")
    return month_facts


def journal_trends(facts: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each journal's yearly article counts and forecast the next year.

    Years without articles count as zero and contribute nothing to the sums, so no gap filling is needed.
    Integer sums with a single final division give a constant series a slope of exactly zero.
    """
    stats = (
        _filter_year_facts(facts)
        .filter("year <> 0")
        .groupBy("issn")
        .agg(
            count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum("num_articles").alias("articles"),
            expr("sum(year * num_articles) AS moment"),
        )
    )
    centered_stats = stats.filter(col("years") >= max(min_years, 2)).selectExpr(
        "*",
        "last_year - first_year + 1L AS n",
        "2 * moment - (first_year + last_year) * articles AS tilt",
    )
    return centered_stats.selectExpr(
        "issn",
        "first_year",
        "last_year",
        "6 * tilt / (n * (n * n - 1)) AS slope",
        "(articles * (n - 1) + 3 * tilt) / (n * (n - 1)) AS forecast",
    )


def reconcile_with_source(facts: DataFrame, source_articles: DataFrame) -> DataFrame:
    """Reconcile source record counts per journal and year against the month, quarter and year grains.

    Journal-years that appear only in the facts are included and flagged as unbalanced.
    """
    source_counts = source_articles.groupBy("issn", "year").agg(
        count("*").alias("records"),
        expr("count_if(pmid IS NULL) AS without_pmid"),
        expr(f"count_if(pmid IS NOT NULL AND month = {UNKNOWN_MONTH}) AS no_month"),
        expr("count_if(pmid IS NOT NULL AND month IS NULL) AS odd_month"),
    )
    grains = {"month_total": "<", "quarter_total": ">", "year_total": "="}
    agg_exprs = (
        expr(f"sum(IF(period {op} {WHOLE_YEAR}, num_articles, 0)) AS {name}")
        for name, op in grains.items()
    )
    fact_totals = facts.groupBy("issn", "year").agg(*agg_exprs)
    is_balanced = """month_total = records - without_pmid AND year_total = month_total
        AND quarter_total = month_total - no_month - odd_month"""
    return (
        source_counts.join(fact_totals, ["issn", "year"], "full")
        .fillna(0)
        .withColumn("balanced", expr(is_balanced))
    )
