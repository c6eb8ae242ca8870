"""Build the time dimension and the journal fact table from articles and their authors."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lit,
    when,
    zeroifnull,
)

from tablesmith.functions.periods import UNKNOWN_MONTH, covering_periods, grain_sort_key
from tablesmith.operators.joins import union_all, semi_join, without_keys
from tablesmith.operators.ordered import assign_incremental_ids
from tablesmith.operators.overlap import count_linked_members
from tablesmith.plans.bibliography.tables import NAME, explode_authors
from tablesmith.session import run_concurrently
from tablesmith.sources.scratch import materialize
from tablesmith.sources.store import Table

TIME_DIMENSION = Table(
    "time_dimension", "year int, period int, tid bigint", key=("tid",)
)
FACTS = Table(
    "journal_facts",
    "jfid bigint, issn string, tid bigint, num_articles bigint, num_authors bigint",
    key=("tid", "issn"),
    clustered=True,
    serial="jfid",
)

JOURNAL_MONTH_KEY = ("issn", "year", "month")
PERIOD_KEY = ("year", "period")
MEASURES = ("num_articles", "num_authors")


class StarSchema(NamedTuple):
    """A time dimension and a fact table that references it by ``tid``."""

    time: DataFrame
    facts: DataFrame

    def dated(self) -> DataFrame:
        """Join the facts to their year and period. Filter on period to avoid counting an article once per grain."""
        return self.facts.join(small(self.time), "tid")


class Increment(NamedTuple):
    """A table split into rows already aggregated into the facts and rows that have arrived since.

    ``old(batch, column)`` returns a superset of the already aggregated rows that match ``batch`` on ``column``.
    """

    old: Callable[[DataFrame, str], DataFrame]
    new: DataFrame

    def matching(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the old and new rows that match ``batch`` on ``keys``, with an ``is_new`` flag."""
        existing_df = self.old(batch, keys[0]).selectExpr("*", "FALSE AS is_new")
        return semi_join(
            existing_df.unionByName(self.new.selectExpr("*", "TRUE AS is_new")),
            batch,
            keys,
        )


def small(time_dim: DataFrame) -> DataFrame:
    """Mark a time dimension for broadcast. Four-digit years with 18 periods each give at most 180,000 rows."""
    return broadcast(time_dim)


def select_countable_articles(articles: DataFrame) -> DataFrame:
    """Select the journal, year, month and pmid of every article with a pmid, regardless of its date."""
    return (
        articles.filter("pmid IS NOT NULL")
        .select(*JOURNAL_MONTH_KEY, "pmid")
        .fillna({"month": UNKNOWN_MONTH})
    )


def extract_named_authorships(parsed_df: DataFrame) -> DataFrame:
    """Return the pmid and name of each listed author."""
    return explode_authors(parsed_df.filter("pmid IS NOT NULL"), "pmid").select(
        "pmid", *NAME
    )


def new_time_members(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the observed months, years and quarters missing from ``stored``, continuing its ids in that order."""
    months = articles.select("year", "month").fillna({"month": UNKNOWN_MONTH})
    members = months.select(
        "year", explode(covering_periods("month")).alias("period")
    ).distinct()
    return assign_incremental_ids(
        without_keys(members, stored, PERIOD_KEY),
        stored,
        [grain_sort_key("period"), *PERIOD_KEY],
        "tid",
    )


def build_month_facts(articles: DataFrame, credits: DataFrame) -> DataFrame:
    """Count articles and distinct authors per journal and month. ``credits`` links authors to a ``pmid``."""
    countable_df = select_countable_articles(articles)
    measure_dfs = [
        countable_df.withColumn("num_articles", lit(1)),
        count_linked_members(countable_df, credits, "pmid", "num_authors"),
    ]
    return (
        union_all(measure_dfs)
        .groupBy(*JOURNAL_MONTH_KEY)
        .agg(*(zeroifnull(F.sum(m)).alias(m) for m in MEASURES))
    )


def month_gains(articles: Increment, credits: Increment) -> DataFrame:
    """Compute the deltas that new articles and their credits add to the output of ``build_month_facts``.

    This includes the months of earlier versions of those articles. Only an author linked to a new pmid can be new to
    a month, so the before and after counts cover just those authors, and only their credits and articles are looked
    up in the history.
    """
    author_cols = [column for column in credits.new.columns if column != "pmid"]
    affected_authors = materialize(
        credits.matching(articles.new, ["pmid"]).select(*author_cols).distinct()
    )
    affected_credits = materialize(credits.matching(affected_authors, author_cols))
    pmids = affected_credits.select("pmid").union(articles.new.select("pmid"))
    affected_articles = materialize(
        articles.matching(pmids, ["pmid"]).select(*JOURNAL_MONTH_KEY, "pmid", "is_new")
    )
    after_df, before_df = run_concurrently(
        affected_articles.sparkSession,
        lambda: build_month_facts(affected_articles, affected_credits.drop("is_new")),
        lambda: build_month_facts(
            affected_articles.filter("NOT is_new"),
            affected_credits.filter("NOT is_new").drop("is_new"),
        ),
    )
    grouped_deltas = after_df.union(
        before_df.withColumns({measure: -col(measure) for measure in MEASURES})
    ).groupBy(*JOURNAL_MONTH_KEY)
    return grouped_deltas.agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    ).filter("num_articles + num_authors > 0")


def apply_measure_deltas(
    facts: DataFrame, deltas: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the facts affected by ``deltas`` with updated measures. New facts have nulls in the remaining columns."""
    existing_df = facts.withColumnsRenamed(
        {measure: f"old_{measure}" for measure in MEASURES}
    )
    totals = {
        measure: col(measure) + zeroifnull(f"old_{measure}") for measure in MEASURES
    }
    return (
        deltas.join(existing_df, list(join_keys), "left")
        .withColumns(totals)
        .select(*facts.columns)
    )


def roll_up(monthly_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Roll monthly rows up to month, quarter and year totals in a single aggregation."""
    periods = monthly_df.withColumn("period", explode(covering_periods("month")))
    return periods.groupBy("issn", *PERIOD_KEY).agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def count_authors_by_period(articles: DataFrame, credits: DataFrame) -> DataFrame:
    """Count ``distinct_authors`` per journal by quarter and year, alongside the monthly sum, which overcounts them."""
    periods = (
        select_countable_articles(articles)
        .withColumn("period", explode(covering_periods("month")))
        .drop("month")
    )
    counts = union_all(
        [
            periods.drop("pmid"),
            count_linked_members(periods, credits, "pmid", "authors"),
        ]
    )
    is_month = grain_sort_key("period") < 0
    contributions = counts.select(
        "issn",
        "year",
        explode(
            when(is_month, covering_periods("period")).otherwise(array("period"))
        ).alias("period"),
        when(~is_month, col("authors")).alias("distinct_authors"),
        when(is_month, col("authors")).alias("summed_authors"),
    )
    agg_exprs = (
        zeroifnull(F.sum(measure)).alias(measure)
        for measure in ("distinct_authors", "summed_authors")
    )
    return contributions.filter(~is_month).groupBy("issn", *PERIOD_KEY).agg(*agg_exprs)


def build_article_facts(articles: DataFrame) -> DataFrame:
    """Count articles per journal, year and period, the only measure the journal reports need.

    Nothing is persisted and no ids are assigned, so filters on year and period are pushed down below the sums.
    """
    monthly_df = (
        select_countable_articles(articles)
        .groupBy(*JOURNAL_MONTH_KEY)
        .agg(count("*").alias("num_articles"))
    )
    return roll_up(monthly_df, ["num_articles"])
