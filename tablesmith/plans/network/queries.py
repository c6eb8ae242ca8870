"""Co-author network queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tablesmith.plans.bibliography.records import read_parsed
from tablesmith.plans.network import coauthors, people


def _read_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    return coauthors.extract_authorships(
        read_parsed(spark, data_dir, "pmid", "authors")
    )


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of authors who wrote at least two articles together."""
    return coauthors.find_frequent_coauthors(_read_authorships(spark, data_dir))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's collaboration group: their connected component in the co-author network."""
    return coauthors.find_collaboration_groups(_read_authorships(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank in the co-author network."""
    return coauthors.compute_pagerank(_read_authorships(spark, data_dir))


def merge_author_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each named author entry to a person, merging spelling variants and keeping namesakes separate."""
    return people.identify_people(read_parsed(spark, data_dir, *people.COLUMNS))
