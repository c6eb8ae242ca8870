"""Co-authorship analysis on the bipartite author-article graph, which avoids expanding author lists into all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, monotonically_increasing_id, struct

from tablesmith.operators.components import label_components, build_star_edges
from tablesmith.operators.joins import lookup
from tablesmith.operators.ordered import number_rows
from tablesmith.operators.overlap import find_frequent_pairs
from tablesmith.plans.bibliography.records import MISSING_NAME
from tablesmith.plans.bibliography.tables import NAME
from tablesmith.plans.warehouse.star import extract_named_authorships
from tablesmith.sources.scratch import materialize

CHECKPOINT_INTERVAL = 5


def extract_authorships(parsed: DataFrame) -> DataFrame:
    """Return distinct ``pmid`` and author name pairs from parsed records, excluding authors with no name."""
    authorships = extract_named_authorships(parsed).filter(
        f"last_name <> '{MISSING_NAME}' OR fore_name <> '{MISSING_NAME}'"
    )
    return materialize(authorships.distinct())


def find_frequent_coauthors(authorships: DataFrame, min_shared: int = 2) -> DataFrame:
    """Return author pairs that share at least ``min_shared`` articles, with each pair's names in ascending order."""
    pairs = find_frequent_pairs(authorships.select(struct(*NAME), "pmid"), min_shared)
    name_exprs = (f"{side}.{part} AS {part}_{side}" for side in "ab" for part in NAME)
    return pairs.selectExpr(*name_exprs, "shared AS shared_articles")


def find_collaboration_groups(authorships: DataFrame) -> DataFrame:
    """Return each author with the size and first name in sort order of their connected component of co-authors."""
    authors = authorships.groupBy(*NAME).agg(F.min("pmid").alias("pmid"))
    labelled = materialize(
        label_components(
            authors, "pmid", build_star_edges(authorships, list(NAME), "pmid")
        )
    )
    components = labelled.groupBy("component").agg(
        F.min(struct(*NAME)).alias("lowest"), count("*").alias("size")
    )
    return lookup(labelled, components, ["component"], "inner").selectExpr(
        *NAME,
        *(f"lowest.{part} AS group_{part}" for part in NAME),
        "size AS group_size",
    )


def compute_pagerank(
    authorships: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each author's ``coauthors`` count and PageRank ``score``, excluding authors with no co-authors.

    Scores propagate from authors to their hyperedges (``team``) and back. Iterations between checkpoints form
    a single query plan, so Spark shuffles the hyperedges once and reuses the exchange.
    """
    authors = number_rows(authorships.select(*NAME).distinct(), NAME, "author")
    hyperedges = _build_weighted_teams(
        materialize(authorships.join(authors, list(NAME)).select("author", "pmid"))
    )
    nodes = hyperedges.select("author", "coauthors").distinct()
    node_count = max(nodes.count(), 1)

    scores = nodes.select("author", lit(1 / node_count).alias("score"))
    contribution_sum = expr("sum(score / coauthors) AS sent")
    updated_score = expr(
        f"{(1 - damping) / node_count}D + {damping}D * sum(weight * sent) AS score"
    )
    for iteration in range(1, iterations + 1):
        contributions = (
            lookup(hyperedges, scores, ["author"], "inner")
            .groupBy("team")
            .agg(contribution_sum)
        )
        scores = (
            lookup(hyperedges, contributions, ["team"], "inner")
            .groupBy("author")
            .agg(updated_score)
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return (
        authors.join(nodes, "author")
        .join(scores, "author")
        .select(*NAME, "coauthors", "score")
    )


def _build_weighted_teams(authorships: DataFrame) -> DataFrame:
    """Build weighted hyperedges (``team``) whose weights sum to exactly one for every pair of co-authors.

    Each article is a hyperedge of weight one. A pair that shares several articles gets an extra hyperedge whose
    negative weight cancels the overcount, and each author gets a singleton hyperedge that cancels their self-loop.
    These corrections use odd and even negative ids respectively, so they cannot collide with a pmid.
    """
    sizes = authorships.groupBy("pmid").agg(count("*").alias("size")).filter("size > 1")
    articles = lookup(authorships, sizes, ["pmid"], "inner").selectExpr(
        "author", "pmid team", "size", "1L weight"
    )
    pairs = materialize(
        find_frequent_pairs(authorships, 2).withColumn(
            "pair", monotonically_increasing_id()
        )
    )
    hyperedges = materialize(
        articles.union(
            pairs.selectExpr("explode(array(a, b))", "-1 - 2 * pair", "2", "1 - shared")
        )
    )
    nodes = hyperedges.groupBy("author").agg(
        expr("-sum(weight) weight"), expr("sum(weight * (size - 1)) coauthors")
    )
    with_degree = lookup(
        hyperedges.drop("size"), nodes.drop("weight"), ["author"], "inner"
    )
    return materialize(
        with_degree.unionByName(nodes.withColumn("team", expr("-2 * author")))
    )
