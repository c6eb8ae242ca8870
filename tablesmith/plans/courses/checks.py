"""Read-only data quality checks, each validating a batch of changes against a single rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablesmith.operators.constraints import (
    find_duplicate_keys,
    find_null_violations,
    with_position_in_key,
)
from tablesmith.operators.joins import lookup, union_all, without_keys
from tablesmith.plans.courses.rules import (
    ALL_RULES,
    COLUMNS,
    KEYS,
    PARENTS,
    Rules,
    is_insert,
    select_keyed_changes,
)


def find_missing_required_values(changes: DataFrame) -> DataFrame:
    """Return one row for each required column that is null in an insert."""
    inserts = changes.filter(is_insert())
    violations = (
        find_null_violations(inserts.filter(col("target") == target), columns)
        for target, columns in COLUMNS.items()
    )
    return union_all(violations).select("change_id", "column_name", "target").distinct()


def find_invalid_emails(changes: DataFrame, rules: Rules = ALL_RULES) -> DataFrame:
    """Return the author inserts whose email does not match the pattern."""
    authors = changes.filter("action = 'insert' AND target = 'author'")
    return (
        authors.filter(rules.bad_email()).select("change_id", "aid", "email").distinct()
    )


def find_primary_key_violations(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch inserts that duplicate the key of an ``existing`` insert or an earlier one in the batch."""

    def find_target_duplicates(target: str) -> DataFrame:
        inserts = (
            select_keyed_changes(changes, "insert", target, "target")
            for changes in (batch, existing)
        )
        return find_duplicate_keys(*inserts, KEYS[target], "change_id")

    return union_all(map(find_target_duplicates, KEYS)).selectExpr(
        "change_id", "target", "problem", "first AS first_change_id"
    )


def find_foreign_key_violations(
    changes: DataFrame, rules: Rules = ALL_RULES
) -> DataFrame:
    """Return references to an unknown affiliation, or to an author or module with no earlier insert."""

    def format_violations(
        df: DataFrame, column: str, arrives_later_expr: str
    ) -> DataFrame:
        detail_exprs = (
            f"'{column}' AS column_name",
            f"string({column}) AS value",
            f"{arrives_later_expr} AS arrives_later",
        )
        return df.selectExpr("change_id", *detail_exprs)

    violations = [
        format_violations(
            changes.filter(is_insert() & rules.unknown_affiliation()),
            "affiliation",
            "FALSE",
        )
    ]
    for parent, key in PARENTS.items():
        links = changes.filter(
            f"action = 'insert' AND target = 'link' AND {key} IS NOT NULL"
        )
        parents = changes.filter(f"action = 'insert' AND target = '{parent}'")
        joined = lookup(
            links, parents.groupBy(key).agg(F.min("change_id").alias("arrival")), [key]
        )
        violations.append(
            format_violations(
                joined.filter("arrival IS NULL OR arrival > change_id"),
                key,
                "arrival IS NOT NULL",
            )
        )
    return union_all(violations).distinct()


def author_cap(
    batch: DataFrame, existing: DataFrame, cap: int = ALL_RULES.author_cap
) -> DataFrame:
    """Return each new link in the batch with its rank in the module (``place``) and whether it is within the cap."""
    existing_links = (
        select_keyed_changes(existing, "insert", "link").drop("change_id").distinct()
    )
    incoming_links = (
        select_keyed_changes(batch, "insert", "link")
        .groupBy(*KEYS["link"])
        .agg(F.min("change_id").alias("change_id"))
    )
    ranked = with_position_in_key(
        without_keys(incoming_links, existing_links, KEYS["link"]),
        existing_links,
        ["module_number"],
        "change_id",
    )
    return ranked.select(
        "change_id",
        "module_number",
        "aid",
        "place",
        (col("place") <= cap).alias("accepted"),
    )
