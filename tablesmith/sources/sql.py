"""Run ad hoc SQL queries over stored, derived and inline data."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablesmith.sources.store import TableStore


def run_sql(
    spark: SparkSession,
    text: str,
    inputs: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL query that references its inputs as ``{name}`` and its parameters as ``:name``.

    Parameters are bound as typed values, never interpolated, and no temporary view is left in the session.
    All other braces are treated as literal SQL text.
    """
    if inputs:
        name_pattern = "|".join(map(re.escape, inputs))
        text = re.sub(
            rf"(\{{(?:{name_pattern})\}})|[{{}}]",
            lambda match: match[1] or 2 * match[0],
            text,
        )
    return spark.sql(text, args=dict(parameters or {}), **inputs)


def query_stores(
    spark: SparkSession,
    roots: Iterable[str],
    text: str,
    parameters: Mapping[str, object] | None = None,
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Like ``run_sql``, but the query can also reference the tables of the stores at ``roots`` by name.

    Tables are read as of the latest commit. They are bound as CTEs in a ``WITH`` clause around this query only,
    so the session's views are unaffected and write statements are rejected.
    """
    tables = load_stored_tables(spark, roots)
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{_stored_{index}}})"
        for index, name in enumerate(tables)
    )
    stored_inputs = {f"_stored_{index}": df for index, df in enumerate(tables.values())}
    query = f"WITH {ctes} ({text.rstrip().removesuffix(';')}\n)"
    return run_sql(spark, query, {**(inputs or {}), **stored_inputs}, parameters)


def load_stored_tables(
    spark: SparkSession, roots: Iterable[str]
) -> dict[str, DataFrame]:
    """Load all stored tables, keyed by name. Colliding names get a 1-based store suffix, as in ``articles_2``."""
    tables_by_name = defaultdict(dict)
    for store_index, root in enumerate(roots, 1):
        store = TableStore(spark, root)
        if not store.tables:
            raise LookupError(f"no store at {root}")
        for name, table in store.tables.items():
            tables_by_name[name][store_index] = store.read(table)
    return {
        name if len(dfs_by_store) == 1 else f"{name}_{store_index}": df
        for name, dfs_by_store in tables_by_name.items()
        for store_index, df in dfs_by_store.items()
    }
