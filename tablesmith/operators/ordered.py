"""Order-dependent operators: row numbering, running aggregates and forward fill.

A window would sort each group, or the whole table, in a single task. These operators instead range-partition
the rows, process the partitions in parallel, and adjust each one using aggregates from the others.
The partitions are materialized first because range boundaries are sampled and would differ between evaluations.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from tablesmith.operators.joins import lookup, union_all, semi_join
from tablesmith.operators.selection import Order, first_per_key
from tablesmith.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: Order, name: str, after: int = 0) -> DataFrame:
    """Number rows consecutively in ``order``, starting at ``after`` + 1. An empty order avoids the shuffle."""
    sorted_rows = (
        rows.repartitionByRange(*order).sortWithinPartitions(*order) if order else rows
    )
    indexed = materialize(sorted_rows.withColumn("_row", monotonically_increasing_id()))
    partition_id = f"CAST(shiftright(_row, {_ROW_BITS}) AS int)"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    partition_offset = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return indexed.withColumn(
        name, expr(f"{partition_offset} + _row % {1 << _ROW_BITS}")
    ).drop("_row")


def last_id(existing: DataFrame, name: str) -> int:
    """Return the maximum ID in column ``name``, or 0 if the table is empty."""
    max_row = existing.select(name).orderBy(desc(name)).first()
    return (max_row and max_row[0]) or 0


def assign_incremental_ids(
    rows: DataFrame, existing: DataFrame, order: Order, name: str
) -> DataFrame:
    """Assign sequential IDs to rows being appended to ``existing``, continuing from its maximum ID."""
    return number_rows(rows, order, name, after=last_id(existing, name))


def build_new_members(
    rows: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    after: int = 0,
) -> DataFrame:
    """Return the first row per natural key not in ``existing``, with surrogate IDs in ``order`` from ``after`` + 1."""
    candidates = union_all(
        [rows, semi_join(existing, rows, keys).selectExpr(*keys, "TRUE AS _stored")]
    )
    deduplicated = first_per_key(candidates, keys, [desc("_stored"), *order])
    return number_rows(
        deduplicated.filter("_stored IS NULL").drop("_stored"), order, name, after
    )


class RunningAggregate(NamedTuple):
    """A ``sum``, ``min`` or ``max`` of a SQL expression over preceding rows, or following rows if ``ahead`` is set."""

    function: str
    value: str
    ahead: bool = False


_COMBINE = {
    "sum": "coalesce({0} + {1}, {0}, {1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the preceding or following rows within each key, excluding the current row.

    For an empty window frame, ``sum`` is 0 and ``min`` and ``max`` are null.
    """
    inputs = rows.selectExpr(
        "*", *(f"{spec.value} AS _own_{name}" for name, spec in aggregates.items())
    )
    partitioned = materialize(
        inputs.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = ["_slice", *keys]

    def build_window_exprs(
        prefix: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> list[str]:
        partition_clause = (
            f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
        )
        ascending = ", ".join(order_by)
        descending = ", ".join(f"{column} DESC" for column in order_by)
        return [
            f"{spec.function}(_own_{name}) OVER ({partition_clause} ORDER BY {descending if spec.ahead else ascending} "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {prefix}{name}"
            for name, spec in aggregates.items()
        ]

    # Only a partition's first and last keys can span partitions, so at most two rows per partition are broadcast.
    boundary_rows = partitioned
    if keys:
        key = struct(*keys)
        bounds = partitioned.groupBy("_slice").agg(
            F.min(key).alias("_low"), F.max(key).alias("_high")
        )
        boundary_rows = partitioned.join(broadcast(bounds), "_slice").filter(
            (key == col("_low")) | (key == col("_high"))
        )
    partial_aggs = boundary_rows.groupBy(*partition_keys).agg(
        *(
            expr(f"{spec.function}(_own_{name}) AS _own_{name}")
            for name, spec in aggregates.items()
        )
    )
    carryover = partial_aggs.selectExpr(
        *partition_keys, *build_window_exprs("_far_", keys, ["_slice"])
    ).dropna(how="all", subset=[f"_far_{name}" for name in aggregates])
    local_aggs = partitioned.selectExpr(
        "*", *build_window_exprs("_near_", partition_keys, order)
    )
    combined_exprs = [
        f"{_COMBINE[spec.function].format(f'_near_{name}', f'_far_{name}')} AS {name}"
        for name, spec in aggregates.items()
    ]
    return lookup(local_aggs, broadcast(carryover), partition_keys).selectExpr(
        *rows.columns, *combined_exprs
    )


def carry_forward(
    rows: DataFrame, order: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Forward-fill each column with the last value set at or before the row, including explicitly set nulls.

    ``conditions`` maps each column to the SQL condition under which a row sets it. ``order`` must be unique.
    """
    updates = {
        column: f"IF({cond}, struct({order}, {column} AS value), NULL)"
        for column, cond in conditions.items()
    }
    aggregates = {
        f"_last_{column}": RunningAggregate("max", update)
        for column, update in updates.items()
    }
    filled_columns = {
        column: expr(f"coalesce({update}, _last_{column}).value")
        for column, update in updates.items()
    }
    return (
        running_aggregates(rows, [], [order], **aggregates)
        .withColumns(filled_columns)
        .drop(*aggregates)
    )
