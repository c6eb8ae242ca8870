"""Build range filters from a batch's keys for predicate pushdown and Parquet data skipping."""

from decimal import Decimal
from heapq import nlargest
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import DataType, IntegralType, NumericType

MAX_RANGES = 128


class _Gap(NamedTuple):
    """The interval between two adjacent keys in a batch."""

    number: int
    width: Decimal
    below: str
    above: str


def build_key_range_filter(
    batch: DataFrame, column: str, most_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate matching every batch value of ``column``, including null, with few false positives.

    Values are split at their widest gaps into at most ``most_ranges`` ranges. For a batch of recent keys with a few
    late arrivals, or of several distant clusters, this excludes the data in between regardless of the key count.
    Gaps so narrow that together they widen the ranges by less than 25% are ignored: keys scattered across a table
    would otherwise produce a long predicate that is slow to evaluate and skips no data.
    """
    data_type = batch.schema[column].dataType
    candidates = _collect_boundary_candidates(
        batch.select(col(column).alias("key")), most_ranges
    )
    keys = [key for key in candidates if key.text is not None]
    to_literal = f"CAST(string(X'{{}}') AS {data_type.simpleString()})".format

    def build_predicate(ranges: list[tuple[str, str]]) -> str:
        """Nest range checks as a binary search, so each row is tested against a logarithmic number of ranges."""
        in_bounds = f"`{column}` >= {ranges[0][0]} AND `{column}` <= {ranges[-1][1]}"
        mid = len(ranges) // 2
        return (
            f"{in_bounds} AND ({build_predicate(ranges[:mid])} OR {build_predicate(ranges[mid:])})"
            if mid
            else in_bounds
        )

    predicate = lit(False)
    if keys:
        gaps = (
            gap
            for gap in _compute_gaps(keys)
            if gap.width > 1 or not isinstance(data_type, IntegralType)
        )
        splits = sorted(nlargest(most_ranges - 1, gaps, key=attrgetter("width")))
        covered_width = (
            keys[-1].position - keys[0].position - sum(gap.width for gap in splits)
        )
        splits = [gap for gap in splits if 4 * most_ranges * gap.width >= covered_width]
        lows = [keys[0].text, *(gap.above for gap in splits)]
        highs = [*(gap.below for gap in splits), keys[-1].text]
        predicate = expr(
            build_predicate(list(zip(map(to_literal, lows), map(to_literal, highs))))
        )
    return predicate | isnull(column) if len(candidates) > len(keys) else predicate


def _collect_boundary_candidates(keys: DataFrame, most_ranges: int) -> list[Row]:
    """Collect, in order, each partition's endpoints and the keys after the widest gaps: at most three per range."""
    num_partitions = min(keys.sparkSession.sparkContext.defaultParallelism, most_ranges)
    partitioned = (
        keys.distinct()
        .repartitionByRange(num_partitions, "key")
        .select(
            "key",
            spark_partition_id().alias("run"),
            # Hex-encode each key's string form, which works for every type and needs no escaping.
            F.hex(col("key").cast("string")).alias("text"),
            _key_to_numeric(keys.schema["key"].dataType).alias("position"),
        )
    )
    window = Window.partitionBy("run", isnull("key")).orderBy("key")
    with_gaps = partitioned.select(
        *("run", row_number().over(window).alias("number"), "text", "position"),
        lag("text").over(window).alias("below"),
        (col("position") - lag("position").over(window)).alias("width"),
        isnull(lead("text").over(window)).alias("is_last"),
    )
    prioritized = with_gaps.orderBy(
        desc(col("is_last") | isnull("below")), desc("width")
    )
    return sorted(
        prioritized.limit(2 * num_partitions + most_ranges).collect(),
        key=attrgetter("run", "number"),
    )


def _key_to_numeric(data_type: DataType) -> Column:
    """Map ``key`` to an order-preserving number. It only measures gaps, so a string's first 14 bytes suffice."""
    if isinstance(data_type, NumericType):
        return expr("coalesce(try_cast(key AS decimal(27)), 0)")
    hex_digits = "rpad(hex(substr(binary(string(key)), 1, 14)), 28, '0')"
    high, low = (
        f"CAST(conv(substr({hex_digits}, {start}, 14), 16, 10) AS decimal(17))"
        for start in (1, 15)
    )
    return expr(f"{high} * {1 << 56}BD + {low}")


def _compute_gaps(keys: list[Row]) -> list[_Gap]:
    """Return the gap before each key but the lowest. A partition's first gap starts at the previous partition's end."""
    return [
        (
            _Gap(index, key.position - previous.position, previous.text, key.text)
            if key.below is None
            else _Gap(index, key.width, key.below, key.text)
        )
        for index, (previous, key) in enumerate(pairwise(keys))
    ]
