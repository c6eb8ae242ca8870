"""Evaluate groups of interdependent price corrections, splitting large groups into parallel slices.

A small group is evaluated sequentially. A large one is split into slices, and each slice is summarized per price: the
sum of the committed amounts, their minimum running sum, and the maximum running sum at which that price caused a
rejection. These give the range of opening prices for which the slice's outcomes are valid, and its net change.

All requests are first optimistically assumed to commit. Each iteration propagates the prices through the slice
summaries, then re-evaluates invalid slices in parallel from the resulting opening prices. Once all slices are valid,
the outcomes equal those of a sequential pass over the whole group. An isolated failure therefore costs one slice
evaluation, and a price with occasional rejections delays only the slices that update it again. Each iteration resolves
at least the first invalid slice of each group, and no more than that if a price stays near zero throughout.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tablesmith.operators.joins import lookup, union_all, semi_join, without_keys
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.operators.selection import top_k_per_key
from tablesmith.operators.waves import process_sorted_groups, replace_columns
from tablesmith.sources.scratch import keeps_only_result, materialize

# Maximum number of requests from one group that a single task processes.
SLICE_SIZE = 500_000
# Key column for each of the two kinds of price that a request updates.
PRICE_KEYS = {"track": "track_id", "line": "invoice_line_id"}

_SLICE_KEY = ["component", "slice"]
# Maximum number of slices to re-evaluate per slice resolved in the previous iteration. This bounds wasted work.
_PASSES_PER_GAIN = 8


def settle_groups(requests: DataFrame, slice_size: int = SLICE_SIZE) -> DataFrame:
    """Replace each request's initial ``track_price`` and ``line_price`` with the resulting prices, or null on failure.

    Monetary values must be in cents, and requests that share a price must have the same ``component``.
    """
    pending = requests.selectExpr(
        "*", "string(NULL) AS refused_by", *(f"0L AS {kind}_sum" for kind in PRICE_KEYS)
    )
    large_groups = (
        requests.groupBy("component").count().filter(col("count") > slice_size)
    )
    evaluated = []
    if not large_groups.isEmpty():
        evaluated.append(
            _evaluate_in_slices(
                semi_join(pending, large_groups, ["component"]), slice_size
            )
        )
        pending = without_keys(pending, large_groups, ["component"])
    evaluated.append(_walk_slices(pending.withColumn("slice", lit(0))))
    new_prices = {
        f"{kind}_price": expr(
            f"IF(refused_by IS NULL, {kind}_price + {kind}_sum, NULL)"
        )
        for kind in PRICE_KEYS
    }
    return union_all(evaluated).withColumns(new_prices).select(*requests.columns)


@keeps_only_result
def _evaluate_in_slices(requests: DataFrame, slice_size: int) -> DataFrame:
    """Return each request with its slice's actual opening prices, its running sums in the slice, and its outcome."""
    numbered = running_aggregates(
        requests, ["component"], ["request_id"], slice=RunningAggregate("sum", "1")
    )
    sliced = numbered.withColumns(
        {"slice": expr(f"slice div {slice_size}"), "attempt": lit(0)}
    )
    windows = {
        kind: Window.partitionBy(*_SLICE_KEY, key).orderBy("request_id")
        for kind, key in PRICE_KEYS.items()
    }
    running_sums = {
        f"{kind}_sum": F.sum("amount").over(window) for kind, window in windows.items()
    }
    attempts = [materialize(sliced.repartition(*_SLICE_KEY).withColumns(running_sums))]
    summaries = _summarize_slices(attempts[0])
    prev_invalid_count = 0
    while True:
        summaries = materialize(
            process_sorted_groups(
                summaries, ["price", "id"], ["slice"], _propagate_prices
            )
        )
        invalid_slices = summaries.filter("NOT holds").select(*_SLICE_KEY).distinct()
        invalid_count, group_count = invalid_slices.agg(
            count("*"), count_distinct("component")
        ).first()
        if not invalid_count:
            return _with_opening_prices(
                semi_join(union_all(attempts), summaries, [*_SLICE_KEY, "attempt"]),
                summaries,
            )
        slices_per_group = max(
            _PASSES_PER_GAIN * (prev_invalid_count - invalid_count) // group_count, 1
        )
        prev_invalid_count = invalid_count
        retry_slices = materialize(
            top_k_per_key(invalid_slices, ["component"], ["slice"], slices_per_group)
        )
        retry_requests = semi_join(attempts[0], retry_slices, _SLICE_KEY).withColumn(
            "attempt", lit(len(attempts))
        )
        attempts.append(
            _walk_slices(
                _with_opening_prices(
                    retry_requests, semi_join(summaries, retry_slices, _SLICE_KEY)
                )
            )
        )
        summaries = without_keys(summaries, retry_slices, _SLICE_KEY).unionByName(
            _summarize_slices(attempts[-1])
        )


def _summarize_slices(evaluated: DataFrame) -> DataFrame:
    """Aggregate per slice and price: the ``assumed`` opening price, net change (``moved``) and running sum bounds."""
    stack_args = ", ".join(
        f"'{kind}', {key}, {kind}_price, {kind}_sum" for kind, key in PRICE_KEYS.items()
    )
    unpivoted = evaluated.selectExpr(
        "*", f"stack(2, {stack_args}) AS (price, id, assumed, reached)"
    )
    return unpivoted.groupBy(*_SLICE_KEY, "attempt", "price", "id", "assumed").agg(
        expr("sum(IF(refused_by IS NULL, amount, 0)) AS moved"),
        expr("min(IF(refused_by IS NULL, reached, NULL)) AS lowest_committed"),
        expr("max(IF(refused_by = price, reached, NULL)) AS highest_refused"),
        expr("0L AS entering"),
        expr("TRUE AS holds"),
    )


def _with_opening_prices(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    for kind, key in PRICE_KEYS.items():
        opening_prices = summaries.filter(col("price") == kind).select(
            *_SLICE_KEY, col("id").alias(key), "entering"
        )
        requests = lookup(requests, opening_prices, [*_SLICE_KEY, key], "inner")
        requests = requests.withColumn(f"{kind}_price", col("entering")).drop(
            "entering"
        )
    return requests


def _walk_slices(requests: DataFrame) -> DataFrame:
    return materialize(
        process_sorted_groups(requests, _SLICE_KEY, ["request_id"], _evaluate_batches)
    )


def _evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the running sums that each request would produce, and which price, if any, causes its rejection."""
    current_key, track_sums, line_sums = None, {}, {}
    for batch in batches:
        columns = (
            batch.select(
                [
                    *PRICE_KEYS.values(),
                    "amount",
                    "track_price",
                    "line_price",
                    *_SLICE_KEY,
                ]
            )
            .to_pydict()
            .values()
        )
        outcomes = []
        for track_id, line_id, amount, track_price, line_price, *slice_key in zip(
            *columns
        ):
            if slice_key != current_key:
                current_key = slice_key
                track_sums = {}
                line_sums = {}
            track_sum = track_sums.get(track_id, 0) + amount
            line_sum = line_sums.get(line_id, 0) + amount
            refused_by = (
                "line"
                if line_price + line_sum < 0
                else "track" if track_price + track_sum < 0 else None
            )
            if refused_by is None:
                track_sums[track_id], line_sums[line_id] = track_sum, line_sum
            outcomes.append((track_sum, line_sum, refused_by))
        yield replace_columns(
            batch, **dict(zip(("track_sum", "line_sum", "refused_by"), zip(*outcomes)))
        )


def _propagate_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate each price through its slice summaries. Opening prices after an invalid slice are only estimates."""
    current_key = price = None
    for batch in batches:
        columns = batch.select(
            ["assumed", "moved", "lowest_committed", "highest_refused", "price", "id"]
        )
        opening_prices, valid_flags = [], []
        for assumed_price, net_change, min_committed, max_rejected, *price_key in zip(
            *columns.to_pydict().values()
        ):
            if price_key != current_key:
                current_key, price = price_key, assumed_price
            opening_prices.append(price)
            valid_flags.append(
                (min_committed is None or price + min_committed >= 0)
                and (max_rejected is None or price + max_rejected < 0)
            )
            if not valid_flags[-1]:
                # A price that has been near zero closes at about the same value regardless of its opening price.
                price = -min_committed if max_rejected is None else assumed_price
            price += net_change
        yield replace_columns(batch, entering=opening_prices, holds=valid_flags)
