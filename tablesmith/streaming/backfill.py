"""Run a stream over the currently available data, or backfill it from a table of historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from tablesmith.sources.scratch import scratch_path


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything that has arrived since the last run with this checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def backfill(
    history: DataFrame,
    order_expr: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay a table unchanged through a stream, in roughly equal batches ordered by the SQL expression ``order_expr``.

    ``order_expr`` must evaluate to a non-null integer. The stream stops after each batch and resumes from its
    checkpoint.
    """
    spark = history.sparkSession
    staging_dir = scratch_path(spark, "backfill")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        sorted(
            set(
                history.agg(
                    percentile_approx(expr(order_expr), quantiles, 100)
                ).first()[0]
                or []
            )
        )
        if quantiles
        else []
    )
    writer = None
    for lower, upper in zip([None, *bounds], [*bounds, None]):
        predicates = (
            f"{order_expr} {op} {bound}L"
            for op, bound in ((">", lower), ("<=", upper))
            if bound is not None
        )
        history.filter(" AND ".join(predicates) or "TRUE").write.parquet(
            f"{staging_dir}/inbox", mode="append"
        )
        writer = writer or build_writer(
            spark.readStream.schema(history.schema).parquet(f"{staging_dir}/inbox")
        )
        run_available_now(writer, f"{staging_dir}/checkpoint")
