"""Repartitioning that scales the partition count with data volume to keep task size bounded.

Adaptive query execution only coalesces the session's fixed number of shuffle partitions, based on compressed size,
which is a poor estimate of the memory needed to sort or group the rows.
"""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def deal(rows: DataFrame, expected_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``expected_rows``, with at least one per core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(-(-expected_rows // ROWS_PER_TASK), num_cores), *keys)
