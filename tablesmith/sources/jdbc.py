"""Read and write tables over JDBC. The database's JDBC driver jar must be on Spark's classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    split_by: str,
    tasks: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a query result over ``tasks`` connections, range-partitioned on the column ``split_by``.

    The column must be a numeric, date or timestamp column. Rows where it is null are included.
    """

    def load_table(table: str, **extra_options: object) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            url=url,
            dbtable=table,
            **{**(options or {}), **extra_options},
        )

    subquery = f"({query}) source_rows"
    lower_bound, upper_bound = load_table(
        f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {subquery}) limits"
    ).first()
    if lower_bound is None:
        return load_table(subquery)
    return load_table(
        subquery,
        partitionColumn=split_by,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=tasks,
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    tasks: int,
    options: Mapping[str, str] | None = None,
    append: bool = False,
) -> None:
    """Overwrite a table with ``df``, or ``append`` to it, in batches over at most ``tasks`` connections.

    The table is created if it does not exist. Each task is one transaction, so rerun the job after a failure. The
    ``truncate`` option preserves an overwritten table's keys and grants, if the database supports truncation.
    """
    write_options = {"batchsize": 10_000, **(options or {})}
    mode = "append" if append else "overwrite"
    df.write.save(
        format="jdbc",
        mode=mode,
        url=url,
        dbtable=table,
        numPartitions=tasks,
        **write_options,
    )
