"""Reports on customers and employees."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from tablesmith.functions.dates import calendar_months_between
from tablesmith.functions.money import rounded_ratio
from tablesmith.operators.ordered import number_rows


def _filter_buyers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    return customers.join(
        invoices.select("customer_id").distinct(), "customer_id", "left_semi"
    )


def buyers_in_countries(
    customers: DataFrame, invoices: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Return the distinct last names and locations of customers in ``countries`` with at least one invoice."""
    buyers = _filter_buyers(
        customers.filter(col("country").isin(list(countries))), invoices
    )
    return buyers.select("last_name", "city", "state", "country").distinct()


def buyers_per_state(
    customers: DataFrame, invoices: DataFrame, country: str
) -> DataFrame:
    """Count buyers in each state of ``country``; ``position`` numbers the states alphabetically."""
    buyers = _filter_buyers(customers.filter(col("country") == country), invoices)
    state_counts = number_rows(
        buyers.groupBy("state").agg(count("*").alias("buyers")), ["state"], "position"
    )
    return state_counts.selectExpr("state", "buyers", "int(position)")


def customers_without_purchase(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Count customers with no invoice. The count is zero if any invoice has a null ``customer_id``.

    This matches ``NOT IN`` null semantics, but uses an aggregation because ``NOT IN`` would broadcast all invoices.
    """
    flags = customers.selectExpr("customer_id", "FALSE AS bought").union(
        invoices.selectExpr("customer_id", "TRUE")
    )
    per_customer = flags.groupBy("customer_id").agg(bool_or("bought").alias("bought"))
    return per_customer.selectExpr(
        "IF(any(customer_id IS NULL), 0, count_if(NOT bought)) AS customer_count"
    )


def average_tenure(employees: DataFrame, as_of: date) -> DataFrame:
    """Return the number of employees with a hire date and their mean tenure in whole calendar months."""
    tenures = employees.select(
        calendar_months_between("hire_date", as_of).alias("months")
    )
    avg_months = rounded_ratio("sum(months)", "count(months)", 0)
    return tenures.agg(
        count("months").alias("employees"),
        avg_months.cast("bigint").alias("avg_months"),
    )
