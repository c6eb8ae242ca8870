"""Apply a volume discount to stored invoices."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tablesmith.operators.changes import ensure_column
from tablesmith.sources.store import Table, TableStore

INVOICES = Table("invoices", key=("invoice_id",))


@dataclass(frozen=True)
class Discount:
    """A volume discount that multiplies an invoice's total by ``factor`` when its unit count exceeds ``more_than``."""

    more_than: int = 10
    factor: Decimal = Decimal("0.9")

    @property
    def price_type(self) -> str:
        """Wide enough for the unrounded product of the factor and a decimal(10,2) total."""
        factor_scale = max(0, -self.factor.as_tuple().exponent)
        return f"decimal({11 + factor_scale},{2 + factor_scale})"

    def price(self) -> Column:
        """Compute the price from ``total`` and ``units``. Earlier prices are ignored, so discounts cannot compound."""
        total = col("total")
        return (
            when(col("units") > self.more_than, total * self.factor)
            .otherwise(total)
            .cast(self.price_type)
        )


def units_per_invoice(items: DataFrame) -> DataFrame:
    """Sum ``units`` per invoice from batch or streaming invoice lines. Returned items reduce the total."""
    valid_items = items.filter("invoice_id IS NOT NULL")
    return valid_items.groupBy("invoice_id").agg(
        zeroifnull(F.sum("quantity")).alias("units")
    )


def apply_volume_discount(
    invoices: DataFrame,
    items: DataFrame,
    store: TableStore,
    discount: Discount = Discount(),
) -> None:
    """Set ``disc_price`` on every stored invoice. ``invoices`` is only used to seed the table if it does not exist."""
    current_invoices = ensure_column(
        store.read(INVOICES) if INVOICES in store else invoices,
        "disc_price",
        discount.price_type,
    )
    invoices_with_units = (
        current_invoices.drop("units")
        .join(units_per_invoice(items), "invoice_id", "left")
        .fillna({"units": 0})
    )
    store.commit(
        replace={
            INVOICES: invoices_with_units.withColumn(
                "disc_price", discount.price()
            ).select(*current_invoices.columns)
        }
    )
