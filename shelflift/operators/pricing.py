"""Price order lines using point-of-sale rounding rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_list_prices(order_lines: DataFrame) -> DataFrame:
    """Add ``expected_unit_price`` and ``expected_total`` to order lines with a ``base_price``.

    The discounted price is rounded to cents (half away from zero) before multiplying by quantity.
    """
    unit_price = F.round(F.col("base_price") * (1 - F.col("discount_pct")), 2).cast(
        "decimal(14,2)"
    )
    total = (unit_price * F.col("quantity")).cast("decimal(24,2)")
    return order_lines.withColumns(
        {"expected_unit_price": unit_price, "expected_total": total}
    )
