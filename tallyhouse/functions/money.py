"""Exact currency conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import floor


def convert_currency(total: Column, rate: Column) -> Column:
    """Multiply a ``decimal(28,4)`` total by a rate with scale 8 without losing precision.

    Spark reduces the scale to 6 when a product's precision exceeds 38, so rounding that result
    would round twice. Multiplying by the rate's integer and fractional parts separately keeps both
    products within the limit, so converting a sum exactly equals summing the converted amounts.
    """
    integer_part = floor(rate)
    fractional_part = (rate - integer_part).cast("decimal(8,8)")
    return (total * integer_part).cast("decimal(37,12)") + total * fractional_part
