"""Display formatting for the dashboard. Rounding is half to even, and nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    format_number,
    initcap,
    lit,
    translate,
    try_divide,
    when,
)

from tallyhouse.schemas import EUR, USD

# Currency labels for reports; other currencies fall back to their numeric code.
CURRENCY_LABELS = {USD: "USD", EUR: "EUR"}


def currency_label(code: Column) -> Column:
    """Map a currency code to ``USD`` or ``EUR``, falling back to the numeric code."""
    cases = [
        when(code == known_code, label) for known_code, label in CURRENCY_LABELS.items()
    ]
    return coalesce(*cases, code.cast("string"))


def format_money(amount: Column) -> Column:
    """Format an amount as ``1,234.50``."""
    return format_number(bround(amount, 2), 2)


def format_usd(amount: Column) -> Column:
    """Format an amount as ``$1,234.50``."""
    return concat(lit("$"), format_money(amount))


def percent_of(part: Column, total: Column) -> Column:
    """Return a percentage rounded to one decimal place, or null if ``total`` is zero."""
    return bround(try_divide(part * 100, total), 1).cast("decimal(24,1)")


def to_title_case(name: Column) -> Column:
    """``negative_amounts`` as ``Negative Amounts``."""
    return initcap(translate(name, "_", " "))
