"""Currency conversion to EUR with cent rounding of binary doubles.

A converted amount is ``amount * rate`` computed as a double, scaled to cents, rounded half to even
and scaled back, then stored as ``decimal(14,2)``. Rounding the double product (rather than an exact
decimal product) is deliberate: it is what the feed's producers compute, so 1.50 PLN gives 0.34 EUR.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyhouse.functions.text import as_column

# Exchange rates to EUR for the accepted order currencies.
RATES_TO_EUR: Mapping[str, float] = {"EUR": 1.0, "PLN": 0.23}

MONEY = "decimal(14,2)"


def rate_to_eur(currency: Column | str, rates: Mapping[str, float] = RATES_TO_EUR) -> Column:
    """Rate for a currency code from a literal map; null for an unknown code."""
    pairs = []
    for code, rate in rates.items():
        pairs += [F.lit(code), F.lit(float(rate))]
    return F.element_at(F.create_map(*pairs), as_column(currency)) if pairs else F.lit(None)


def to_eur(amount: Column | str, currency: Column | str,
           rates: Mapping[str, float] = RATES_TO_EUR) -> Column:
    """``rint(amount * rate * 100) / 100`` as ``decimal(14,2)``."""
    product = as_column(amount) * rate_to_eur(currency, rates)
    return (F.rint(product * F.lit(100.0)) / F.lit(100.0)).cast(MONEY)


def with_eur_columns(df, rates: Mapping[str, float] = RATES_TO_EUR):
    """Add amount_eur, discount_eur and net_amount_eur (amount and discount rounded separately)."""
    return (
        df.withColumn("amount_eur", to_eur("amount", "currency", rates))
        .withColumn("discount_eur", to_eur("discount", "currency", rates))
        .withColumn("net_amount_eur", (F.col("amount_eur") - F.col("discount_eur")).cast(MONEY))
    )
