"""Signed quantities and USD values of trades.

The two sign rules of the ledger differ on purpose and are kept apart:

* BTC movement: ``+amount`` for a buy, ``-amount`` for a sell, 0 for any other
  type (:func:`signed_btc`).
* USD value: ``-(amount * price)`` for a buy and ``+(amount * price)`` for every
  other type, so an unknown type adds USD like a sale (:func:`signed_usd_value`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.labels import BUY, SELL


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_btc(type_col: Column | str = "transaction_type", amount: Column | str = "btc_amount",
               buy: str = BUY, sell: str = SELL) -> Column:
    """Buys add, sells subtract, other types and NULL types add 0 (a NULL amount stays NULL)."""
    t, a = _c(type_col), _c(amount)
    return F.when(t == F.lit(buy), a).when(t == F.lit(sell), -a).otherwise(F.lit(0.0))


def side_amount(type_col: Column | str, amount: Column | str, label: str) -> Column:
    """The amount when the type is exactly ``label``, else NULL (so sums skip it)."""
    return F.when(_c(type_col) == F.lit(label), _c(amount))


def round_cents(x: Column) -> Column:
    """Round to cents, halves away from zero, from the double's shortest decimal text.

    Spark's ``round`` on a double goes through ``BigDecimal`` built from the
    shortest text form, so 1.005 becomes 1.01 (``bround`` would round to even).
    """
    return F.round(x, 2)


def signed_usd_value(type_col: Column | str = "transaction_type", amount: Column | str = "btc_amount",
                     price: Column | str = "amount", buy: str = BUY) -> Column:
    """Trade value in USD at ``price``: negative for a buy, rounded to cents; NULL if an input is."""
    product = _c(amount) * _c(price).cast("double")
    return round_cents(F.when(_c(type_col) == F.lit(buy), -product).otherwise(product))
