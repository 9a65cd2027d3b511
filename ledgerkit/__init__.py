"""ledgerkit: incremental Bitcoin trade-ledger analytics on Spark.

Customers, trades and price quotes land in *bronze* tables, are cleaned into
*silver*, and are valued and rolled up into *gold* trade values and customer
balances.  Every step is a ``DataFrame -> DataFrame`` function built from the
public DataFrame, SQL and Structured Streaming APIs; I/O lives at the edges in
:mod:`ledgerkit.sources` and :mod:`ledgerkit.streaming`.
"""

from ledgerkit.labels import BUY, SELL

__all__ = ["BUY", "SELL"]
