"""Fixed labels of the ledger's source data.

The source system records trade sides in Portuguese: ``compra`` is a buy and
``venda`` is a sell.  Matching is exact: case and spacing variants count as
other types.
"""

BUY = "compra"
SELL = "venda"

# Default window of the first silver build and the cutoff of the refresh.
SILVER_AFTER = "2026-02-01 00:00:00"
SILVER_BEFORE = "2026-04-01 00:00:00"
