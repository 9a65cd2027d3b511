"""Realised gains against a plain queue of purchases."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from ledgerkit.plans import jobs, ledger, reports
from ledgerkit.plans.gains import realised_gains
from ledgerkit.sources.inputs import Inputs

SCHEMA = ("transaction_id string, customer_id string, btc_amount double, transaction_type string, "
          "transaction_value_in_usd double, transaction_date timestamp")


def cents(x: Fraction) -> float:
    return float(Decimal(int(x * 10**12)).scaleb(-12).quantize(Decimal("0.01"), ROUND_HALF_UP))


def queue_gains(rows):
    per_customer = defaultdict(list)
    for r in rows:
        if r[1] is not None and r[2] is not None and r[2] > 0 and r[4] is not None and r[3] in ("compra", "venda"):
            per_customer[r[1]].append(r)
    found = {}
    for trades in per_customer.values():
        lots = deque()
        for key, _, amount, kind, value, _ in sorted(trades, key=lambda r: (r[5], r[0])):
            quantity = Fraction(Decimal(repr(amount)).quantize(Decimal("1e-8"), ROUND_HALF_UP))
            value = abs(Fraction(Decimal(repr(value))))
            if kind == "compra":
                lots.append([quantity, value / quantity])
                continue
            wanted, cost = quantity, Fraction(0)
            while wanted and lots:
                used = min(wanted, lots[0][0])
                cost += used * lots[0][1]
                wanted -= used
                lots[0][0] -= used
                if not lots[0][0]:
                    lots.popleft()
            covered = quantity - wanted
            proceeds = value * covered / quantity
            found[key] = (float(covered), cents(cost), cents(proceeds), round(cents(proceeds) - cents(cost), 2))
    return found


def result(df):
    return {r[0]: tuple(r[4:]) for r in df.collect()}


def test_random_trades(spark):
    pick = random.Random(11)
    start = datetime(2026, 2, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(3000):
        kind = pick.choice(["compra", "venda", "venda", "compra", "compra", "COMPRA"])
        rows.append((f"t{i:05d}", pick.choice(["a", "a", "a", "b", "c", None]), pick.choice([0.5, 1.0, 0.12345678, 3.25, 40.0, 1e-8, 0.0, None]), kind,
                     pick.choice([None, -100.01, 33.33, 7.77, 0.0, 1e6, 50.0]), start + timedelta(hours=pick.randrange(24 * 20))))
    found = result(realised_gains(spark.createDataFrame(rows, SCHEMA)))
    assert found == queue_gains(rows)
    assert any(0 < f[0] < 40 for f in found.values()) and any(f[0] == 0 for f in found.values())


def test_stored_trades(spark, small_dir):
    i = Inputs(spark, small_dir)
    valued = ledger.gold_transactions(reports.latest_trade_version(i.trades), i.price_ticks, closed="right")
    expected = queue_gains([tuple(r) for r in valued.collect()])
    assert result(jobs.realised_gains_by_sale(spark, small_dir)) == expected
    assert realised_gains(valued.limit(0)).count() == 0


def test_sums_are_kept_as_columns_that_later_steps_pick_from(spark):
    rows = [("a", "c", 1.0, "compra", -10.0, datetime(2026, 3, 2, tzinfo=timezone.utc)),
            ("b", "c", 0.5, "venda", 8.0, datetime(2026, 3, 20, tzinfo=timezone.utc))]
    found = realised_gains(spark.createDataFrame(rows, SCHEMA))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "ExistingRDD" not in plan
    assert [(r.covered_btc, r.cost_usd, r.gain_usd) for r in found.collect()] == [(0.5, 5.0, 3.0)]
