"""Queries without a SQL statement: approximations against exact answers, samples, round trips."""

from __future__ import annotations

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from ledgerkit.plans import jobs, reports
from ledgerkit.sources import files
from ledgerkit.sources.inputs import Inputs


def test_approx_active_customers_within_five_percent(spark, odd_dir):
    trades = Inputs(spark, odd_dir).trades
    got = {r["trade_day"]: (r["active_customers"], r["trade_rows"])
           for r in reports.approx_active_customers_daily(trades).collect()}
    exact = {r["trade_day"]: (r["n"], r["rows"]) for r in
             reports.customer_daily_flow(trades.where(F.col("customer_id").isNotNull()))
             .groupBy("trade_day").agg(F.count(F.lit(1)).alias("n"), F.sum("trade_rows").alias("rows")).collect()}
    assert got.keys() == exact.keys()
    for day, (n, rows) in exact.items():
        assert abs(got[day][0] - n) <= 0.05 * n and got[day][1] == rows


def test_approx_quantiles_rank_within_one_percent(spark, odd_dir):
    trades = Inputs(spark, odd_dir).trades
    rows = {r["transaction_type"]: r for r in reports.approx_trade_size_quantiles(trades).collect()}
    for side in ("compra", "venda"):
        values = sorted(r[0] for r in trades.where((F.col("transaction_type") == side)
                                                   & F.col("btc_amount").isNotNull()).select("btc_amount").collect())
        n = len(values)
        assert rows[side]["trade_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = rows[side][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_customers_meet_the_bounds(spark, odd_dir):
    trades = Inputs(spark, odd_dir).trades
    n = trades.count()
    counts = {r[0]: r[1] for r in trades.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").count().collect()}
    got = {r["customer_id"]: r for r in reports.approx_heavy_customers(trades).collect()}
    assert {c for c, k in counts.items() if k >= 0.011 * n} <= got.keys()
    assert not {c for c in got if counts[c] < 0.009 * n}
    for c, r in got.items():
        assert abs(r["est_rows"] - counts[c]) <= 0.001 * n and r["est_share"] == r["est_rows"] / n


def test_preview_is_a_sub_multiset_of_trades(spark, odd_dir):
    trades = Inputs(spark, odd_dir).trades
    sample = Counter(tuple(r) for r in jobs.preview_trades(spark, odd_dir).collect())
    assert sum(sample.values()) == min(10, trades.count())
    everything = Counter(tuple(r) for r in trades.collect())
    assert all(everything[row] >= k for row, k in sample.items())


def _expected_ids(content: str) -> list[str | None]:
    """Customer ids a multi-line JSON reader yields for one document, worked out in plain Python."""
    text = content[1:] if content.startswith("\ufeff") else content
    try:
        value = json.loads(text)
    except ValueError:
        try:
            value, _ = json.JSONDecoder().raw_decode(text.strip())
        except ValueError:
            return [None]
    items = value if isinstance(value, list) else [value]
    return [item.get("customer_id") for item in items]


def test_customer_documents_round_trip(spark, odd_dir, tmp_path):
    docs = Inputs(spark, odd_dir).customer_files.select("file_path", "content").collect()
    for d in docs:
        path = os.path.join(str(tmp_path), d["file_path"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(d["content"])
    expected = Counter(cid for d in docs for cid in _expected_ids(d["content"]))
    got = Counter(r[0] for r in files.scan_json(spark, str(tmp_path)).select("customer_id").collect())
    assert got == expected
