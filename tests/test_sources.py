"""Landed inputs: quote responses, customer documents, CSV exports and a database."""

from __future__ import annotations

import os

import pytest
from ledgerkit.sources import files, quotes
from ledgerkit.sources.tables import Layout, create_table_as

# Made-up quote endpoint responses for the test.
GOOD = '{"data":{"amount":"107123.45","base":"BTC","currency":"USD"}}'


@pytest.mark.parametrize("body,reason,amount", [
    (GOOD, "accepted", 107123.45),
    ('{"data":{"amount":94089.50,"base":"BTC","currency":"USD"}}', "accepted", 94089.5),
    ('{"data":{"amount":" 101.5 ","base":"BTC"}}', "accepted", 101.5),
    ('{"data":{"amount":"N/A"}}', "bad_amount", None),
    ('{"data":{"amount":""}}', "bad_amount", None),
    ('{"data":{"amount":"1,234.5"}}', "bad_amount", None),
    ('{"data":{"amount":null}}', "bad_amount", None),
    ('{"data":{"amount":true}}', "bad_amount", None),
    ('{"data":{"base":"BTC"}}', "bad_amount", None),
    ('{"errors":[{"id":"not_found"}]}', "no_data", None),
    ('{"data":[1]}', "no_data", None),
    ('{"data":{"amount":"1"}} trailing', "bad_body", None),
    ('{"data":{"amount":"1"', "bad_body", None),
    ('[{"data":{}}]', "bad_body", None),
    ('{"data":{"amount":NaN}}', "bad_body", None),
    (None, "bad_body", None),
])
def test_inspect_body(body, reason, amount):
    got = quotes.inspect_body(body)
    assert got[0] == reason and got[1] == amount


@pytest.mark.parametrize("content,shape", [
    ('[{"a": 1}, {"b": 2}]', "well_formed"),
    ('\ufeff[{"a": 1}]', "well_formed"),
    ('  {"a": 1}\n', "well_formed"),
    ("[]", "well_formed"),
    ('[{"a": 1}, {"b": ', "truncated"),
    ('{"a": "unfinished', "truncated"),
    ('{"a": 1}\n{"a": 2}\n', "several_documents"),
    ("[1, 2]", "not_objects"),
    ('"text"', "not_objects"),
    ('{"a": 1}} junk', "not_objects"),
])
def test_document_shape(content, shape):
    assert files.document_shape(content) == shape


def _land(root, docs):
    for name, text in docs.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


# Made-up customer documents for the test.
DOCS = {
    "2026/02/01/array.json": '[{"customer_id": "c1", "name": "Zoë", "usd_balance": 5, '
                             '"last_update": "2026-01-22 01:25:37"},\n {"customer_id": "c2", "kyc_level": 2, '
                             '"last_update": "2026-01-22T01:25:37Z"}]',
    "2026/02/01/object.json": '{"customer_id": "c3", "btc_balance": "1.5", '
                              '"last_update": "2026-02-07T11:04:01.000+00:00"}',
    "2026/02/02/bom.json": '\ufeff[{"customer_id": "c4"}]',
    "2026/02/02/empty.json": "[]",
    "2026/02/03/truncated.json": '[{"customer_id": "c5"}, {"customer_id": "c6", "na',
    "2026/02/03/lines.json": '{"customer_id": "c7"}\n{"customer_id": "c8"}\n',
}


def test_scan_json_reader_rules(spark, tmp_path):
    _land(str(tmp_path), DOCS)
    rows = files.scan_json(spark, str(tmp_path)).collect()
    ids = sorted((r["customer_id"] or "") for r in rows)
    assert ids == ["", "c1", "c2", "c3", "c4", "c7"]
    by_id = {r["customer_id"]: r for r in rows}
    assert by_id["c1"]["name"] == "Zoë" and by_id["c1"]["usd_balance"] == 5.0
    assert by_id["c3"]["btc_balance"] is None
    assert str(by_id["c2"]["last_update"]) == "2026-01-22 01:25:37"


def test_scan_csv_keeps_ids_as_text(spark, tmp_path):
    path = str(tmp_path / "wallets.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('wallet_id,customer_id,label\nw1,007,"a, b"\nw2,,"line\nbreak ""quoted"""\nw3,12,\n')
    rows = files.scan_csv(spark, path, ["customer_id"]).collect()
    assert [r["customer_id"] for r in rows] == ["007", None, "12"]
