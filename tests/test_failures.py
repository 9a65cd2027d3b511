"""Inputs and failures that must not lose or repeat rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerkit.plans import reports
from ledgerkit.plans.quality import EMAIL_PATTERN
from ledgerkit.sources import files, quotes, tables


@pytest.fixture
def layout(spark):
    return tables.Layout.scratch(spark, "failures")


@pytest.mark.parametrize("write", [tables.overwrite_table, tables.replace_table_as, tables.insert_overwrite])
def test_a_failing_source_leaves_the_table(spark, layout, write):
    name = layout.table("silver", "kept")
    tables.create_table_as(spark.range(3), name)
    failing = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write(failing, name)
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2]


# Quote bodies and documents made up for these tests, broken on purpose.
@pytest.mark.parametrize("amount, reason", [("1" + "0" * 400, quotes.BAD_AMOUNT), ('"1e400"', quotes.BAD_AMOUNT), ("2.5", quotes.ACCEPTED)])
def test_quote_amounts_out_of_range(amount, reason):
    assert quotes.inspect_body('{"data": {"amount": %s, "base": "BTC", "currency": "USD"}}' % amount)[0] == reason


def test_half_a_surrogate_pair_in_a_quote_is_replaced():
    found = quotes.inspect_body(json.dumps({"data": {"amount": 1, "base": "\ud800", "currency": "USD"}}))
    assert found[:3] == (quotes.ACCEPTED, 1.0, "�")


def test_a_deeply_nested_document_is_classified():
    assert files.document_shape("[" * 200_000 + "]" * 200_000) == files.NOT_OBJECTS


def test_an_email_with_a_line_break_is_refused(spark):
    rows = spark.createDataFrame([("a@b.com",), ("a@b.com\n",)], "email string")
    assert [r[0] for r in rows.select(F.col("email").rlike(EMAIL_PATTERN)).collect()] == [True, False]


def test_a_customer_without_amounts_has_moved_nothing(spark):
    trades = spark.createDataFrame([("a", "compra", None)], "customer_id string, transaction_type string, btc_amount double")
    assert reports.net_btc_by_customer(trades).first().net_btc == 0.0


def test_numbers_of_thousands_of_digits_are_valid_json():
    # Bodies made up for the test.
    long = "9" * 5000
    assert quotes.inspect_body(f'{{"n": {long}, "data": {{"amount": "7.5", "base": "BTC", "currency": "USD"}}}}') == ("accepted", 7.5, "BTC", "USD")
    assert quotes.inspect_body(f'{{"data": {{"amount": {long}, "base": "BTC", "currency": "USD"}}}}')[0] == "bad_amount"
    assert files.document_shape(f'[{{"n": {long}}}]') == files.WELL_FORMED
