"""Quote responses into typed price ticks, with every failure set aside.

A landed response is ``(response_id, status, body, received_at)``.  It becomes
a tick when, in order:

1. ``status`` is 200 (else ``bad_status``);
2. ``body`` is valid JSON whose top level is an object (else ``bad_body``);
3. that object has an object field ``data`` (else ``no_data``);
4. ``data.amount`` is a JSON number, or text that reads as a decimal number
   once leading and trailing spaces are removed (else ``bad_amount``).

The tick's ``amount`` is the value read as a 64-bit number and then rounded to
the nearest 32-bit float; ``base`` and ``currency`` are kept exactly as given,
NULL when absent; ``datetime`` is the time the response was received, never
the job's clock.  Responses landed twice give two ticks.

The JSON checks run in an Arrow-batched pandas UDF, because Spark's JSON
functions are lenient (they accept trailing text, single quotes and ``NaN``)
and cannot tell a malformed body from a body without ``data``.  Only bodies of
status-200 responses are parsed.
"""

from __future__ import annotations

import json
import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = "accepted"
BAD_STATUS = "bad_status"
BAD_BODY = "bad_body"
NO_DATA = "no_data"
BAD_AMOUNT = "bad_amount"

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
_DECIMAL_TEXT = re.compile(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?")

INSPECTION = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("base", T.StringType()),
    T.StructField("currency", T.StringType()),
])


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def read_integer(digits: str) -> int | float:
    """An integer of any length; Python reads only some thousand digits, and longer numbers are infinite as a double anyway."""
    return int(digits) if len(digits) < 4000 else float(digits)


def _text_field(value):
    """A field as text; half of a surrogate pair, which no text can hold, becomes the replacement character."""
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return None if value is None else json.dumps(value)


def inspect_body(body: str | None) -> tuple[str, float | None, str | None, str | None]:
    """(reason, amount, base, currency) of a status-200 body."""
    if body is None:
        return BAD_BODY, None, None, None
    try:
        doc = json.loads(body, parse_constant=_reject_constant, parse_int=read_integer)
    except (ValueError, RecursionError):
        return BAD_BODY, None, None, None
    if not isinstance(doc, dict):
        return BAD_BODY, None, None, None
    data = doc.get("data")
    if not isinstance(data, dict):
        return NO_DATA, None, None, None
    raw = data.get("amount")
    if isinstance(raw, bool) or raw is None:
        return BAD_AMOUNT, None, None, None
    if isinstance(raw, (int, float)):
        try:
            amount = float(raw)
        except OverflowError:
            return BAD_AMOUNT, None, None, None
    elif isinstance(raw, str) and _DECIMAL_TEXT.fullmatch(raw.strip(" ")):
        amount = float(raw.strip(" "))
    else:
        return BAD_AMOUNT, None, None, None
    if not math.isfinite(amount):
        return BAD_AMOUNT, None, None, None
    return ACCEPTED, amount, _text_field(data.get("base")), _text_field(data.get("currency"))


# The UDF travels to the Python workers with its code, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(INSPECTION)
def inspect_body_udf(body: pd.Series) -> pd.DataFrame:
    rows = [inspect_body(b) for b in body.where(body.notna(), None)]
    return pd.DataFrame(rows, columns=["reason", "amount", "base", "currency"])


def inspect_responses(responses: DataFrame) -> DataFrame:
    """Add ``_q``: the outcome struct of each response (reason first)."""
    bad_status = F.struct(F.lit(BAD_STATUS).alias("reason"), F.lit(None).cast("double").alias("amount"),
                          F.lit(None).cast("string").alias("base"), F.lit(None).cast("string").alias("currency"))
    ok_status = F.coalesce(F.col("status") == 200, F.lit(False))
    # Spark evaluates a Python UDF on every row, even inside CASE WHEN, so only
    # status-200 bodies are handed to it; error pages stay in the JVM.
    inspected = inspect_body_udf(F.when(ok_status, F.col("body")))
    return responses.withColumn("_q", F.when(ok_status, inspected).otherwise(bad_status))


def quote_ticks(inspected: DataFrame) -> DataFrame:
    """Accepted responses as bronze price ticks."""
    return (inspected.where(F.col("_q.reason") == ACCEPTED)
            .select(F.col("_q.amount").cast("float").alias("amount"), F.col("_q.base").alias("base"),
                    F.col("_q.currency").alias("currency"), F.col("received_at").alias("datetime")))


def quote_rejects(inspected: DataFrame) -> DataFrame:
    """Every other response with its id, time and the first failing check."""
    return (inspected.where(F.col("_q.reason") != ACCEPTED)
            .select("response_id", "received_at", F.col("_q.reason").alias("reason")))


def ingest_quotes(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ticks, rejects) of a table or stream of landed responses."""
    inspected = inspect_responses(responses)
    return quote_ticks(inspected), quote_rejects(inspected)


def quote_reject_summary(responses: DataFrame) -> DataFrame:
    """Responses per outcome, with the first and last receipt time of each."""
    return (inspect_responses(responses).groupBy(F.col("_q.reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("responses"), F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at")))


# The same outcome in SQL (DuckDB JSON functions, which are strict about validity).
_OUTCOME_SQL = """
WITH r AS (
  SELECT *, CASE
    WHEN status IS NULL OR status <> 200 THEN 'bad_status'
    WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_body'
    WHEN json_type(body, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
    WHEN json_type(body, '$.data.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'accepted'
    WHEN json_type(body, '$.data.amount') = 'VARCHAR'
         AND regexp_full_match(trim(json_extract_string(body, '$.data.amount'), ' '),
                               '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'accepted'
    ELSE 'bad_amount' END AS reason
  FROM quote_responses)
"""

QUOTE_TICKS_SQL = _OUTCOME_SQL + """
SELECT CAST(CAST(trim(json_extract_string(body, '$.data.amount'), ' ') AS DOUBLE) AS FLOAT) AS amount,
       json_extract_string(body, '$.data.base') AS base,
       json_extract_string(body, '$.data.currency') AS currency,
       received_at AS datetime
FROM r WHERE reason = 'accepted'
"""

QUOTE_REJECT_SUMMARY_SQL = _OUTCOME_SQL + """
SELECT reason, COUNT(*) AS responses, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM r GROUP BY reason
"""
