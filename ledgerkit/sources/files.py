"""Landed files: customer JSON documents and the wallet CSV export.

Customer documents are read with Spark's JSON reader in multi-line mode under
the declared schema, never inferred: one row per element of a top-level array,
one row for a bare object, none for ``[]``.  The reader's defaults decide the
odd cases: a leading byte-order mark is skipped, a truncated document gives one
all-NULL row, a JSON Lines file gives its first object, and a value that does
not read as its declared type is NULL.  Timestamps without a zone are read
as UTC, whatever the session time zone.

:func:`classify_documents` sets aside documents that are not one well-formed
JSON array of objects or one object, so a loader can quarantine them and parse
only the rest (:func:`parse_documents`).
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("btc_balance", T.DoubleType()),
    T.StructField("usd_balance", T.DoubleType()),
    T.StructField("last_update", T.TimestampType()),
])

BOM = "\ufeff"


def scan_json(spark: SparkSession, path: str, schema: T.StructType = CUSTOMER_SCHEMA) -> DataFrame:
    """Read every JSON document under ``path`` (recursively) under a declared schema."""
    return (spark.read.schema(schema)
            .option("multiLine", True)
            .option("recursiveFileLookup", True)
            .option("timeZone", "UTC")
            .json(path))


def scan_csv(spark: SparkSession, path: str, columns: list[str],
             text_columns: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Read a CSV export with its header and inferred types, keeping ``columns``.

    Types are inferred from the data, except that ``text_columns`` stay text
    even when every value looks like a number, so ids such as ``007`` keep
    their form.  Quoted fields may hold commas, quotes and line breaks; an
    empty field is NULL.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    inferred = reader.option("inferSchema", True).csv(path).schema
    fields = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType, True)
              for f in inferred.fields]
    return reader.schema(T.StructType(fields)).csv(path).select(*columns)


# ---------------------------------------------------------------- document shape

WELL_FORMED = "well_formed"
TRUNCATED = "truncated"
SEVERAL = "several_documents"
NOT_OBJECTS = "not_objects"


def _ends_inside_value(text: str) -> bool:
    """True when the text stops inside a string or an unclosed array or object."""
    depth, in_string, escaped = 0, False, False
    for ch in text:
        if in_string:
            if escaped:
                escaped = False
            elif ch == "\\":
                escaped = True
            elif ch == '"':
                in_string = False
        elif ch == '"':
            in_string = True
        elif ch in "[{":
            depth += 1
        elif ch in "]}":
            depth -= 1
    return in_string or depth > 0


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _decoder() -> json.JSONDecoder:
    return json.JSONDecoder(parse_constant=_reject_constant, parse_int=str)


def document_shape(content: str | None) -> str:
    """Classify one document: well formed, truncated, several documents, or not objects.

    Well formed means exactly one JSON value with only white space around it
    (after one leading byte-order mark), and that value an object or an array
    of objects.
    """
    if content is None:
        return NOT_OBJECTS
    text = content[1:] if content.startswith(BOM) else content
    body = text.strip()
    decoder = _decoder()
    try:
        value = decoder.decode(body)
    except (ValueError, RecursionError):
        value = None
    else:
        if isinstance(value, dict) or (isinstance(value, list) and all(isinstance(v, dict) for v in value)):
            return WELL_FORMED
        return NOT_OBJECTS
    if _ends_inside_value(body):
        return TRUNCATED
    try:
        _, end = decoder.raw_decode(body)
    except (ValueError, RecursionError):
        return NOT_OBJECTS
    rest = body[end:].lstrip()
    try:
        decoder.raw_decode(rest)
    except (ValueError, RecursionError):
        return NOT_OBJECTS
    return SEVERAL


# The UDF travels to the Python workers with its code, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def document_shape_udf(content: pd.Series) -> pd.Series:
    return content.map(document_shape)


def classify_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``problem``: NULL for a well-formed document, else why it is set aside."""
    shaped = files.withColumn("_shape", document_shape_udf(F.col(content)))
    return (shaped.withColumn("problem", F.when(F.col("_shape") != F.lit(WELL_FORMED), F.col("_shape")))
            .drop("_shape"))


def parse_documents(files: DataFrame, schema: T.StructType = CUSTOMER_SCHEMA,
                    content: str = "content") -> DataFrame:
    """Rows of well-formed documents held in a column, parsed as the file reader would.

    An array gives one row per element and an object one row.  Values that do
    not read as their declared type are NULL.
    """
    text = F.regexp_replace(F.col(content), "^\ufeff", "")
    is_array = text.rlike(r"^\s*\[")
    utc = {"timeZone": "UTC"}
    elements = F.when(is_array, F.from_json(text, T.ArrayType(schema), utc)).otherwise(
        F.array(F.from_json(text, schema, utc)))
    return files.select(F.explode(elements).alias("_row")).select("_row.*")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as one row ``(file_path, content)``, read as whole text."""
    return (spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content")))
