"""Web archives (WARC files): writing captures, reading records, and joining them into transactions."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.routing import mark_members
from ledgerkit.sources.tables import ensure_checkpoint_dir

LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 30_000
END = "\r\n\r\n"
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
          "content_type string, payload_digest string, payload_bytes long, payload binary, fields map<string,string>")
_BATCH_BYTES = 16 << 20


def write_captures(captures: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a request, a response and a metadata record for every capture into new gzip files in `folder`.

    Of captures with equal payloads of at least 100 bytes, the one with the smallest id gets the response.
    The others get a revisit record that refers to it and has no payload. A null payload counts as
    empty, and control characters are left out of URLs. An id names one capture: of rows that repeat
    it, those with the least payload digest are written. The metadata record holds the id.
    """
    ensure_checkpoint_dir(captures.sparkSession)
    payload = F.coalesce(F.col(payload_column), F.lit(""))
    pages = captures.select(F.col(id_column).alias("id"), F.regexp_replace(F.coalesce(url_column, F.lit("")), "[\\x00-\\x20\\x7f]", "").alias("url"),
                            payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    pages = pages.withColumn("key", F.xxhash64("id", "digest"))
    known = pages.select("id", "digest", "size", "key").distinct().checkpoint()
    kept = known.groupBy("id").agg(F.min(F.struct("digest", "size", "key")).alias("least")).select("id", "least.*")
    firsts = kept.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    again = kept.join(firsts.where("n > 1"), "digest").where("id <> first").select("key", "first", F.lit(True).alias("kept"))
    other = known.join(kept, "key", "left_anti").select("key", F.lit(None).cast(known.schema["id"].dataType), F.lit(False))
    # Most payloads occur once and are written where they are read. Only the others are shuffled.
    special = again.union(other).checkpoint()
    marked = mark_members(pages, special)
    rest = marked.where("worth").join(special, "key", "left").where("kept is null or kept")
    columns = ["id", "url", "payload", "digest", "size", "first"]
    pages = marked.where("not worth").withColumn("first", F.lit(None).cast(known.schema["id"].dataType)).select(columns).union(rest.select(columns))
    host = F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    path = F.regexp_replace(F.regexp_replace("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*", ""), "#.*", "")
    asked = F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(END))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    answer, common = record_name("id", "response"), {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit(date)}
    digest = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    response = _record("response", answer, common | digest | {"Content-Type": F.lit("application/http;msgtype=response")}, F.concat(head, "payload"))
    revisit = _record("revisit", answer, common | digest | {
        "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), "WARC-Refers-To": record_name("first", "response"),
        "Content-Type": F.lit("application/http;msgtype=response")}, head)
    request = _record("request", record_name("id", "request"), common | {"WARC-Concurrent-To": answer, "Content-Type": F.lit("application/http;msgtype=request")}, asked)
    about = F.concat(F.lit("capture-id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\nfirst-capture-id: "),
                     F.coalesce(F.col("first").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record("metadata", record_name("id", "metadata"), common | {"WARC-Concurrent-To": answer, "Content-Type": F.lit("application/warc-fields")}, about)
    records = F.array(request, F.when(F.col("first").isNull(), response).otherwise(revisit), metadata)
    (pages.select(F.explode(records).alias("record")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def record_name(id_column: str, kind: str) -> Column:
    """A record id that depends on the capture's id and the record's type alone."""
    digest = F.md5(F.concat(F.lit(kind + ":"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str, name: Column, fields: dict[str, Column], block: Column) -> Column:
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), name), *lines,
                                F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(END), block)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the WARC files in `folder`, plain or gzip, one row each.

    Records are found by their declared length, so payloads may hold anything. The digest and size of a
    response are taken from the payload that was read. Those of a revisit come from its header fields. With
    `payloads` off the payload is null. A file that is cut short raises an error.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                for row in parse_records(content.as_py(), path):
                    held += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    text = pa.string()
    schema = pa.schema([*((n, text) for n in ("record_id", "type", "concurrent_to", "refers_to", "uri", "date", "content_type", "payload_digest")),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(text, text))])
    return files.mapInArrow(run, RECORD)


def parse_records(content: bytes, path: str = "") -> Iterator[dict]:
    """The records of one file."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should start in {path}")
        fields = _fields(iter(stream.readline, b""))
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"a record is cut short in {path}")
        kind, inner, payload = fields.get("warc-type"), {}, block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            inner = _fields(iter(head.split(b"\r\n")[1:]))
        elif fields.get("content-type") == "application/warc-fields":
            inner = _fields(iter(block.split(b"\r\n")))
        seen = kind != "revisit"
        yield {"record_id": fields.get("warc-record-id"), "type": kind, "concurrent_to": fields.get("warc-concurrent-to"),
               "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "content_type": fields.get("content-type"),
               "payload_digest": hashlib.sha256(payload).hexdigest() if seen else fields.get("warc-payload-digest", "").removeprefix("sha256:"),
               "payload_bytes": len(payload) if seen else int(inner.get("content-length", 0)), "payload": payload if seen else None,
               "fields": list(inner.items())}


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to an empty line."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def transactions(records: DataFrame) -> DataFrame:
    """One row per capture: its `request`, `response` (or revisit) and `metadata` records as nested columns.

    Records belong together when one names the other as concurrent. The named record may name a
    further one, as when metadata names a response that names its request. Records that name each other are
    joined too. A part that no record supplies is null. Of several records in one part, the one with the
    smallest id is kept, so repeated records change nothing. Warcinfo records belong to no capture.
    """
    records = records.where("type <> 'warcinfo'")
    named = records.where("concurrent_to is not null").select(F.col("record_id").alias("concurrent_to"), F.col("concurrent_to").alias("next")).distinct()
    mutual = F.col("next") == F.col("record_id")
    root = (F.when(mutual, F.least("record_id", "concurrent_to")).otherwise(F.coalesce("next", "concurrent_to", "record_id")))
    parts = records.join(named, "concurrent_to", "left").withColumn("transaction", root)
    whole = F.struct("record_id", *(c for c in records.columns if c != "record_id"))

    def part(*kinds: str) -> Column:
        return F.min_by(whole, F.when(F.col("type").isin(*kinds), F.col("record_id")))

    kept = {"request": ("request",), "response": ("response", "revisit", "resource"), "metadata": ("metadata",)}
    found = parts.groupBy("transaction").agg(*(part(*kinds).alias(name) for name, kinds in kept.items()))
    return found
