"""Legacy ARC web archives, read and converted to WARC.

An ARC file opens with a version block that says which fields the line before
each record has; the last one is the record's length. Each record becomes a
WARC record with an identifier, time, type and digests made from what the old
format has. Of records with equal payloads one stays a response, the others
become revisits that refer to it.

Archives are written by Spark's text writer with the records' end as line
separator, so they reach any storage Spark does and lost tasks are redone. One
task reads a file at a time: keep files to a few hundred MB, as is usual.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BATCH_BYTES = 8 << 20
FIELDS = {"1": 5, "2": 10}  # of the line before a record, by version
WARC_END = "\r\n\r\n"
RECORD = ("record_id string, type string, url string, ip string, date string, content_type string, "
          "headers binary, payload binary, payload_bytes long, payload_digest string")


def arc_records(data: bytes) -> Iterator[tuple[int, list[str], bytes]]:
    """Place, header fields and block of each record, the version block first.
    Where a line is no header, reading goes on at the next line that is one."""
    fields, at = 5, 0
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        # Only the url, the first field, may hold spaces.
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc://")
        head = line.rsplit(" ", (5 if first else fields) - 1)
        valid = len(head) == (5 if first else fields) and head[-1].isdecimal() and head[2].isdecimal()
        if not valid or end + 1 + int(head[-1]) > len(data):
            at = end + 1
            continue
        block = data[end + 1:end + 1 + int(head[-1])]
        if first:
            fields = FIELDS.get(block[:1].decode("ascii", "replace"), 5)
        yield at, head, block
        at = end + 1 + len(block)


def sha1_digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _iso(date: str) -> str:
    digits = date[:14] + "00000101000000"[len(date[:14]):]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def _converted(name: str, data: bytes) -> Iterator[tuple]:
    for at, head, block in arc_records(data):
        url, ip, date, content_type = head[:4]
        headers, payload = b"", block
        if url.startswith("filedesc://"):
            kind, content_type = "warcinfo", "application/warc-fields"
        elif block.startswith(b"HTTP/"):
            kind, content_type = "response", "application/http;msgtype=response"
            end = re.search(rb"\r?\n\r?\n", block)
            split = end.end() if end else len(block)
            headers, payload = block[:split], block[split:]
        else:
            kind = "resource"
        identity = uuid.UUID(bytes=hashlib.md5(f"{name}@{at}".encode()).digest(), version=4)
        yield (f"<{identity.urn}>", kind, url, ip, _iso(date), content_type, headers, payload,
               len(payload), sha1_digest(payload))


def _parsed(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    """Rows that ``parse(name, content)`` finds in each file, gzipped or not."""
    def run(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                data = content.as_py()
                rows, size = [], 0
                for row in parse(name.as_py(), gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, bytes))
                    if size > BATCH_BYTES:
                        yield _batch(rows, names)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, names)
    names = [part.split()[0] for part in schema.split(", ")]
    files = spark.read.format("binaryFile").load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    def column(values):
        known = next((v for v in values if v is not None), "")
        kind = pa.binary() if isinstance(known, bytes) else pa.int64() if isinstance(known, int) else pa.string()
        return pa.array(values, kind)
    return pa.RecordBatch.from_arrays([column(v) for v in zip(*rows)], names)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files under ``path``, in WARC's terms."""
    return _parsed(spark, path, _converted, RECORD)


def http_header(name: str) -> Column:
    """A field of the ``headers`` column; null if it is missing."""
    found = F.regexp_extract(F.col("headers").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def with_revisits(records: DataFrame, first_by: Sequence[Column]) -> DataFrame:
    """Make all but one of the responses with equal payloads revisits, with
    ``refers_to``; the first by the given order, nulls last, stays."""
    order = [c for key in first_by for c in (key.isNull(), key)]
    responses = records.where("type = 'response'").select(
        "record_id", "payload_digest", F.struct(*order, F.col("record_id").alias("id")).alias("place"))
    first = responses.groupBy("payload_digest").agg(F.min("place")["id"].alias("refers_to"))
    # Payloads are joined by record, of which each has one, not by digest.
    repeats = (responses.join(first, "payload_digest").where("record_id <> refers_to")
               .select("record_id", "refers_to"))
    return records.join(repeats, "record_id", "left").withColumn(
        "type", F.when(F.col("refers_to").isNotNull(), "revisit").otherwise(F.col("type")))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records with ``refers_to`` as gzipped WARC/1.1 files."""
    revisit = F.col("type") == "revisit"
    block = F.when(revisit, F.col("headers")).otherwise(F.concat("headers", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("url"))),
        line("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", WARC_END).option("compression", "gzip")
     .option("zlib.compress.level", "BEST_SPEED").text(path))


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = data.find(b"WARC/")
    while 0 <= at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        begin = end + 4
        at = begin + int(head["content-length"])
        yield head, data[begin:at]
        at = data.find(b"WARC/", at)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under ``path``. A revisit has no payload;
    ``payload_bytes`` is the length of what is there."""
    def parse(name: str, data: bytes) -> Iterator[tuple]:
        for head, block in warc_records(data):
            headers, payload = b"", block
            if head.get("content-type", "").startswith("application/http"):
                end = re.search(rb"\r?\n\r?\n", block)
                split = end.end() if end else len(block)
                headers, payload = block[:split], block[split:]
            yield (head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"),
                   head.get("warc-ip-address"), head.get("warc-date"), head.get("content-type"), headers,
                   payload, len(payload), head.get("warc-payload-digest", "").removeprefix("sha1:"),
                   head.get("warc-refers-to"))
    return _parsed(spark, path, parse, RECORD + ", refers_to string")
