"""Converts ARC web archives into WARC archives, and reads WARC archives.

An ARC file begins with a version block that names the fields of all later record lines:
five in version 1, ten in version 2. Each record is one such line followed by as many
bytes as it declares. Every record becomes a WARC record with

* an identifier derived from the archive and the record's place in it, so that a repeated
  conversion gives the same one;
* the capture time in WARC's notation;
* the type: ``warcinfo`` for the version block, ``response`` for a capture, or ``revisit``
  for a capture whose payload another record already holds;
* the digest of the payload (what follows the HTTP header).

Archive files are read whole by a task each; convention keeps them at 100 MB to 1 GB. Records of
any content pass through: lengths decide where a record ends, never its text.

Rules for odd input: empty payloads and payloads below ``SHORTEST_SHARED`` bytes are never
revisits; a date that is cut short is filled up with the earliest time it can mean; a record
cut off by the end of its file is marked as truncated and keeps what is there; lines that can't begin
a record are skipped up to one that can; a version block that names no fields stands for version 1;
of captures equal in ``newest`` the one with the greatest record id holds the payload; an archive
without records gives none. Archives with the same name in different folders are different archives.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST_SHARED = 1_000
BATCH_BYTES = 8_000_000
EARLIEST = "19700101000000"
RECORD = ("record_id string, info boolean, url string, ip string, date string, content_type string, truncated boolean, "
          "head binary, payload binary, payload_bytes long, payload_digest string")
WARC_RECORD = "record_id string, type string, refers_to string, url string, head binary, payload_bytes long, payload_sha1 string"


def _opened(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes, unpacked on the fly where it is compressed."""
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _head_and_payload(block: bytes) -> tuple[bytes, bytes]:
    """Splits an HTTP response after its header; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[:end.end()], block[end.end():]) if end else (block, b"")


def warc_date(digits: str) -> str:
    """An ARC date (up to 14 digits) in WARC's notation."""
    digits = digits if digits.isdigit() else ""
    d = digits[:14] + EARLIEST[len(digits[:14]):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, the version block first."""
    data, number = _opened(content), 0
    fields = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while line := data.readline():
        if not line.strip():
            continue  # the line break between records
        # Only the address may hold spaces, so fields are counted from the end.
        count = 10 if number == 0 and len(line.split()) >= 10 else len(fields)
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", count - 1)
        if len(values) < count or ":" not in values[0] or not re.fullmatch("[0-9]+", values[-1]):
            continue  # no record begins here
        declared = int(values[-1])
        block = data.read(declared)
        if number == 0:
            named_fields = block.decode("utf-8", "replace").split("\n")[1:2]
            fields = named_fields[0].split() if named_fields and "Archive-length" in named_fields[0] else fields
            record = {"url": values[0], "ip": values[1], "date": values[2], "content_type": values[3]}
        else:
            named = dict(zip(fields, values))
            record = {"url": named["URL"], "ip": named["IP-address"], "date": named["Archive-date"],
                      "content_type": named["Content-type"]}
        head, payload = _head_and_payload(block)
        yield record | {
            "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{number}")), "info": number == 0,
            "date": warc_date(record["date"]), "truncated": len(block) < declared, "head": head, "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
        number += 1


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, with the size and digest of what each really holds."""
    data = _opened(content)
    while line := data.readline():
        if not line.strip():
            continue
        named = {}
        while (line := data.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            named[key.lower()] = value.strip()
        head, payload = _head_and_payload(data.read(int(named["content-length"])))
        yield {"record_id": named["warc-record-id"][10:-1], "type": named["warc-type"], "url": named.get("warc-target-uri"),
               "refers_to": named["warc-refers-to"][10:-1] if "warc-refers-to" in named else None, "head": head,
               "payload_bytes": len(payload), "payload_sha1": hashlib.sha1(payload).hexdigest()}


def _read(spark: SparkSession, path: str, parse, schema: str, leave_out: tuple[str, ...] = ()) -> DataFrame:
    kept = ", ".join(part for part in schema.split(", ") if part.split()[0] not in leave_out)
    names = [part.split()[0] for part in kept.split(", ")]
    kinds = {"string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "long": pa.int64()}
    arrow = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in kept.split(", ")])

    def records(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, held = [], 0
                for record in parse(name, content.as_buffer().to_pybytes()):
                    held += record["payload_bytes"]
                    rows.append({n: record[n] for n in names})
                    if held >= BATCH_BYTES or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, kept)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    return _read(spark, path, arc_records, RECORD, () if payloads else ("payload",))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records as they are stored; :func:`resolved` gives revisits what they refer to."""
    return _read(spark, path, lambda _, content: warc_records(content), WARC_RECORD)


def http_header(name: str) -> Column:
    """The value of a field in the record's HTTP header, or null."""
    value = F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}: *([^\r\n]*)", 1)
    return F.when(value != "", value)


def _warc_text() -> Column:
    """A record as it stands in a WARC file, without its last line break."""
    def line(name: str, *value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
        return text if when is None else F.when(when, text).otherwise("")

    revisit = F.col("refers_to").isNotNull()
    urn = lambda column: F.concat(F.lit("<urn:uuid:"), F.col(column), F.lit(">"))
    # Bytes pass through a cast to string unchanged.
    payload = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    http = F.length("head") > 0
    return F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(F.col("info"), "warcinfo").when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("record_id")),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url"), when=~F.col("info")),
        line("WARC-Filename", F.col("url"), when=F.col("info")),
        line("WARC-IP-Address", F.col("ip"), when=~F.col("info") & (F.col("ip") != "0.0.0.0")),
        line("WARC-Payload-Digest", F.col("payload_digest")),
        line("WARC-Truncated", F.lit("length"), when=F.col("truncated")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), when=revisit),
        F.when(revisit, line("WARC-Refers-To", urn("refers_to"))).otherwise(""),
        line("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", (F.length("head") + F.octet_length(payload)).cast("string")),
        F.lit("\r\n"), F.col("head").cast("string"), payload, F.lit("\r\n"))


def convert(spark: SparkSession, arc_path: str, warc_path: str, newest: Column | None = None) -> None:
    """Writes the WARC equivalent of all ARC files under ``arc_path`` to the new folder
    ``warc_path``, as gzipped files.

    Of captures with the same payload, the one with the greatest ``newest`` (the capture
    time unless given) holds it and the others become revisits of it."""
    captures = read_arc(spark, arc_path, payloads=False).where(~F.col("info") & (F.col("payload_bytes") >= SHORTEST_SHARED))
    captures = captures.select("payload_digest", "record_id", F.struct(
        (F.col("date") if newest is None else newest).alias("newest"), "record_id").alias("rank"))
    holders = captures.groupBy("payload_digest").agg(F.max_by("record_id", "rank").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    # Plain joins: adaptive execution splits the captures of a payload that is everywhere.
    revisits = captures.join(holders.where("n > 1"), "payload_digest").where("record_id <> refers_to").select("record_id", "refers_to")
    records = read_arc(spark, arc_path).join(revisits, "record_id", "left")
    records.select(_warc_text()).write.option("lineSep", "\r\n").option("compression", "gzip").text(warc_path)


def resolved(records: DataFrame) -> DataFrame:
    """Captures of :func:`read_warc` where revisits have the size and digest of the payload
    they refer to, and that record's HTTP header as ``referred_head``."""
    captures = records.where("type in ('response', 'revisit')")
    held = captures.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("head").alias("referred_head"), F.col("payload_bytes").alias("held_bytes"),
        F.col("payload_sha1").alias("held_sha1"))
    revisit = F.col("type") == "revisit"
    return captures.join(held, "refers_to", "left").select(
        "record_id", "type", "refers_to", "url", "head", "referred_head",
        F.when(revisit, F.col("held_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("held_sha1")).otherwise(F.col("payload_sha1")).alias("payload_sha1"))
