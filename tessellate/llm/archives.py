"""Web archives: conversion of legacy ARC files, and WARC files written and read by Spark.

An ARC file begins with a block that states its version; each record follows
a line whose fields that version fixes, the last being the record's length.
Conversion gives every record what WARC asks for and ARC lacks: an
identifier, an ISO timestamp, a type and a digest of the payload.

What can't be read becomes a row whose ``fault`` says why, and reading goes
on at the next line that begins a record.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.session import cut_lineage, scratch_path, ship_package

#: Fields of a record's line in each version of the format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "filename", "length"),
}
ARC_RECORDS = "record_type string, record_id string, uri string, date string, content_type string, http string, payload binary, payload_digest string, fault string"
WARC_RECORDS = "record_type string, record_id string, refers_to string, uri string, date string, http string, payload binary, payload_bytes long, payload_digest string, fault string"
#: Lines that begin a record, searched for behind a damaged one.
ARC_LINE = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\n]* [0-9]{14} [^\n]* ?[0-9]+\r?$", re.M)
WARC_LINE = re.compile(rb"^WARC/[0-9.]+\r?$", re.M)
#: The date of a record where neither its own line nor its archive has a valid one.
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records in one file; a file is read in one piece.
FILE_RECORDS = 2000
#: Bytes unpacked at a time, and bytes of payload sent back to Spark at a time.
PIECE, BATCH = 1 << 14, 1 << 25


def unpacked(content: bytes) -> tuple[bytes, str | None]:
    """Content without its gzip compression as far as it can be read, and what is wrong with the rest."""
    if content[:2] != b"\x1f\x8b":
        return content, None
    parts, at = [], 0
    while at < len(content):
        if content[at] == 0:  # padding between members
            at += 1
            continue
        member = zlib.decompressobj(31)
        while not member.eof:
            piece = content[at : at + PIECE]
            if not piece:
                return b"".join(parts), "compressed data is cut short"
            try:
                parts.append(member.decompress(piece))
            except zlib.error:
                return b"".join(parts), "compressed data is damaged"
            at += len(piece) - len(member.unused_data)
    return b"".join(parts), None


def iso_date(digits: str) -> str | None:
    """``YYYYMMDDhhmmss`` in ISO form; null if it is no date."""
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").isoformat() + "Z" if re.fullmatch("[0-9]{14}", digits) else None
    except ValueError:
        return None


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    """Fields, block and fault of every record of an ARC file after its version block, and a fault of the file itself."""
    data, fault = unpacked(content)
    if fault:
        yield {}, b"", fault
    if not data:
        return
    end = data.find(b"\n") + 1 or len(data)
    about = data[:end].split()
    size = int(about[-1]) if about and about[-1].isdigit() else 0
    version = data[end : end + size].split(b" ", 1)[0]
    if version not in ARC_FIELDS:
        yield {}, b"", f"unknown version {version[:20].decode('utf-8', 'replace')!r}"
        return
    names, made, at = ARC_FIELDS[version], about[2].decode("utf-8", "replace") if len(about) > 2 else "", end + size
    while at < len(data):
        end = data.find(b"\n", at) + 1 or len(data)
        line, at = data[at:end].decode("utf-8", "replace").rstrip("\r\n"), end
        if not line.strip():
            continue
        # Addresses may hold spaces, so fields are counted from the end.
        fields = dict(zip(names, line.rsplit(" ", len(names) - 1)), made=made)
        length = fields.get("length", "")
        if re.fullmatch("[0-9]{1,18}", length) and at + int(length) <= len(data):
            yield fields, data[at : at + int(length)], None
            at += int(length)
        else:
            yield fields, b"", "record is cut short" if re.fullmatch("[0-9]+", length) else "line states no length"
            following = ARC_LINE.search(data, at)
            at = following.start() if following else len(data)


def split_http(block: bytes) -> tuple[str, bytes]:
    """Header lines and payload of an archived response; a block without HTTP headers is all payload."""
    if not block.startswith(b"HTTP/"):
        return "", block
    head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return head.decode("utf-8", "replace"), payload[0] if payload else b""


def _record_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``BATCH`` payload bytes."""
    fields = [field.split() for field in schema.split(", ")]
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    payload = [name for name, _ in fields].index("payload")
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*held), fields)], [n for n, _ in fields])

    for row in rows:
        held.append(row)
        size += len(row[payload] or b"")
        if size >= BATCH:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def _converted(content: bytes) -> Iterator[tuple]:
    """Rows of ``ARC_RECORDS`` for one ARC file."""
    for number, (fields, block, fault) in enumerate(arc_records(content)):
        uri = None if fields.get("url", "-") == "-" else fields["url"]
        if fault:
            yield None, None, uri, iso_date(fields.get("date", "")), None, None, None, None, fault
            continue
        http, payload = split_http(block)
        date = iso_date(fields["date"]) or iso_date(fields["made"]) or NO_DATE
        name = hashlib.sha256(f"{number} {fields['url']} {fields['date']} {http} ".encode() + payload).hexdigest()
        kind, content_type = ("response", "application/http; msgtype=response") if http else ("resource", fields["type"])
        yield kind, f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri, date, content_type, http, payload, hashlib.sha256(payload).hexdigest(), None


def convert(arcs: DataFrame, content_column: str = "content") -> DataFrame:
    """Records of ARC files, one file per row of ``arcs`` (as Spark's ``binaryFile`` source reads them).

    Returns ``record_type`` (``response``, or ``resource`` for records without
    HTTP headers, such as ``dns:``), ``record_id``, the same at every
    conversion of a file, ``uri`` (null for ``-``), ``date`` in ISO form (where
    it is no date, that of the archive, else ``NO_DATE``), ``content_type``,
    ``http``, the header lines, ``payload`` and ``payload_digest`` (SHA-256).

    A record or file that can't be read gives a row with ``fault`` set and no
    payload; all records that can be read are kept. Null and empty files have
    no records.
    """
    ship_package(arcs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch[0]:
                yield from _record_batches(_converted(content.as_py() or b""), ARC_RECORDS)

    return arcs.select(content_column).mapInArrow(run, ARC_RECORDS)


def with_revisits(records: DataFrame, order: Column, least_bytes: int = 100) -> DataFrame:
    """Add ``refers_to``: for a payload that occurred before, the ``record_id`` of the first by ``order``; else null.

    Payloads below ``least_bytes`` are never revisits. The records are written
    to shared storage once and read from there, so archives are parsed once.
    """
    folder = scratch_path(records.sparkSession, "records")
    records.withColumns({"_order": order, "_row": F.monotonically_increasing_id()}).write.option("compression", "zstd").parquet(folder)
    stored = records.sparkSession.read.parquet(folder)
    marks = stored.filter(F.octet_length("payload") >= least_bytes).select(F.struct("_order", "_row").alias("at"), "record_id", "payload_digest")
    first = marks.groupBy("payload_digest").agg(F.min(F.struct("at", "record_id")).alias("first"))
    again = marks.join(first, "payload_digest").filter("at > first.at").select("at._row", F.col("first.record_id").alias("refers_to"))
    return stored.join(again, "_row", "left").drop("_order", "_row")


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC files: records as converted, and revisits (no payload) where ``refers_to`` is set. Rows with a fault are left out.

    Every record is a gzip member of its own, so readers can begin at any of them.
    """
    ship_package(records.sparkSession)
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    http = F.when(F.col("http") == "", F.lit("")).otherwise(F.concat("http", F.lit("\r\n\r\n"))).cast("binary")
    block = F.concat(http, F.when(revisit, F.lit("").cast("binary")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("record_type"))),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        line("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " ")),
        line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        line("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch[0]:
                yield pa.RecordBatch.from_arrays([pa.array([gzip.compress(record.as_py(), mtime=0).removesuffix(b"\0")], pa.binary())], ["value"])

    # The text writer puts bytes out as they are and ends each row with its separator. A member ends with its
    # length, whose last byte is zero below 16 MB, so that byte is the separator; above, it is padding.
    rows = records.filter("fault IS NULL").select(F.concat(head.cast("binary"), block, F.lit("\r\n\r\n").cast("binary")).alias("value"))
    packed = rows.mapInArrow(pack, "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def warc_records(content: bytes) -> Iterator[tuple]:
    """Rows of ``WARC_RECORDS`` for one WARC file. Declared lengths alone tell where records end."""
    data, fault = unpacked(content)
    if fault:
        yield *[None] * 9, fault
    at = 0
    while begin := WARC_LINE.search(data, at):
        end = re.compile(rb"\r?\n\r?\n").search(data, begin.end())
        at = end.end() if end else len(data)
        lines = data[begin.end() : at].decode("utf-8", "replace").split("\n")
        head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        about = head.get("warc-record-id"), head.get("warc-refers-to"), head.get("warc-target-uri"), head.get("warc-date")
        length = head.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length) or at + int(length) > len(data):
            yield head.get("warc-type"), *about, None, None, None, None, "record is cut short" if length.isdigit() else "header states no length"
            continue
        http, payload = split_http(data[at : at + int(length)])
        at += int(length)
        kind, size, digest = head.get("warc-type"), len(payload), hashlib.sha256(payload).hexdigest()
        if kind == "revisit":
            stated = head.get("warc-payload-length", "")
            size, digest = int(stated) if re.fullmatch("[0-9]{1,18}", stated) else None, head.get("warc-payload-digest", "").removeprefix("sha256:")
        yield kind, *about, http, payload, size, digest, None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder; size and digest are those of the payload, for revisits as their header states them.

    Records that can't be read have ``fault`` set and no payload.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch[0]:
                yield from _record_batches(warc_records(content.as_py() or b""), WARC_RECORDS)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, WARC_RECORDS)


def record_sources(records: DataFrame, key: Column) -> DataFrame:
    """One row per record of :func:`read_warc`: ``key``, ``payload_bytes``, ``payload_digest``, ``record_type``, and as ``refers_to`` the key of the record that a revisit refers to."""
    facts = cut_lineage(records.select(key.alias("key"), "payload_bytes", "payload_digest", "record_type", "record_id", "refers_to"))
    first = facts.filter("record_type != 'revisit'").groupBy(F.col("record_id").alias("refers_to")).agg(F.min("key").alias("first"))
    names = ["key", "payload_bytes", "payload_digest", "record_type"]
    revisits = facts.filter("refers_to IS NOT NULL").join(first, "refers_to", "left").select(*names, F.col("first").alias("refers_to"))
    return facts.filter("refers_to IS NULL").select(*names, F.lit(None).cast(revisits.schema["refers_to"].dataType).alias("refers_to")).union(revisits)
