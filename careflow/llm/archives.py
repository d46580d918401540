"""Converting legacy ARC web archives to WARC, and reading both.

An ARC file starts with a version block that names the fields of its header lines.  Each record is one
header line, whose last field declares the length of what follows, and then that many bytes.  The
converter parses those lines by version and writes WARC records with identifiers, timestamps, types
and digests made from them.  Of captures with equal payloads the first keeps its payload as a
``response``; the others become ``revisit`` records that refer to it.

Files are read and written by Spark's own readers and writers, so any store that Spark can reach will do.
Gzipped files, the usual form of crawls, are read as streams: a task holds one record and a few thousand lines, whatever
the size of the file.  Plain files are read whole, one at a time, and can have up to 2 GB.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.session import reliable_checkpointer

#: Header lines by version of the format.  Version 1 has the fields URL, IP address, date, content type and
#: length; version 2 puts result code, checksum, location, offset and file name before the length.
HEADER_LINES = {
    "1": re.compile(rb"(?P<uri>\S.*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<type>.*?) (?P<length>\d+)"),
    "2": re.compile(rb"(?P<uri>\S.*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<type>.*?) (?P<status>\S+) (?P<checksum>\S+) "
                    rb"(?P<location>\S+) (?P<offset>\d+) (?P<file>\S+) (?P<length>\d+)"),
}
BATCH_BYTES = 8 << 20
#: How archives are written: compression takes more time than all else, and its fastest level makes files only a little larger.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
#: What can be wrong with a capture: its header line cannot be read, or the file ends before the declared length.
UNREADABLE, CUT_OFF = "unreadable header", "cut off"
CAPTURE = ("record_id string, uri string, ip string, captured string, content_type string, http binary, "
           "payload binary, payload_bytes long, payload_digest string, file string, damage string")
RECORD = ("record_id string, record_type string, uri string, captured string, refers_to string, http binary, "
          "payload binary, payload_digest string")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; a block that is no HTTP message is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap, payload) if gap else (block, b"")


def _timestamp(date: str) -> str:
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def arc_captures(name: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The captures of one ARC file.

    Where a header line should be but none of the file's version is, one row tells the line, as its uri, and the damage;
    reading goes on with the next header line.  A capture that the file's end cuts off keeps what is there.
    """
    header, at, lost = HEADER_LINES["1"], 0, False
    while line := stream.readline():
        found = header.fullmatch(line.rstrip(b"\r\n"))
        if not found:
            if line.strip() and not lost:
                lost = True
                yield (None, line.strip().decode("utf-8", "replace"), *[None] * 7, name, UNREADABLE)
            continue
        lost = False
        block = stream.read(int(found["length"]))
        if found["uri"].startswith(b"filedesc:"):
            header = HEADER_LINES.get(block[:1].decode("latin-1"), header)
            continue
        uri, date = found["uri"].decode("utf-8", "replace"), found["date"].decode()
        http, payload = split_http(block)
        digest = payload_digest(payload)
        key = uuid.uuid5(uuid.NAMESPACE_URL, f"{name} {at} {uri} {date} {digest}")
        at += 1
        yield (f"<urn:uuid:{key}>", uri, found["ip"].decode("latin-1"), _timestamp(date), found["type"].decode("latin-1"),
               http, payload, len(payload), digest, name, CUT_OFF if len(block) < int(found["length"]) else None)


def warc_records(name: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one WARC file but for those that describe the file."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            key, _, value = line.partition(b":")
            fields[key.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
        http, payload = split_http(stream.read(int(fields.get("content-length", 0))))
        if fields.get("warc-type") != "warcinfo":
            yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-date"),
                   fields.get("warc-refers-to"), http, payload, fields.get("warc-payload-digest", "").removeprefix("sha1:"))


class _Joined(io.RawIOBase):
    """Pieces of bytes, read one after the other."""

    def __init__(self, pieces: Iterator[bytes]):
        self._pieces, self._left = pieces, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while not self._left:
            piece = next(self._pieces, None)
            if piece is None:
                return 0
            self._left = memoryview(piece)
        n = min(len(into), len(self._left))
        into[:n], self._left = self._left[:n], self._left[n:]
        return n


def _pieces(batches: Iterator[pa.RecordBatch], end: bytes) -> Iterator[tuple[str, bytes]]:
    """(path, bytes) for each run of rows from one file; ``end`` follows every row."""
    for batch in batches:
        paths = batch.column("path").dictionary_encode()
        cuts = [0, *(np.flatnonzero(np.diff(paths.indices.to_numpy())) + 1).tolist(), len(batch)]
        for lo, hi in itertools.pairwise(cuts):
            if lo < hi:
                rows = pa.ListArray.from_arrays(pa.array([0, hi - lo], pa.int32()), batch.column("content")[lo:hi])
                yield paths[lo].as_py(), pc.binary_join(rows, end)[0].as_py() + end


def _parsed(parse: Callable[[str, io.BufferedIOBase], Iterator[tuple]], schema: str, end: bytes):
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(","))])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), fields, strict=True)], schema=fields)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for path, pieces in itertools.groupby(_pieces(batches, end), lambda piece: piece[0]):
            for row in parse(path, io.BufferedReader(_Joined(data for _, data in pieces), 1 << 16)):
                held.append(row)
                size += sum(len(x) for x in row if isinstance(x, bytes))
                if size > BATCH_BYTES:
                    yield batch_of(held)
                    held, size = [], 0
        if held:
            yield batch_of(held)

    return rows


def _read(spark: SparkSession, folder: str, parse: Callable[[str, io.BufferedIOBase], Iterator[tuple]], schema: str) -> DataFrame:
    files = spark.read.option("recursiveFileLookup", "true")
    # Spark never splits a gzipped file, so its lines reach one task in their order.
    lines = files.option("pathGlobFilter", "*.gz").option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("content"))
    plain = files.option("pathGlobFilter", "{*[!z],*[!g]z}").format("binaryFile").load(folder).select("path", "content")
    return lines.mapInArrow(_parsed(parse, schema, b"\n"), schema).unionByName(plain.mapInArrow(_parsed(parse, schema, b""), schema))


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each capture in the ARC files of a folder, plain or gzipped (named ``*.gz``).

    ``damage`` is null for whole captures.  It tells of captures that are cut off, and of places where a header line
    cannot be read; rows for the latter have no ``record_id``.  What is left of a capture that is cut off in a gzipped
    file ends in a line feed.
    """
    return _read(spark, folder, arc_captures, CAPTURE)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record in the WARC files of a folder, plain or gzipped (named ``*.gz``)."""
    return _read(spark, folder, warc_records, RECORD)


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header fields as lines; those whose value is null are left out."""
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields))


def first_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0


def write_warc(captures: DataFrame, folder: str, order: Column) -> None:
    """Write captures as gzipped WARC files to a new folder.

    Of equal payloads, the capture that is smallest by ``order`` keeps it, nulls last; ties go to the smaller record id.
    Empty payloads are equal to each other.  A capture without an HTTP header is a ``resource``.
    Captures that were cut off are marked as truncated; rows for unreadable header lines are left out.
    An empty table gives a folder without records.
    """
    captures = captures.filter("record_id is not null")
    keys = captures.select("payload_digest", F.struct(order.isNull().alias("none"), order.alias("at"), "record_id").alias("first"))
    firsts = keys.groupBy("payload_digest").agg(F.min("first").alias("_first"), F.count(F.lit(1)).alias("_n"))
    firsts = reliable_checkpointer(captures.sparkSession)(
        firsts.filter("_n > 1").select("payload_digest", F.col("_first.record_id").alias("_first")))
    rows = captures.join(firsts, "payload_digest", "left")
    again = F.coalesce(F.col("_first") != F.col("record_id"), F.lit(False))
    web = F.length("http") > 0
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    header = _lines(
        ("WARC-Type", F.when(again, "revisit").when(web, "response").otherwise("resource")),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("captured")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-IP-Address", F.col("ip")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        ("WARC-Truncated", F.when(F.col("damage") == CUT_OFF, "unspecified")),
        ("WARC-Refers-To", F.when(again, F.col("_first"))),
        ("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.when(web, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    about = "software: careflow\r\nformat: WARC File Format 1.1\r\n"
    info = (f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, about)}>\r\n"
            f"WARC-Date: 1970-01-01T00:00:00Z\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(about)}\r\n\r\n{about}\r\n\r\n")
    record = F.concat(F.when(first_in_partition(), info).otherwise("").cast("binary"), header.cast("binary"), F.lit(b"\r\n"), block)
    # Spark ends each row with the line separator, which here is the end of a WARC record.
    rows.select(record.cast("string").alias("value")).write.options(lineSep="\r\n\r\n", **GZIP).text(folder)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column | None = None) -> DataFrame:
    """Convert the ARC files of one folder to WARC files in another, new one, and return what the new files hold.

    ``order`` tells which capture of a payload comes first, by default the earliest.
    """
    write_warc(read_arc(spark, arc_folder), warc_folder, F.col("captured") if order is None else order)
    return read_warc(spark, warc_folder)


def capture_summary(records: DataFrame, key: Column, name: str) -> DataFrame:
    """Per WARC record: a key found in it, size and digest of its full payload, its type, and whom it refers to."""
    keyed = records.select(key.alias(name), "record_id", "refers_to", "record_type", "payload_digest",
                           F.octet_length("payload").cast("long").alias("payload_bytes"))
    keyed = reliable_checkpointer(records.sparkSession)(keyed)  # both sides of the join need it, and archives are slow to read
    firsts = keyed.filter("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col(name).alias("_first"), F.col("payload_bytes").alias("_bytes"))
    return keyed.join(firsts, "refers_to", "left").select(
        name, F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("_first").alias("refers_to"))
