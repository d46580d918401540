"""Converting small ARC files made for the tests, in both versions of the format."""

from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from careflow.llm.archives import CUT_OFF, RECORD, UNREADABLE, capture_summary, convert_archives, read_arc

PIXEL = bytes(range(256))
PAGE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>h\xc3\xa9llo</p>\nWARC/1.0 is no header here"


def record(uri: str, date: str, kind: str, block: bytes, middle: str = "") -> bytes:
    return f"{uri} 192.0.2.7 {date} {kind} {middle}{len(block)}\n".encode() + block + b"\n"


def write_files(folder) -> None:
    first = record("filedesc://a.arc", "20010203040506", "text/plain", b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n")
    first += record("http://a.example/", "20010203040506", "text/html; charset=utf-8", PAGE)
    first += record("dns:a.example", "200102030405", "text/dns", b"a.example. 60 IN A 192.0.2.7")
    first += b"no header\n" + record("http://b.example/empty", "20010203040507", "text/html", b"HTTP/1.1 204 No Content\r\n\r\n")
    middle = "200 - - 0 b.arc "
    second = record("filedesc://b.arc", "20020203040506", "text/plain", b"2 0 test\nURL IP-address ...\n", middle)
    second += record("http://a.example/again", "20020203040506", "text/html", PAGE, middle)
    second += record("http://a.example/pixel", "20020203040506", "image/x-test", b"HTTP/1.0 200 OK\r\n\r\n" + PIXEL, middle)
    (folder / "a.arc").write_bytes(first)
    (folder / "b.arc.gz").write_bytes(gzip.compress(second))


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_captures_become_equivalent_records(spark, tmp_path):
    (source := tmp_path / "arc").mkdir()
    write_files(source)
    records = {r.uri: r for r in convert_archives(spark, str(source), str(tmp_path / "warc")).collect()}
    page = PAGE.partition(b"\r\n\r\n")[2]
    first, again = records["http://a.example/"], records["http://a.example/again"]
    assert (first.record_type, first.captured, bytes(first.payload), first.payload_digest) == (
        "response", "2001-02-03T04:05:06Z", page, digest(page))
    assert (again.record_type, again.refers_to, bytes(again.payload), again.payload_digest) == ("revisit", first.record_id, b"", digest(page))
    assert bytes(records["http://a.example/pixel"].payload) == PIXEL
    assert (records["dns:a.example"].record_type, records["dns:a.example"].captured) == ("resource", "2001-02-03T04:05:00Z")
    assert len({r.record_id for r in records.values()}) == len(records) == 5
    again = spark.createDataFrame(list(records.values()), RECORD)
    summary = {r.uri: r for r in capture_summary(again, F.col("uri"), "uri").collect()}
    assert (summary["http://a.example/again"].payload_bytes, summary["http://a.example/again"].refers_to) == (len(page), "http://a.example/")


def test_captures_without_a_place_come_last(spark, tmp_path):
    (source := tmp_path / "arc").mkdir()
    write_files(source)
    # The first capture of the page has no place in the order, the later one has.
    place = F.when(F.col("uri") == "http://a.example/again", F.lit(7))
    records = {r.uri: r for r in convert_archives(spark, str(source), str(tmp_path / "warc"), place).collect()}
    first, again = records["http://a.example/"], records["http://a.example/again"]
    assert (again.record_type, first.record_type, first.refers_to) == ("response", "revisit", again.record_id)


def test_damaged_archives_are_reported(spark, tmp_path):
    """The archives are damaged on purpose: one header line lacks its length, and both files end too early."""
    whole = record("http://a.example/", "20010203040506", "text/html", PAGE)
    broken = b"http://b.example/ 192.0.2.7 20010203040506 text/html\n" + PAGE + b"\n\n"
    last = record("http://c.example/", "20010203040506", "image/x-test", PIXEL)[:-100]
    for folder, pack in (("x", bytes), ("y", gzip.compress)):
        (source := tmp_path / "arc" / folder).mkdir(parents=True)
        (source / ("a.arc" if pack is bytes else "a.arc.gz")).write_bytes(pack(whole + broken + whole + last))
    rows = read_arc(spark, str(tmp_path / "arc")).collect()
    assert sorted((r.uri.split()[0], r.damage or "") for r in rows) == sorted(2 * [
        ("http://a.example/", ""), ("http://a.example/", ""), ("http://b.example/", UNREADABLE), ("http://c.example/", CUT_OFF)])
    records = convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
    assert len({r.record_id for r in records}) == len(records) == 6
    assert all(PIXEL.startswith(bytes(r.payload).removesuffix(b"\n")) for r in records if r.uri == "http://c.example/")


def test_lines_of_several_batches_join_up(spark, tmp_path):
    body = b"HTTP/1.1 200 OK\r\n\r\n" + b"\n".join(b"%d\r" % i for i in range(25_000)) + b"\n\n"
    (source := tmp_path / "arc").mkdir()
    (source / "long.arc.gz").write_bytes(b"".join(gzip.compress(record(f"http://{i}.example/", "20010203040506", "text/plain", body)) for i in range(3)))
    assert [bytes(r.http + r.payload) == body for r in read_arc(spark, str(source)).collect()] == [True] * 3


def test_empty_files(spark, tmp_path):
    (source := tmp_path / "arc").mkdir()
    (source / "nothing.arc").write_bytes(b"")
    assert read_arc(spark, str(source)).count() == 0
    assert convert_archives(spark, str(source), str(tmp_path / "warc")).count() == 0


def test_a_summary_reads_each_record_once(spark):
    rows = [(f"r{i}", "response", f"http://{i}.example/", None, None, b"", b"x", str(i)) for i in range(5)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    records = spark.createDataFrame(rows, RECORD).mapInArrow(counted, RECORD)
    assert len(capture_summary(records, F.col("uri"), "uri").collect()) == read.value == 5
