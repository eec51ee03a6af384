"""The archives are made up for the test."""

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from frostline.llm.web_archives import arc_records, convert, http_header, read_arc, read_warc, resolved, warc_date

V1 = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
LONG = b"WARC/1.0\r\n\r\n\xff\x00 http://x 1.2.3.4 2001 text/html 5\n" * 40


def arc(version, records):
    block, middle = (V1, b"") if version == 1 else (V2, b"200 - - 0 a.arc ")
    out = b"filedesc://a.arc 0.0.0.0 20000102030405 text/plain " + middle + b"%d\n" % len(block) + block
    for url, date, body in records:
        out += b"\n%s 192.0.2.1 %s text/html %s%d\n" % (url, date, middle, len(body)) + body
    return out


def http(number, payload):
    return b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n" % number + payload


def test_records_of_both_versions_end_where_they_declare():
    rows = [(b"http://a/b c", b"20010203040506", http(1, LONG)), (b"dns:a", b"2001", b""), (b"http://d", b"", b"\n\n")]
    for version in (1, 2):
        found = list(arc_records("a.arc", gzip.compress(arc(version, rows))))
        assert [(r["url"], r["payload"], r["truncated"]) for r in found[1:]] == [
            ("http://a/b c", LONG, False), ("dns:a", b"", False), ("http://d", b"\n\n", False)]
        assert found[0]["info"] and found[0]["url"] == "filedesc://a.arc" and not found[1]["info"]
    cut = list(arc_records("a.arc", arc(1, rows[:1])[:-3]))
    assert cut[1]["truncated"] and cut[1]["payload"] == LONG[:-3]


def test_lines_that_begin_no_record_are_skipped():
    good = b"http://b 192.0.2.1 2001 text/html 3\nabc\n"
    for bad in (b"http://a 192.0.2.1 2001 text/html many\nxyz\n", b"\xff\x00\n", b"one two\n", b"a b c d 5\n"):
        found = list(arc_records("a.arc", arc(1, []) + b"\n" + bad + good))
        assert [(r["url"], r["payload"]) for r in found[1:]] == [("http://b", b"abc")]
    short = b"filedesc://a.arc 0.0.0.0 2000 text/plain 4\n1 0\n" + good
    assert [r["url"] for r in arc_records("a.arc", short)] == ["filedesc://a.arc", "http://b"]


def test_equal_names_in_different_folders(spark, scratch_dir):
    for folder in ("one", "two"):
        os.makedirs(f"{scratch_dir}/arc/{folder}")
        with open(f"{scratch_dir}/arc/{folder}/a.arc", "wb") as file:
            file.write(arc(1, [(b"http://a", b"2001", b"x")]))
    assert read_arc(spark, f"{scratch_dir}/arc/*").select("record_id").distinct().count() == 4


def test_dates():
    assert warc_date("20010203040506") == "2001-02-03T04:05:06Z"
    assert warc_date("2001") == "2001-01-01T00:00:00Z" and warc_date("-") == "1970-01-01T00:00:00Z"


def test_converted_archives_hold_each_long_payload_once(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/arc")
    for name, version, numbers in (("a.arc", 1, (1, 2, 3)), ("b.arc", 2, (4, 5, 6))):
        rows = [(b"http://x/%d" % n, b"2001010100000%d" % (9 - n), http(n, LONG if n != 3 else b"short")) for n in numbers]
        rows += [(b"http://y/%d" % n, b"2001", http(10 + n, b"short")) for n in numbers]
        with open(f"{scratch_dir}/arc/{name}", "wb") as file:
            file.write(arc(version, rows))
    number = http_header("X-Number").cast("int")
    for order, holder in ((None, 1), (number, 6)):
        out = f"{scratch_dir}/warc-{holder}"
        convert(spark, f"{scratch_dir}/arc", out, order)
        got = {r.number: r for r in resolved(read_warc(spark, out)).withColumn("number", number).collect()}
        assert sorted(got) == [1, 2, 3, 4, 5, 6, 11, 12, 13, 14, 15, 16]
        for n, r in got.items():
            payload = LONG if n in (1, 2, 4, 5, 6) else b"short"
            assert (r.payload_bytes, r.payload_sha1) == (len(payload), hashlib.sha1(payload).hexdigest())
            assert r.type == ("revisit" if payload == LONG and n != holder else "response")
            assert r.refers_to == (got[holder].record_id if r.type == "revisit" else None)
    assert read_warc(spark, out).where("type = 'warcinfo'").count() == 2


def test_archive_without_records(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/arc")
    with open(f"{scratch_dir}/arc/a.arc", "wb") as file:
        file.write(arc(1, []))
    assert read_arc(spark, f"{scratch_dir}/arc").where(~F.col("info")).count() == 0
    convert(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc")
    assert resolved(read_warc(spark, f"{scratch_dir}/warc")).count() == 0
