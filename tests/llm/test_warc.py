"""Round-trip tests for ARC-to-WARC conversion. All captures and corrupt inputs are synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql.functions import col

from holdfast.llm import warc
from holdfast.session import create_small_df
from tests.llm.corpus import collect_multiset

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that mimics both ARC and WARC record boundaries.
EDGE_CASE_PAYLOAD = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://a.example/ 1.2.3.4 20000101000000 text/html 5\n\x00\xff"
    * 3
)


def build_arc_file(version, captures, compress=bytes):
    header_record = (
        "filedesc://x.arc",
        "19990101000000",
        b"%d 0 Test\nURL IP-address\n" % version,
    )
    v2_fields = "200 - - 0 x.arc " if version == 2 else ""
    return b"".join(
        compress(
            f"{url} 192.0.2.1 {date} text/html; charset=x {v2_fields}{len(block)}\n".encode()
            + block
            + b"\n"
        )
        for url, date, block in [header_record, *captures]
    )


def make_files_df(spark, files):
    rows = [
        {"path": path, "content": content, "warc_file": "extra"}
        for path, content in files
    ]
    return create_small_df(spark, rows, "path string, content binary, warc_file string")


def read_warc_dir(spark, folder):
    return warc.read_warc(warc.load_warc_files(spark, str(folder)))


@pytest.mark.parametrize(("version", "compress"), [(1, bytes), (2, gzip.compress)])
def test_round_trip_preserves_records(spark, tmp_path, version, compress):
    captures = [
        ("http://a.example/a b", "20010203040506", HTTP_HEADER + EDGE_CASE_PAYLOAD),
        ("http://a.example/é", "20010203", HTTP_HEADER),
        ("ftp://a.example/big", "20011340000000", b"x" * 20_000_000),
    ]
    output_dir = tmp_path / "new folder"

    warc.convert_arc(
        make_files_df(
            spark, [("in/x.arc", build_arc_file(version, captures, compress))]
        ),
        str(output_dir),
    )

    warcinfo, *records = read_warc_dir(spark, output_dir).collect()
    assert warcinfo.record_type == "warcinfo"
    assert [(r.record_type, r.url, r.date, r.payload) for r in records] == [
        (
            "response",
            "http://a.example/a%20b",
            "2001-02-03T04:05:06Z",
            EDGE_CASE_PAYLOAD,
        ),
        ("response", "http://a.example/é", "2001-02-03T00:00:00Z", b""),
        ("resource", "ftp://a.example/big", "1970-01-01T00:00:00Z", captures[2][2]),
    ]
    headers = records[0].warc_headers
    assert (
        headers["warc-payload-digest"]
        == f"sha256:{hashlib.sha256(EDGE_CASE_PAYLOAD).hexdigest()}"
    )
    assert (
        headers["warc-block-digest"]
        == f"sha256:{hashlib.sha256(HTTP_HEADER + EDGE_CASE_PAYLOAD).hexdigest()}"
    )
    assert headers["warc-warcinfo-id"] == warcinfo.record_id
    assert headers["warc-ip-address"] == "192.0.2.1"
    assert records[0].http_headers == {"server": "test"}
    assert records[2].warc_headers["content-type"] == "text/html; charset=x"
    assert len({r.record_id for r in [warcinfo, *records]}) == 4


def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, as_on_a_cluster
):
    def make_captures(year):
        return [
            (f"http://{year}/{n}", f"{year}0101", HTTP_HEADER + b"p" * n)
            for n in (99, 100)
        ]

    files = [
        ("x.arc", build_arc_file(1 + year % 2, make_captures(year)))
        for year in (2003, 2001, 2002, 2002)
    ]

    for _ in range(2):
        warc.convert_arc(make_files_df(spark, files), str(tmp_path))

    records = (
        read_warc_dir(spark, tmp_path).filter("record_type != 'warcinfo'").collect()
    )
    url_by_id = {record.record_id: record.url for record in records}
    actual = [
        (r.url, r.record_type, url_by_id.get(r.refers_to), len(r.payload))
        for r in records
    ]
    assert sorted(actual) == [
        ("http://2001/100", "response", None, 100),
        ("http://2001/99", "response", None, 99),
        ("http://2002/100", "revisit", "http://2001/100", 0),
        ("http://2002/99", "response", None, 99),
        ("http://2003/100", "revisit", "http://2001/100", 0),
        ("http://2003/99", "response", None, 99),
    ]


def test_counts_corrupt_records_and_writes_recoverable_ones(spark, tmp_path):
    captures = [
        (f"http://a.example/{n}", "20010101", HTTP_HEADER + b"page") for n in range(2)
    ]
    files = [
        (
            "noise.arc",
            build_arc_file(1, captures)
            + b"not\na header\n"
            + build_arc_file(2, captures),
        ),
        ("short.arc", build_arc_file(1, captures)[:-3]),
        ("cut.arc.gz", build_arc_file(1, captures, gzip.compress)[:-40]),
        (None, None),
    ]

    report_df = warc.convert_arc(make_files_df(spark, files), str(tmp_path))

    assert set(collect_multiset(report_df, "path", "n_records", "n_damaged")) == {
        ("noise.arc", 6, 1),
        ("short.arc", 3, 1),
        ("cut.arc.gz", 2, 1),
        (None, 0, 0),
    }
    is_truncated = col("warc_headers")["warc-truncated"].isNotNull()
    assert collect_multiset(
        read_warc_dir(spark, tmp_path).filter(is_truncated), "payload"
    ) == {(b"pa",): 1}


def test_truncated_warc_record_is_flagged_as_damaged(spark):
    record = b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n"

    records_df = warc.read_warc(
        make_files_df(spark, [("x.warc", record + record[:-6]), ("y.warc", None)])
    )

    assert [row.record_type for row in records_df.collect()] == [
        "metadata",
        warc.DAMAGED,
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        warc.convert_arc(make_files_df(spark, []), str(tmp_path / "out")).collect()
        == []
    )
    assert read_warc_dir(spark, tmp_path / "out").collect() == []
