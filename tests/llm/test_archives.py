"""WARC archives in the forms that other programs write; all records are made up for the test."""

from __future__ import annotations

import gzip

import pytest

from hammerprice.llm import warc

PAGE = b"<p>\r\n\r\nH\xc3\xa4llo</p>" * 5000


def record(kind, number, block, content_type="application/http; msgtype=response", more=b""):
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
            f"Content-Type: {content_type}\r\n").encode() + more + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


RECORDS = [
    record("warcinfo", 0, b"software: none\r\n", "application/warc-fields"),
    record("request", 1, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", "application/http; msgtype=request"),
    # A response without a length, with repeated, continued and empty headers, and one name in other letters.
    record("response", 2, b"HTTP/1.1 200 OK\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\nX-Empty:\r\nX-Long: a\r\n b\r\n\r\n" + PAGE,
           more=b"warc-target-uri:http://a.example/\r\nWARC-Payload-Digest: sha256:00\r\n"),
    record("response", 3, b"HTTP/1.1 204 No Content\r\n"),
    record("revisit", 4, b"HTTP/1.1 200 OK\r\nContent-Length: 77\r\n\r\n", more=b"WARC-Refers-To: <urn:x:2>\r\n"),
    record("resource", 5, b"", "text/plain"),
]
FORMS = {
    "plain.warc": b"".join(RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.mark.parametrize("name", FORMS)
def test_reads_archives_of_other_programs(spark, tmp_path, name):
    (tmp_path / name).write_bytes(FORMS[name])
    (tmp_path / "notes.txt").write_text("no archive")
    for path in (tmp_path, tmp_path / name):
        rows = {r.record_id: r for r in warc.read_archive(spark, str(path)).collect()}
        assert [(r.record_type, r.payload_bytes) for _, r in sorted(rows.items())] == [
            ("warcinfo", 16), ("request", 0), ("response", len(PAGE)), ("response", 0), ("revisit", 77), ("resource", 0)]
        page = rows["<urn:x:2>"]
        assert (page.payload, page.target_uri, page.date) == (PAGE, "http://a.example/", "2024-05-06T07:08:09Z")
        assert rows["<urn:x:4>"].refers_to == "<urn:x:2>" and rows["<urn:x:4>"].payload is None
    few = warc.read_archive(spark, str(tmp_path), "record_id string, record_type string, payload binary").where("record_type = 'resource'")
    assert [(r.record_id, r.payload) for r in few.collect()] == [("<urn:x:5>", b"")]


class Counted:
    """A file that counts the bytes read from it."""

    def __init__(self, content):
        self.content, self.at, self.total = content, 0, 0

    def size(self):
        return len(self.content)

    def seek(self, at):
        self.at = at

    def read(self, n):
        part = self.content[self.at:self.at + n]
        self.at, self.total = self.at + len(part), self.total + len(part)
        return part


def test_payloads_of_dropped_records_are_not_read():
    large = record("response", 7, b"HTTP/1.1 200 OK\r\n\r\n" + bytes(10_000_000))
    reader = warc.WarcReader("", ["record_id", "payload"])
    assert not list(reader.pushFilters([warc.EqualTo(("record_type",), "resource")]))
    file = Counted(large * 3 + RECORDS[5])
    assert [r["record_id"] for r in reader._records(file)] == ["<urn:x:5>"]
    assert file.total < 500_000


@pytest.mark.parametrize("cut", [40, 400])
def test_cut_archives_are_an_error(cut):
    reader = warc.WarcReader("", ["record_id", "payload"])
    with pytest.raises(ValueError):
        list(reader._records(Counted(RECORDS[2][:cut])))
