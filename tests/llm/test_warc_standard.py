"""Archives with plain gzip members, as other writers make them."""

import gzip

import pyarrow.fs

from closeline.llm.warc import _place, read_archives


def record(kind, number, content_type, block):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{number}>", f"Content-Type: {content_type}", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_plain_members_and_other_records(spark, scratch):
    # made-up records; the long one spans several reads
    page = b"".join(b"%d " % (i * i) for i in range(60_000))
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    parts = [
        record("warcinfo", 1, "application/warc-fields", b"software: made up\r\n"),
        record("response", 2, "application/http; msgtype=response", http + page),
        record("resource", 3, "text/plain", b"as it is"),
        record("response", 4, "application/http; msgtype=response", http),
    ]
    with open(f"{scratch}/other.warc.gz", "wb") as file:
        file.write(b"".join(parts))
    rows = {r.record_id: (r.record_type, r.payload and bytes(r.payload)) for r in read_archives(spark, scratch).collect()}
    assert rows == {
        "<urn:1>": ("warcinfo", b"software: made up\r\n"),
        "<urn:2>": ("response", page),
        "<urn:3>": ("resource", b"as it is"),
        "<urn:4>": ("response", b""),
    }
    wanted = read_archives(spark, scratch).where("record_type = 'resource'")
    assert [bytes(r.payload) for r in wanted.collect()] == [b"as it is"]
    assert read_archives(spark, scratch, payload=False).where("payload is null").count() == 4


def test_names_of_stores(monkeypatch):
    asked = []
    monkeypatch.setattr("closeline.llm.warc.fs", type("Fs", (), {"FileSystem": type("F", (), {"from_uri": asked.append}), "LocalFileSystem": pyarrow.fs.LocalFileSystem}))
    for path in ("s3a://bucket/a", "s3://bucket/a", "hdfs://host/a", "file:/a"):
        _place(path)
    assert asked == ["s3://bucket/a", "s3://bucket/a", "hdfs://host/a", "file:/a"]
    assert _place("/a:b")[1] == "/a:b"
