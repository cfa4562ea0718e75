"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record;
``df.write.format("warc").mode("append").save(folder)`` writes records. Every
record is a gzip member of its own whose header tells its compressed length,
so a reader looks at the record's headers first and leaves the rest of an
unwanted record where it is. Predicates on record_type, record_id,
payload_digest and refers_to are pushed down to that point, and with
``option("payload", "false")`` no payload is decoded at all. Archives of other
writers are read too, but where a header tells no length, records that are not
wanted have to be unpacked to find the next one.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
    "refers_to string, payload binary"
)

#: Columns and the headers that hold them. Payload-Length is an extension: a revisit has no payload to measure.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "Payload-Length",
    "refers_to": "WARC-Refers-To",
}
PUSHED = {"record_id", "record_type", "payload_digest", "refers_to"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"

#: Bytes of records that a task holds before it passes them on.
BATCH_BYTES = 8 << 20

#: A gzip header with a field of the record's compressed and plain lengths, as the WARC standard's annex describes.
GZIP = struct.Struct("<4sIBBH2sHII")
MAGIC, LENGTHS = b"\x1f\x8b\x08\x04", b"sl"


def _member(data: bytes) -> bytes:
    """One gzip member whose header tells how far the next one is."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    head = GZIP.pack(MAGIC, 0, 0, 255, 12, LENGTHS, 8, GZIP.size + len(body) + 8, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def _clean(value: object) -> str:
    """A header value: line ends would start a new header."""
    return str(value).replace("\r", "%0D").replace("\n", "%0A")


def _record(row: dict) -> bytes:
    """A record with its headers, and for a response the payload in a minimal HTTP message."""
    payload = row["payload"] if row["record_type"] != "revisit" else None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Date: {DATE}", "Content-Type: application/http;msgtype=response"]
    lines += [f"{header}: {_clean(row[name])}" for name, header in HEADERS.items() if row[name] is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in data.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path there; Spark's names of S3 are known here as s3."""
    scheme, colon, rest = path.partition(":")
    if colon and (scheme == "file" or rest.startswith("//")):
        return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)
    return fs.LocalFileSystem(), path


class Member:
    """The gzip member at a file's position, unpacked only as far as it is read."""

    def __init__(self, file: pa.NativeFile) -> None:
        head = file.read(GZIP.size)
        self.file, self.exists, self.left = file, bool(head), None
        if len(head) == GZIP.size and head.startswith(MAGIC) and GZIP.unpack(head)[5] == LENGTHS:
            self.left = GZIP.unpack(head)[7] - GZIP.size
        else:
            file.seek(-len(head), 1)
        self.unpacker = zlib.decompressobj(31 if self.left is None else -15)

    def read(self, most: int) -> bytes:
        """The next bytes, from ``most`` packed ones or more; nothing at the end."""
        while not self.unpacker.eof and (data := self.file.read(most if self.left is None else min(self.left, most))):
            self.left = None if self.left is None else self.left - len(data)
            if plain := self.unpacker.decompress(data):
                return plain
        return b""

    def leave(self) -> None:
        """Moves the file to the next member. If its header does not tell the length, the rest is unpacked for that."""
        if self.left is None:
            while self.read(1 << 16):
                pass
            self.file.seek(-len(self.unpacker.unused_data), 1)
        else:
            self.file.seek(self.left, 1)


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.folder = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over comparisons of a header with fixed values; Spark applies the others."""
        for given in filters:
            name = given.attribute[0] if isinstance(given, EqualTo | In) else None
            if name not in PUSHED:
                yield given
                continue
            values = {given.value} if isinstance(given, EqualTo) else set(given.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[WarcFile]:
        """One partition per archive; files still being written are left out."""
        system, folder = _place(self.folder)
        found = system.get_file_info(fs.FileSelector(folder))
        return [WarcFile(f.path) for f in sorted(found, key=lambda f: f.path) if f.path.endswith(".warc.gz")]

    def _rows(self, file: pa.NativeFile) -> Iterator[tuple]:
        while (member := Member(file)).exists:
            plain = b""
            while (end := plain.find(b"\r\n\r\n")) < 0 and (data := member.read(4096)):
                plain += data
            headers = _headers(plain[:end])
            values = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
            if any(values[name] not in wanted for name, wanted in self.wanted.items()):
                member.leave()
                continue
            payload = None
            if self.payload and values["record_type"] != "revisit":
                plain = b"".join([plain, *iter(lambda: member.read(1 << 20), b"")])
                payload = plain[end + 4 : end + 4 + int(headers["content-length"])]
                if headers.get("content-type", "").startswith("application/http"):
                    payload = payload[payload.index(b"\r\n\r\n") + 4 :]
            member.leave()
            values["payload_bytes"] = int(values["payload_bytes"]) if values["payload_bytes"] else None
            yield *values.values(), payload

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64() if name == "payload_bytes" else pa.string() for name in HEADERS] + [pa.binary()]
        rows: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=[*HEADERS, "payload"])

        with _place(self.folder)[0].open_input_file(partition.path) as file:
            for row in self._rows(file):
                rows.append(row)
                size += len(row[-1] or b"") + 200
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a name of its own; the job's end makes the archives visible."""

    def __init__(self, options: dict) -> None:
        self.folder = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _place(self.folder)
        system.create_dir(folder, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{folder}/{name}.part", compression=None) as file:
            for batch in iterator:
                for start in range(batch.num_rows):
                    file.write(_member(_record(batch.slice(start, 1).to_pylist()[0])))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _place(self.folder)
        for message in messages:
            if message:
                system.move(f"{folder}/{message.name}.part", f"{folder}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _place(self.folder)
        for message in messages:
            if message:
                system.delete_file(f"{folder}/{message.name}.part")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session and lets it take part in filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def write_archives(records: DataFrame, folder: str) -> None:
    """Adds the records, which have the columns of SCHEMA, to the archives in ``folder``."""
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(folder)
