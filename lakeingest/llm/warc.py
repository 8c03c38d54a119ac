"""Web archives (WARC) as a Spark data source.

Every record is written as a gzip member of its own whose header notes how long
the member is.  A reader takes the record's headers first, and if the record is
not wanted, or its payload is not, it jumps to the next member without inflating
the rest.  Members without the note may hold several records and are inflated
to find them.  Files that are not compressed are read too.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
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
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
FILE_BYTES = 128 << 20
READ_BYTES = 1 << 16
BATCH_BYTES = 8 << 20
_LENGTH_NOTE = b"sl"  # gzip extra field: length of the member and of the record
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(record) + packer.flush()
    size = 10 + 2 + 12 + len(body) + 8
    note = _LENGTH_NOTE + struct.pack("<HII", 8, size, len(record) & 0xFFFFFFFF)
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(note))
    return head + note + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def format_record(row: dict, date: str) -> bytes:
    """A WARC record holding an HTTP response, or for revisits its header alone."""
    payload = row["payload"] or b""
    size = len(payload) if row["payload_bytes"] is None else row["payload_bytes"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            # Control characters would end the header line.
            lines.append(f"{header}: {quote(row[column], safe=''.join(map(chr, range(33, 127))) + ' ')}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    lines += [f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceArrowWriter):
    """Tasks write under a hidden folder; only files of committed tasks are moved to the archive's folder."""

    def __init__(self, path: str) -> None:
        self.path, self.staging = path.rstrip("/"), f"{path.rstrip('/')}/_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        system, folder = _file_system(self.staging)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        system.create_dir(folder, recursive=True)
        files, out, written = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out, written = system.open_output_stream(f"{folder}/{files[-1]}", compression=None), 0
                written += out.write(_member(format_record(batch.slice(i, 1).to_pylist()[0], date))) or 0
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages: list[_Written | None]) -> None:
        system, staging = _file_system(self.staging)
        folder = _file_system(self.path)[1]
        system.create_dir(folder, recursive=True)
        for message in messages:
            for name in message.files if message else []:
                system.move(f"{staging}/{name}", f"{folder}/{name}")
        self.abort(messages)

    def abort(self, messages: list[_Written | None]) -> None:
        system, staging = _file_system(self.staging)
        if system.get_file_info(staging).type == fs.FileType.Directory:
            system.delete_dir(staging)


@dataclass
class _Files(InputPartition):
    paths: list[str]


class _Inflating:
    """Reads the gzip members of a file one after another, each only as far as asked."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file, self.rest = file, b""

    def _take(self, size: int) -> bytes:
        while len(self.rest) < size and (more := self.file.read(READ_BYTES)):
            self.rest += more
        taken, self.rest = self.rest[:size], self.rest[size:]
        return taken

    def open(self) -> bool:
        """Go to the next member; false at the end of the file."""
        self.begin = self.file.tell() - len(self.rest)
        head = self._take(10)
        if not head:
            return False
        if len(head) < 10 or head[:3] != b"\x1f\x8b\x08":
            raise ValueError(f"no gzip member at byte {self.begin}")
        flags, self.size = head[3], None
        if flags & 4:
            extra = self._take(struct.unpack("<H", self._take(2))[0])
            while len(extra) >= 4:
                length = struct.unpack("<H", extra[2:4])[0]
                if extra[:2] == _LENGTH_NOTE:
                    self.size = struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + length :]
        for flag in (8, 16):  # a file name and a comment end with a zero byte
            while flags & flag and self._take(1) not in (b"\0", b""):
                pass
        if flags & 2:
            self._take(2)
        self.inflater, self.text = zlib.decompressobj(-zlib.MAX_WBITS), b""
        return True

    def _more(self) -> bool:
        if self.inflater.eof:
            return False
        data = self._take(READ_BYTES)
        if not data:
            raise ValueError(f"the gzip member at byte {self.begin} is cut off")
        self.text += self.inflater.decompress(data)
        if self.inflater.eof:
            self.rest = self.inflater.unused_data + self.rest
            self._take(8)
        return True

    def until(self, mark: bytes) -> bytes:
        """The text up to ``mark``, which is dropped."""
        while mark not in self.text:
            if not self._more():
                raise ValueError(f"the record at byte {self.begin} has no end of headers")
        found, self.text = self.text.split(mark, 1)
        return found

    def exactly(self, size: int) -> bytes:
        parts, have = [], 0
        while have < size:
            if not self.text and not self._more():
                raise ValueError(f"the record at byte {self.begin} is cut off")
            parts.append(self.text[: size - have])
            have += len(parts[-1])
            self.text = self.text[len(parts[-1]) :]
        return b"".join(parts)

    def drop(self, size: int) -> None:
        """Pass over the next ``size`` bytes of text."""
        while size > 0:
            if not self.text and not self._more():
                raise ValueError(f"the record at byte {self.begin} is cut off")
            dropped = min(size, len(self.text))
            self.text, size = self.text[dropped:], size - dropped

    def another(self) -> bool:
        """Go on behind the current record; false if the member has no more records.

        A member whose length is noted has one record and is left unread.
        """
        if self.size is not None:
            if not self.inflater.eof:
                self.file.seek(self.begin + self.size)
                self.rest = b""
            return False
        while not (text := self.text.lstrip(b"\r\n")):
            if not self._more():
                return False
        self.text = text
        return True


class _Plain(_Inflating):
    """Reads a file that is not compressed as if it were one member."""

    def open(self) -> bool:
        self.begin, self.size, self.text = 0, None, b""
        return self.file.tell() == 0 and self._more()

    def _more(self) -> bool:
        data = self._take(READ_BYTES)
        self.text += data
        return bool(data)


def _fields(lines: list[str]) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


class _Reader(DataSourceReader):
    """Plans partitions of whole files and drops records by their headers."""

    def __init__(self, path: str, payloads: bool, split_bytes: int) -> None:
        self.path, self.payloads, self.split_bytes = path, payloads, split_bytes
        self.wanted: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            column = getattr(condition, "attribute", ("",))[0]
            if column in HEADERS and isinstance(condition, (EqualTo, In)):
                values = (condition.value,) if isinstance(condition, EqualTo) else condition.value
                self.wanted.append((column, tuple(v for v in values if v is not None)))  # null equals nothing
            else:
                yield condition

    def partitions(self) -> list[_Files]:
        system, root = _file_system(self.path)
        info = system.get_file_info(root)
        found = [info] if info.type == fs.FileType.File else system.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted(
            (f.path, f.size)
            for f in found
            if f.type == fs.FileType.File and f.path.endswith((".warc", ".warc.gz")) and "/_" not in f.path[len(root) :]
        )
        groups, size = [[]], 0
        for path, length in files:
            if groups[-1] and size + length > self.split_bytes:
                groups.append([])
                size = 0
            groups[-1].append(path)
            size += length
        return [_Files(paths) for paths in groups]

    def _record(self, source: _Inflating) -> dict | None:
        """The next record, or None if its headers say that it is not wanted."""
        fields = _fields(source.until(b"\r\n\r\n").decode("utf-8", "replace").split("\r\n")[1:])
        row = {column: fields.get(header.lower()) for column, header in HEADERS.items()}
        left = int(fields.get("content-length", 0))
        wanted = all(row[column] in values for column, values in self.wanted)
        if wanted:
            row |= {"payload_bytes": left, "payload": None}
            if fields.get("content-type", "").startswith("application/http"):
                http = source.until(b"\r\n\r\n")
                stated = _fields(http.decode("latin-1").split("\r\n")[1:]).get("content-length")
                left -= len(http) + 4
                row["payload_bytes"] = left if stated is None else int(stated)
            if self.payloads and row["record_type"] != "revisit":
                row["payload"], left = source.exactly(left), 0
        if source.size is None:
            source.drop(left)
        return row if wanted else None

    def _records(self, source: _Inflating) -> Iterator[dict]:
        while source.open():
            while True:
                if (row := self._record(source)) is not None:
                    yield row
                if not source.another():
                    break

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        names = [*HEADERS, "payload_bytes", "payload"]
        kinds = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds)))
        system = _file_system(self.path)[0]
        rows, held = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                for row in self._records(_Inflating(file) if path.endswith(".gz") else _Plain(file)):
                    rows.append(row)
                    held += len(row["payload"] or b"") + 500
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` and ``df.write.format("warc")`` over a folder of ``.warc`` and ``.warc.gz`` files.

    Options: ``payloads`` (false leaves every payload undecoded and null) and
    ``splitBytes`` (how many bytes of files make a partition).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        payloads = json.loads(self.options.get("payloads", "true").lower())
        return _Reader(self.options["path"], payloads, int(self.options.get("splitBytes", FILE_BYTES)))

    def writer(self, schema, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("archives are only added to; choose a new folder instead")
        return _Writer(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let its filters reach the reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_records(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """The records of one type; the payloads of others are not decoded.

    Spark keeps one set of pushed filters for a loaded table, so a query that
    filters an archive in several ways loads it anew for each, as this does.
    """
    return spark.read.format("warc").load(path).where(F.col("record_type") == record_type)


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 100) -> DataFrame:
    """Pages as WARC records: a response each, or a revisit where an earlier page has the same payload.

    Among pages whose payloads of at least ``least`` bytes are equal, that with
    the smallest id is the response and the others refer to it.  A null page has
    an empty payload.  Record ids are ``<urn:page:ID>``; rows without an id are
    responses without a record id.  Rows that share an id never refer to each
    other: each is a response unless a smaller id has its payload.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    marked = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"))
    marked = marked.withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    large = marked.where((F.col("payload_bytes") >= least) & F.col("id").isNotNull()).select("id", "digest")
    first = large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Only ids and digests meet by digest, where one payload may have very many pages.
    later = large.join(first, "digest").where("id > first").select("id", "digest", "first").distinct()

    def urn(column: str) -> F.Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    revisit = F.col("first").isNotNull()
    return marked.join(later, ["id", "digest"], "left").select(
        urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        urn("first").alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
