"""Write pages to WARC archives and read WARC archives as a Spark data source.

``spark.read.format("warc").load(path)`` reads one archive or all below a folder:
``.warc`` and ``.warc.gz`` files of version 1.0 or 1.1, whoever wrote them.
Filters on the record type and on named headers are pushed into the reader, which
parses a record's headers first and goes past the block of records that fail
them.  With option ``payload`` set to ``false`` no payload is kept at all.

Archives written here are ``.warc.gz`` files with a gzip member for each record,
whose size stands in the member's header (extra field ``sl``), so unwanted blocks
are jumped over without decoding.  An index beside the archive says where a
reader may start, so a large file is read by several tasks.  Other archives are
read by one task each: a plain one jumps over unwanted blocks, a packed one has
to unpack them.

Each writing task makes one file under a temporary name, and only the files of
successful tasks are moved to their final names, so lost executors and retried
tasks leave no partial or doubled archives.

Payloads that occur more than once are stored once: later records are revisits,
which name the record that holds the payload.  Payloads shorter than
``MIN_REVISIT`` bytes are always stored.

The payload of an HTTP record is what follows the HTTP headers, as transferred.
Responses are written as HTTP messages that state only their length.  Record ids
are shown without angle brackets, and SHA-256 digests without their label; other
digests keep theirs.

Defined results: a null payload is empty; a null url or id leaves its header
out; a record without a date gets the time of writing; the payload size of a
revisit is null unless its archive states it; equal rows are written as often as
they occur; an empty table gives a folder without records; a file that ends
inside a record is an error.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from otifkit.llm.tables import corpus_table
from otifkit.session import new_work_dir

MIN_REVISIT = 100
VERSION = b"WARC/1.1\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = "record_type string, record_id string, record_date string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
#: WARC headers by column; the record id holds the page id after this prefix.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "record_date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "X-Payload-Length",
    "refers_to": "WARC-Refers-To",
}
SPLIT_BYTES = 64 << 20
COMPRESSION = 4
#: How much of a record is decoded at a time while its headers are sought.
HEADER_BYTES = 512
READ_BYTES = 1 << 18
#: Gzip member header with one extra field: the sizes of the member and of the record.
MEMBER = struct.Struct("<4sIBBH2sHII")


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds a path or URI, and the path within it."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def record_bytes(row: dict) -> bytes:
    """One archive record as a gzip member: headers, a blank line, the block, and two line ends."""
    payload, fields = bytes(row.get("payload") or b""), {HEADERS[c]: str(v) for c, v in row.items() if c in HEADERS and v is not None}
    fields.setdefault("WARC-Date", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    for name in ("WARC-Record-ID", "WARC-Refers-To"):
        if name in fields:
            fields[name] = f"<{fields[name]}>"
    if re.fullmatch("[0-9a-f]{64}", fields.get("WARC-Payload-Digest", "")):
        fields["WARC-Payload-Digest"] = f"sha256:{fields['WARC-Payload-Digest']}"
    if row["record_type"] == "revisit":
        payload, fields["WARC-Profile"] = b"", REVISIT_PROFILE
    elif row["record_type"] == "response":
        fields["Content-Type"] = "application/http; msgtype=response"
        payload = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
    fields["Content-Length"] = str(len(payload))
    lines = [f"{name}: {value}\r\n".encode() for name, value in ((n, v.replace("\r", "%0D").replace("\n", "%0A")) for n, v in fields.items())]
    record = b"".join([VERSION, *lines, b"\r\n", payload, b"\r\n\r\n"])
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(record) + packer.flush()
    head = MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, MEMBER.size + len(packed) + 8, len(record) & 0xFFFFFFFF)
    return head + packed + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def parse_headers(head: bytes) -> dict[str, str]:
    """Header values by lower-case name; a line that starts with white space goes on from the one before."""
    version, _, rest = head.decode("utf-8", "replace").partition("\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    pairs = (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", rest).splitlines())
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def header_columns(headers: dict[str, str]) -> dict[str, str | None]:
    row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
    for column in ("record_id", "refers_to", "target_uri"):
        row[column] = row[column] and re.sub("^<(.*)>$", r"\1", row[column])
    row["payload_digest"] = row["payload_digest"] and re.sub("^sha256:(?=[0-9a-f]{64}$)", "", row["payload_digest"])
    return row


class Block:
    """The ``size`` bytes after a record's headers, decoded as far as they are asked for.

    ``begun`` holds bytes that were decoded along with the headers; ``more(n)``
    gives some of the next ones, about ``n``, and none at the end.
    """

    def __init__(self, begun: bytes, size: int, more: Callable[[int], bytes]):
        self.begun, self.size, self.more = begun, size, more

    def pass_http_headers(self) -> None:
        while (end := self.begun.find(b"\r\n\r\n")) < 0:
            if len(self.begun) >= self.size or not (block := self.more(HEADER_BYTES)):
                return
            self.begun += block
        if end + 4 <= self.size:
            self.begun, self.size = self.begun[end + 4 :], self.size - end - 4

    def read(self) -> bytes:
        parts, held = [self.begun], len(self.begun)
        while held < self.size:
            if not (block := self.more(self.size - held)):
                raise ValueError("an archive ends inside a record")
            parts.append(block)
            held += len(block)
        return b"".join(parts)[: self.size]


def indexed_records(file: io.BufferedReader, at: int, end: int) -> Iterator[tuple[dict[str, str], Block]]:
    """Records between two places of an archive whose gzip members state their size."""
    while at < end:
        size = MEMBER.unpack(file.read(MEMBER.size))[7]
        left, unpack, head = size - MEMBER.size, zlib.decompressobj(-zlib.MAX_WBITS), b""

        def more(n: int) -> bytes:
            nonlocal left
            decoded = b""
            while left and not decoded:
                block = file.read(min(left, max(n, HEADER_BYTES)))
                if not block:
                    raise ValueError("an archive ends inside a record")
                left -= len(block)
                decoded = unpack.decompress(block)
            return decoded

        while (blank := head.find(b"\r\n\r\n")) < 0:
            if not (block := more(HEADER_BYTES)):
                raise ValueError("a record has no end of headers")
            head += block
        headers = parse_headers(head[:blank])
        yield headers, Block(head[blank + 4 :], int(headers["content-length"]), more)
        file.seek(left, io.SEEK_CUR)
        at += size


def streamed_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], Block]]:
    """Records of any archive, from its unpacked bytes."""
    while line := file.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := file.readline()).strip():
            lines.append(line)
        headers = parse_headers(b"".join(lines))
        left = int(headers["content-length"])

        def more(n: int) -> bytes:
            nonlocal left
            block = file.read(min(left, n))
            left -= len(block)
            return block

        yield headers, Block(b"", left, more)
        file.seek(left, io.SEEK_CUR)


class FileRange(InputPartition):
    """Part of an archive that has an index, or a whole one (without ``end``)."""

    def __init__(self, path: str, start: int = 0, end: int | None = None):
        self.path, self.start, self.end = path, start, end


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.schema, self.folder = schema, options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep equality and IN tests on header columns; Spark applies the rest."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            column = f.attribute[0] if values is not None else None
            if column in HEADERS and column != "payload_bytes" and None not in values:
                kept = self.wanted.get(column)
                self.wanted[column] = values if kept is None else kept & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """Archives as a whole, or in ranges of about ``SPLIT_BYTES`` where an index lists places to start."""
        fs, root = open_folder(self.folder)
        found = [fs.get_file_info(root)]
        if found[0].type != pafs.FileType.File:
            found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True, recursive=True))
            hidden = re.compile("/[_.]")
            found = [info for info in found if info.type == pafs.FileType.File and not hidden.search(info.path[len(root.rstrip("/")) :])]
        names, planned = {info.path for info in found}, []
        for info in found:
            if f"{info.path}.idx" in names:
                with fs.open_input_stream(f"{info.path}.idx") as index:
                    starts = json.loads(index.read())
                planned += [FileRange(info.path, a, b) for a, b in zip(starts, [*starts[1:], info.size])]
            elif info.path.endswith((".warc", ".warc.gz")):
                planned.append(FileRange(info.path))
        return planned or [FileRange("", 0, 0)]

    def read(self, partition: FileRange) -> Iterator[tuple]:
        if partition.end == partition.start:
            return
        fs, _ = open_folder(self.folder)
        with fs.open_input_file(partition.path) as raw:
            raw.seek(partition.start)
            file = io.BufferedReader(raw, READ_BYTES)
            if partition.end is not None:
                records = indexed_records(file, partition.start, partition.end)
            else:
                records = streamed_records(gzip.GzipFile(fileobj=file) if partition.path.endswith(".gz") else file)
            for headers, block in records:
                row = header_columns(headers)
                if all(row[c] in values for c, values in self.wanted.items()):
                    if headers.get("content-type", "").startswith("application/http"):
                        block.pass_http_headers()
                    stated = row["payload_bytes"] or (None if row["record_type"] == "revisit" else block.size)
                    row["payload_bytes"] = stated if stated is None else int(stated)
                    if self.payload:
                        row["payload"] = block.read()
                    yield tuple(row.get(c) for c in self.schema.names)


class WrittenFile(WriterCommitMessage):
    def __init__(self, name: str | None):
        self.name = name


class WarcWriter(DataSourceWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows: Iterator) -> WriterCommitMessage:
        fs, root = open_folder(self.folder)
        name, starts, at = uuid.uuid4().hex, [0], 0
        fs.create_dir(f"{root}/_unfinished", recursive=True)
        with fs.open_output_stream(f"{root}/_unfinished/{name}.warc.gz", compression=None) as out:
            for row in rows:
                if at - starts[-1] >= SPLIT_BYTES:
                    starts.append(at)
                record = record_bytes(row.asDict())
                out.write(record)
                at += len(record)
        with fs.open_output_stream(f"{root}/_unfinished/{name}.warc.gz.idx") as out:
            out.write(json.dumps(starts).encode())
        return WrittenFile(name)

    def commit(self, messages: list[WriterCommitMessage]) -> None:
        fs, root = open_folder(self.folder)
        for message in messages:
            if message is not None:
                for end in (".warc.gz.idx", ".warc.gz"):
                    fs.move(f"{root}/_unfinished/{message.name}{end}", f"{root}/{message.name}{end}")

    def abort(self, messages: list[WriterCommitMessage]) -> None:
        """Unfinished files stay out of sight of readers."""


class WarcSource(DataSource):
    """The ``warc`` format: option ``path`` is a folder or an archive, ``payload`` (default true) reads payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filters pushed to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """The archive record of every page: a response, or a revisit of the smallest page id with an equal payload.

    Only payloads that occur under several page ids are joined back, and a
    much repeated one is a single row per task before the shuffle.
    """
    body = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    held = pages.select("page_id", "url", body.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    long = held.where(F.length("payload") >= MIN_REVISIT)
    first = long.groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
    shared = first.where(F.col("first_id") < F.col("last_id")).select("payload_digest", "first_id")
    record_id = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    again = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    return held.join(shared, "payload_digest", "left").select(
        F.when(again, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        record_id("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        "payload_digest",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(again, record_id("first_id")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
    )


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report each page's record.

    Size and digest of a response are computed from the payload that was read.
    """
    register_warc(spark)
    folder = new_work_dir(spark, "warc")
    page_records(corpus_table(spark, sf_dir, "pages")).write.format("warc").mode("append").save(folder)
    page = lambda c: F.regexp_extract(c, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = spark.read.format("warc").load(folder).where(F.col("record_type") == "response")
    revisits = spark.read.format("warc").option("payload", "false").load(folder).where(F.col("record_type") == "revisit")
    stored = responses.select(
        page("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        "record_type", F.lit(None).cast("long").alias("refers_to"),
    )
    return stored.select(columns).unionByName(revisits.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")))
