"""Web archives (WARC 1.1): one gzip member per record, read as a stream.

Tasks write and read archive files themselves, through the file system that the path names
(local, HDFS or an object store), so neither a file nor a record has to fit in memory.
"""

from __future__ import annotations

import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from hashlib import sha1
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.group_values import join_group_values
from courtside.session import ensure_checkpoint_dir, new_work_folder

#: So many bytes are read, decompressed and hashed at once.
PIECE = 1 << 20
#: Records are handed to Spark once their payloads reach this size together.
BATCH_BYTES = 1 << 24
#: A header may not be longer.
MOST_HEADER = 1 << 20
#: Record ids are written as URIs that begin like this.
ID_PREFIX = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "file string, record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, payload binary, error string"
_COLUMNS = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
_ARROW = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in _COLUMNS])


class DamagedArchive(ValueError):
    """The archive ends too early, or a record is not what its header says."""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _digest(payload_hash) -> str:
    return b32encode(payload_hash.digest()).decode()


def _member(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response with its payload, or a revisit without."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{quote(record_id, safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{_digest(sha1(payload))}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{ID_PREFIX}{quote(refers_to, safe='')}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packer = zlib.compressobj(wbits=31)
    return b"".join(map(packer.compress, (b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"))) + packer.flush()


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        # Every attempt of a task has its own file; the table of finished files names only that of the attempt that counts.
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        count = 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for i in range(len(batch)):  # one payload at a time
                    record_id, url, payload, refers_to = (column[i].as_py() for column in batch.columns)
                    out.write(_member(record_id, url, payload, refers_to, date))
                    count += 1
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], ["file", "records"])

    return run


def write_warc(records: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write ``records(id, url, payload)`` to archives in the new ``folder``; returns the finished ``file`` names with their ``records``.

    Of records with equal payloads of at least ``least_revisit`` bytes, the one with the greatest ``id`` is a
    response and the others are revisits that refer to it; shorter payloads are always written out.
    A null payload is empty, a null url is written as ``about:blank``, and characters that a URI cannot hold are
    percent-encoded. Rows that repeat an ``id`` and its payload are alike. Each task writes one
    archive. A lost task leaves a file that the result does not name, so read the
    named files rather than the folder.
    """
    spark = records.sparkSession
    ensure_checkpoint_dir(spark)
    rows = records.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    own = F.when(F.length("payload") >= least_revisit, F.sha2("payload", 256))
    rows = rows.withColumn("same", own)
    groups = rows.where("same IS NOT NULL").groupBy("same").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").checkpoint()
    rows = join_group_values(rows, groups, "same", size="n", spread_by="id", how="left")
    refers_to = F.when(F.col("response") != F.col("id"), F.col("response").cast("string"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    packed = rows.select(F.col("id").cast("string"), "url", "payload", refers_to.alias("refers_to"))
    return packed.mapInArrow(_write(folder, date), "file string, records long").checkpoint()


class _Unpacked:
    """The contents of all gzip members of a file, one after the other."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self.stream, self.packed, self.ready = stream, b"", b""
        self.unpacker = None

    def more(self) -> bool:
        """Unpack a piece more; False at the end of the file."""
        while True:
            self.packed = self.packed or self.stream.read(PIECE)
            if not self.packed:
                if self.unpacker is not None:
                    raise DamagedArchive("the file ends within a record")
                return False
            self.unpacker = self.unpacker or zlib.decompressobj(wbits=31)
            out = self.unpacker.decompress(self.packed, PIECE)
            self.packed = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            if self.unpacker.eof:
                self.unpacker = None
            if out:
                self.ready += out
                return True

    def header(self) -> bytes | None:
        """All up to the next empty line; None at the end of the file."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if len(self.ready) > MOST_HEADER:
                raise DamagedArchive("a header is too long")
            if not self.more():
                if self.ready.strip():
                    raise DamagedArchive("the file ends within a header")
                return None
        head, self.ready = self.ready[:end], self.ready[end + 4 :]
        return head

    def block(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces."""
        while size:
            if not self.ready and not self.more():
                raise DamagedArchive("a record is shorter than its header says")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-cased name; the first line, which has none, is left out."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


@dataclass
class _Payload:
    """What follows the HTTP header of a block, or the whole block if it has none."""

    is_http: bool
    keep: bool
    http: bytes = b""
    size: int = 0
    pieces: list[bytes] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.hash, self.begun = sha1(), not self.is_http

    def add(self, piece: bytes) -> None:
        if not self.begun:
            self.http += piece
            end = self.http.find(b"\r\n\r\n")
            if end < 0:
                if len(self.http) > MOST_HEADER:
                    raise DamagedArchive("an HTTP header is too long")
                return
            self.begun, piece, self.http = True, self.http[end + 4 :], self.http[:end]
        self.hash.update(piece)
        self.size += len(piece)
        if self.keep:
            self.pieces.append(piece)


def _id(uri: str | None) -> str | None:
    return None if uri is None else unquote(uri.strip("<>").removeprefix(ID_PREFIX))


def _records(file: str, keep: bool) -> Iterator[dict[str, object]]:
    """Every record of an archive; the last one says why if the rest cannot be read."""
    try:
        system, path = _open(file)
        with system.open_input_stream(path, compression=None) as stream:
            data = _Unpacked(stream)
            while (head := data.header()) is not None:
                if not head.lstrip().startswith(b"WARC/"):
                    raise DamagedArchive("a record does not begin with its version")
                said = _fields(head.lstrip())
                revisit = said.get("warc-type") == "revisit"
                payload = _Payload(said.get("content-type", "").startswith("application/http"), keep and not revisit)
                for piece in data.block(int(said.get("content-length", "no length"))):
                    payload.add(piece)
                if b"".join(data.block(4)) != b"\r\n\r\n":
                    raise DamagedArchive("a record is longer than its header says")
                digest = said.get("warc-payload-digest", "").removeprefix("sha1:") or None
                size, error = payload.size, None
                if revisit:
                    length = _fields(payload.http).get("content-length", "")
                    size = int(length) if length.isdecimal() else None
                else:
                    found = _digest(payload.hash)
                    error = None if digest in (None, found) else f"the payload's digest should be {digest}"
                    digest = found
                yield {
                    "file": file, "record_id": _id(said.get("warc-record-id")), "record_type": said.get("warc-type"), "url": said.get("warc-target-uri"),
                    "refers_to": _id(said.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest,
                    "payload": b"".join(payload.pieces) if payload.keep else None, "error": error,
                }
    except (DamagedArchive, zlib.error, OSError, ValueError) as e:
        yield {"file": file, "error": f"{type(e).__name__}: {e}"}


def _read(keep: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.column(0).to_pylist()):
            rows, size = [], 0
            for record in _records(file, keep):
                rows.append(record)
                size += 1000 + len(record.get("payload") or b"")
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ARROW)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    return run


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in the ``file`` column, one task per archive.

    Payloads are checked against the digests in their headers as they stream by; with ``payloads`` false they are not kept,
    and a record may be larger than memory. A revisit has the digest and length of the payload
    it stands for, and the id of the record that holds it in ``refers_to``. ``error`` says what is wrong with a record; an archive that
    is missing or damaged gives the records before the damage and a row with only ``file`` and ``error``.
    """
    names = files.select("file")
    return names.repartition(max(1, names.count())).mapInArrow(_read(payloads), RECORD_SCHEMA)


def archived_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all pages to archives and read them back: what each record holds or refers to."""
    pages = spark.read.parquet(f"{raw_dir}/pages.parquet")
    payload = pages.select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    found = read_warc(write_warc(payload, new_work_folder(spark, "archives")), payloads=False)
    page = lambda name: F.col(name).cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "url", "error")
