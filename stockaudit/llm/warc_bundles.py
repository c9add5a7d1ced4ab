"""WARC archives as seekable Zstandard bundles.

A bundle is one file of independent Zstandard frames with many records each. Two
skippable frames close it: a map from record identifiers to a frame and an
offset in it, and the seek table of the Zstandard seekable format, which gives
every frame's place. Any Zstandard tool unpacks the records; a reader that
wants a few of them unpacks only their frames.

Spark writes and reads the files, so archives can lie wherever Spark has access,
and a lost task leaves no partial file. Its text writer ends each row with a
line separator. A bundle is one row of one file, and the separator is set to the
four bytes that end a seek table.
"""

from __future__ import annotations

import struct
from collections.abc import Collection, Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records in a frame and of frames in a bundle, before and after
#: packing, from which the next one begins.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
#: Payloads below this size are stored in full each time.
MIN_REVISIT_BYTES = 100

_SKIPPABLE_MAP, _SKIPPABLE_SEEK_TABLE = 0x184D2A5D, 0x184D2A5E
_SEEK_MAGIC = 0x8F92EAB1.to_bytes(4, "little")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_record_types(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``digest``, ``record_type`` and ``refers_to``.

    Of equal payloads, the smallest ``page_id`` is the response that the
    others revisit. Only payloads that occur twice are joined back, on their
    digest; Spark splits a digest that very many pages share.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    full = full.withColumn("digest", F.sha2("html", 256))
    first = (full.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return full.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"))


def _name(page_id: int | None) -> str:
    return "urn:page:" + ("" if page_id is None else str(page_id))


def warc_record(page: dict, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header only, which states the
    length of the payload."""
    payload = page["html"].encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or _name(page["page_id"]))
    fields = {"WARC-Type": page["record_type"], "WARC-Record-ID": f"<{_name(page['page_id'])}>", "WARC-Date": date,
              "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha256:{page['digest']}",
              "Content-Type": "application/http; msgtype=response"}
    if page["record_type"] == "revisit":
        fields |= {"WARC-Refers-To": f"<{_name(page['refers_to'])}>", "WARC-Profile": _REVISIT}
    block = http if page["record_type"] == "revisit" else http + payload
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class _Bundle:
    """Frames of one bundle as they fill."""

    def __init__(self) -> None:
        self.packer, self.frames, self.table = zstandard.ZstdCompressor(), [], []
        self.size, self.open, self.open_size, self.places = 0, [], 0, []

    def add(self, name: str, record: bytes) -> None:
        self.places.append(f"{name}\t{len(self.frames)}\t{self.open_size}\t{len(record)}\n")
        self.open.append(record)
        self.open_size += len(record)
        if self.open_size >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.open:
            self._put(self.packer.compress(b"".join(self.open)), self.open_size)
            self.open, self.open_size = [], 0

    def _put(self, frame: bytes, content: int) -> None:
        self.frames.append(frame)
        self.table.append(struct.pack("<II", len(frame), content))
        self.size += len(frame)

    def finish(self) -> bytes:
        """The whole bundle without the last four bytes."""
        self._close_frame()
        places = self.packer.compress("".join(self.places).encode())
        self._put(struct.pack("<II", _SKIPPABLE_MAP, len(places)) + places, 0)
        table = b"".join(self.table) + struct.pack("<IB", len(self.table), 0)
        return b"".join(self.frames) + struct.pack("<II", _SKIPPABLE_SEEK_TABLE, len(table) + 4) + table


def write_bundles(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id``, ``url``,
    ``html``) into bundles under ``path``, a new folder.

    A null payload is empty. Repeated rows are written each time.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(bundle: _Bundle) -> pa.RecordBatch:
            content = pa.array([bundle.finish()], pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.StringArray.from_buffers(1, content.buffers()[1], content.buffers()[2])], names=["bundle"])

        bundle = _Bundle()
        for batch in batches:
            for page in (r for k in range(0, batch.num_rows, 256) for r in batch.slice(k, 256).to_pylist()):
                bundle.add(_name(page["page_id"]), warc_record(page, stamp))
                if bundle.size >= BUNDLE_BYTES:
                    yield row(bundle)
                    bundle = _Bundle()
        if bundle.places:
            yield row(bundle)

    (with_record_types(pages).mapInArrow(run, "bundle string").write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", _SEEK_MAGIC.decode("latin-1")).text(path))


def read_frames(bundle: bytes, names: Collection[str] | None = None) -> Iterator[tuple[str, int, int, bytes]]:
    """Identifier, frame, offset in the frame and content of the bundle's records.
    With ``names``, only frames that hold one of them are unpacked."""
    count, = struct.unpack_from("<I", bundle, len(bundle) - 9)
    if bundle[-4:] != _SEEK_MAGIC:
        raise ValueError("not a seekable bundle")
    starts, at = [], 0
    for packed, _ in struct.iter_unpack("<II", bundle[len(bundle) - 9 - 8 * count:len(bundle) - 9]):
        starts.append((at, at + packed))
        at += packed
    unpacker = zstandard.ZstdDecompressor()
    places = unpacker.decompress(bundle[starts[-1][0] + 8:starts[-1][1]]).decode()
    current, content = -1, b""
    for line in places.splitlines():
        name, frame, offset, size = line.split("\t")
        if names is not None and name not in names:
            continue
        if int(frame) != current:
            current = int(frame)
            content = unpacker.decompress(bundle[slice(*starts[current])])
        yield name, current, int(offset), content[int(offset):int(offset) + int(size)]


def read_bundles(spark: SparkSession, path: str, page_ids: Collection[int] | None = None) -> DataFrame:
    """The records under ``path``: ``page_id``, ``url``, ``payload`` (null for a
    revisit), ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``, and ``bundle``, ``frame`` and ``frame_offset``, where the
    record lies. ``page_ids`` names a few records to fetch.

    A response's length and digest come from its payload, a revisit's from its header.
    """
    names = None if page_ids is None else {_name(p) for p in page_ids}
    schema = ("page_id bigint, url string, payload string, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to bigint, bundle string, frame int, frame_offset bigint")
    columns = [part.split()[0] for part in schema.split(", ")]

    def number(name: str | None) -> int | None:
        digits = (name or "").strip("<>").rpartition(":")[2]
        return int(digits) if digits else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(),
                 pa.int32(), pa.int64()]
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for name, frame, offset, record in read_frames(memoryview(content.as_buffer()).tobytes(), names):
                    fields, http, payload = parse_record(record)
                    whole = fields["WARC-Type"] == "response"
                    rows.append((
                        number(name), fields["WARC-Target-URI"], payload.decode() if whole else None,
                        len(payload) if whole else int(http["Content-Length"]),
                        sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].partition(":")[2],
                        fields["WARC-Type"], number(fields.get("WARC-Refers-To")), file.as_py(), frame, offset))
                    size += len(record)
                    if size >= BUNDLE_BYTES:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names=columns)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, schema)
