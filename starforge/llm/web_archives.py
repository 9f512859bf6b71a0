"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a run of independent frames, each with a few whole records, and a
seek table at its end (the Zstandard seekable format, which every Zstandard
reader can also read as an ordinary file). An index names the frame of each
record and the record's place in the unpacked frame, so one record is read by
unpacking one frame. A page whose payload another page has already is a revisit
record without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import send_package, settle

_SEEK_TABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, path string, frame int, frame_start long, frame_bytes long, offset long, length long"


def open_folder(path: str) -> tuple[FileSystem, str]:
    """The file system of a local path or URI, and the path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class BundleWriter:
    """Writes one bundle; ``add`` returns where a record will stand."""

    def __init__(self, path: str, frame_size: int, level: int):
        system, inner = open_folder(path)
        self.file = system.open_output_stream(inner, compression=None)
        self.frame_size, self.packer = frame_size, zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.held, self.size, self.start = [], 0, 0
        self.places: list[tuple] = []
        self.path, self.done = path, []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, self.size, len(record)))
        self.held.append(record)
        self.size += len(record)
        if self.size >= self.frame_size:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.held))
        self.file.write(packed)
        self.done += [(page, self.path, len(self.frames), self.start, len(packed), offset, length)
                      for page, offset, length in self.places]
        self.frames.append((len(packed), self.size))
        self.start += len(packed)
        self.held, self.size, self.places = [], 0, []

    def close(self) -> list[tuple]:
        """End the bundle with its seek table; returns the index rows of all records."""
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.file.write(struct.pack("<II", _SEEK_TABLE, len(table) + 9) + table
                        + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE))
        self.file.close()
        return self.done


def read_seek_table(path: str) -> list[tuple[int, int]]:
    """Packed and unpacked size of each frame of a bundle."""
    system, inner = open_folder(path)
    with system.open_input_file(inner) as file:
        n, _, magic = struct.unpack("<IBI", file.read_at(9, file.size() - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} does not end with a seek table")
        return list(struct.iter_unpack("<II", file.read_at(8 * n, file.size() - 9 - 8 * n)))


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Page-ID: {'' if page_id is None else page_id}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}",
                 f"WARC-Refers-To-Page-ID: {refers_to}"]
        payload = b""
    body = http.encode() + payload
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record, with its digest checked against the payload it carries."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} does not hold the payload it names")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {"page_id": number("WARC-Page-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": kind, "refers_to": number("WARC-Refers-To-Page-ID"),
            "payload": payload if kind == "response" else None}


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 0,
                   frame_size: int = 1 << 18, bundle_size: int = 1 << 30, level: int = 3) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles below ``folder``; returns the index.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the smallest ``page_id`` is a response record and the others refer to it. A
    null ``html`` is an empty payload, a null ``url`` becomes ``about:blank``, and
    a page with a null ``page_id`` refers to an equal one that has an id, if there is any. ``date`` is the records'
    WARC-Date. A task writes bundles of about ``bundle_size`` packed bytes under
    new names; the index lists only those of tasks that succeeded, so a rerun
    task leaves at most a bundle that nothing refers to.
    """
    send_package(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    first = settle(pages.where(F.length("payload") >= min_bytes)
                   .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1 and first_id is not null").drop("n"))
    records = pages.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("first_id").eqNullSafe(F.col("page_id")), F.col("first_id")).alias("refers_to"))
    system, inner = open_folder(folder)
    system.create_dir(inner, recursive=True)
    names = [x.split()[0] for x in INDEX.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, done = None, []
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*batch.columns, strict=True):
                bundle = bundle or BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst", frame_size, level)
                bundle.add(page_id.as_py(), _record(page_id.as_py(), url.as_py(), payload.as_py(),
                                                    base64.b32encode(digest.as_py()).decode(),
                                                    refers_to.as_py(), date))
                if bundle.start >= bundle_size:
                    done, bundle = done + bundle.close(), None
        if bundle:
            done += bundle.close()
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)

    return settle(records.mapInArrow(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, each by unpacking only its own frame."""
    send_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, held = (None, None, None), b""
        file = None
        for batch in batches:
            records: list[dict] = []
            for row in batch.to_pylist():
                at = (row["path"], row["frame_start"], row["frame_bytes"])
                if at != opened:
                    if file is None or at[0] != opened[0]:
                        system, inner = open_folder(row["path"])
                        file = system.open_input_file(inner)
                    held = zstandard.ZstdDecompressor().decompress(file.read_at(at[2], at[1]))
                    opened = at
                found = parse_record(held[row["offset"]:row["offset"] + row["length"]])
                del found["payload"]
                records.append(found)
            if records:
                yield pa.RecordBatch.from_pylist(records, pa.schema([
                    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return index.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long")
