"""Web archives (WARC 1.1) compressed with Zstandard: one frame a record.

An archive may begin with a skippable frame that holds the dictionary of all its
other frames. Pages whose payload was stored before become revisit records that refer
to the first one. Tasks write archives of bounded size; a table lists those
of tasks that succeeded, so files that a lost executor left behind are never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.sinks import arrow_fs, fs

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
ARCHIVE_BYTES = 32_000_000
DICTIONARY_BYTES = 32_768
DICTIONARY_RECORDS = 300
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, url string, payload binary")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    """A record's URI: the page id is the lower half of a UUID, whose upper half tells null."""
    number = 1 << 64 if page_id is None else page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=number)}>"


def page_of(record: str | None) -> int | None:
    """The page id in a record's URI; null for URIs that ``record_id`` didn't make."""
    try:
        number = uuid.UUID((record or "").strip("<>").removeprefix("urn:uuid:")).int
    except ValueError:
        return None
    return None if number >> 64 else number - (1 << 64) * (number >> 63)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           revisit: bool, date: str) -> bytes:
    """One record; a revisit keeps the HTTP head, with the full payload's length, but no payload."""
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", REVISIT)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """Records as one archive, with a dictionary trained on the first ones if they suffice."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records[:DICTIONARY_RECORDS], k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records
        trained = None
    writer = zstandard.ZstdCompressor(dict_data=trained)
    frames = [writer.compress(one) for one in records]
    if trained:
        held = zstandard.compress(trained.as_bytes())
        frames.insert(0, struct.pack("<II", DICTIONARY_MAGIC, len(held)) + held)
    return b"".join(frames)


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the leading dictionary if it has one."""
    dictionary, at = None, 0
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_MAGIC:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        held = data[8:at]
        if len(held) != at - 8:
            raise ValueError("the dictionary frame is cut off")
        if held.startswith(FRAME_MAGIC):  # a dictionary may itself be compressed
            held = zstandard.decompress(held)
        dictionary = zstandard.ZstdCompressionDict(held)
    reader, view = zstandard.ZstdDecompressor(dict_data=dictionary), memoryview(data)
    while at < len(data):
        one = reader.decompressobj()
        step, parts = at, []
        while not one.eof:
            if step >= len(data):
                raise ValueError("the last frame is cut off")
            parts.append(one.decompress(view[step:step + 65_536]))
            step += 65_536
        at = min(step, len(data)) - len(one.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _payload(fields: dict[str, str], block: bytes) -> tuple[bytes, int | None, bool]:
    """Payload, its length as the HTTP head states it, and whether both must agree."""
    if not block.startswith(b"HTTP/"):
        return block, None, True
    http, _, payload = block.partition(b"\r\n\r\n")
    head = _fields(http)
    length = head.get("content-length", "")
    whole = "transfer-encoding" not in head and "warc-truncated" not in fields
    return payload, int(length) if length.isdecimal() else None, whole


def parse(raw: bytes) -> dict:
    """A record's columns of ``RECORDS``; wrong heads, lengths or digests raise ValueError.

    Any type of record is read. The payload of one without an HTTP response is its whole
    block. A missing payload digest, or one that isn't SHA-1, is replaced by the payload's own;
    a revisit then has none. Chunked and truncated payloads are kept as they are, unchecked.
    """
    head, gap, rest = raw.partition(b"\r\n\r\n")
    if not head.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")) or not gap:
        raise ValueError("a record doesn't begin with a WARC head")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']} isn't as long as its head says")
    payload, length, whole = _payload(fields, rest[:size])
    kind, _, stated = fields.get("warc-payload-digest", "").partition(":")
    stated = stated.upper() if kind.lower() == "sha1" and len(stated) == 32 else None
    revisit = fields["warc-type"] == "revisit"
    if not revisit:
        if whole and (length not in (None, len(payload)) or stated not in (None, digest(payload))):
            raise ValueError(f"{fields['warc-record-id']} has another payload than its head says")
        length, stated = len(payload), stated or digest(payload)
    return {"page_id": page_of(fields["warc-record-id"]), "payload_bytes": length,
            "payload_digest": stated, "record_type": fields["warc-type"],
            "refers_to": page_of(fields.get("warc-refers-to")) if revisit else None,
            "url": fields.get("warc-target-uri"), "payload": None if revisit else payload}


def write(pages: DataFrame, folder: str, date: dt.datetime | None = None,
          archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to archives in ``folder``.

    Of equal payloads, the smallest page_id is stored and the others revisit it; rows that
    repeat that page_id are stored too. A null html is an empty payload, a null page_id
    is larger than any other. ``folder/archives`` holds the files, ``folder/written`` their names.
    """
    spark = pages.sparkSession
    target = fs.qualified(spark, f"{folder}/archives")
    fs.mkdirs(spark, target)
    stamp = f"{date or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("same", F.sha2("html", 256))
    first = (rows.groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("same", "first", F.lit(True).alias("again")))
    revisit = F.coalesce("again", F.lit(False)) & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, "same", "left").select("page_id", "url", "html", "first",
                                                   revisit.alias("revisit"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = arrow_fs.open_folder(target)

        def put(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{base}/{name}", compression=None) as file:
                file.write(archive(records))
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([len(records)])],
                                              ["name", "records"])

        held, size = [], 0
        for part in parts:
            for page_id, url, html, first_id, again in zip(*(c.to_pylist() for c in part.columns)):
                held.append(record(page_id, url, html.encode(), first_id, again, stamp))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield put(held)
                    held, size = [], 0
        if held:
            yield put(held)

    rows.transform(map_batches, run, "name string, records long").write.parquet(f"{folder}/written")


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records (``RECORDS``) of all archives that ``write`` finished in ``folder``."""
    written = spark.read.schema("name string, records long").parquet(f"{folder}/written")
    files = _archives(spark, f"{folder}/archives").withColumn("name", F.element_at(F.split("path", "/"), -1))
    return _records(files.join(written, "name", "left_semi"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records (``RECORDS``) of the ``.warc.zst`` files in ``path``, whoever wrote them.

    Their ``page_id`` is null, unless ``write`` made them. One task reads a file, of at most 2 GB.
    """
    return _records(_archives(spark, path))


def _records(files: DataFrame) -> DataFrame:
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
                             [field.split()[1]]) for name, field in zip(names, RECORDS.split(", "))])
        for part in parts:
            for data in part.column(0):
                records = []
                for raw in frames(data.as_py()):
                    records.append(parse(raw))
                    if len(records) == 1000:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records = []
                yield pa.RecordBatch.from_pylist(records, schema)

    return files.select("content").transform(map_batches, run, RECORDS)
