"""Write and read WARC archives compressed with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record.  Files are written by Spark's own text sink, so
any file system works and a lost task is simply written again.  That sink ends
every row with a separator; here it is an empty skippable frame, which readers of
Zstandard ignore.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
_FRAME_MAGIC = bytes.fromhex("28b52ffd")
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_DICTIONARY_BYTES = 65_536
#: A dictionary is trained on the first payloads of each archive, up to this many bytes.
_TRAINING_BYTES = 4_000_000
_READ_BYTES = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100

RECORD_FIELDS = ("record_type string, record_id string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary, error string")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                 min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(id, url, payload, digest, first_id)``: what to write for each page.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    smallest id is written in full and the others refer to it by ``first_id``.  A
    null payload is empty; pages without an id are written in full.
    """
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                        F.coalesce(url_col, F.lit("")).alias("url"),
                        F.coalesce(payload_col, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                .agg(F.min("order").alias("first"), F.count("*").alias("n")).filter("n > 1"))
    first = F.when(F.col("order") != F.col("first"), F.col("first").cast("string"))
    return rows.join(repeated, "digest", "left").select("id", "url", "payload", "digest", first.alias("first_id"))


def record_bytes(page_id: str | None, url: str, payload: bytes, digest: str, first_id: str | None,
                 date: str) -> bytes:
    """One WARC record: a response, or a revisit that holds the response's headers only."""
    uri = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if first_id is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id or ''}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if first_id is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{first_id}>"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the rows of ``plan_records`` below ``path``, one archive per task."""
    def task(batches):
        buffered, size, compress = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                record = record_bytes(row["id"], row["url"], row["payload"], row["digest"], row["first_id"], date)
                if compress is None:
                    buffered.append(record)
                    size += len(record)
                    if size < _TRAINING_BYTES:
                        continue
                    leading, compress = _compressor(buffered)
                    yield _frames([*leading, *map(compress, buffered)])
                else:
                    yield _frames([compress(record)])
        if compress is None and buffered:
            leading, compress = _compressor(buffered)
            yield _frames([*leading, *map(compress, buffered)])

    (records.mapInArrow(task, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", _EMPTY_FRAME).text(path))


def _frames(frames: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])


def _compressor(samples: list[bytes]):
    """The leading frame with a trained dictionary, if there is enough to train on, and a compressor."""
    try:
        trained = zstandard.train_dictionary(_DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return [], zstandard.ZstdCompressor(write_checksum=True).compress
    raw = trained.as_bytes()
    leading = DICTIONARY_MAGIC + len(raw).to_bytes(4, "little") + raw
    return [leading], zstandard.ZstdCompressor(dict_data=trained, write_checksum=True).compress


def read_frames(data: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive; the leading dictionary applies to all."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic[1:] == DICTIONARY_MAGIC[1:] and magic[0] >> 4 == 5:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if magic == DICTIONARY_MAGIC and at == 0:
                raw = bytes(view[8:8 + size])
                if raw[:4] == _FRAME_MAGIC:
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut off")
            fed = view[at:at + _READ_BYTES]
            parts.append(frame.decompress(fed))
            at += len(fed) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes, with_payload: bool = True) -> dict:
    """The fields of ``RECORD_FIELDS``; ``error`` says what is wrong with a bad record."""
    record = dict.fromkeys(f.split()[0] for f in RECORD_FIELDS.split(", "))
    try:
        head, rest = _headers(data, b"WARC/")
        bare = lambda name: head[name].removeprefix("<").removesuffix(">") if name in head else None
        record |= {"record_type": head["warc-type"], "record_id": bare("warc-record-id"),
                   "target_uri": head.get("warc-target-uri"), "refers_to": bare("warc-refers-to")}
        length = int(head["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError(f"the block has {len(rest) - 4} bytes instead of {length}")
        if "msgtype=response" not in head.get("content-type", ""):
            return record
        http, payload = _headers(rest[:length], b"HTTP/")
        stated = head.get("warc-payload-digest", "").removeprefix("sha256:")
        record |= {"payload_bytes": int(http.get("content-length", len(payload))), "payload_digest": stated or None}
        if record["record_type"] == "response":
            if len(payload) != record["payload_bytes"]:
                raise ValueError(f"the payload has {len(payload)} bytes instead of {record['payload_bytes']}")
            if re.fullmatch("[0-9a-f]{64}", stated) and hashlib.sha256(payload).hexdigest() != stated:
                raise ValueError("the payload doesn't match its digest")
            record["payload"] = payload if with_payload else None
    except KeyError as e:
        record["error"] = f"header {e} is missing"
    except ValueError as e:
        record["error"] = str(e)
    return record


def _headers(data: bytes, version: bytes) -> tuple[dict[str, str], bytes]:
    head, gap, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.split(b"\r\n")
    if not gap or not first.startswith(version):
        raise ValueError(f"no {version.decode()} headers")
    pairs = [line.decode("utf-8", "replace").partition(":") for line in lines]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record below ``path`` with the file it is in; bad records say why in ``error``.

    Spark reads the files, so they may lie in any of its file systems.  An archive
    is held in memory by its task.  One that can't be decoded any further gives a last
    row with only ``error`` set.
    """
    def task(batches):
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                try:
                    for data in read_frames(content.as_buffer().to_pybytes()):
                        rows.append(parse_record(data, with_payload) | {"archive": name.as_py()})
                        size += len(data)
                        if size > _TRAINING_BYTES or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, types)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as e:
                    rows.append({"archive": name.as_py(), "error": str(e)})
                yield pa.RecordBatch.from_pylist(rows, types)

    text = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = pa.schema([("archive", pa.string()),
                       *[(n, text[t]) for n, t in (f.split() for f in RECORD_FIELDS.split(", "))]])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(task, f"archive string, {RECORD_FIELDS}")
