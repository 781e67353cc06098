"""Web archives in the .warc.zst format: one Zstandard frame per record, the dictionary in a leading skippable frame.

Spark's own writer makes the files, so they land on any file system it knows, with its commit protocol. It puts a
separator after each row; an empty skippable frame serves as one, which every reader of the format passes over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.session import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame: magic 0x184D2A50 and length 0.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Payloads shorter than this are stored each time.
SHORTEST_REVISIT = 100
#: The dictionary is trained on the first records of an archive, so many bytes at most.
DICTIONARY_SAMPLE = 2_000_000
DICTIONARY_SIZE = 32_768
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "archive string, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, fault string"
)


def plan_records(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html, digest, refers_to)``: which pages repeat the payload of another.

    Of equal payloads of at least SHORTEST_REVISIT bytes the smallest page_id is stored and the others refer to it.
    Only digests that repeat are joined back, on digest and length, so Spark can split a digest with many pages."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select(
        "page_id", "url", "html", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")
    )
    firsts = (
        own.where(F.col("bytes") >= SHORTEST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "bytes", "first")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return own.join(firsts, ["digest", "bytes"], "left").select(
        "page_id", "url", "html", "digest", refers_to.alias("refers_to")
    )


def record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that has only the HTTP header."""
    payload = (html or "").encode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _trained(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_SIZE, sample)
    except zstandard.ZstdError:  # too few or too short records to learn from
        return None


def frames(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """The frames of one archive: the dictionary, if one can be trained, then a frame for each record."""
    records = (record(**row, date=date) for batch in batches for part in _slices(batch) for row in part.to_pylist())
    sample, size = [], 0
    for one in records:
        sample.append(one)
        size += len(one)
        if size >= DICTIONARY_SAMPLE:
            break
    dictionary = _trained(sample)
    ready = []
    if dictionary:
        data = dictionary.as_bytes()
        ready.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    waiting = sum(map(len, ready))
    for source in (sample, records):
        for one in source:
            ready.append(compressor.compress(one))
            waiting += len(ready[-1])
            if waiting > 4_000_000:
                yield pa.record_batch({"frame": pa.array(ready, pa.binary())})
                ready, waiting = [], 0
    if ready:
        yield pa.record_batch({"frame": pa.array(ready, pa.binary())})


def _slices(batch: pa.RecordBatch, rows: int = 64) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each row of ``pages (page_id, url, html)`` into new archives, one for each partition.

    A null html is an empty payload, a null url leaves out the target, and a null page_id gives an id without
    number. Repeated rows are records of their own."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    made = plan_records(pages).mapInArrow(lambda batches: frames(batches, date), "frame binary")
    made.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that starts at ``at`` ends, found from its headers without decoding it."""
    (magic,) = struct.unpack_from("<I", data, at)
    if magic in SKIPPABLE:
        return at + 8 + struct.unpack_from("<I", data, at + 4)[0]
    head = data[at : at + 18]
    end, last = at + zstandard.frame_header_size(head), False
    while not last:
        word = int.from_bytes(data[end : end + 3], "little")
        last, kind, size = bool(word & 1), word >> 1 & 3, word >> 3
        end += 3 + (1 if kind == 1 else size)
    return end + 4 * zstandard.get_frame_parameters(head).has_checksum


def split_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the block. Raises ValueError where the record breaks the format."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no WARC header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    if not fields["content-length"].isdecimal() or int(fields["content-length"]) != len(rest) - 4:
        raise ValueError("Content-Length differs from the block")
    if not rest.endswith(b"\r\n\r\n"):
        raise ValueError("no end of record")
    return fields, rest[:-4]


def parse_record(data: bytes) -> dict:
    """The columns of RECORD for one decoded record; ``fault`` says what is wrong with an invalid one."""
    try:
        fields, block = split_record(data)
        kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        http, _, payload = block.partition(b"\r\n\r\n")
        size = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
        if kind == "response" and size and int(size[1]) != len(payload):
            raise ValueError("HTTP length differs from the payload")
        if kind == "response" and digest and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError("digest differs from the payload")
    except ValueError as fault:
        return {"fault": str(fault)}
    return {
        "record_type": kind,
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": int(size[1]) if size else len(payload),
        "payload": payload if kind == "response" else None,
        "fault": None,
    }


def archive_records(content: memoryview) -> Iterator[dict]:
    """Decode an archive frame by frame. A frame that can't be decoded becomes a row with a fault."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        try:
            end = frame_end(content, at)
            if end > len(content):
                raise ValueError("archive is cut short")
        except (struct.error, zstandard.ZstdError, ValueError) as fault:
            yield {"fault": f"at byte {at}: {fault}"}
            return
        (magic,) = struct.unpack_from("<I", content, at)
        if magic == DICTIONARY_MAGIC and at == 0:
            data = bytes(content[8:end])
            if data[:4] == struct.pack("<I", 0xFD2FB528):  # the dictionary may itself be compressed
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
        elif magic not in SKIPPABLE:
            try:
                yield parse_record(decompressor.decompressobj().decompress(content[at:end]))
            except zstandard.ZstdError as fault:
                yield {"fault": f"at byte {at}: {fault}"}
        at = end


def _read(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, size = [], 0
            for row in archive_records(memoryview(content.as_buffer())):
                rows.append({"archive": path} | row)
                size += len(row.get("payload") or b"")
                if size > 8_000_000 or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder`` with the columns of RECORD.

    Headers, lengths and digests are checked; a record that fails has only ``archive`` and ``fault``. Each archive
    is read by one task and must be smaller than 2 GB, as crawlers make them. No record is held longer than needed."""
    text, long, binary = pa.string(), pa.int64(), pa.binary()
    kinds = {"string": text, "long": long, "binary": binary}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in RECORD.split(", "))])
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(lambda batches: _read(batches, schema), RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold: full responses, and revisits of equal payloads."""
    folder = fresh_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    number = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (
        read_archives(spark, folder)
        .select(
            number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            number("refers_to").alias("refers_to"),
        )
    )
