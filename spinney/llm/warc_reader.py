"""A splittable reader for WARC archives in which every record is a gzip member.

Files are split into byte ranges without reading their contents. Each task scans its split for the gzip magic number,
accepts the first candidate offset that decodes to WARC records, and reads sequentially from there. A task owns every
record that starts in its split, even if the record extends past the end of the split.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from spinney.llm.files import open_file
from spinney.llm.warc_writer import (
    GZIP_WINDOW_BITS,
    MANIFEST_FILE,
    MANIFEST_SCHEMA,
    NO_URL,
    PAGE_ID_FIELD,
    REFERS_TO_PAGE_FIELD,
    payload_digest,
)
from spinney.storage import exists, is_complete, qualify_path

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
GZIP_MAGIC, WARC_MAGIC = b"\x1f\x8b\x08", b"WARC/"
# Maximum number of payload bytes that Deflate copies verbatim into one stored (uncompressed) block.
STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13
_BATCH_BYTES = 4 * 2**20


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 32 * 2**20
) -> DataFrame:
    """Read an archive or folder of archives into one ``RECORD_SCHEMA`` row per record, regardless of ``split_bytes``.

    If a folder has a manifest, only the listed files are read; otherwise all ``*.warc.gz`` files are. ``payload`` is
    the raw body of an HTTP message, or the whole content block for other records. A revisit record has no payload,
    and its ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are the values it declares for the full payload.
    ``headers`` holds the WARC fields, keyed by lowercase name. Missing fields are null, and empty files produce no
    rows. Corrupt data fails the job, so records are never silently dropped.
    """
    starts = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits = (
        _list_archives(spark, path)
        .where("size > 0")
        .select("file", explode(starts).alias("start"))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            yield from _batch_records(
                read_byte_range(
                    split["file"], split["start"], split["start"] + split_bytes
                )
            )

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def read_byte_range(path: str, start: int, end: int) -> Iterator[dict]:
    """Yield the records of one archive that start in the byte range ``[start, end)``."""
    with open_file(path) as file:
        yield from _ArchiveReader(file, path).records(start, end)


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    path = qualify_path(spark, path)
    if not exists(spark, manifest_path := f"{path}/{MANIFEST_FILE}"):
        files = spark.read.load(
            path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        return files.selectExpr("path AS file", "length AS size")
    if not is_complete(spark, manifest_path):
        raise CorruptArchiveError(f"{path} was not written to its end")
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
    return files.select(concat(lit(f"{path}/"), "name").alias("file"), "size")


def _batch_records(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record["payload"] or b"") + 1024
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)


class _ArchiveReader:
    """Reads WARC records from one open file through a fixed-size buffer."""

    def __init__(self, file: pa.NativeFile, name: str):
        self.file = file
        self.name = name
        self.size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict]:
        end = min(end, self.size)
        offset = (
            next(filter(self._starts_records, self._candidates(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < end:
            fields, block, next_offset = self._member(offset)
            yield {"file": self.name, "offset": offset, **_parse_record(fields, block)}
            offset = next_offset
        # Validate past the split: the next task would skip corruption near its first record as a false candidate.
        self._check_chain(offset)

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            match_pos = -1
            while (match_pos := chunk.find(GZIP_MAGIC, match_pos + 1)) >= 0:
                yield offset + match_pos

    def _starts_records(self, offset: int) -> bool:
        try:
            self._check_chain(offset)
        except CorruptArchiveError:
            return False
        return True

    def _check_chain(self, start: int) -> None:
        """Validate consecutive gzip members until EOF or until they span more than one stored block.

        Members of an archive nested inside a payload cannot span that far, so this rules them out.
        """
        offset = start
        while offset < self.size and offset - start <= STORED_BLOCK_BYTES:
            *_, offset = self._member(offset)

    def _member(self, start: int) -> tuple[dict[str, str], bytes, int]:
        """Return the header fields and content block of the record at ``start``, and the next record's offset."""
        decompressor = zlib.decompressobj(GZIP_WINDOW_BITS)
        record = bytearray()
        offset = start
        try:
            while (
                not decompressor.eof
                and offset < self.size
                and WARC_MAGIC.startswith(record[: len(WARC_MAGIC)])
            ):
                chunk = self._read(offset, _INFLATE_BYTES)
                record += decompressor.decompress(chunk)
                offset += len(chunk)
        except zlib.error as error:
            raise CorruptArchiveError(
                f"{self.name} has no gzip member at {start}: {error}"
            ) from error
        if not decompressor.eof or not record.startswith(WARC_MAGIC):
            raise CorruptArchiveError(
                f"{self.name} has no whole WARC record at {start}"
            )
        fields, body = _split_message(bytes(record))
        length = _parse_int(fields.get("content-length"))
        if (
            length is None
            or not 0 <= length <= len(body)
            or body[length:].strip(b"\r\n")
        ):
            raise CorruptArchiveError(
                f"the gzip member at {start} of {self.name} is not exactly one record"
            )
        return fields, body[:length], offset - len(decompressor.unused_data)

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        buffer_pos = offset - self._buffered_from
        if buffer_pos < 0 or buffer_pos + count > len(self._buffer):
            self._buffer = self.file.read_at(
                min(_READ_BYTES, self.size - offset), offset
            )
            self._buffered_from, buffer_pos = offset, 0
        return self._buffer[buffer_pos : buffer_pos + count]


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields and body, skipping the first line."""
    header, _, body = message.partition(b"\r\n\r\n")
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_message(block) if is_http else ({}, block)
    if fields.get("warc-type") == "revisit":
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = declared_digest if algorithm == "sha1" else None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    url = fields.get("warc-target-uri")
    return {
        "record_type": fields.get("warc-type"),
        "url": None if url == NO_URL else url,
        "page_id": _parse_int(fields.get(PAGE_ID_FIELD.lower())),
        "refers_to": _parse_int(fields.get(REFERS_TO_PAGE_FIELD.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "headers": fields,
        "payload": payload,
    }
