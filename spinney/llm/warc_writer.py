"""Write pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8, octet_length, sha2, unhex

from spinney.llm.files import new_file
from spinney.llm.texts import column, split_batches, sanitize_text
from spinney.operators.joins import LookupTable, join_lookups
from spinney.storage import checkpoint, list_folder, qualify_path

# Manifest table stored in an archive folder, listing its committed files.
MANIFEST_FILE = "manifest.parquet"
MANIFEST_SCHEMA = "name string, size long"
# WARC extension fields for a page's id and the id of the page it duplicates, and the placeholder for a null URL.
PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
NO_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WINDOW_BITS = 31


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    fetched_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new or empty folder that all executors can access.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as
    a response record and the others as revisit records that refer to it. Rows that tie on that id, and rows with a
    null id, are all written as responses. Null HTML becomes an empty payload, and payloads are never truncated.
    Whitespace and control characters in URLs are percent-encoded; a null URL is read back as null.

    Each task attempt writes uniquely named files. Spark then commits a manifest listing only the files from
    successful attempts, so task retries do not produce duplicate records.

    Args:
        file_bytes: File size at which a task rolls over to a new file.
        fetched_at: Timestamp for all records. Defaults to the current time.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    pages = pages.select(
        column(id_column).cast("long").alias("page_id"),
        make_valid_utf8(column(url_column).cast("string")).alias("url"),
        sanitize_text(html_column).alias("text"),
    ).withColumn("content", unhex(sha2("text", 256)))
    originals = checkpoint(
        pages.filter(octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    records = join_lookups(
        pages, "page_id", LookupTable.measured(originals, "content")
    ).selectExpr(
        "page_id", "url", "text", "if(original < page_id, original, null) AS refers_to"
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    manifest = records.mapInArrow(
        partial(_write_files, folder, date, file_bytes), MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_FILE}")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _record(date, **page)
        for chunk in split_batches(batches)
        for page in chunk.to_pylist()
    )
    for first_record in records:
        name, size = f"part-{uuid.uuid4().hex}.warc.gz", 0
        with new_file(f"{folder}/{name}") as file:
            for record in chain([first_record], records):
                size += file.write(zlib.compress(record, wbits=GZIP_WINDOW_BITS))
                if size >= file_bytes:
                    break
        yield pa.record_batch({"name": [name], "size": [size]})


def _record(
    date: str, page_id: int | None, url: str | None, text: str, refers_to: int | None
) -> bytes:
    payload = text.encode()
    digest = payload_digest(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": (
            NO_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        original_record_id = _make_record_id(refers_to, digest)
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
            REFERS_TO_PAGE_FIELD: refers_to,
        }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_header}\r\n".encode() + block + b"\r\n\r\n"


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a record id from the page id and digest, or a random one if the page id is null.

    Deterministic ids let a revisit refer to a record written by another task.
    """
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')).urn}>"
