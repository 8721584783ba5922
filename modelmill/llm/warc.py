"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Duplicate detection shuffles only headers, keyed by payload digest. Each record is written with
newly generated headers as a separate gzip member. Tasks name the files and stream them through
PyArrow, so the storage location must be accessible to PyArrow.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelmill.functions.columns import column
from modelmill.llm.corpus import BATCH_BYTES, bounded_batches, deduplicate_by_key
from modelmill.operators.joins import lookup_join
from modelmill.runtime import materialize
from modelmill.sources.files import Folder, open_uri
from modelmill.sources.versions import resolve_current_version, replacing

RECORDS_SCHEMA = (
    "page_id long, record_type string, record_id string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, refers_to_record string, payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "X-Page-ID"
URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
TARGET_FILE_BYTES = 128 << 20
HEADER_BYTES = 200


def plan_revisits(
    pages: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_bytes: int = 100,
) -> DataFrame:
    """Return one record per page. For duplicates, `original` holds the original's id and URL.

    Among pages with identical payloads of at least `min_bytes`, the one with the smallest key is
    the original. Null payloads are treated as empty. Keys are integers: rows with a null key are
    dropped, and rows with the same key are deduplicated, keeping the payload that sorts first.
    Other columns are ignored. Payloads are never truncated, and empty input yields no records.
    """
    content = coalesce(column(payload).cast("binary"), lit(b""))
    records = pages.select(
        column(key).cast("long"), column(url).cast("string"), content
    )
    records = deduplicate_by_key(
        records.toDF("id", "url", "payload"), "id", "payload", "url"
    )
    records = records.withColumn("digest", sha2("payload", 256))
    originals = materialize(
        records.filter(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(struct("id", "url")).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    lookup_bytes = F.sum(coalesce(octet_length("original.url"), lit(0)) + HEADER_BYTES)
    planned = lookup_join(
        records, originals, ["digest"], originals.agg(lookup_bytes).first()[0] or 0
    )
    original = when(col("original.id") != col("id"), col("original"))
    return planned.withColumn("original", original)


def write_archives(
    planned: DataFrame,
    path: str,
    *,
    captured: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write the output of `plan_revisits` as WARC files, replacing any existing archives.

    Records are timestamped with `captured`, which defaults to the current time. The writer rolls
    over to a new file once the current one reaches `file_bytes`. Each task writes its records in
    id order, so a retried task produces the same files with the same names.
    """
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_gzip_members(batches):
        file_index = current_bytes = 0
        for batch in bounded_batches(batches, "payload", BATCH_BYTES):
            for row in batch.to_pylist():
                member = zlib.compress(
                    _serialize_record(date, content_type, **row), 3, wbits=31
                )
                yield file_index, member
                if (current_bytes := current_bytes + len(member)) >= file_bytes:
                    file_index, current_bytes = file_index + 1, 0

    def write_files(batches):
        for file_index, members in groupby(iter_gzip_members(batches), itemgetter(0)):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            with folder.writing(name) as stream:
                stream.writelines(map(itemgetter(1), members))
            yield pa.record_batch({"file": [name]})

    with replacing(planned.sparkSession, path, "archives") as staging_path:
        folder = Folder.at(planned.sparkSession, staging_path)
        planned.sortWithinPartitions("id").mapInArrow(
            write_files, "file string"
        ).count()


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from all plain or gzipped WARC files under `path`.

    A response's digest and size are computed from its payload. Each file is streamed record by
    record in a single task, regardless of size. A corrupt file fails the job instead of silently
    dropping records.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    path = resolve_current_version(spark, path)

    def parse_files(batches):
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            rows, buffered_bytes = [], 0
            with open_uri(uri) as stream:
                for row in _iter_record_rows(stream):
                    rows.append(row if payloads else {**row, "payload": None})
                    buffered_bytes += len(rows[-1]["payload"] or b"") + HEADER_BYTES
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = files.option("pathGlobFilter", "*.{warc,warc.gz}").load(path)
    records = files.select("_metadata.file_path").mapInArrow(
        parse_files, RECORDS_SCHEMA
    )
    return records if payloads else records.drop("payload")


def resolve_revisits(
    records: DataFrame, fill_columns: Sequence[str] = ("payload_bytes",)
) -> DataFrame:
    """Join each revisit to its response and add the response's `page_id` as `refers_to`.

    The digest and `fill_columns`, which may include the payload, are copied from the response.
    If the response is not in `records`, those columns are unchanged and `refers_to` is null.
    """
    fill_columns = ["payload_digest", *fill_columns]
    records = materialize(records)
    referenced_ids = (
        records.filter("record_type = 'revisit'").select("refers_to_record").distinct()
    )
    responses = records.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"),
        struct("page_id", *fill_columns).alias("original"),
    )
    originals = materialize(
        responses.join(referenced_ids, "refers_to_record", "left_semi")
        .groupBy("refers_to_record")
        .agg(F.min("original").alias("original"))
    )
    payload_bytes = length("original.payload") if "payload" in fill_columns else lit(0)
    lookup_bytes = originals.agg(F.sum(payload_bytes + HEADER_BYTES)).first()[0] or 0
    joined = lookup_join(
        records.drop("original"), originals, ["refers_to_record"], lookup_bytes
    )
    filled = {
        name: coalesce(col("original")[name], column(name)) for name in fill_columns
    }
    return joined.withColumns({**filled, "refers_to": col("original.page_id")}).drop(
        "original"
    )


def _serialize_record(date, content_type, id, url, payload, digest, original) -> bytes:
    """Serialize a response or revisit record. Revisits keep HTTP headers but omit the payload."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + b"\r\n\r\n" + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(id, url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        PAGE_ID_HEADER: id,
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["id"], digest, date)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(
            original["id"], original["url"]
        )
        headers["WARC-Refers-To-Date"] = date
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(page_id: int, digest: str, date: str) -> str:
    """Return a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{date}').urn}>"


def _target_uri(page_id: int, url: str | None) -> str:
    """Percent-encode the URL to prevent header injection, or return a URN if there is no URL."""
    return quote(url, URI_PUNCTUATION) if url else f"urn:page:{page_id}"


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"expected the start of a WARC record, found {version[:40]!r}"
            )
        headers, name = {}, None
        while line := stream.readline().decode(errors="replace").rstrip():
            if name and line[0] in " \t":
                headers[name] = f"{headers[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        content_length = int(headers.get("content-length", -1))
        block = stream.read(max(content_length, 0))
        if len(block) != content_length:
            raise ValueError(f"the record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def _iter_record_rows(stream: io.BufferedReader) -> Iterator[dict]:
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for headers, block in _parse_records(stream):
        record_type = headers.get("warc-type")
        page_id = headers.get(PAGE_ID_HEADER.lower())
        row = {
            "page_id": int(page_id) if page_id else None,
            "record_type": record_type,
            "record_id": headers.get("warc-record-id"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "payload": None,
        }
        if record_type == "response":
            is_http = headers.get("content-type", "").startswith("application/http")
            body = block.partition(b"\r\n\r\n")[2] if is_http else block
            digest = hashlib.sha256(body).hexdigest()
            yield {
                **row,
                "payload": body,
                "payload_digest": digest,
                "payload_bytes": len(body),
            }
        elif record_type == "revisit":
            yield {**row, "refers_to_record": headers.get("warc-refers-to")}
