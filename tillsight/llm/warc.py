"""Write pages to WARC files with payload deduplication, and read WARC files with integrity checks.

Tasks stream the files through PyArrow, so a folder may be on a shared disk, HDFS or an object store.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillsight.llm.columns import quoted_col, text_or_empty
from tillsight.llm.warc_records import Record, gzip_record, read_records, parse_int64
from tillsight.operators.joins import lookup
from tillsight.reporting import log
from tillsight.sources.files import publish
from tillsight.sources.workspace import materialize

_RECORD_FIELDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "status": pa.string(),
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
_CONTENT_FIELDS = ("headers", "payload")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"
_BATCH_BYTES = 2**22
_BATCH_ROWS = 1024


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to the new folder ``path``, rolling over files at about ``archive_bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer ID is written as a
    response and the others as revisits of it. Rows that share that ID are also responses, and null IDs sort last.
    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and other columns are ignored. Empty input
    produces a folder without archives. A retried task overwrites its own files, and the folder is published only
    when complete.
    """
    spark = pages.sparkSession
    payload = text_or_empty(html_col).cast("binary")
    hashed_pages = pages.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        quoted_col(url_col).cast("binary").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    digests = materialize(
        hashed_pages.select(
            "page_id",
            "digest",
            (F.length("payload") >= min_revisit_bytes).alias("is_large"),
        )
    )
    digest_stats = (
        digests.where("is_large")
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    )
    canonical_ids = materialize(digest_stats.where(F.col("n") > 1).drop("n"))
    records = lookup(
        hashed_pages, canonical_ids, "digest", spread_by="page_id", keys_like=digests
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(folder: str) -> None:
        filesystem, fs_path = _resolve_uri(folder)
        filesystem.create_dir(fs_path)
        record_counts = records.mapInArrow(
            partial(_write_partition, folder, date, archive_bytes), "records long"
        )
        log.info(
            "Wrote %d records to %d archives",
            *record_counts.agg(F.zeroifnull(F.sum("records")), F.count("*")).first(),
        )

    publish(spark, path, write)


def read_archives(
    spark: SparkSession, path: str, *, with_content: bool = True
) -> DataFrame:
    """Read and verify the ``*.warc.gz`` files at or below ``path``, returning one row per record.

    Each file is streamed by a single task. ``status`` is "ok" or an error code, and fields that can't be recovered
    from a corrupt record are null. ``payload_bytes`` and ``payload_digest`` (hex SHA-256) describe the full payload;
    for a revisit they are the values it declares for the referenced payload. ``with_content`` adds all ``headers``
    and the ``payload`` (null for revisits). Without it, payloads are hashed incrementally and discarded, so a record
    may be larger than a task's memory.
    """
    schema = pa.schema(
        field
        for field in _RECORD_FIELDS
        if with_content or field.name not in _CONTENT_FIELDS
    )
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    ).select("path")
    return files.mapInArrow(partial(_read_partition, schema), from_arrow_schema(schema))


def _write_partition(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (filesystem, fs_path), task = _resolve_uri(folder), TaskContext.get()
    chunks = (
        batch.slice(start, _BATCH_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BATCH_ROWS)
    )
    members = (
        _build_page_record(date=date, **page)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    member, file_index = next(members, None), 0
    while member:
        temp_path = f"{fs_path}/_attempt-{task.taskAttemptId()}-{file_index}"
        record_count = 0
        with filesystem.open_output_stream(temp_path, compression=None) as archive:
            while member and archive.tell() < archive_bytes:
                archive.write(member)
                member, record_count = next(members, None), record_count + 1
        filesystem.move(
            temp_path,
            f"{fs_path}/pages-{task.partitionId():06d}-{file_index:04d}.warc.gz",
        )
        file_index += 1
        yield pa.record_batch({"records": [record_count]})


def _build_page_record(
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    first: int | None,
    date: str,
) -> bytes:
    is_revisit = first is not None and first != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(first, digest),
        }
        headers["Refers-To-Page-ID"] = first
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip_record(headers, http_head.encode() + (b"" if is_revisit else payload))


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _read_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = _resolve_uri(path)
        with filesystem.open_input_file(fs_path) as archive:
            for record in read_records(
                archive, keep_payloads="payload" in schema.names
            ):
                rows.append(_record_to_row(path, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    return {
        "archive": path,
        "offset": record.offset,
        "status": record.status,
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id")),
        "refers_to": parse_int64(headers.get("refers-to-page-id")),
        "payload_bytes": record.payload_bytes,
        "payload_digest": record.payload_digest,
        "headers": headers,
        "payload": record.payload,
    }


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped, Hadoop-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(uri, "/:@"))
