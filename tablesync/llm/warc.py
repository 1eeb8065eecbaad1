"""Write pages to WARC 1.1 archives and fetch them by URL or by site.

An archive is a folder containing ``records`` (the WARC files) and ``index`` (a two-level capture
index, see :mod:`tablesync.llm.capture_index`). Each record is a separate gzip member. Payloads are
deduplicated: later captures are written as revisit records, whose index entries also hold the
location of the original payload. The index is published last, so its presence marks the archive
as complete. Tasks access the folder through ``pyarrow.fs``.

If a task is lost after finishing a file, its retry writes the same records to a new file. The
``files`` table lists only the files referenced by the index, so reading those yields each record
exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    from_json,
    isnull,
    length,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
)

from tablesync.functions.times import as_utc
from tablesync.llm.batches import SLICE_BYTES, slice_batches_by_bytes
from tablesync.llm.capture_index import lookup_keys, site_prefixes, url_key, write_index
from tablesync.llm.files import GzipMemberReader, GzipMemberWriter
from tablesync.operators.joins import lookup_exact
from tablesync.session import get_shuffle_partitions
from tablesync.sources.folders import Folder, materialize, temporary_steps
from tablesync.sources.tables import SnapshotTable

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_LOCATION_DDL = "struct<file: string, offset: bigint, length: bigint>"
_LOCATION_ARROW_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def format_record(page: dict, date: str) -> bytes:
    """Serialise a page as a WARC record: a revisit if ``refers_to`` is set, else a response."""
    original_id = page["refers_to"]
    digest = page["digest"]
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        page["payload"] if original_id is None else b""
    )
    headers = {
        "WARC-Type": RESPONSE if original_id is None else REVISIT,
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest)
        headers["Refers-To-Page-ID"] = original_id
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP payload."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    return headers, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


def _write_records(
    batches: Iterable[pa.RecordBatch], folder_uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    slices = slice_batches_by_bytes(batches, "payload")
    batch = next(slices, None)
    while batch is not None:
        with GzipMemberWriter(folder_uri, ".warc.gz") as writer:
            while batch is not None and writer.size < file_bytes:
                records = (format_record(page, date) for page in batch.to_pylist())
                locations = pa.array(
                    [(writer.name, *writer.append(r)) for r in records],
                    _LOCATION_ARROW_TYPE,
                )
                yield batch.drop_columns("payload").append_column("record", locations)
                batch = next(slices, None)


def write_archive(
    pages: DataFrame,
    archive: Folder,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    file_bytes: int = 2**30,
    block_lines: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to a new archive, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the lowest
    non-null id are written as responses and the rest as revisits. Null HTML becomes an empty
    payload, and a null URL is recorded as ``about:blank``. Duplicate rows each get a record, and
    empty input produces an empty archive. Each task rolls over to a new file after about
    ``file_bytes``. Other columns are ignored.
    """
    if (archive / "index" / "shards").exists():
        raise FileExistsError(f"{archive.path} holds an archive already")
    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    hashed = pages.select(
        col(id_col).cast("long").alias("page_id"),
        col(url_col).alias("url"),
        sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    write_partition = partial(
        _write_records,
        folder_uri=(archive / "records").uri(),
        date=as_utc(captured_at).strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
    )
    with temporary_steps():
        by_digest = hashed.filter(length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        by_digest = by_digest.agg(
            F.min("page_id").alias("original"), count("*").alias("n")
        )
        # Materialise so that pages are shuffled only if there are too many duplicates to broadcast.
        originals = materialize(by_digest.filter("n > 1").drop("n"))
        refers_to = nullif("original", "page_id").alias("refers_to")
        with_refs = hashed.join(originals, "digest", "left").select(
            *hashed.columns, refers_to
        )
        schema = f"page_id long, url string, digest string, refers_to long, record {_LOCATION_DDL}"
        captures = materialize(with_refs.mapInArrow(write_partition, schema))
        size_aggs = [count("*").alias("records"), F.sum("record.length").alias("bytes")]
        SnapshotTable(archive / "files").write(
            captures.groupBy("record.file").agg(*size_aggs)
        )

        locations = captures.filter(isnull("refers_to")).join(
            originals, "digest", "semi"
        )
        locations = locations.groupBy("digest", col("page_id").alias("refers_to"))
        locations = locations.agg(F.min("record").alias("original"))
        value = to_json(struct("url", "record", "original")).alias("value")
        entries = lookup_exact(captures, locations, ["digest", "refers_to"])
        entries = materialize(entries.select(url_key("url").alias("key"), value))
        write_index(entries, archive / "index", block_lines)


def list_archive_files(archive: Folder) -> DataFrame:
    """List each WARC ``file`` in an archive with its total ``records`` and ``bytes``."""
    return SnapshotTable(archive / "files").read()


def _read_records(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    with closing(GzipMemberReader(folder_uri)) as reader, closing(
        GzipMemberReader(folder_uri)
    ) as original_reader:
        for capture in (row for batch in batches for row in batch.to_pylist()):
            headers, payload = parse_record(reader.read(*capture["record"].values()))
            if headers["WARC-Type"] == REVISIT:
                _, payload = parse_record(
                    original_reader.read(*capture["original"].values())
                )
            page_id, refers_to = (
                int(headers[name]) if name in headers else None
                for name in ("Page-ID", "Refers-To-Page-ID")
            )
            values = (page_id, capture["url"], headers["WARC-Type"], refers_to, payload)
            records.append(dict(zip(_RECORD_SCHEMA.names, values)))
            buffered_bytes += len(payload) + capture["record"]["length"]
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _fetch_records(found: DataFrame, archive: Folder) -> DataFrame:
    """Read the records referenced by the given index entries."""
    entry = from_json(
        "value", f"url string, record {_LOCATION_DDL}, original {_LOCATION_DDL}"
    )
    captures = found.select(entry.alias("entry")).select("entry.*")
    # Partition by file and byte range so that each task reads sequentially.
    partition_keys = [col("record.file"), floor(col("record.offset") / SLICE_BYTES)]
    partitioned = captures.repartition(
        get_shuffle_partitions(found.sparkSession), *partition_keys
    )
    read_partition = partial(_read_records, folder_uri=(archive / "records").uri())
    schema = (
        "page_id long, url string, record_type string, refers_to long, payload binary"
    )
    return partitioned.sortWithinPartitions("record").mapInArrow(read_partition, schema)


def fetch_pages(urls: DataFrame, archive: Folder, url_col: str = "url") -> DataFrame:
    """Fetch each capture of the given URLs once, using index lookups and range reads.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``, even for
    revisits. URLs are matched by :func:`url_key`, so a null URL matches pages that had no URL.
    """
    return _fetch_records(
        lookup_keys(urls.select(url_key(url_col).alias("key")), archive / "index"),
        archive,
    )


def fetch_sites(hosts: DataFrame, archive: Folder, host_col: str = "host") -> DataFrame:
    """Fetch each capture of the given hosts and their subdomains once.

    Returns the same columns as :func:`fetch_pages`. Matching is ASCII case-insensitive and treats
    the port as part of the host. Null and empty hosts match nothing, and hosts of 200 characters or
    more are not supported. A large site spans several index shards, so several tasks read it.
    """
    valid_hosts = hosts.filter(col(host_col) != "")
    prefixes = valid_hosts.select(explode(site_prefixes(host_col)).alias("key"))
    return _fetch_records(
        lookup_keys(prefixes, archive / "index", as_prefix=True).distinct(), archive
    )
