"""Convert legacy ARC archives to WARC with payload deduplication, and read WARC archives.

Archives are rows of ``path`` and ``content``, as returned by ``spark.read.format("binaryFile")``.
Each task holds one file in memory at a time, conventionally 100 MB to 1 GB for these formats.

Conversion takes two passes. The first computes each capture's payload digest and selects one
original per digest. The second writes each ARC file as a WARC file. Only capture metadata is
grouped, and only by aggregation, so a payload can have any number of duplicates.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnull,
    lit,
    md5,
    regexp_replace,
    struct,
    substring_index,
)

from holdfast.llm.archive_formats import (
    ArcRecord,
    iter_arc_records,
    parse_headers,
    split_http_response,
    build_warc_record,
    iter_warc_records,
)
from holdfast.llm.staging import join_staged, staging, store
from holdfast.llm.tasks import CHUNK_BYTES, Batches, Columns, map_batches
from holdfast.sources.folders import Folder

MIN_REVISIT_BYTES = 100
DAMAGED = "damaged"

_WARC_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3
_ROW_BATCH_SIZE = 2000


def convert_arc(
    archives: DataFrame,
    folder: str,
    precedence: Column | str = "date",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one ``.warc.gz`` file per ARC file to ``folder`` and return per-file record counts.

    The version block maps to ``warcinfo``, HTTP captures to ``response`` and other records to
    ``resource``. HTTP captures with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first by ``precedence`` stays a response and the rest become ``revisit``
    records. ``precedence`` can reference ``url``, ``date`` and the ``http_headers`` map. Nulls sort
    last, and ties are broken by record id.

    File names and record ids are derived from the archive's name and content, so reruns and task
    retries are idempotent and duplicate rows map to the same file. Files are committed by rename,
    on any file system supported by ``pyarrow.fs``. Incomplete records are marked as truncated, and
    unreadable sections are counted in ``n_damaged``. Null content is treated as an empty archive.
    """
    spark = archives.sparkSession
    output_uri = Folder(spark, folder).uri()
    file_system, path = pyarrow.fs.FileSystem.from_uri(output_uri.replace(" ", "%20"))
    file_system.create_dir(path)

    content = coalesce("content", lit(b""))
    stem = regexp_replace(substring_index("path", "/", -1), r"\.arc(\.gz)?$", "")
    filename = concat(
        concat_ws("-", stem, md5(content).substr(1, 16)), lit(_WARC_SUFFIX)
    )
    files = archives.select(
        "path", filename.alias("warc_file"), content.alias("content")
    )

    with staging(spark) as stage:
        schema = """warc_file string, offset bigint, record_id string, url string, date string,
            http_headers map<string, string>, digest binary"""
        captures = map_batches(
            files, partial(_list_captures, least=min_revisit_bytes), schema
        )
        precedence = col(precedence) if isinstance(precedence, str) else precedence
        captures = stage(
            captures.withColumn("precedence", precedence).drop("http_headers")
        )
        sort_key = struct(
            isnull("precedence"), "precedence", "record_id", "url", "date"
        )
        originals = captures.groupBy("digest").agg(
            F.min(sort_key).alias("original"), count("*")
        )
        originals = stage(
            originals.filter(originals[2] > 1).select("digest", "original")
        )
        revisit = struct(
            "offset", "original.record_id", "original.url", "original.date"
        )
        revisits = stage(
            join_staged(captures, originals, "digest")
            .filter(col("record_id") != col("original.record_id"))
            .groupBy("warc_file")
            .agg(collect_set(revisit).alias("revisits"))
        )
        write_files = partial(_write_warc_files, file_system=file_system, folder=path)
        schema = """path string, warc_file string, n_records bigint, n_revisits bigint,
            n_damaged bigint"""
        return store(
            map_batches(
                join_staged(files, revisits, "warc_file", "left"), write_files, schema
            )
        )


def load_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the WARC files in ``folder`` as rows of ``path`` and ``content``."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path", "content")


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC archives into one row per record, with its headers and stored ``payload``.

    Revisit records have an empty payload; ``refers_to`` identifies the record that stores it. A
    truncated file ends with a row of type ``damaged``. Null content is treated as an empty archive.
    """
    schema = """path string, record_type string, record_id string, url string, date string,
        refers_to string, warc_headers map<string, string>, http_headers map<string, string>,
        payload binary"""
    return map_batches(archives.select("path", "content"), _parse_warc_files, schema)


def _iter_files(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _batch_rows(rows: Iterable[dict]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if buffered_bytes >= 4 * CHUNK_BYTES or len(buffer) == _ROW_BATCH_SIZE:
            yield _rows_to_columns(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _rows_to_columns(buffer)


def _rows_to_columns(rows: list[dict]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}


def _record_id(warc_file: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_file}#{offset}').urn}>"


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _list_captures(batches: Batches, least: int) -> Iterator[Columns]:
    """Return metadata for complete HTTP captures with payloads of at least ``least`` bytes."""

    def iter_captures(file: dict) -> Iterator[dict]:
        for record in filter(None, iter_arc_records(file["content"])):
            http_head, payload = split_http_response(record.content)
            if (
                http_head
                and len(payload) >= least
                and not (record.truncated or record.describes_file)
            ):
                yield {
                    "warc_file": file["warc_file"],
                    "offset": record.offset,
                    "record_id": _record_id(file["warc_file"], record.offset),
                    "url": record.url,
                    "date": record.timestamp,
                    "http_headers": parse_headers(http_head),
                    "digest": hashlib.sha256(payload).digest(),
                }

    return _batch_rows(
        capture for file in _iter_files(batches) for capture in iter_captures(file)
    )


def _write_warc_files(
    batches: Batches, file_system: pyarrow.fs.FileSystem, folder: str
) -> Iterator[Columns]:
    for file in _iter_files(batches):
        filename = file["warc_file"]
        counts = Counter(n_records=0, n_revisits=0, n_damaged=0)
        originals = {revisit["offset"]: revisit for revisit in file["revisits"] or []}
        temp_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
        warcinfo_id = None
        with file_system.open_output_stream(temp_path, None, CHUNK_BYTES) as stream:
            for record in iter_arc_records(file["content"]):
                counts["n_damaged"] += record is None or record.truncated
                if record is None:
                    continue
                warc_record = _to_warc_record(
                    record, filename, warcinfo_id, originals.get(record.offset)
                )
                stream.write(gzip.compress(warc_record, _GZIP_LEVEL, mtime=0))
                counts.update(n_records=1, n_revisits=record.offset in originals)
                if record.describes_file:
                    warcinfo_id = _record_id(filename, record.offset)
        file_system.move(temp_path, f"{folder}/{filename}")
        yield _rows_to_columns(
            [{"path": file["path"], "warc_file": filename, **counts}]
        )


def _to_warc_record(
    record: ArcRecord, warc_file: str, warcinfo_id: str | None, original: dict | None
) -> bytes:
    """Convert an ARC record to WARC, as a revisit record if ``original`` is given."""
    block, (http_head, payload) = record.content, split_http_response(record.content)
    headers = {
        "WARC-Type": "response" if http_head else "resource",
        "WARC-Record-ID": _record_id(warc_file, record.offset),
        "WARC-Date": record.timestamp,
        "Content-Type": (
            "application/http; msgtype=response" if http_head else record.content_type
        ),
        "WARC-Truncated": "unspecified" if record.truncated else None,
    }
    if record.describes_file:
        headers |= {
            "WARC-Type": "warcinfo",
            "WARC-Filename": warc_file,
            "Content-Type": "text/plain",
        }
    else:
        headers |= {
            "WARC-Target-URI": record.url.replace(" ", "%20"),
            "WARC-IP-Address": (
                None if record.ip in ("-", "0", "0.0.0.0") else record.ip
            ),
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-Payload-Digest": _digest(payload),
        }
    if original:
        block = http_head
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"].replace(" ", "%20"),
            "WARC-Refers-To-Date": original["date"],
        }
    return build_warc_record(headers | {"WARC-Block-Digest": _digest(block)}, block)


def _parse_warc_files(batches: Batches) -> Iterator[Columns]:
    def iter_records(file: dict) -> Iterator[dict]:
        for record in iter_warc_records(file["content"] or b""):
            headers, block = record or ({"warc-type": DAMAGED}, b"")
            is_http = headers.get("content-type", "").startswith("application/http")
            http_head, payload = split_http_response(block) if is_http else (b"", block)
            yield {
                "path": file["path"],
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "refers_to": headers.get("warc-refers-to"),
                "warc_headers": headers,
                "http_headers": parse_headers(http_head),
                "payload": payload,
            }

    return _batch_rows(
        record for file in _iter_files(batches) for record in iter_records(file)
    )
