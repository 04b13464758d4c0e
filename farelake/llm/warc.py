"""Derive metadata (WAT) and plain-text (WET) records from the responses in WARC files.

    records = read_archives(spark, "/crawl/warc")
    write_archives(derive_records(records), "/crawl/derived")

Each step works record by record, without a shuffle.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm import warc_format
from farelake.llm.batches import TEXT_BYTES_PER_CHUNK, Batches, map_batches
from farelake.llm.html_text import Page, parse_page
from farelake.llm.warc_format import Message, digest, digest_matches
from farelake.sources.folders import list_files, open_file

HTML_TYPES = ("text/html", "application/xhtml+xml")

_ARCHIVE_SCHEMA = pa.schema(
    dict(
        file_name=pa.string(),
        record_no=pa.int64(),
        record=pa.binary(),
        problem=pa.string(),
    )
)
_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_is_intact": pa.bool_(),
        "record": pa.binary(),
        "problem": pa.string(),
    }
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files into `file_name`, `record_no` and binary `record` columns.

    Files of any size are streamed. A corrupt file yields the records before the corruption, then a row with the error
    in `problem`.
    """

    def read_files(batches: Batches) -> Batches:
        for file in (file for batch in batches for file in batch.to_pylist()):
            yield from _to_batches(
                _read_archive_records(file["uri"], file["file_name"]), _ARCHIVE_SCHEMA
            )

    return map_batches(
        list_files(spark, folder), read_files, from_arrow_schema(_ARCHIVE_SCHEMA)
    )


def derive_records(records: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """Derive a `metadata` record for each response in the binary column `record`, plus a `conversion` if it has text.

    Both reference the response by id, URI and date, and the metadata links to the conversion via WARC-Concurrent-To.
    The metadata contains all of the source's WARC and HTTP headers, its digests, and the page's title, meta tags and
    links. `source_is_intact` indicates whether the source's block digest is valid. Record ids are derived from the
    source id (or its digest if it has no id), so duplicate responses produce identical records. A conversion inherits
    the response's WARC-Truncated header.

    Other record types are skipped. A null or unparseable record produces one row with only `problem` set, and a body
    that cannot be decoded produces its metadata row with `problem` set. An empty page produces an empty conversion,
    long pages are not truncated, and empty input gives empty output. The columns in `carry` are passed through, and
    all others are ignored.
    """
    carry = list(carry)
    if conflicts := set(carry) & set(_DERIVED_SCHEMA.names):
        raise ValueError(
            f"Rename {sorted(conflicts)} to carry them: the result has columns of these names"
        )

    def derive_batches(batches: Batches) -> Batches:
        for batch in batches:
            derived = [
                _derive_from_record(record) for record in batch["record"].to_pylist()
            ]
            source_indices = pa.array(
                [index for index, rows in enumerate(derived) for _ in rows], pa.int64()
            )
            derived_batch = pa.RecordBatch.from_pylist(
                [row for rows in derived for row in rows], _DERIVED_SCHEMA
            )
            passthrough_columns = [batch[name].take(source_indices) for name in carry]
            yield pa.record_batch(
                [*passthrough_columns, *derived_batch.columns],
                [*carry, *_DERIVED_SCHEMA.names],
            )

    schema = records.select(*carry).schema
    for field in from_arrow_schema(_DERIVED_SCHEMA):
        schema = schema.add(field)
    return map_batches(
        records.select(*carry, F.col("record").cast("binary")), derive_batches, schema
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write derived records to a new folder as gzipped WARC files, partitioned by `warc_type`."""
    terminator = warc_format.RECORD_END
    trimmed_record = F.substring(
        "record", F.lit(1), F.octet_length("record") - len(terminator)
    ).cast("string")
    writer = (
        records.where("record IS NOT NULL")
        .select("warc_type", trimmed_record)
        .write.partitionBy("warc_type")
    )
    writer.text(folder, compression="gzip", lineSep=terminator.decode())


def _read_archive_records(uri: str, file_name: str) -> Iterator[dict]:
    record_no = 0
    try:
        with io.BufferedReader(open_file(uri)) as file:
            for record in warc_format.split_records(
                gzip.open(file) if file.peek(2)[:2] == b"\x1f\x8b" else file
            ):
                yield {"file_name": file_name, "record_no": record_no, "record": record}
                record_no += 1
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"file_name": file_name, "record_no": record_no, "problem": str(error)}


def _to_batches(rows: Iterator[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("record", b""))
        if buffered_bytes >= TEXT_BYTES_PER_CHUNK:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _derive_from_record(data: bytes | None) -> list[dict]:
    try:
        source = warc_format.parse_record(data or b"")
    except ValueError as error:
        return [{"problem": str(error)}]
    fields = source.by_name()
    if fields.get("warc-type", "").lower() != "response":
        return []

    is_http = source.body.startswith(b"HTTP/")
    response = (
        warc_format.parse_message(source.body)
        if is_http
        else Message("", [], source.body)
    )
    try:
        page, problem = _extract_page(response) if is_http else None, None
    except ValueError as error:
        page, problem = None, str(error)
    shared = {
        "refers_to": fields.get("warc-record-id")
        or warc_format.record_id(digest(data)),
        "target_uri": fields.get("warc-target-uri"),
        "source_payload_digest": fields.get("warc-payload-digest")
        or digest(response.body),
        "source_is_intact": digest_matches(
            fields.get("warc-block-digest"), source.body
        ),
        "problem": problem,
    }

    def build_row(
        warc_type: str,
        content_type: str,
        block: bytes,
        *extra_headers: tuple[str, str | None],
    ) -> dict:
        record_id = warc_format.record_id(f"{warc_type} {shared['refers_to']}")
        block_digest = digest(block)
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Target-URI", shared["target_uri"]),
            ("WARC-Date", fields.get("warc-date")),
            ("WARC-Refers-To", shared["refers_to"]),
            *extra_headers,
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type),
        ]
        record = warc_format.build_record(headers, block)
        return shared | {
            "warc_type": warc_type,
            "record_id": record_id,
            "block_digest": block_digest,
            "record": record,
        }

    truncated = ("WARC-Truncated", fields.get("warc-truncated"))
    conversions = (
        [
            build_row(
                "conversion", "text/plain; charset=utf-8", page.text.encode(), truncated
            )
        ]
        if page
        else []
    )
    concurrent_headers = [
        ("WARC-Concurrent-To", row["record_id"]) for row in conversions
    ]
    envelope = _build_envelope(
        source,
        response,
        page,
        fields.get("warc-block-digest"),
        shared["source_payload_digest"],
    )
    block = json.dumps(
        {"Envelope": envelope}, ensure_ascii=False, separators=(",", ":")
    ).encode()
    return [
        build_row("metadata", "application/json", block, *concurrent_headers),
        *conversions,
    ]


def _extract_page(response: Message) -> Page | None:
    """Extract the page from an HTML or plain-text response. Without a content type, a leading tag implies HTML."""
    content_type = response.by_name().get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain", ""):
        return None
    text = warc_format.decode_text(warc_format.decode_http_body(response), content_type)
    if media_type == "text/plain":
        return Page(text, None, [], [])
    return parse_page(text) if media_type or text.lstrip().startswith("<") else None


def _build_envelope(
    source: Message,
    response: Message,
    page: Page | None,
    block_digest: str | None,
    payload_digest: str,
) -> dict:
    response_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
        ),
        "Headers": response.as_json(),
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        response_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    return {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.as_json(),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.body),
            "Block-Digest": block_digest or digest(source.body),
            "HTTP-Response-Metadata": response_metadata,
        },
    }
