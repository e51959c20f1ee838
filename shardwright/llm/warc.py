"""Read and write WARC archives, and derive metadata and plain-text records from responses.

A records DataFrame holds one complete WARC record per row in the binary column `record`. Every step
is a narrow, row-wise transformation, so there is no shuffle and skew by host has no effect.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, replace, substring

from shardwright.errors import CommitConflict
from shardwright.llm import warc_format as form
from shardwright.llm.markup import Page, parse_page
from shardwright.llm.tasks import (
    BLOCK_BYTES,
    Columns,
    resolve_file_system,
    map_blocks,
    map_partitions,
)
from shardwright.llm.warc_format import MalformedRecord, Message
from shardwright.names import column
from shardwright.operators.documents import column_as_text
from shardwright.sources.files import Folder

MANIFEST = "_manifest.json"
HTTP_TYPE = "application/http"
HTML_TYPES = ("text/html", "application/xhtml+xml")

_DERIVED_SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string, source_block_digest string,
              source_payload_digest string, block_digest string, content string, record binary, error string"""


def build_response_records(captures: DataFrame, key_column: str) -> DataFrame:
    """Build a response record from each row's `url`, `fetched_at`, `http_head` (status line and headers) and `body`.

    Returns the key column, which also feeds into the record id, and `record`. A null head or body is
    treated as empty, a null URL or timestamp omits its header, and identical rows produce identical records.
    """
    utc_seconds = substring(
        column_as_text(captures, "fetched_at"), 1, len("yyyy-MM-dd HH:mm:ss")
    )
    input_df = captures.select(
        column(key_column).alias("key"),
        "url",
        concat(replace(utc_seconds, lit(" "), lit("T")), lit("Z")).alias("date"),
        *[
            coalesce(col(name).cast("binary"), lit(b"")).alias(name)
            for name in ("http_head", "body")
        ],
    )

    def format_batch(block: pa.RecordBatch) -> Columns:
        return block["key"], [
            _format_response_record(*row)
            for row in zip(*[values.to_pylist() for values in block.columns])
        ]

    return map_blocks(
        input_df, format_batch, f"{_key_field_ddl(input_df)}, record binary", "body"
    ).withColumnRenamed("key", key_column)


def derive_records(records: DataFrame, key_column: str) -> DataFrame:
    """Derive a metadata record from every response, and a conversion record from every response with text.

    The metadata record holds JSON: the source's WARC and HTTP headers, its digests, and the page's
    title, meta tags and links. The conversion record holds the plain text. Both reference the response in
    WARC-Refers-To and keep its target URI and date; the metadata record also references the conversion record.

    Returns the key column, `warc_type`, `record_id`, `refers_to`, `target_uri`, the source's two digests,
    the new `block_digest`, the block as `content`, the full `record`, and `error`. A record that is
    null, malformed or fails digest verification produces one row with only the key and `error`. If only
    body decoding fails, `error` is set on the metadata row. Non-HTTP responses produce metadata only.
    Responses truncated by the crawler produce the available text and propagate WARC-Truncated.
    Other record types are dropped. An empty page produces an empty conversion record, duplicate
    records produce duplicate rows, extra columns are ignored, and empty input produces empty output.
    """
    input_df = records.select(column(key_column).alias("key"), "record")
    n_columns = _DERIVED_SCHEMA.count(",") + 1

    def derive_batch(block: pa.RecordBatch) -> Columns:
        source_indices, output_rows = [], []
        for source_index, record in enumerate(block["record"].to_pylist()):
            try:
                derived_rows = _build_derived_records(record or b"")
            except MalformedRecord as error:
                derived_rows = [(*[None] * (n_columns - 1), str(error))]
            source_indices += [source_index] * len(derived_rows)
            output_rows += derived_rows
        return block["key"].take(pa.array(source_indices, pa.int64())), *(
            [row[i] for row in output_rows] for i in range(n_columns)
        )

    return map_blocks(
        input_df,
        derive_batch,
        f"{_key_field_ddl(input_df)}, {_DERIVED_SCHEMA}",
        "record",
    ).withColumnRenamed("key", key_column)


def write_archives(records: DataFrame, path: str) -> list[str]:
    """Write each partition's non-null records as one `.warc.gz` file with a gzip member per record.

    Returns the file paths and lists them in a manifest that is written last. A failed task attempt
    may leave an orphan file that is not in the manifest.
    """
    folder = Folder(records.sparkSession, path)
    if folder.exists(MANIFEST):
        raise CommitConflict(f"{path} holds archives already")
    non_null_df = records.select("record").filter("record IS NOT NULL")
    names = sorted(
        name
        for (name,) in map_partitions(
            non_null_df, partial(_write_partition, folder.uri()), "name string"
        ).collect()
    )
    folder.create(MANIFEST, {"files": names})
    return [folder.path(name) for name in names]


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `paths` into one (`file`, `record`) row per record.

    Each file is streamed by a single task, so files can be any size. The job fails if a file's record
    boundaries cannot be determined.
    """
    schema = "file string, record binary"
    if not paths:
        return spark.createDataFrame([], schema)
    files_df = (
        spark.read.format("binaryFile")
        .load(paths)
        .select(col("_metadata.file_path").alias("file"))
    )
    return map_partitions(files_df, _read, schema)


def _key_field_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _format_response_record(
    key, url: str | None, date: str | None, head: bytes, body: bytes
) -> bytes:
    block = head.rstrip(b"\r\n") + b"\r\n\r\n" + body
    block_digest = form.digest(block)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": form.record_id(str(key), url, date, block_digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": block_digest,
        "WARC-Payload-Digest": form.digest(body),
        "Content-Type": f"{HTTP_TYPE}; msgtype=response",
    }
    return form.format_record(headers.items(), block)


def _build_derived_records(data: bytes) -> list[tuple]:
    source = form.parse_record(data)
    if source.get("WARC-Type") != "response":
        return []
    source_id, target_uri, date = (
        source.get(name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date")
    )
    if not source_id:
        raise MalformedRecord("no record id")
    is_http = source.get("Content-Type", HTTP_TYPE).lower().startswith(HTTP_TYPE)
    response = Message.parse(source.body, "HTTP") if is_http else None
    truncated = source.get("WARC-Truncated")
    digests = _verify_or_compute_digest(
        source, "WARC-Block-Digest", source.body
    ), _payload_digest(source, response, bool(truncated))
    try:
        page, error = response and _extract_page(response, bool(truncated)), None
    except MalformedRecord as decode_error:
        page, error = None, str(decode_error)
    ids = {
        "metadata": form.record_id("metadata", source_id),
        "conversion": form.record_id("conversion", source_id),
    }

    def build_row(
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_to: str | None = None,
    ) -> tuple:
        block = content.encode(errors="replace")
        block_digest = form.digest(block)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": ids[warc_type],
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Truncated": truncated if warc_type == "conversion" else None,
            "WARC-Source-Block-Digest": digests[0],
            "WARC-Source-Payload-Digest": digests[1],
            "WARC-Block-Digest": block_digest,
            "Content-Type": content_type,
        }
        record = form.format_record(headers.items(), block)
        return (
            warc_type,
            ids[warc_type],
            source_id,
            target_uri,
            *digests,
            block_digest,
            block,
            record,
            error,
        )

    metadata = json.dumps(
        _build_wat_envelope(source, response, page, *digests), ensure_ascii=False
    )
    if page is None:
        return [build_row("metadata", "application/json", metadata)]
    return [
        build_row("metadata", "application/json", metadata, ids["conversion"]),
        build_row("conversion", "text/plain; charset=utf-8", page.text),
    ]


def _verify_or_compute_digest(source: Message, header: str, data: bytes) -> str:
    """Verify and return the digest declared in `header`, or compute one if it is missing."""
    declared_digest = source.get(header)
    if declared_digest and not form.digest_matches(declared_digest, data):
        raise MalformedRecord(f"{header} does not match")
    return declared_digest or form.digest(data)


def _payload_digest(source: Message, response: Message | None, truncated: bool) -> str:
    """Verify or compute the payload digest. Crawlers hash either the raw or the transfer-decoded body, so try both."""
    try:
        return _verify_or_compute_digest(
            source, "WARC-Payload-Digest", (response or source).body
        )
    except MalformedRecord:
        return _verify_or_compute_digest(
            source,
            "WARC-Payload-Digest",
            form.extract_payload(response or source, truncated),
        )


def _extract_page(response: Message, truncated: bool) -> Page | None:
    media_type = (
        response.get("Content-Type", HTML_TYPES[0]).partition(";")[0].strip().lower()
    )
    if media_type in HTML_TYPES:
        return parse_page(form.decode_body(response, truncated))
    return (
        Page(form.decode_body(response, truncated))
        if media_type == "text/plain"
        else None
    )


def _build_wat_envelope(
    source: Message,
    response: Message | None,
    page: Page | None,
    block_digest: str,
    payload_digest: str,
) -> dict:
    """Build the metadata envelope using the WAT file layout."""
    payload_metadata = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": block_digest,
    }
    if response is not None:
        version, status, reason = [*response.first_line.split(None, 2), "", ""][:3]
        http_metadata = payload_metadata["HTTP-Response-Metadata"] = {
            "Response-Message": {
                "Version": version,
                "Status": status,
                "Reason": reason,
            },
            "Headers": response.header_map(),
            "Entity-Length": len(response.body),
            "Entity-Digest": payload_digest,
        }
        if page is not None:
            http_metadata["HTML-Metadata"] = {
                "Head": {"Title": page.title, "Metas": page.metas},
                "Links": page.links,
            }
    return {
        "Envelope": {
            "Format": "WARC",
            "WARC-Header-Metadata": source.header_map(),
            "Payload-Metadata": payload_metadata,
        }
    }


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
    fs, root = resolve_file_system(folder)
    fs.create_dir(root)
    with fs.open_output_stream(
        f"{root}/{name}", compression=None, buffer_size=BLOCK_BYTES
    ) as file:
        for record in chain([first_record], records):
            file.write(gzip.compress(record, compresslevel=6, mtime=0))
    yield ([name],)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        fs, path = resolve_file_system(uri)
        with io.BufferedReader(
            fs.open_input_stream(path, compression="detect")
        ) as stream:
            records, buffered_bytes = [], 0
            for record in form.split_records(stream):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= BLOCK_BYTES:
                    yield [uri] * len(records), records
                    records, buffered_bytes = [], 0
            yield [uri] * len(records), records
