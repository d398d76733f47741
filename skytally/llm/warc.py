"""Read and write deduplicated WARC archives, where duplicate payloads become revisit records.

Only headers are shuffled to match revisits to their originals. Payloads are deduplicated map-side
before their single shuffle, so a heavily duplicated page does not cause skew.
"""

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm import storage, warc_format
from skytally.llm.frames import materialize, text_or_empty, with_group_aggregates
from skytally.llm.warc_format import RESPONSE, REVISIT

ARCHIVE_BYTES = 1024**3

_COMPRESSION_LEVEL = 4
_BATCH_BYTES = 8 * 1024**2
_RECORD_SCHEMA = (
    "page_id long, url string, date string, record_id string, record_type string,"
    " refers_to_record string, payload_digest string, payload_bytes long, http_head binary,"
    " payload binary"
)


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert ``pages`` (page_id, url, html) to captures for ``write_archives``.

    Null html becomes an empty payload.
    """
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(_format_warc_date(captured_at)).alias("date"),
        F.lit(None).cast("binary").alias("http_head"),
        text_or_empty("html").cast("binary").alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per capture with new WARC headers, and return the file manifest.

    ``captures`` has ``page_id``, ``url``, ``date``, ``http_head`` (null for plain HTML) and
    ``payload``. Payloads of at least ``min_bytes`` are deduplicated: the capture with the smallest
    ``page_id`` (nulls last) becomes the response and the rest become revisits, so duplicate rows
    yield a single response. Smaller payloads are always written as responses. Output rolls over to
    a new file once the current one reaches ``archive_bytes``.
    """
    payload = F.coalesce("payload", F.lit(b""))
    # SHA-1 collisions can be crafted, so the deduplication key includes a second hash.
    digest = F.struct(F.unhex(F.sha1(payload)), F.xxhash64(payload))
    # Match the exact type of the materialized digests so the join reuses the deduplication shuffle.
    digest = digest.cast("struct<sha1: binary, check: long>")
    is_small = F.length(payload) < min_bytes
    headers = captures.select(
        "page_id",
        "url",
        F.coalesce("date", F.lit(_format_warc_date(None))).alias("date"),
        "http_head",
        digest.alias("digest"),
        F.length(payload).alias("payload_bytes"),
        F.when(is_small, payload).alias("payload"),
        F.format_string("<urn:uuid:%s>", F.expr("uuid()")).alias("record_id"),
    )
    headers = materialize(headers, "headers")

    sort_key = F.struct(
        F.col("page_id").isNull(), "page_id", "url", "date", "record_id"
    )
    candidates = headers.where(F.col("payload").isNull()).drop("payload")
    candidates = with_group_aggregates(
        candidates, ["digest"], {"original": F.min(sort_key)}, ["record_id"]
    )
    candidates = materialize(candidates, "originals")
    is_original = F.col("record_id") == F.col("original.record_id")
    payloads = captures.where(~is_small).select(
        digest.alias("digest"), payload.alias("payload")
    )
    responses = payloads.dropDuplicates(["digest"]).join(
        candidates.where(is_original), "digest"
    )

    records = responses.drop("original").unionByName(
        headers.where(F.col("payload").isNotNull())
    )
    records = records.unionByName(
        candidates.where(~is_original), allowMissingColumns=True
    )
    files = records.mapInArrow(
        lambda batches: _write_files(batches, output_dir, archive_bytes),
        "file string, n_records long, n_bytes long",
    )
    return storage.write_manifest(files, output_dir)


def list_archive_paths(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``path`` of each archive that ``write_archives`` committed to ``directory``."""
    files = storage.read_manifest(spark, directory)
    return files.select(F.concat(F.lit(f"{directory}/"), "file").alias("path"))


def read_archives(paths: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the plain or gzipped archives in the ``path`` column.

    For responses, ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the
    payload. Revisits use the digest in their header; their payload and size are null until
    ``resolve_revisits``. Archives are streamed, so they can be any size. A corrupt archive fails
    the job.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row in _read_file(path):
                rows.append(row if with_payloads else row | {"payload": None})
                buffered_bytes += 1024 + (row["payload_bytes"] or 0)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return storage.repartition_files(paths.select("path")).mapInArrow(
        read_partition, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit with its original's payload and page ID (as ``refers_to``).

    Among responses with the same digest, the original is the one the revisit references, falling
    back to the smallest ``page_id``. Revisits with no matching digest keep their null values.
    """
    records = materialize(records, "records")
    is_response = F.col("record_type") == RESPONSE
    responses = records.where(is_response)
    original = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "record_id", "payload_bytes")
    )
    by_record = responses.groupBy(
        "payload_digest", F.col("record_id").alias("refers_to_record")
    )
    by_record = materialize(by_record.agg(original.alias("named")), "named")
    by_digest = materialize(
        by_record.groupBy("payload_digest").agg(F.min("named").alias("first")), "first"
    )

    # The lookup tables are materialized so that Spark can split skewed partitions in these joins.
    revisits = records.where(~is_response).drop("payload", "payload_bytes")
    revisits = revisits.join(by_record, ["payload_digest", "refers_to_record"], "left")
    revisits = revisits.join(by_digest, "payload_digest", "left")
    resolved = F.coalesce("named", "first")
    revisits = revisits.withColumns(
        {
            "refers_to": resolved["page_id"],
            "payload_bytes": resolved["payload_bytes"],
            "refers_to_record": F.coalesce(resolved["record_id"], "refers_to_record"),
        }
    )
    revisits = materialize(revisits.drop("named", "first"), "revisits")

    join_keys = ["payload_digest", "refers_to_record"]
    payloads = responses.withColumn("refers_to_record", F.col("record_id")).select(
        *join_keys, "payload"
    )
    payloads = payloads.dropna().join(
        revisits.select(join_keys).distinct(), join_keys, "left_semi"
    )
    revisits = revisits.join(
        materialize(payloads.dropDuplicates(join_keys), "payloads"), join_keys, "left"
    )
    return responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits
    )


def deduplicate_archives(
    paths: DataFrame, output_dir: str, min_bytes: int = 0
) -> DataFrame:
    """Rewrite archives, e.g. from multiple crawls, deduplicating payloads across all of them.

    Raises ValueError if a revisit's original is missing from the input, to avoid data loss.
    """
    captures = resolve_revisits(read_archives(paths))
    if (
        orphan := captures.where(F.col("payload_bytes").isNull())
        .select("record_id")
        .first()
    ):
        raise ValueError(f"no archive holds the original of revisit {orphan.record_id}")
    return write_archives(captures, output_dir, min_bytes)


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], output_dir: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write archives with one gzip member per record, so records can be indexed by offset."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for first_row in rows:
        filename = storage.make_unique_filename(".warc.gz")
        n_records = 0
        with storage.create_file(f"{output_dir}/{filename}") as sink:
            n_bytes = sink.write(gzip.compress(_format_warcinfo(filename)))
            for row in chain([first_row], rows):
                n_bytes += sink.write(
                    gzip.compress(_serialize_record(row), _COMPRESSION_LEVEL, mtime=0)
                )
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        yield pa.RecordBatch.from_pylist(
            [{"file": filename, "n_records": n_records, "n_bytes": n_bytes}]
        )


def _format_warcinfo(filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(None),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.format_record(headers, b"software: skytally\r\n")


def _serialize_record(row: dict) -> bytes:
    original = row["original"]
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "WARC-Target-URI": warc_format.encode_uri(row["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']['sha1']).decode()}",
        "Page-ID": row["page_id"],
        "Content-Type": warc_format.HTTP_RESPONSE_CONTENT_TYPE,
    }
    if original:
        headers |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": warc_format.encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    http_headers = row["http_head"] or warc_format.build_http_headers(
        row["payload_bytes"]
    )
    return warc_format.format_record(headers, http_headers + (row["payload"] or b""))


def _read_file(path: str) -> Iterator[dict]:
    with storage.open_file(path) as source:
        is_gzip = source.read_at(2, 0) == b"\x1f\x8b"
        stream = io.BufferedReader(
            pa.CompressedInputStream(source, "gzip") if is_gzip else source
        )
        for headers, block in warc_format.parse_records(stream):
            if headers.get("warc-type") in (RESPONSE, REVISIT):
                yield _record_to_row(headers, block)


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        warc_format.split_http_message(block) if is_http else (None, block)
    )
    if headers["warc-type"] == RESPONSE:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
        payload = None
    return {
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": None if payload is None else len(payload),
        "http_head": http_headers,
        "payload": payload,
    }
