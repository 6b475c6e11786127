"""Write crawled pages to WARC 1.1 archives and read them back.

Each page is stored as an HTTP response with chunked transfer encoding. Responses that exceed the segment size are
split into an initial record and continuation records, and duplicate payloads are stored as revisit records.
The reader reassembles and decodes records regardless of the location or order of their segments.
"""

import base64
import gzip
import hashlib
import io
import re
import string
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import takewhile
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    md5,
    min_by,
    nullif,
    pandas_udf,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.storage import new_scratch_path

CRAWL_TIME = datetime(2025, 1, 1)
CHUNK_BYTES = 4096
MAX_FILE_BYTES = 128 << 20
MAX_MEMBER_BYTES = (16 << 20) - 1
BATCH_BYTES = 4 << 20

HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
# Profile URI defined by the WARC standard for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE
)
CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")

RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_records(
    page, warc_date: str, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Yield the header fields and content block of each WARC record for one page."""
    common_fields = {
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
    }
    response_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{_base32_sha1(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original_id"] not in (None, page["record_id"]):
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
        }
        yield response_fields | revisit_fields, HTTP_RESPONSE_HEADER
        return

    chunks = [
        page["payload"][start : start + CHUNK_BYTES]
        for start in range(0, len(page["payload"]), CHUNK_BYTES)
    ]
    block = HTTP_RESPONSE_HEADER + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    yield response_fields | {
        "WARC-Segment-Number": 1 if len(block) > segment_bytes else None
    }, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, page['record_id'] + str(segment_number)).urn}>",
            **common_fields,
            "WARC-Segment-Origin-ID": page["record_id"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation_fields, block[start : start + segment_bytes]


def write_warc(
    pages_df: DataFrame,
    folder: str,
    crawl_time: datetime = CRAWL_TIME,
    segment_bytes: int = 16 << 10,
    min_revisit_bytes: int = 0,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to WARC files in a new folder, with one gzip member per record.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last) is stored
    and the rest become revisit records. Null HTML becomes an empty payload, a null URL becomes ``about:blank``,
    and other columns are ignored. Record ids are derived from the row, so duplicate rows produce duplicate records
    and a retried task writes identical bytes. Files are named by Spark but use the ``.warc.gz`` format.
    Very large pages simply span more segments, and empty input produces an archive with no records.
    """
    if not 0 < segment_bytes <= 8 << 20:
        raise ValueError("segment_bytes must lie between 1 byte and 8 MiB")
    spark = pages_df.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    row_hash = md5(to_json(struct("page_id", "url", "content")))
    captures_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    captures_df = captures_df.withColumn(
        "record_id",
        regexp_replace(
            row_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
    )

    # Materialize this table so Spark knows its size and can broadcast it if small, or else split skewed partitions.
    originals_path = new_scratch_path(spark)
    first_capture = F.min(struct(col("page_id").isNull(), "page_id", "record_id"))
    (
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            first_capture["record_id"].alias("original_id"), count("*").alias("copies")
        )
        .where(col("copies") > 1)
        .select("content", "original_id")
        .write.parquet(originals_path)
    )
    captures_df = captures_df.join(
        spark.read.parquet(originals_path), "content", "left"
    ).drop("content")
    warc_date = f"{crawl_time:%Y-%m-%dT%H:%M:%SZ}"

    def compress_records(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                members = []
                for page in batch.slice(start, 256).to_pylist():
                    for fields, block in _build_page_records(
                        page, warc_date, segment_bytes
                    ):
                        header = "".join(
                            f"{name}: {value}\r\n"
                            for name, value in fields.items()
                            if value is not None
                        )
                        record = (
                            f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
                            + block
                        )
                        record += b"\r\n\r\n"
                        members += [
                            gzip.compress(
                                record[offset : offset + MAX_MEMBER_BYTES],
                                compresslevel=1,
                                mtime=0,
                            )[:-1]
                            for offset in range(0, len(record), MAX_MEMBER_BYTES)
                        ]
                yield pa.record_batch({"member": pa.array(members, pa.binary())})

    # Spark's text writer commits files safely on any storage system, but appends a separator to each row. A gzip
    # member under 16 MiB uncompressed ends in a zero byte, so that byte is stripped above and restored by lineSep.
    (
        captures_df.mapInArrow(compress_records, "member binary")
        .select(col("member").cast("string"))
        .write.option("maxRecordsPerFile", MAX_FILE_BYTES // segment_bytes)
        .text(folder, compression="none", lineSep="\0")
    )


def _parse_archive_records(content: bytes) -> Iterator[tuple[dict, bytes, str | None]]:
    """Yield (header fields, block, error) for each record in a file. On corruption, yield an error record and stop."""
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content[:2] == b"\x1f\x8b"
        else io.BytesIO(content)
    )
    try:
        for version_line in stream:
            if not version_line.strip():
                continue
            if not version_line.startswith(b"WARC/"):
                raise ValueError("no WARC version line")
            header = b"".join(takewhile(bytes.strip, stream)).decode(errors="replace")
            lines = (
                line.partition(":")
                for line in re.sub(r"\r?\n[ \t]+", " ", header).rstrip().split("\n")
            )
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            if not re.fullmatch(r"[0-9]{1,9}", fields.get("content-length", "")):
                raise ValueError("no usable content length")
            block = stream.read(int(fields["content-length"]))
            yield fields, block, (
                None
                if len(block) == int(fields["content-length"])
                else "truncated record"
            )
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield {}, b"", f"unreadable archive: {error}"


def _parse_files(batches):
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records, buffered_bytes = [], 0
            for fields, block, error in _parse_archive_records(content.as_py()):
                records.append(
                    {"file": path, "fields": fields, "block": block, "problem": error}
                )
                buffered_bytes += len(block) + 1024
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RAW_RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, RAW_RECORD_SCHEMA)


def _extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP message body with any chunked encoding removed, or None if the framing is malformed."""
    header, separator, body = message.partition(b"\r\n\r\n")
    if not separator:
        return None
    if not CHUNKED_ENCODING_PATTERN.search(header):
        return body
    chunks, position = [], 0
    while size_line := CHUNK_SIZE_PATTERN.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    return None


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of plain or gzipped WARC files into one row per logical record.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``, ``file``, the ``payload``
    with its base32 SHA-1 as ``payload_digest`` (both null for revisits), and ``problem`` (null for valid records).
    Corrupt records are retained with a null payload. Only segmented records are shuffled, and their segments are
    deduplicated. The archives are decompressed and parsed once, then staged in a scratch folder.
    Each task holds one file in memory at a time, with a maximum file size of 2 GB.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    fields = col("fields")
    parsed_df = files_df.mapInArrow(
        _parse_files, from_arrow_schema(RAW_RECORD_SCHEMA)
    ).select(
        coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"]).alias(
            "record_id"
        ),
        fields["warc-segment-number"].try_cast("int").alias("number"),
        fields["warc-segment-total-length"].try_cast("long").alias("total_length"),
        struct(
            fields["warc-type"].alias("record_type"),
            fields["page-id"].try_cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            fields["warc-refers-to"].alias("refers_to_record"),
            fields["warc-payload-digest"].alias("stated_digest"),
            fields["content-type"].alias("content_type"),
            "file",
        ).alias("header"),
        "block",
        "problem",
    )

    # Segmented and unsegmented records are processed separately. Partition so each branch scans only its own files.
    staging_path = new_scratch_path(spark)
    is_segment = col("is_segment")
    parsed_df = parsed_df.withColumn("is_segment", col("number").isNotNull())
    parsed_df.write.parquet(staging_path, partitionBy="is_segment")
    staged_df = spark.read.schema(parsed_df.schema).parquet(staging_path)

    segments_df = (
        staged_df.where(is_segment)
        .groupBy("record_id")
        .agg(
            min_by("header", "number").alias("header"),
            array_sort(
                collect_set(
                    struct("number", col("block").cast("string").alias("bytes"))
                )
            ).alias("all"),
            F.max("total_length").alias("total_length"),
            F.max("problem").alias("problem"),
        )
        .withColumn("block", array_join("all.bytes", "").cast("binary"))
    )
    has_gap = (col("all.number") != sequence(lit(1), size("all"))) | col(
        "total_length"
    ).isNull()
    segment_error = when(has_gap, "missing segment").when(
        length("block") != col("total_length"), "wrong total length"
    )
    reassembled_df = segments_df.select(
        "record_id",
        "header",
        "block",
        coalesce("problem", segment_error).alias("problem"),
    )
    records_df = (
        staged_df.where(~is_segment)
        .select(reassembled_df.columns)
        .unionByName(reassembled_df)
    )

    @pandas_udf("payload binary, digest string")
    def extract_payloads(blocks: pd.Series, is_http: pd.Series) -> pd.DataFrame:
        payloads = [
            _extract_http_payload(block) if http else block
            for block, http in zip(blocks, is_http)
        ]
        digests = [
            None if payload is None else _base32_sha1(payload) for payload in payloads
        ]
        return pd.DataFrame({"payload": payloads, "digest": digests})

    is_http = coalesce(lower("content_type").startswith("application/http"), lit(False))
    is_revisit = col("record_type").eqNullSafe("revisit")
    expected_digest = nullif(
        regexp_extract(upper("stated_digest"), "^SHA1:([A-Z2-7]{32})$", 1), lit("")
    )
    error = (
        when(col("problem").isNotNull() | is_revisit, col("problem"))
        .when(col("body.digest").isNull(), "broken HTTP framing")
        .when(col("body.digest") != expected_digest, "wrong payload digest")
    )
    has_payload = error.isNull() & ~is_revisit
    return (
        records_df.select("record_id", "header.*", "block", "problem")
        .withColumn("body", extract_payloads("block", is_http))
        .select(
            "record_id",
            "record_type",
            "page_id",
            "url",
            "refers_to_record",
            "file",
            when(has_payload, col("body.payload")).alias("payload"),
            when(has_payload, col("body.digest")).alias("payload_digest"),
            error.alias("problem"),
        )
    )


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive the crawled pages under ``target``/warc, read them back and return a summary row per page.

    Revisit records report the payload length and digest of the response they refer to. Duplicate rows appear once.
    """
    folder = f"{target or new_scratch_path(spark)}/warc"
    write_warc(spark.read.parquet(f"{source}/pages.parquet"), folder)

    index_path = new_scratch_path(spark)
    records_df = read_warc(spark, folder).withColumn(
        "payload_bytes", length("payload").cast("long")
    )
    records_df.drop("payload", "url", "file").distinct().write.parquet(index_path)
    index_df = spark.read.parquet(index_path)

    responses_df = index_df.where(col("record_type") == "response").select(
        col("record_id").alias("response_id"),
        col("page_id").alias("response_page_id"),
        "payload_bytes",
        "payload_digest",
    )
    return (
        index_df.withColumn("response_id", coalesce("refers_to_record", "record_id"))
        .select("page_id", "record_type", "problem", "response_id")
        .join(responses_df, "response_id", "left")
        .withColumn(
            "refers_to", when(col("record_type") == "revisit", col("response_page_id"))
        )
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "problem",
        )
    )
