import base64
import gzip
import hashlib
from importlib.resources import files
from pathlib import Path

import duckdb
import pytest

from tallyhouse.llm import warc
from tallyhouse.llm.warc import archive_pages, read_warc, write_warc
from tests.comparing import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, **fields) -> bytes:
    """Build a raw WARC record. Keyword arguments become headers, e.g. ``Segment_Number=2`` sets WARC-Segment-Number."""
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    header = f"WARC/1.0\r\n{field_lines}Content-Type:\r\n application/http\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("segment_bytes", [7, 1000, 1 << 20])
def test_payloads_round_trip_across_segment_sizes(spark, warehouse, segment_bytes):
    htmls = [
        "",
        "é😀" * 3000,
        "\0",
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "x" * 4096,
        "y" * 100_001,
    ]
    pages = [
        (n, f"http://a.test/{n}\r\nPage-ID: 9", html) for n, html in enumerate(htmls)
    ]
    write_warc(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        warehouse,
        segment_bytes=segment_bytes,
    )
    assert collect_sorted_rows(
        read_warc(spark, warehouse), "page_id", "payload", "payload_digest", "problem"
    ) == [
        (n, html.encode(), digest(html.encode()), None) for n, html in enumerate(htmls)
    ]
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(warehouse).glob("part-*")
    )
    assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
    assert (b"WARC-Type: continuation" in content) == (segment_bytes < 100_000)


def test_archive_deduplicates_payloads_to_lowest_page_id_and_handles_edge_cases(
    spark, tmp_path
):
    long_html = "z" * 40_000
    rows = [
        (5, "u", long_html),
        (3, None, long_html),
        (3, None, long_html),
        (None, "v", long_html),
        (8, "w", None),
        (7, "w", ""),
    ]
    pages_df = spark.createDataFrame(
        [(*row, "clash", 1) for row in rows],
        f"{PAGES_SCHEMA}, payload string, content int",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_rows(archive_pages(spark, str(tmp_path))) == [
        (None, 40_000, digest(long_html.encode()), "revisit", 3, None),
        (3, 40_000, digest(long_html.encode()), "response", None, None),
        (5, 40_000, digest(long_html.encode()), "revisit", 3, None),
        (7, 0, digest(b""), "response", None, None),
        (8, 0, digest(b""), "revisit", 7, None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, warehouse):
    pages_df = spark.createDataFrame(
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], PAGES_SCHEMA
    )
    write_warc(pages_df, warehouse, min_revisit_bytes=3)
    assert [
        record_type
        for _, record_type in collect_sorted_rows(
            read_warc(spark, warehouse), "page_id", "record_type"
        )
    ] == [
        *["response"] * 3,
        "revisit",
    ]


def test_read_warc_reassembles_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    # These archives are synthetic, and most records in them are deliberately corrupted.
    message = (
        CHUNKED_HTTP_HEADER
        + b"3;name=value\r\nabc\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
    )
    parts = [message[:50], message[50:70], message[70:]]

    def make_segments(record_id: str, total_length: int = len(message)) -> list[bytes]:
        continuation_fields = {
            "Type": "continuation",
            "Record_ID": "other",
            "Segment_Origin_ID": record_id,
        }
        return [
            make_warc_record(
                parts[0], Type="response", Record_ID=record_id, Segment_Number=1
            ),
            make_warc_record(parts[1], **continuation_fields, Segment_Number=2),
            make_warc_record(
                parts[2],
                **continuation_fields,
                Segment_Number=3,
                Segment_Total_Length=total_length,
            ),
        ]

    first, second, third = make_segments("sound")
    uncompressed_records = [
        third,
        second,
        *make_segments("gap")[::2],
        *make_segments("no end")[:2],
        *make_segments("no start")[1:],
    ]
    gzip_records = [
        second,
        first,
        *make_segments("too long", total_length=9),
        make_warc_record(
            CHUNKED_HTTP_HEADER + b"9\r\nabc\r\n0\r\n\r\n", Record_ID="bad chunk"
        ),
        make_warc_record(
            message, Record_ID="altered", Payload_Digest="sha1:" + digest(b"else")
        ),
        make_warc_record(b"HTTP/1.1 200 OK\r\n\r\n3\r\n", Record_ID="unframed"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(uncompressed_records)
        + make_warc_record(message, Record_ID="cut")[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    (tmp_path / "c.warc").write_bytes(b"something else")
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        (None, None, "unreadable archive: no WARC version line"),
        ("altered", None, "wrong payload digest"),
        ("bad chunk", None, "broken HTTP framing"),
        ("cut", None, "truncated record"),
        ("gap", None, "missing segment"),
        ("no end", None, "missing segment"),
        ("no start", None, "missing segment"),
        ("sound", b"abc0123456789", None),
        ("too long", None, "wrong total length"),
        ("unframed", b"3\r\n", None),
    ]


def test_read_warc_parses_each_archive_once(spark, sample, warehouse, monkeypatch):
    write_warc(spark.read.parquet(f"{sample}/pages.parquet"), warehouse)
    files_read = spark.sparkContext.accumulator(0)
    parse_files = warc._parse_files

    def count_and_parse_files(batches):
        for batch in batches:
            files_read.add(len(batch))
            yield from parse_files([batch])

    monkeypatch.setattr(warc, "_parse_files", count_and_parse_files)
    assert collect_sorted_rows(
        read_warc(spark, warehouse).select("problem").distinct()
    ) == [(None,)]
    assert files_read.value == spark.read.format("binaryFile").load(warehouse).count()


def test_archive_pages_returns_no_rows_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []


def test_archive_pages_matches_reference_sql(spark, sample):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample}/pages.parquet").create_view("pages")
    expected = conn.sql(
        (files("tallyhouse.llm") / "sql/page_revisits.sql").read_text()
    ).fetchall()
    result_df = archive_pages(spark, sample)
    assert collect_sorted_rows(
        result_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == sorted(expected)
    pages = conn.sql(
        "SELECT page_id, coalesce(html, '') FROM pages ORDER BY 1"
    ).fetchall()
    assert collect_sorted_rows(result_df, "page_id", "payload_digest") == [
        (page_id, digest(html.encode())) for page_id, html in pages
    ]
