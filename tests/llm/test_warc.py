"""Round-trip tests for WARC archives, using both the library reader and manual parsing."""

import struct
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest
import zstandard

from crosswave.errors import InputError
from crosswave.llm.queries import archived_pages
from crosswave.llm.warc import read_warc, write_warc
from crosswave.runtime import create_small_dataframe
from tests.llm.corpus import collect_by_id, prose, with_clashing_columns
from tests.support import read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# A synthetic payload and URL that mimic WARC syntax.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
EDGE_CASE_PAGES = [
    (7, "http://example.com/a b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (3, None, WARC_LIKE_PAYLOAD),
    (None, "http://example.com/nameless", "no id"),
    (4, "http://example.com/null", None),
    (5, "http://example.com/empty", ""),
    (6, "http://example.com/long", prose(1, 400_000)),
]


def digest(payload):
    return b32encode(sha1(payload).digest()).decode()


def test_query_reads_back_every_page(spark, larger_dir):
    expected, first_id_by_payload = {}, {}
    for page in sorted(
        read_table_rows(larger_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = page["html"].encode()
        record = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected[page["page_id"]] = (len(payload), digest(payload), *record)
        first_id_by_payload.setdefault(payload, page["page_id"])
    actual = collect_by_id(
        archived_pages(spark, larger_dir),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    write_warc(
        with_clashing_columns(
            create_small_dataframe(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
        ),
        str(tmp_path),
    )
    actual = collect_by_id(
        read_warc(spark, str(tmp_path)), "url", "refers_to", "payload_bytes", "payload"
    )
    payload = WARC_LIKE_PAYLOAD.encode()
    long_payload = EDGE_CASE_PAGES[-1][2].encode()
    assert actual == {
        3: ("about:blank", None, len(payload), payload),
        7: ("http://example.com/a%20b%0D%0AWARC-Type:%20x", 3, len(payload), None),
        4: ("http://example.com/null", None, 0, b""),
        5: ("http://example.com/empty", 4, 0, None),
        6: ("http://example.com/long", None, len(long_payload), long_payload),
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = create_small_dataframe(
        spark,
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
        PAGES_SCHEMA,
    )
    write_warc(pages, str(tmp_path), min_revisit_bytes=3)
    assert collect_by_id(read_warc(spark, str(tmp_path)), "refers_to") == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }


def test_each_record_is_zstd_frame_requiring_only_embedded_dictionary(
    spark, tmp_path, larger_dir
):
    pages = spark.read.parquet(f"{larger_dir}/pages.parquet")
    warc_date = datetime(2024, 5, 6, tzinfo=timezone.utc)
    index = write_warc(
        pages, str(tmp_path), warc_date, sample_records=60, archive_bytes=200_000
    ).collect()
    assert len({entry.archive for entry in index}) > 1
    html_by_id = collect_by_id(pages, "html")
    bytes_without_dictionary = 0
    for page_id, archive, offset, length in index:
        content = (tmp_path / archive).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frame = content[offset : offset + length]
        assert (magic, zstandard.get_frame_parameters(frame).dict_id) == (
            0x184D2A5D,
            dictionary.dict_id() or None,
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        header, block = record.split(b"\r\n\r\n", 1)
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: response")
            and b"WARC-Date: 2024-05-06T00:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert block.endswith(b"\r\n\r\n" + html_by_id[page_id].encode() + b"\r\n\r\n")
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(entry.length for entry in index) < 0.8 * bytes_without_dictionary
    assert read_warc(spark, str(tmp_path)).count() == len(html_by_id)


def test_reading_truncated_archive_raises(spark, tmp_path):
    index = write_warc(
        create_small_dataframe(spark, [(1, "u", "a"), (2, "u", "b")], PAGES_SCHEMA),
        str(tmp_path),
    )
    _, archive, offset, _ = index.orderBy("offset").collect()[-1]
    # Simulate truncation at a record boundary by dropping the last record.
    (tmp_path / archive).write_bytes((tmp_path / archive).read_bytes()[:offset])
    with pytest.raises(Exception, match="as many records as the index"):
        read_warc(spark, str(tmp_path)).collect()


def test_writes_no_archive_for_empty_table_and_rejects_non_empty_directory(
    spark, tmp_path
):
    assert write_warc(
        create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(InputError, match="not empty"):
        write_warc(create_small_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path))
