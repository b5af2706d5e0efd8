"""WARC 1.1 archives in the IIPC Zstandard format, with a shared compression dictionary.

Each file starts with a skippable frame containing the dictionary, and each record is compressed as a separate frame.
This lets readers seek to any record, while the dictionary offsets the poor compression of small frames. Payloads are
deduplicated: the page with the smallest id is stored as a response record and its duplicates as revisit records.

A completed folder contains ``pages-FIRST_ID.warc.zst`` files and the Parquet table ``index`` of record locations.
"""

import io
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, sha2, substring, unhex

from crosswave.errors import InputError
from crosswave.llm.batches import CHUNK_BYTES, Batches, columns, map_batches, records
from crosswave.llm.frames import (
    GROUP_ROWS,
    salted_join,
    collect_sample,
    deduplicate_by_id,
    store,
    aggregate_by_key,
    write_table,
)
from crosswave.storage import (
    Store,
    join_path,
    require_empty_folder,
    qualify_path,
    require_path_exists,
    temporary_store,
)
from crosswave.tasks import create_file, open_file

# Dictionary frame header: the magic number followed by the dictionary size.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

DICTIONARY_BYTES = 112 << 10
SAMPLE_RECORDS = 2000
SAMPLE_RECORD_BYTES = 16 << 10
# Approximate minimum number of samples that dictionary training requires.
MIN_SAMPLES = 16
ARCHIVE_BYTES = 1 << 30
COMPRESSION_LEVEL = 3
INDEX_BATCH_ROWS = 10_000
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _target_uri(url: bytes | None) -> str:
    return quote(url or UNKNOWN_URL, safe=punctuation)


def _record_id(date: str, *id_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, [date, *id_parts])))}>"


def _build_record(fields: dict[str, object], block: bytes) -> bytes:
    header = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _build_warcinfo_record(date: str, filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, filename),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _build_record(
        fields, b"software: crosswave\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int,
    url: bytes | None,
    payload: bytes,
    first_id: int | None,
    first_url: bytes | None,
) -> bytes:
    """Build a response record, or, if ``first_id`` is set, a revisit of that page containing only the HTTP header."""
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if first_id is None:
        return _build_record(fields, http_header.encode() + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(date, first_id, digest),
        "WARC-Refers-To-Target-URI": _target_uri(first_url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": first_id,
    }
    return _build_record(fields, http_header.encode())


def _train_dictionary(pages: DataFrame, date: str, sample_records: int) -> bytes:
    truncated_columns = [
        substring(column, 1, SAMPLE_RECORD_BYTES).alias(column)
        for column in ("url", "payload")
    ]
    rows = collect_sample(
        pages, sample_records, col("page_id"), *truncated_columns
    ) or [(0, None, b"")]
    samples = [_build_page_record(date, *row, None, None) for row in rows]
    samples *= MIN_SAMPLES // len(samples) + 1
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=512, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()


def _find_revisits(pages: DataFrame, min_bytes: int, temp_store: Store) -> DataFrame:
    """Find pages that duplicate the payload of a smaller id, with the original's ``first_id`` and ``first_url``."""
    digests = pages.where(F.length("payload") >= min_bytes)
    digests = store(
        digests.select("page_id", "url", unhex(sha2("payload", 256)).alias("digest")),
        temp_store,
    )
    groups = aggregate_by_key(
        digests, "digest", first_id=F.min("page_id"), first_url=min_by("url", "page_id")
    )
    duplicates = salted_join(
        digests.drop("url"),
        store(groups.where(col(GROUP_ROWS) > 1), temp_store),
        "digest",
        "page_id",
    )
    return duplicates.where("page_id != first_id").select(
        "page_id", "first_id", "first_url"
    )


def _write_archives(
    batches: Batches, folder: str, dictionary: Broadcast, date: str, archive_bytes: int
) -> Iterator[tuple]:
    """Write sorted pages to archives named after their first page id, yielding each record's location."""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary.value),
        write_checksum=True,
    )
    pages = records(batches, "payload")
    for first_page in pages:
        filename = f"pages-{first_page[0]:012d}.warc.zst"
        with create_file(join_path(folder, filename)) as file:
            offset = file.write(
                FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary.value))
                + dictionary.value
            )
            offset += file.write(
                compressor.compress(_build_warcinfo_record(date, filename))
            )
            for page in chain([first_page], pages):
                length = file.write(
                    compressor.compress(_build_page_record(date, *page))
                )
                yield page[0], filename, offset, length
                offset += length
                if offset >= archive_bytes:
                    break


def _write_and_index_archives(batches: Batches, *settings) -> Iterator[tuple]:
    return columns(_write_archives(batches, *settings), INDEX_BATCH_ROWS)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    sample_records: int = SAMPLE_RECORDS,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Archive the pages in a new ``folder`` and return the index: ``page_id``, ``archive``, ``offset``, ``length``.

    The payload is the full HTML in UTF-8, or empty if null. Payloads below ``min_revisit_bytes`` are not deduplicated.
    A missing URL is written as ``about:blank``, and spaces, control and non-ASCII characters are percent-encoded.
    ``captured_at`` defaults to the current time. Files roll over once they reach ``archive_bytes``.

    The dictionary is trained on at most ``sample_records`` records with up to 16 KB of payload each.

    Rows with a null id are dropped, rows are deduplicated by id keeping the minimum ``html`` value, and other columns
    are ignored. Empty input produces an empty index and no archives.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        col("page_id").cast("long"),
        col("url").cast("binary"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    dictionary = spark.sparkContext.broadcast(
        _train_dictionary(pages, date, sample_records)
    )
    with temporary_store(spark) as temp_store:
        revisits = _find_revisits(pages, min_revisit_bytes, temp_store)
        joined = pages.repartition("page_id").join(
            revisits.hint("merge"), "page_id", "left"
        )
        schema = "page_id long, archive string, offset long, length long"
        settings = folder, dictionary, date, archive_bytes
        index = map_batches(
            joined.sortWithinPartitions("page_id"),
            _write_and_index_archives,
            schema,
            *settings,
        )
        return write_table(index, join_path(folder, "index"))


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header lines up to the next blank line into a dict keyed by lowercase field name."""
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _read_pages(uri: str) -> Iterator[tuple]:
    with open_file(uri) as file:
        magic, size = FRAME_HEADER.unpack(file.read(FRAME_HEADER.size))
        if magic != DICTIONARY_MAGIC:
            raise InputError(f"{uri} doesn't begin with a dictionary")
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(file.read(size))
        )
        stream = io.BufferedReader(
            decompressor.stream_reader(file, read_across_frames=True)
        )
        while version := stream.readline():
            fields = _read_header_fields(stream)
            block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
            if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
                raise InputError(f"{uri} holds a malformed record")
            if fields["warc-type"] == "warcinfo":
                continue
            size, digest = (
                int(_read_header_fields(block)["content-length"]),
                fields["warc-payload-digest"].partition(":")[2],
            )
            page = (
                int(fields["page-id"]),
                fields["warc-target-uri"],
                fields["warc-type"],
            )
            if fields["warc-type"] == "revisit":
                yield *page, int(fields["refers-to-page-id"]), size, digest, None
            elif _payload_digest(payload := block.read()) == digest:
                yield *page, None, len(payload), digest, payload
            else:
                raise InputError(
                    f"the payload of page {page[0]} in {uri} doesn't match its digest"
                )


def _read_archives(batches: Batches, folder: str) -> Iterator[tuple]:
    for filename, remaining_records in records(batches, "archive"):
        rows, batch_bytes = [], 0
        for row in _read_pages(join_path(folder, filename)):
            rows.append(row)
            batch_bytes = batch_bytes + len(row[-1] or b"")
            remaining_records = remaining_records - 1
            if (
                batch_bytes >= CHUNK_BYTES
                or len(rows) == INDEX_BATCH_ROWS
                or not remaining_records
            ):
                yield tuple(map(list, zip(*rows)))
                rows, batch_bytes = [], 0
        if remaining_records:
            raise InputError(
                f"{filename} doesn't hold as many records as the index lists"
            )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records by parsing the archive files that ``write_warc`` wrote to ``folder``.

    Revisit records have a null ``payload`` and the original page id in ``refers_to``. ``payload_bytes`` and
    ``payload_digest`` always describe the full payload. The read fails on a corrupt or truncated archive.
    """
    require_path_exists(
        spark, join_path(folder, "index"), "the index of finished archives"
    )
    archives = spark.read.parquet(join_path(folder, "index")).groupBy("archive").count()
    # Each row is tiny but represents a whole file, so partitions must not be coalesced by size.
    repartitioned = archives.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "archive", "count"
    )
    return map_batches(
        repartitioned, _read_archives, RECORD_SCHEMA, qualify_path(spark, folder)
    )
