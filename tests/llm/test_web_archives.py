"""Test lossless WARC package round trips and parsing of ZIP files written by the standard library."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from lendframe.llm import jobs, zip_directory
from lendframe.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tests.llm import support
from tests.llm.support import make_partitioned_df, generate_text, collect_row_counts

PAGES_DDL = "page_id long, url string, html string"


def compute_digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_archive_records(spark, archive_dir):
    return read_records(read_index(list_packages(spark, str(archive_dir))))


def test_round_trips_edge_case_pages(spark, without_broadcast, tmp_path):
    # The URLs and the payload that mimics a WARC record are synthetic test data.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = generate_text("long", 500_000)
    rows = [
        *[
            (page_id, f"http://example.org/{page_id}", "hot")
            for page_id in range(10, 60)
        ],
        *[(5, "http://example.org/a b\r\nWARC-Type: é", warc_like_html)] * 3,
        (7, None, None),
        (6, "", ""),
        (8, "http://example.org/long", long_html),
        (None, "http://example.org/none", "hot"),
    ]
    write_packages(
        support.with_conflicting_columns(
            make_partitioned_df(spark, rows, PAGES_DDL), "page"
        ),
        str(tmp_path),
        package_bytes=3000,
    )
    records = resolve_revisits(read_archive_records(spark, tmp_path)).collect()

    assert Counter(
        (row.page_id, row.record_type, row.refers_to, row.payload.decode())
        for row in records
    ) == Counter(
        [
            (10, "response", None, "hot"),
            *[(page_id, "revisit", 10, "hot") for page_id in [*range(11, 60), None]],
            (5, "response", None, warc_like_html),
            *[(5, "revisit", 5, warc_like_html)] * 2,
            (6, "response", None, ""),
            (7, "revisit", 6, ""),
            (8, "response", None, long_html),
        ]
    )
    assert all(
        (row.payload_bytes, row.payload_digest)
        == (len(row.payload), compute_digest(row.payload))
        for row in records
    )
    assert len({row.record_id for row in records}) == len(rows)
    assert {row.url for row in records if row.page_id in (5, 7)} == {
        "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9",
        "about:blank",
    }

    for package in map(zipfile.ZipFile, tmp_path.glob("packages/*.wacz")):
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )

    (tmp_path / "packages/left-by-a-lost-task.wacz").write_bytes(b"PK")
    filtered_index = read_index(list_packages(spark, str(tmp_path))).filter(
        "url = 'http://example.org/10'"
    )
    assert collect_row_counts(read_records(filtered_index), "page_id") == {(10,): 1}


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [
        (1, None, "tiny"),
        (1, None, "tiny"),
        (2, None, "large"),
        (3, None, "large"),
    ]
    write_packages(
        make_partitioned_df(spark, rows, PAGES_DDL), str(tmp_path), min_revisit_bytes=5
    )
    actual = collect_row_counts(
        read_archive_records(spark, tmp_path), "page_id", "record_type"
    )
    assert actual == {(1, "response"): 2, (2, "response"): 1, (3, "revisit"): 1}


def test_handles_empty_input(spark, tmp_path):
    write_packages(make_partitioned_df(spark, [], PAGES_DDL), str(tmp_path))
    assert resolve_revisits(read_archive_records(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 20])
def test_reads_zip_and_zip64_central_directories(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "empty": b"",
        "stored/é": bytes(range(200)),
        "deflated": b"text " * 99_999,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 begins this comment, which is long enough for a record"
        )
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name == "deflated" else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit == 20)

    source = pa.BufferReader(buffer.getvalue())
    members = zip_directory.read_directory(source)
    assert {
        name: b"".join(zip_directory.stream_member(source, members[name]))
        for name in members
    } == contents
    for truncated_zip in (b"", buffer.getvalue()[:-70]):
        with pytest.raises(zip_directory.InvalidZipError):
            zip_directory.read_directory(pa.BufferReader(truncated_zip))


def write_third_party_package(path, archive_compression):
    """Write a synthetic package with an uncompressed chunked response, a corrupt record and a gzipped index."""
    http_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\nabc\r\n2;x\r\nde\r\n0\r\n\r\n"
    warc_header = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
    records = [
        warc_header
        + b"Content-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http_response), http_response),
        b"\x1f\x8bdamaged",
    ]
    index_entries = [
        {"filename": "crawl.warc", "offset": str(offset), "length": str(len(record))}
        for offset, record in zip([0, len(records[0])], records)
    ]
    index_lines = [
        f"org,example)/ 2020 {json.dumps(entry)}\n".encode() for entry in index_entries
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/crawl.warc", b"".join(records), archive_compression)


def test_reads_third_party_package(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl 1.wacz", zipfile.ZIP_STORED)
    valid_record, corrupt_record = (
        read_archive_records(spark, tmp_path).orderBy("offset").collect()
    )
    assert (valid_record.record_type, valid_record.payload, valid_record.error) == (
        "response",
        b"abcde",
        None,
    )
    assert corrupt_record.error and corrupt_record.payload is None


def test_range_read_rejects_compressed_archive(spark, tmp_path):
    write_third_party_package(tmp_path / "crawl.zip", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="crawl.zip.*compressed as a whole"):
        read_archive_records(spark, tmp_path).collect()


def test_job_round_trips_sample_pages(spark, data_dir):
    first_id_by_payload, expected = {}, Counter()
    for page in (
        pq.read_table(f"{data_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        payload = page["html"].encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[
            page_id, len(payload), compute_digest(payload), *type_and_reference
        ] += 1
    assert collect_row_counts(jobs.web_archive_round_trip(spark, data_dir)) == expected
