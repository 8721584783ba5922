import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from modelmill.llm.jobs import archived_pages
from modelmill.llm.warc import (
    plan_revisits,
    read_archives,
    resolve_revisits,
    write_archives,
)
from modelmill.operators import joins
from modelmill.runtime import create_local_dataframe
from tests.llm.texts import read_table_as_dict

PAGES_SCHEMA = "page_id long, url string, html string, digest string, original string"
# Synthetic test data: a payload that mimics a WARC record and a URL that attempts header injection.
FAKE_RECORD_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n\0é" * 3
)
HEADER_INJECTION_URL = "http://example.org/é x\r\nWARC-Type: revisit"
PAYLOADS = {
    7: FAKE_RECORD_PAYLOAD,
    3: FAKE_RECORD_PAYLOAD,
    4: "a" * 99,
    5: "a" * 99,
    -6: "é" * 50,
    8: "é" * 50,
}
PAYLOADS |= {1: None, 2: "", 9: "long " * 100_000} | dict.fromkeys(
    range(100, 160), "hot" * 40
)
REVISITS = {7: 3, 8: -6} | dict.fromkeys(range(101, 160), 100)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (
            page_id,
            HEADER_INJECTION_URL if page_id % 2 else None,
            PAYLOADS[page_id],
            "x",
            "y",
        )
        for page_id in PAYLOADS
    ]
    return create_local_dataframe(
        spark, [*rows, rows[0], (None, None, "nameless", None, None)], PAGES_SCHEMA
    )


@pytest.fixture(scope="module")
def archives(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives é 100%"
    captured_at = datetime(2020, 5, 17, tzinfo=UTC)
    write_archives(
        plan_revisits(pages), str(archive_dir), captured=captured_at, file_bytes=2000
    )
    return archive_dir


def iter_gzip_members(content: bytes):
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_id(
    spark, pages, tmp_path
):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, html in PAYLOADS.items():
        payload = (html or "").encode()
        record_type = "revisit" if page_id in REVISITS else "response"
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page_id, len(payload), digest, record_type, REVISITS.get(page_id))
        )
    assert sorted(map(tuple, archived_pages(spark, str(tmp_path)).collect())) == sorted(
        expected
    )


def test_rerun_with_duplicate_pages_matches_brute_force(spark, small, tmp_path):
    pages = read_table_as_dict(small, "pages", "page_id", "html")
    assert archived_pages(spark, small, tmp_path).count() == len(pages)
    pages |= {-1 - page_id: html for page_id, html in pages.items() if page_id % 3 == 0}
    rows = [(page_id, None, html, None, None) for page_id, html in pages.items()]
    create_local_dataframe(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (page_id, (html or "").encode()) for page_id, html in pages.items()
    ):
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    assert sorted(archived_pages(spark, str(tmp_path), tmp_path).collect()) == expected


def test_file_rolls_over_after_reaching_size_limit(archives):
    sizes = [path.stat().st_size for path in archives.glob("*.warc.gz")]
    assert 2000 <= max(sizes) < 6000 and any(archives.glob("*-001.warc.gz"))


def test_each_record_is_a_well_formed_gzip_member(archives):
    records = {}
    for path in archives.glob("*.warc.gz"):
        for member in iter_gzip_members(path.read_bytes()):
            raw_headers, _, body = member.partition(b"\r\n\r\n")
            version, *lines = raw_headers.decode("ascii").split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and len(headers) == len(lines)
            assert body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
            assert (
                headers["WARC-Block-Digest"][7:]
                == hashlib.sha256(body[:-4]).hexdigest()
            )
            assert headers["WARC-Date"] == "2020-05-17T00:00:00Z"
            assert re.fullmatch("<urn:uuid:[-0-9a-f]{36}>", headers["WARC-Record-ID"])
            records[int(headers["X-Page-ID"])] = headers
    assert len({headers["WARC-Record-ID"] for headers in records.values()}) == len(
        PAYLOADS
    )
    for duplicate_id, original_id in REVISITS.items():
        assert (
            records[duplicate_id]["WARC-Refers-To"]
            == records[original_id]["WARC-Record-ID"]
        )
        assert (
            records[duplicate_id]["WARC-Payload-Digest"]
            == records[original_id]["WARC-Payload-Digest"]
        )
        assert int(records[duplicate_id]["Content-Length"]) < 100


def test_payloads_round_trip_with_salted_join(spark, archives, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)
    rows = resolve_revisits(read_archives(spark, str(archives)), ["payload"]).collect()
    expected = {page_id: (html or "").encode() for page_id, html in PAYLOADS.items()}
    assert (
        len(rows) == len(expected)
        and {row.page_id: row.payload for row in rows} == expected
    )


def test_record_larger_than_16_mib_round_trips(spark, tmp_path):
    page_df = spark.range(1).selectExpr(
        "id page_id", "'u' url", "repeat('x', 17000000) html"
    )
    write_archives(plan_revisits(page_df), f"{tmp_path}/large")
    records_df = read_archives(spark, f"{tmp_path}/large", payloads=False)
    assert [row.payload_bytes for row in records_df.collect()] == [17_000_000]


def test_reads_third_party_files_and_rejects_truncated_files(spark, tmp_path):
    content = (
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 1\r\n\r\n-\r\n\r\n"
        b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Refers-To: <lost>\r\nContent-Length: 0\r\n\r\n"
        b"\r\n\r\nWARC/1.0\r\nWARC-Type:\r\n response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(content)
    rows = (
        resolve_revisits(read_archives(spark, str(tmp_path)))
        .orderBy("record_type")
        .collect()
    )
    assert [(row.payload, row.refers_to) for row in rows] == [
        (b"hello", None),
        (None, None),
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(content[:-6]))
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_local_dataframe(spark, [], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert archived_pages(spark, str(tmp_path)).count() == 0
