"""Test that WARC archives round-trip and each record can be decompressed independently."""

import gzip
import hashlib
import json
from datetime import UTC, datetime

import pytest

from epiledger.llm import warc
from epiledger.llm.documents import PAGES
from epiledger.sinks.folders import UnsafeOutputError
from tests.helpers import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns

NOON = datetime(2020, 3, 1, 12, tzinfo=UTC)


def make_third_party_record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record formatted as a third-party tool might write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
        f"content-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def round_trip(pages_df, base_dir):
    raw_dir = str(base_dir / "written")
    normalised_dir = str(base_dir / "seek able")
    warc.write_pages(pages_df, raw_dir, NOON)
    reports = warc.normalise_archives(
        pages_df.sparkSession, raw_dir, normalised_dir
    ).collect()
    assert not any(report.damage for report in reports)
    return warc.read_records(warc.read_index(pages_df.sparkSession, normalised_dir))


def test_edge_case_pages_round_trip(spark, tmp_path):
    at_limit = "é" * 50
    under_limit = "x" * 99
    long_html = prose(1, 400_000)
    embedded_record = "\r\n\r\n" + make_third_party_record(1, b"\x00").decode()
    htmls = {
        1: None,
        2: "",
        3: at_limit,
        -4: at_limit,
        5: at_limit,
        6: under_limit,
        7: under_limit,
    }
    htmls |= {8: long_html, 9: embedded_record}
    urls = dict.fromkeys(htmls, "http://example.org/ü") | {
        1: None,
        2: "a\r\nContent-Length: 1",
    }
    rows = [(page_id, urls[page_id], html) for page_id, html in htmls.items()]
    pages_df = spark.createDataFrame(
        [*rows, rows[2], (6, "", "a"), (None, "", long_html)], PAGES.schema
    )

    records_df = round_trip(with_conflicting_columns(pages_df), tmp_path)
    urls |= {1: "about:blank", 2: "a%0D%0AContent-Length: 1"}
    expected = []
    for page_id, html in htmls.items():
        payload = (html or "").encode()
        is_revisit = page_id in (3, 5)
        expected.append(
            (
                f"<urn:page:{page_id}>",
                "revisit" if is_revisit else "response",
                urls[page_id],
                "2020-03-01T12:00:00Z",
                "<urn:page:-4>" if is_revisit else None,
                f"sha256:{hashlib.sha256(payload).hexdigest()}",
                len(payload),
                b"" if is_revisit else payload,
            )
        )
    assert_same_rows(records_df, expected)


def test_payload_shared_by_all_pages_is_stored_once(spark, tmp_path, as_if_huge):
    pages_df = spark.createDataFrame(
        [(n, "u", "p" * 100) for n in range(200)], PAGES.schema
    )
    type_counts_df = (
        round_trip(pages_df, tmp_path)
        .groupBy("record_type", warc.page_id_of("refers_to"))
        .count()
    )
    assert_same_rows(type_counts_df, [("response", None, 1), ("revisit", 0, 199)])


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark.createDataFrame([], PAGES.schema), tmp_path).collect() == []


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [make_third_party_record(n, bytes(range(n)) * n) for n in range(60)]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    output_dir = tmp_path / "out"
    (report,) = warc.normalise_archives(
        spark, str(tmp_path / "*.gz"), str(output_dir)
    ).collect()
    assert (report.records, report.damage) == (60, None)

    (archive,) = output_dir.glob("*.warc.gz")
    data = archive.read_bytes()
    sidecar = output_dir / f"{archive.name}{warc.INDEX_SUFFIX}"
    entries = [json.loads(line) for line in sidecar.read_text().splitlines()]
    assert [
        gzip.decompress(data[e["offset"] :][: e["length"]]) for e in entries
    ] == records
    assert gzip.decompress(data) == b"".join(records)

    index_entry_df = warc.read_index(spark, str(output_dir)).filter(
        "record_id = '<urn:test:7>'"
    )
    assert [row.payload for row in warc.read_records(index_entry_df).collect()] == [
        bytes(range(7)) * 7
    ]

    warc._normalise_archive(report.source, report.archive.rpartition("/")[0], level=3)
    assert [path.read_bytes() for path in output_dir.glob("*.warc.gz")] == [data]
    with pytest.raises(UnsafeOutputError):
        warc.normalise_archives(spark, str(tmp_path / "*.gz"), str(output_dir))


def test_reports_corrupt_files_and_recovers_complete_records(spark, tmp_path):
    # Every file below is deliberately corrupted.
    valid_records = make_third_party_record(1, b"one") + make_third_party_record(
        2, b"two"
    )
    files = {
        "cut": gzip.compress(valid_records + make_third_party_record(3, b"three")[:-7]),
        "garbage": gzip.compress(valid_records + b"<html>"),
        "plain": valid_records,
        "short": gzip.compress(valid_records) + gzip.compress(valid_records)[:12],
    }
    for name, content in files.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    output_dir = str(tmp_path / "out")
    reports = sorted(
        warc.normalise_archives(spark, str(tmp_path / "*.gz"), output_dir).collect()
    )
    assert [report.records for report in reports if report.damage] == [2, 2, 0, 2]
    assert warc.read_records(warc.read_index(spark, output_dir)).count() == 6
