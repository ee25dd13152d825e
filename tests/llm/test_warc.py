"""All pages and archives in these tests, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
from collections import Counter

import pytest

from sparkmart.llm.jobs import archive_pages
from sparkmart.llm.warc_members import normalize_archives, read_index, read_records
from sparkmart.sources.tables import literal_table
from tests.frames import collect_sorted_tuples
from tests.llm.corpus import random_text, with_clashing_columns

NESTED = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n<p>é😀</p>"
PAGES = [
    (1, "http://a.test/", NESTED),
    (7, "http://a.test/ b\r\nContent-Length: 1", NESTED),
    (7, "http://a.test/ b\r\nContent-Length: 1", NESTED),
    (None, None, NESTED),
    (2, "", None),
    (3, "http://é.test/", ""),
    (4, "http://long.test/", random_text(1, 300_000)),
    (None, "http://nameless.test/", "alone"),
]


def record(host_id: int, block: bytes) -> bytes:
    headers = f"warc-type: resource\r\nWARC-Target-URI:\r\n http://{host_id}.test/\r\nCONTENT-LENGTH: {len(block)}"
    return b"WARC/1.0\r\n%b\r\n\r\n%b\r\n\r\n" % (headers.encode(), block)


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, without_broadcasts, min_revisit_bytes
):
    pages_df = literal_table(spark, PAGES, "page_id long, url string, html string")
    with_clashing_columns(pages_df).write.parquet(str(tmp_path / "pages.parquet"))
    original_ids = [
        7,
        None,
        None,
        7,
        None if min_revisit_bytes else 3,
        None,
        None,
        None,
    ]
    expected = []
    for (page_id, _, html), original in zip(PAGES, original_ids, strict=True):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if original else "response",
                original,
            )
        )
    assert Counter(
        collect_sorted_tuples(
            archive_pages(spark, str(tmp_path), str(tmp_path), min_revisit_bytes)
        )
    ) == Counter(expected)

    records = read_records(read_index(spark, str(tmp_path / "warc"))).collect()
    responses = {
        row.fields["warc-record-id"]: row.fields
        for row in records
        if row.fields["warc-type"] == "response"
    }
    for revisit in (row for row in records if row.fields["warc-type"] == "revisit"):
        original = responses[revisit.fields["warc-refers-to"]]
        assert (revisit.payload, revisit.fields["warc-payload-digest"]) == (
            b"",
            original["warc-payload-digest"],
        )
    urls = {row.fields["warc-target-uri"] for row in records}
    assert {
        "about:blank",
        "http://é.test/",
        "http://a.test/%20b%0D%0AContent-Length:%201",
    } < urls


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    blocks = [b"", bytes(range(256)) * 9000, NESTED.encode()]
    records = [record(host_id, block) for host_id, block in enumerate(blocks)]
    (tmp_path / "whole 100%.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (report,) = normalize_archives(
        spark, str(tmp_path / "*.gz"), str(tmp_path / "out")
    ).collect()
    assert (report.records, report.error) == (3, None)

    archive = (tmp_path / "out" / report.archive).read_bytes()
    index = map(
        json.loads,
        (tmp_path / "out" / f"{report.archive}.index.jsonl").read_text().splitlines(),
    )
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index
    ] == records
    assert gzip.decompress(archive) == b"".join(records)
    selected_df = read_records(
        read_index(spark, str(tmp_path / "out")).filter("url = 'http://1.test/'")
    )
    assert collect_sorted_tuples(selected_df, "http_header", "payload") == [
        (None, blocks[1])
    ]


def test_corrupt_files_are_reported_and_leave_no_partial_output(spark, tmp_path):
    valid_record = record(1, b"content")
    files = {
        "sound": gzip.compress(valid_record) * 2,
        "plain": valid_record,
        "cut-stream": gzip.compress(valid_record)[:-12],
        "cut-block": gzip.compress(valid_record + valid_record[:-8]),
        "cut-header": gzip.compress(valid_record[:20]),
        "no-length": gzip.compress(valid_record.replace(b"LENGTH: ", b"LENGTH: -")),
        "no-warc": gzip.compress(b"hello"),
    }
    for name, content in files.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    reports = normalize_archives(
        spark, str(tmp_path / "*.gz"), str(tmp_path / "out")
    ).collect()
    assert Counter((row.records, bool(row.error)) for row in reports) == {
        (2, False): 1,
        (None, True): 6,
    }
    assert [path.name[:5] for path in (tmp_path / "out").iterdir()] == ["sound"] * 2
