"""Tests for WARC files and their index: lossless round trips and compatibility with other tools."""

import gzip
import re
from datetime import datetime, timezone

import pytest

from tallyhouse.llm import warc_records
from tallyhouse.llm.capture_index import to_surt_key
from tallyhouse.llm.web_archive import WebArchive
from tests.llm.support import prose, with_clashing_columns
from tests.support import assert_rows, make_df, collect_tuples

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages; one mimics WARC record framing.
PAGES = [
    *((n, f"https://site{n % 7}.example.org/{n}", prose(n, 30)) for n in range(100)),
    *((n, "https://busy.example.com/", LARGE) for n in range(100, 160)),
    (200, "http://mirror.example.net/", LARGE),
    (200, "http://mirror.example.net/", LARGE),
    (None, "http://example.com/no-id", LARGE),
    (201, "http://example.com/a", SMALL),
    (202, "http://example.com/a/b", SMALL),
    (203, None, None),
    (204, "", ""),
    (205, "http://example.com/ü x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (206, "http://[broken", prose(0, 300_000)),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def ids(df) -> list[int]:
    return sorted(page_id for (page_id,) in collect_tuples(df.select("page_id")))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "an archive"
    WebArchive.write(
        make_pages_df(spark, PAGES),
        str(archive_dir),
        NOON,
        file_bytes=4000,
        block_bytes=1500,
    )
    return archive_dir


def test_fetch_returns_every_page_with_full_payload(spark, folder):
    result_df = WebArchive.open(spark, str(folder)).fetch(make_pages_df(spark, PAGES))
    expected_metadata = {True: ("revisit", 200), False: ("response", None)}
    assert_rows(
        result_df.drop("url"),
        [
            (
                page_id,
                *expected_metadata[page_id in range(100, 160)],
                (html or "").encode(),
            )
            for page_id, _, html in PAGES
        ],
    )


def test_url_and_host_lookups_return_only_matching_captures(spark, folder):
    archive = WebArchive.open(spark, str(folder))
    urls = [
        ("HTTPS://www.example.com:443/a#top",),
        ("http://example.com/a",),
        ("http://unknown/",),
    ]
    assert ids(archive.fetch(make_df(spark, urls, "url string"))) == [201]
    hosts_df = make_df(
        spark, [("busy.example.com",), ("site3.example.org",)], "host string"
    )
    assert ids(archive.fetch_hosts(hosts_df)) == [*range(3, 100, 7), *range(100, 160)]


def test_files_are_valid_warc_and_revisits_reference_original_response(folder):
    records = []
    for path in folder.glob("warc/*.warc.gz"):
        with gzip.open(path) as file:
            while version := file.readline():
                assert version == b"WARC/1.1\r\n"
                lines = (
                    line.decode().rstrip("\r\n")
                    for line in iter(file.readline, b"\r\n")
                )
                headers = dict(line.split(": ", 1) for line in lines)
                records.append((headers, file.read(int(headers["Content-Length"]))))
                assert file.read(4) == b"\r\n\r\n"
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    revisits = [
        (headers, block)
        for headers, block in records
        if headers["WARC-Type"] == "revisit"
    ]
    assert sum(headers["WARC-Type"] != "warcinfo" for headers, _ in records) == len(
        PAGES
    )
    assert len(revisits) == 60
    for headers, block in revisits:
        assert blocks_by_id[headers["WARC-Refers-To"]] == block + LARGE.encode()


def test_cdx_index_is_sorted_with_one_idx_entry_per_block(folder):
    lines, entry_count = [], 0
    for idx_path in sorted(folder.glob("index/*.idx")):
        cdx_bytes = idx_path.with_suffix(".cdx.gz").read_bytes()
        for first_line, offset, size in re.findall(
            r"(.*)\t(\d+)\t(\d+)", idx_path.read_text()
        ):
            block = (
                gzip.decompress(cdx_bytes[int(offset) :][: int(size)])
                .decode()
                .splitlines()
            )
            assert block[0] == first_line
            lines = lines + block
            entry_count = entry_count + 1
    assert lines == sorted(lines) and len(lines) == len(PAGES) > 4 * entry_count


def test_lookup_reads_only_candidate_blocks(spark, tmp_path):
    archive = WebArchive.write(
        make_pages_df(spark, PAGES[:100]), str(tmp_path), NOON, block_bytes=600
    )
    first_path, *other_paths = sorted(tmp_path.glob("index/*.cdx.gz"))
    # Intentionally corrupt every block except the first.
    first_block_size = int(
        min(tmp_path.glob("index/*.idx")).read_text().splitlines()[0].split("\t")[2]
    )
    first_path.write_bytes(first_path.read_bytes()[:first_block_size])
    for path in other_paths:
        path.write_bytes(b"")
    assert ids(archive.fetch(make_pages_df(spark, PAGES[:1]))) == [0]


@pytest.mark.parametrize(
    "url, key",
    [
        (
            "https://WWW.Blog.Example.org/Path?b=2&a=1#top",
            "org,example,blog)/path?a=1&b=2",
        ),
        ("http://user@example.org:80", "org,example)/"),
        ("http://example.org:8080/a b", "org,example:8080)/a%20b"),
        ("http://192.0.2.1/?", "192.0.2.1)/"),
        (None, "about:blank)/"),
    ],
)
def test_converts_url_to_surt_key(url, key):
    assert to_surt_key(url) == key


def test_detects_corrupt_payload():
    record = warc_records.build_response_record(
        warc_records.Page(1, "about:blank", "now"), "00" * 20, b"text"
    )
    with pytest.raises(ValueError, match="damaged"):
        warc_records.Record.unpack(record.pack()).payload()


def test_write_does_not_overwrite_existing_archive(spark, folder):
    with pytest.raises(FileExistsError):
        WebArchive.write(make_pages_df(spark, PAGES), str(folder), NOON)


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = WebArchive.write(make_pages_df(spark, []), str(tmp_path), NOON)
    assert ids(archive.fetch(make_pages_df(spark, PAGES[:1]))) == []
