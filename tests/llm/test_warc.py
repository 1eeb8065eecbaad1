"""Tests that WARC archives round-trip pages and that index lookups avoid unnecessary reads."""

import gzip
import hashlib
from pathlib import Path

import pytest

from tablesync.llm import capture_index, warc
from tablesync.llm.files import GzipMemberReader, GzipMemberWriter
from tablesync.sources.dataset import AS_OF
from tablesync.sources.folders import Folder
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support import create_df, sort_nulls_first, rows

PAGES_SCHEMA = "page_id long, url string, html string"
SHARED_HTML = "é" * 50
# The second page imitates WARC syntax on purpose.
RESPONSES = [
    (1, "https://example.com/a#top", SHARED_HTML),
    (
        2,
        "http://example.com/x y\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (3, None, None),
    (4, "", ""),
    (5, "no scheme 😀\u2028", LONG_TEXT),
    (6, "https://example.com/" + "long/" * 999, "x" * 99),
    (7, "https://example.com/" + "long/" * 1000, "x" * 99),
    *[(8, "https://example.com/twice", "y" * 100)] * 2,
    (None, "https://example.com/unnamed", "z" * 200),
    *[
        (100 + n, f"https://site{n % 7}.example.org/{n}", f"<p>{n}</p>")
        for n in range(300)
    ],
]
REVISITS = [(500 + n, "https://hot.example.net/", SHARED_HTML) for n in range(150)] + [
    (None, None, SHARED_HTML)
]


def to_expected_records(pages, record_type, refers_to=None):
    return [
        (page_id, url, record_type, refers_to, (html or "").encode())
        for page_id, url, html in pages
    ]


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        create_df(spark, REVISITS + RESPONSES, PAGES_SCHEMA)
    )


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    folder = Folder(spark, tmp_path_factory.mktemp("warc") / "an archive")
    warc.write_archive(pages, folder, AS_OF, block_lines=5)
    return folder


def test_round_trip_preserves_all_pages_and_payloads(pages, archive):
    expected = to_expected_records(RESPONSES, "response") + to_expected_records(
        REVISITS, "revisit", 1
    )
    assert rows(warc.fetch_pages(pages, archive)) == sort_nulls_first(expected)


def test_url_lookup_returns_all_captures_of_requested_urls_only(spark, archive):
    requested_urls = [
        "http://EXAMPLE.com/a",
        "https://hot.example.net/",
        "https://a/",
        "https://zz.zz/",
        "http://example.com/b",
    ]
    captures_df = warc.fetch_pages(
        create_df(spark, [(url,) for url in requested_urls * 2], "url string"), archive
    )
    assert rows(captures_df, "page_id") == [(1,), *[(500 + n,) for n in range(150)]]


@pytest.mark.parametrize(
    "hosts, page_ids",
    [
        (["Example.ORG", "site3.example.org", "org", "org"], range(100, 400)),
        (["site3.example.org", "example.net"], [*range(103, 400, 7), *range(500, 650)]),
        (["example.com"], [None, 1, 2, 6, 7, 8, 8]),
        (["site.example.org", "ample.org", "exam.org", "or", "zz", "", None], []),
    ],
)
def test_site_lookup_matches_only_host_and_subdomains(spark, archive, hosts, page_ids):
    sites_df = with_conflicting_columns(
        create_df(spark, [(host,) for host in hosts], "site string")
    )
    assert rows(warc.fetch_sites(sites_df, archive, "site"), "page_id") == [
        (page_id,) for page_id in page_ids
    ]


def test_writes_standard_warc_with_deduplicated_payloads(archive):
    stream = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(archive.path, "records").iterdir()
    )
    assert stream.count(SHARED_HTML.encode()) == 1
    records = []
    while stream:
        header, _, rest = stream.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        records.append(dict(line.split(": ", 1) for line in lines))
        stream = rest[int(records[-1]["Content-Length"]) :].removeprefix(b"\r\n\r\n")
        assert version == "WARC/1.1"
    assert len(records) == len(RESPONSES) + len(REVISITS)
    [original] = [record for record in records if record.get("Page-ID") == "1"]
    digest = hashlib.sha256(SHARED_HTML.encode()).hexdigest()
    assert original["WARC-Payload-Digest"] == f"sha256:{digest}"
    assert {record.get("WARC-Refers-To") for record in records} == {
        None,
        original["WARC-Record-ID"],
    }


def test_key_lookup_reads_directory_and_at_most_two_blocks(archive):
    class CountingReader(GzipMemberReader):
        reads = 0

        def read(self, *args):
            self.reads += 1
            return super().read(*args)

    shard = max((archive / "index/shards").read().collect()).asDict()
    reader = CountingReader((archive / "index/blocks").uri())
    assert (
        len(list(capture_index._search_shard(reader, shard, [shard["last_key"]]))) == 1
    )
    assert reader.reads <= 3


def test_url_key_reverses_host_and_normalizes_url(spark):
    urls = create_df(
        spark, [("https://Blog.Example.com/A b?x=1#top",), (None,)], "url string"
    )
    assert rows(urls, capture_index.url_key("url")) == [
        (")",),
        ("com,example,blog)/A%20b?x=1",),
    ]


def test_write_archive_rejects_overwrite_and_accepts_empty_input(
    spark, pages, archive, out
):
    with pytest.raises(FileExistsError):
        warc.write_archive(pages, archive, AS_OF)
    warc.write_archive(create_df(spark, [], PAGES_SCHEMA), out, AS_OF)
    assert warc.fetch_pages(pages, out).isEmpty()


def test_orphaned_files_from_failed_write_are_not_listed(pages, out, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("made-up crash")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(warc, "write_index", raise_connection_error)
        warc.write_archive(pages, out, AS_OF)
    warc.write_archive(pages, out, AS_OF)

    listed_files = rows(warc.list_archive_files(out), "file", "records", "bytes")
    sizes_on_disk = {
        file.name: file.stat().st_size for file in Path(out.path, "records").iterdir()
    }
    assert {
        name: size for name, _, size in listed_files
    }.items() < sizes_on_disk.items()
    assert sum(record_count for _, record_count, _ in listed_files) == len(
        RESPONSES
    ) + len(REVISITS)


def test_failed_task_leaves_no_partial_file(tmp_path):
    with pytest.raises(ConnectionError), GzipMemberWriter(
        tmp_path.as_uri(), ".gz"
    ) as writer:
        writer.append(b"half")
        raise ConnectionError
    assert not list(tmp_path.iterdir())
