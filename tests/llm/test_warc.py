"""Tests that WARC archives are complete, deterministic and validated on read. The pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from markroute import storage
from markroute.llm.queries import archived_pages
from markroute.llm.warc import read_warc, write_warc
from markroute.llm.warc_files import WarcError
from tests.llm.corpus import generate_text, read_stored_rows
from tests.support import to_multiset, create_df

SUMMARY_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
PAGES = [
    (n, f"https://site{n % 7}.example/{n % 11}", generate_text(n if n % 3 else 0, 150))
    for n in range(200)
]
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "", ""),
    (None, "https://example.org/a", "shared"),
    (-5, "https://example.org/a", "shared"),
    (None, "https://example.org/b", "without an id"),
    (
        300,
        "https://example.org/é b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\n漢\x00",
    ),
    (301, "https://example.org/c", "twice"),
    (301, "https://example.org/c", "twice"),
    (302, "https://example.org/long", generate_text(1, 200_000)),
]


def create_pages_df(spark, rows, n_partitions=3):
    return create_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(n_partitions)


def expected_records(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        group_ids = [
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = max(group_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_reference


def read_warc_files(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


def test_edge_case_pages_round_trip_with_payloads(spark, either_size, tmp_path):
    rows = [*PAGES, *EDGE_CASE_PAGES]
    archive_dir = str(tmp_path / "an archive")
    write_warc(
        create_pages_df(spark, rows).withColumns(
            {name: F.lit(1) for name in ("payload", "range", "original")}
        ),
        archive_dir,
    )
    records = read_warc(spark, archive_dir).collect()
    assert to_multiset(
        tuple(record[name] for name in SUMMARY_COLUMNS) for record in records
    ) == to_multiset(expected_records(rows))
    payload_by_digest = {
        r.payload_digest: r.payload.decode()
        for r in records
        if r.record_type == "response"
    }
    assert to_multiset(
        (r.page_id, payload_by_digest[r.payload_digest]) for r in records
    ) == to_multiset((page_id, html or "") for page_id, _, html in rows)


def test_files_are_sorted_size_limited_and_independent_of_partitioning(spark, tmp_path):
    manifest = write_warc(
        create_pages_df(spark, PAGES),
        str(tmp_path / "a"),
        file_bytes=8000,
        min_ranges=3,
    ).collect()
    write_warc(
        create_pages_df(spark, PAGES[::-1], 5),
        str(tmp_path / "b"),
        file_bytes=8000,
        min_ranges=3,
    )
    files = read_warc_files(tmp_path / "a")
    assert files == read_warc_files(tmp_path / "b")
    assert {entry.file: entry.n_bytes for entry in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert len(files) > 10 and max(map(len, files.values())) <= 8000

    records = read_warc(spark, str(tmp_path / "a")).orderBy("file", "offset").collect()
    assert [(record.url, record.page_id) for record in records] == sorted(
        (url, page_id) for page_id, url, _ in PAGES
    )
    assert all(
        gzip.decompress(files[record.file][record.offset :]).startswith(b"WARC/1.1\r\n")
        for record in records
    )
    text = gzip.decompress(b"".join(files.values())).decode()
    assert set(re.findall("WARC-Refers-To: (.*)", text)) < set(
        re.findall("WARC-Record-ID: (.*)", text)
    )


def test_archive_is_visible_only_after_manifest_commit(spark, tmp_path, monkeypatch):
    def fail_rename(*_):
        raise OSError("A failure made up for the test.")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "rename", fail_rename)
        write_warc(create_pages_df(spark, PAGES), str(tmp_path), min_ranges=2)
    with pytest.raises(WarcError, match="no committed archive"):
        read_warc(spark, str(tmp_path))
    write_warc(create_pages_df(spark, PAGES[:50]), str(tmp_path), min_ranges=2)
    assert read_warc(spark, str(tmp_path)).count() == 50
    with pytest.raises(WarcError, match="already"):
        write_warc(create_pages_df(spark, PAGES), str(tmp_path))


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-20], lambda data: data[:600] + b"x" + data[601:]]
)
def test_rejects_corrupted_file(spark, tmp_path, damage):
    write_warc(create_pages_df(spark, PAGES[:5]), str(tmp_path), min_ranges=1)
    (path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the file.
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_warc(create_pages_df(spark, []), str(tmp_path)).collect()
        == read_warc(spark, str(tmp_path)).collect()
        == []
    )


def test_query_archives_stored_pages(spark, data_dir):
    rows = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    assert to_multiset(
        archived_pages(spark, data_dir).select(SUMMARY_COLUMNS)
    ) == to_multiset(expected_records(rows))
